"""Message activity metrics by sender, receiver and time. `messages` has one row per message, with a boolean `flagged`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.functions.dates import month_start, time_bucket, utc_date
from crewhouse.operators.leave import get_leave_days
from crewhouse.operators.messages import explode_by_participant
from crewhouse.operators.timeline import join_designation_as_of

# 2^14 HyperLogLog registers give a standard error below 1%; estimates are nearly exact at low cardinality.
HLL_PRECISION = 14


def message_count_aggs() -> list[Column]:
    return [F.count("*").alias("messages"), F.count_if("flagged").alias("flagged")]


def message_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the counts produced by `message_count_aggs`."""
    return [F.sum("messages").alias("messages"), F.sum("flagged").alias("flagged")]


def with_flag_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("flag_rate", F.col("flagged") / F.col("messages"))


def count_messages_by_person(messages: DataFrame) -> DataFrame:
    """Count the total and flagged messages sent and received by each employee."""
    is_sent = F.col("side") == "SENT"
    is_flagged = F.col("flagged")
    return (
        explode_by_participant(messages)
        .groupBy("emp_id")
        .agg(
            F.count_if(is_sent).alias("sent"),
            F.count_if(~is_sent).alias("received"),
            F.count_if(is_sent & is_flagged).alias("flagged_sent"),
            F.count_if(~is_sent & is_flagged).alias("flagged_received"),
        )
    )


def flagged_counts(flagged_messages: DataFrame) -> DataFrame:
    """Return sent and received counts and the latest timestamp per employee. Expects only flagged messages."""
    is_sent = F.col("side") == "SENT"
    return (
        explode_by_participant(flagged_messages)
        .groupBy("emp_id")
        .agg(
            F.count_if(is_sent).alias("flagged_sent"),
            F.count_if(~is_sent).alias("flagged_received"),
            F.max("sent_at").alias("last_flagged_at"),
        )
    )


def add_flagged_counts(counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    sum_aggs = [
        F.sum(name).alias(name) for name in ("flagged_sent", "flagged_received")
    ]
    return (
        counts.unionByName(new_counts)
        .groupBy("emp_id")
        .agg(*sum_aggs, F.max("last_flagged_at").alias("last_flagged_at"))
    )


def aggregate_sliding_windows(
    messages: DataFrame, window_minutes: int = 60, slide_minutes: int = 15
) -> DataFrame:
    """Compute message volume and flag rate per sliding window, pre-aggregating by slide interval before the fan-out."""
    if window_minutes % slide_minutes:
        raise ValueError("a period must be a whole number of steps")
    slide_seconds = slide_minutes * 60
    bucket_start = F.timestamp_seconds(
        time_bucket("sent_at", slide_seconds) * slide_seconds
    )
    return (
        messages.groupBy(bucket_start.alias("step_start"))
        .agg(*message_count_aggs())
        .groupBy(
            F.window(
                "step_start", f"{window_minutes} minutes", f"{slide_minutes} minutes"
            )
        )
        .agg(*message_rollup_aggs())
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "messages",
            "flagged",
        )
        .transform(with_flag_rate)
    )


def add_sliding_totals(totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    return with_flag_rate(
        totals.unionByName(new_totals)
        .groupBy("window_start", "window_end")
        .agg(*message_rollup_aggs())
    )


def build_contact_edges(messages: DataFrame) -> DataFrame:
    """Build the message graph's edge list: one row per (sender, receiver) pair, with message counts."""
    return messages.groupBy("sender", "receiver").agg(*message_count_aggs())


def flag_rate_by_designation(messages: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compute monthly flag rates by the sender's designation as of the send date (null if they had none)."""
    daily_counts = join_designation_as_of(
        _aggregate_by_sender_day(messages), timeline, "sender", "sent_date", "left"
    )
    return (
        daily_counts.groupBy(
            month_start("sent_date").alias("month_start"), "designation", "sender"
        )
        .agg(*message_rollup_aggs())
        .groupBy("month_start", "designation")
        .agg(
            *message_rollup_aggs(),
            F.count_if(F.col("flagged") > 0).alias("flagged_senders"),
        )
        .transform(with_flag_rate)
    )


def messages_while_absent(
    messages: DataFrame, careers: DataFrame, leave: DataFrame
) -> DataFrame:
    """Find the days on which an account sent messages while its owner was not employed or was on leave."""
    sent_date = F.col("sent_date")
    employment = careers.select(F.col("emp_id").alias("sender"), "hired_on", "left_on")
    leave_days = (
        get_leave_days(leave)
        .toDF("sender", "sent_date")
        .withColumn("on_leave", F.lit(True))
    )
    not_employed = (sent_date < F.col("hired_on")) | (sent_date >= F.col("left_on"))
    reason = F.when(not_employed, "NOT_EMPLOYED").when(F.col("on_leave"), "ON_LEAVE")
    return (
        _aggregate_by_sender_day(messages)
        .join(leave_days, ["sender", "sent_date"], "left")
        .join(employment, "sender", "left")
        .select("sender", sent_date, reason.alias("reason"), "messages", "flagged")
        .filter(F.col("reason").isNotNull())
    )


def estimate_contacts(messages: DataFrame) -> DataFrame:
    """Return each sender's exact message count and approximate distinct receivers, overall and for flagged messages."""

    def approx_distinct(receiver: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(receiver, HLL_PRECISION))

    return messages.groupBy("sender").agg(
        F.count("*").alias("messages"),
        approx_distinct(F.col("receiver")).alias("contacts"),
        approx_distinct(F.when(F.col("flagged"), F.col("receiver"))).alias(
            "flagged_contacts"
        ),
    )


def estimate_active_senders(
    messages: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Return each day's exact message count and approximate distinct senders over trailing windows ending that day.

    Messages are scanned once to build one HLL sketch per day. Longer windows are unions of the daily sketches.
    """
    day_offset = F.col("age")
    sender_aggs = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < num_days, F.col("senders")))
        ).alias(f"senders_{num_days}d")
        for num_days in window_days
    ]
    return (
        messages.groupBy(utc_date("sent_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("sender", HLL_PRECISION).alias("senders"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))))
        .groupBy(F.date_add("day", day_offset).alias("sent_date"))
        .agg(
            F.max(F.when(day_offset == 0, F.col("messages"))).alias("messages"),
            *sender_aggs,
        )
        .filter(F.col("messages").isNotNull())
    )


def _aggregate_by_sender_day(messages: DataFrame) -> DataFrame:
    """Pre-aggregate by sender and day so that high-volume senders do not skew downstream joins."""
    return messages.groupBy("sender", utc_date("sent_at").alias("sent_date")).agg(
        *message_count_aggs()
    )
