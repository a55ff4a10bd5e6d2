"""Message patterns between employee pairs: conversation sessionization, flagged replies and repeated targeting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.functions.dates import shift_timestamp, time_bucket
from crewhouse.operators.chat_activity import message_count_aggs, message_rollup_aggs
from crewhouse.operators.groups import running_sum
from crewhouse.operators.skew import HotKeys

CONVERSATION_PAUSE = timedelta(minutes=30)
REPLY_WITHIN = timedelta(hours=1)
TARGETING_PERIOD = timedelta(hours=168)
TARGETING_MESSAGES = 3

# Approximate messages per salt bucket for one (sender, receiver, slot) key on each side of the reply join.
MESSAGES_PER_SHARE = 4096

_PAIR = ["emp_low", "emp_high"]


def build_partial_conversations(messages: DataFrame) -> DataFrame:
    """Pre-aggregate each pair's messages into buckets the size of the session gap, so none spans two conversations."""
    emp_low = F.least("sender", "receiver").alias("emp_low")
    emp_high = F.greatest("sender", "receiver").alias("emp_high")
    bucket = time_bucket("sent_at", int(CONVERSATION_PAUSE.total_seconds())).alias(
        "slot"
    )
    time_range_aggs = [
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
    ]
    return (
        messages.groupBy(emp_low, emp_high, bucket)
        .agg(*time_range_aggs, *message_count_aggs())
        .drop("slot")
    )


def merge_conversations(partial_conversations: DataFrame) -> DataFrame:
    """Merge partial or existing conversations that overlap or are at most `CONVERSATION_PAUSE` apart.

    Each pair has at most one partial conversation per time bucket, so window size is bounded by time, not volume.
    """
    pair_window = Window.partitionBy(*_PAIR).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("started_at") <= shift_timestamp(
        previous_end, CONVERSATION_PAUSE
    )
    return (
        partial_conversations.withColumn(
            "opened_at", F.when(is_continuation, None).otherwise(F.col("started_at"))
        )
        .withColumn("started_at", F.max("opened_at").over(pair_window))
        .groupBy(*_PAIR, "started_at")
        .agg(F.max("ended_at").alias("ended_at"), *message_rollup_aggs())
    )


def get_conversation_merge_bounds(
    partial_conversations: DataFrame,
) -> tuple[DataFrame, Column]:
    """Return each pair's time bounds, padded by the session gap, and the join condition that finds merge candidates."""
    since = shift_timestamp(F.min("started_at"), -CONVERSATION_PAUSE)
    until = shift_timestamp(F.max("ended_at"), CONVERSATION_PAUSE)
    bounds = (
        partial_conversations.groupBy("emp_low", "emp_high")
        .agg(since, until)
        .toDF("low", "high", "since", "until")
    )
    return bounds, F.expr(
        "emp_low = low AND emp_high = high AND ended_at >= since AND started_at <= until"
    )


def match_replies(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each message to later messages sent in the opposite direction within `REPLY_WITHIN`.

    The join key includes a time bucket, so a message is compared only with the pair's replies in the same or next
    bucket. Hot keys are salted on both sides, and each side is replicated across the other's salt values.
    """
    bucket = time_bucket("sent_at", int(REPLY_WITHIN.total_seconds()))
    first_at = F.col("first_at")
    reply_at = F.col("reply_at")
    message_side = messages.select(
        "sender",
        "receiver",
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
        *_alias_message_columns("first"),
    )
    reply_side = replies.select(
        F.col("receiver").alias("sender"),
        F.col("sender").alias("receiver"),
        bucket.alias("slot"),
        *_alias_message_columns("reply"),
    )
    join_keys = ["sender", "receiver", "slot"]
    message_hot_keys, reply_hot_keys = (
        HotKeys.among(side, join_keys, MESSAGES_PER_SHARE)
        for side in (message_side, reply_side)
    )
    message_side = reply_hot_keys.repeated(
        message_hot_keys.dealt(message_side, "first_offset", "first_share"),
        "reply_share",
    )
    reply_side = message_hot_keys.repeated(
        reply_hot_keys.dealt(reply_side, "reply_offset", "reply_share"), "first_share"
    )
    return (
        message_side.join(reply_side, [*join_keys, "first_share", "reply_share"])
        .filter(
            (reply_at > first_at)
            & (reply_at <= shift_timestamp(first_at, REPLY_WITHIN))
        )
        .select(
            "first_offset", "reply_offset", "sender", "receiver", first_at, reply_at
        )
    )


def detect_repeated_targeting(
    flagged_messages: DataFrame,
    period: timedelta = TARGETING_PERIOD,
    threshold: int = TARGETING_MESSAGES,
) -> DataFrame:
    """Find senders whose flagged messages to one receiver reach `threshold` within a sliding window.

    Each message emits +1 when sent and -1 one `period` later. The running sum of these deltas gives the rolling count
    (`load`) in linear time, whereas a sliding window frame would recount the same messages for every row.
    """
    pair_keys = ["sender", "receiver"]
    arrival = F.struct(F.col("sent_at").alias("at"), F.lit(1).alias("change"))
    expiry = F.struct(
        shift_timestamp(F.col("sent_at"), period).alias("at"), F.lit(-1).alias("change")
    )
    deltas = (
        flagged_messages.select(*pair_keys, F.inline(F.array(arrival, expiry)))
        .groupBy(*pair_keys, "at")
        .agg(
            F.sum("change").alias("net_change"),
            F.count_if(F.col("change") > 0).alias("sent"),
        )
    )
    return (
        running_sum(deltas, pair_keys, ["at"], F.col("net_change"), "load")
        .groupBy(*pair_keys)
        .agg(
            F.sum("sent").alias("flagged"),
            F.max("load").alias("peak_load"),
            F.min(F.when(F.col("load") >= threshold, F.col("at"))).alias(
                "first_alert_at"
            ),
        )
        .filter(F.col("peak_load") >= threshold)
    )


def _alias_message_columns(prefix: str) -> list[Column]:
    return [
        F.col("msg_offset").alias(f"{prefix}_offset"),
        F.col("sent_at").alias(f"{prefix}_at"),
    ]
