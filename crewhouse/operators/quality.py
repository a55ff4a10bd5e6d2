"""Data quality metrics for the input feeds and the message topic."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.functions.dates import epoch_date, utc_date
from crewhouse.operators.groups import preceding_max
from crewhouse.operators.messages import deduplicate_deliveries, parse_records
from crewhouse.sources import feeds

# A block holds at most 2^14 distinct offsets, which bounds the size of each window partition.
OFFSET_BLOCK_BITS = 14
LATENESS_LIMITS = {
    "late_over_minute": 60,
    "late_over_hour": 3600,
    "late_over_day": 86_400,
}


def compute_feed_quality(df: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Count null keys, duplicate keys and keys with conflicting rows in each file of a feed."""
    key_cols = {
        f"key_{index}": key_expr for index, key_expr in enumerate(_business_key(feed))
    }
    has_key = reduce(and_, [F.col(name).isNotNull() for name in key_cols])
    row_struct = F.struct(*feed.columns)
    row_count = F.col("copies")
    return (
        df.withColumns(key_cols)
        .groupBy(*key_cols, "file_date")
        .agg(
            F.count("*").alias("copies"),
            (F.min(row_struct) != F.max(row_struct)).alias("conflicting"),
        )
        .groupBy("file_date")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(has_key, 0).otherwise(row_count)).alias("null_key_rows"),
            F.count_if(has_key).alias("distinct_keys"),
            F.sum(F.when(has_key, row_count - 1).otherwise(0)).alias("repeated_rows"),
            F.count_if(has_key & F.col("conflicting")).alias("conflicting_keys"),
        )
    )


def unknown_employees(
    employee_feed: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `emp_id`s in each source table that are missing from the employee feed, with their row counts."""
    references = [
        df.select(F.lit(name).alias("source_table"), "emp_id")
        for name, df in sources.items()
    ]
    return (
        reduce(DataFrame.unionByName, references)
        .filter(F.col("emp_id").isNotNull())
        .groupBy("source_table", "emp_id")
        .agg(F.count("*").alias("row_count"))
        .join(employee_feed.select("emp_id").distinct(), "emp_id", "left_anti")
        .select("source_table", "emp_id", "row_count")
    )


def compute_topic_lateness(
    records: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Compute daily redelivery counts and record lateness relative to the latest event time seen so far.

    The latest event time is a running maximum over the whole topic, in offset order. It is computed within blocks of
    offsets, with each block seeded by the maximum of the preceding blocks.
    """
    block = F.shiftright("msg_offset", block_bits).alias("block")
    records = records.select("msg_offset", F.unix_micros("sent_at").alias("micros"))
    block_maxima = records.groupBy(block).agg(F.max("micros").alias("newest"))
    preceding_maxima = preceding_max(
        block_maxima, ["block"], F.col("newest"), "newest_before"
    )
    block_running_max = F.max("micros").over(
        Window.partitionBy("block").orderBy("msg_offset")
    )
    lateness = F.col("late_micros")
    return (
        records.groupBy("msg_offset", "micros")
        .agg(F.count("*").alias("copies"))
        .select("*", block)
        .join(preceding_maxima, "block")
        .withColumn(
            "late_micros",
            F.greatest(block_running_max, "newest_before") - F.col("micros"),
        )
        .groupBy(utc_date(F.timestamp_micros("micros")).alias("sent_date"))
        .agg(
            F.count("*").alias("record_count"),
            F.sum(F.col("copies") - 1).alias("redeliveries"),
            *[
                F.count_if(lateness > seconds * 1_000_000).alias(name)
                for name, seconds in LATENESS_LIMITS.items()
            ],
            F.expr("max(late_micros) div 1000000").alias("max_late_seconds"),
        )
    )


def topic_rejects(records: DataFrame) -> DataFrame:
    """Count, per day, the records the monitor rejects by reason and the messages whose key differs from the sender.

    Strikes are assigned to the sender in the payload, so a key mismatch may reduce the wrong employee's pay.
    """
    verdict = F.col("verdict")
    checks = {
        "malformed": verdict == "MALFORMED",
        "bad_id": verdict == "BAD_ID",
        "to_self": verdict == "SELF",
        "key_mismatch": (verdict == "OK") & (F.col("sender_key") != F.col("sender")),
    }
    return (
        deduplicate_deliveries(parse_records(records, "sender_key").withColumns(checks))
        .groupBy(utc_date("sent_at").alias("sent_date"))
        .agg(
            F.count("*").alias("record_count"),
            *[F.count_if(name).alias(name) for name in checks],
        )
        .withColumn(
            "reject_rate", F.expr("(malformed + bad_id + to_self) / record_count")
        )
    )


def _business_key(feed: feeds.Feed) -> list[Column]:
    emp_id = F.col("emp_id")
    return {
        feeds.EMPLOYEE: [emp_id],
        feeds.TIMEFRAME: [emp_id, epoch_date(F.col("start_date"))],
        feeds.LEAVE: [emp_id, F.col("leave_date")],
        feeds.QUOTA: [emp_id, F.col("quota_year")],
        feeds.HOLIDAY: [F.col("holiday_date")],
    }[feed]
