"""Splits a corpus into shards of similar byte size using sample-based range partitioning, entirely in Spark SQL.

Documents are keyed by text hash, so each shard is representative of the corpus and duplicate texts are adjacent.
Quantiles of a size-weighted sample divide the key space into many more ranges than shards. Exact range sizes are then
computed, skewed ranges are split by document id, and each shard is assigned consecutive ranges. No task holds more than
one range's rows at a time, even when duplicates of a single text or row fill many shards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.llm.repeats import number_hot_key_rows
from crewhouse.llm.sampling import get_top_rows, uniform
from crewhouse.session import materialize

# Per-record overhead, in addition to the text.
RECORD_OVERHEAD_BYTES = 16

RANGES_PER_SHARD = 128
RANGE_BYTES = 2**30
# Caps the size of the sample, the range bounds and the broadcast range table (at most three times this many rows).
MAX_RANGES = 2**17
SAMPLES_PER_RANGE = 8
# A range is skewed when it exceeds this multiple of the target size.
SKEW_FACTOR = 2


def assign_shards(docs: DataFrame, num_shards: int, payload: Column) -> DataFrame:
    """Return each row's `doc_id`, `size`, `shard`, contiguous `slot` within the shard, and `payload` as `carried`.

    The size is the text's UTF-8 byte length (0 for null) plus `RECORD_OVERHEAD_BYTES`. A shard deviates from the mean
    size by at most one range, which is about 1% of a shard or one very long document. Duplicate texts share a shard
    unless their range is skewed, and are ordered by id, nulls first. Rows with the same text and id get consecutive
    slots, unless their combined size exceeds the target range size, in which case they are distributed round-robin
    across the range's parts. Assignments are independent of the input partitioning. Empty input returns no rows, and
    small input leaves some shards empty.
    """
    if not 0 < num_shards <= MAX_RANGES:
        raise ValueError(f"the number of shards must be from 1 to {MAX_RANGES}")
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    records = docs.select("doc_id", size, F.xxhash64(text), payload).toDF(
        "doc_id", "size", "key", "carried"
    )
    keys = materialize(records.drop("carried"), "keys")
    total_bytes = keys.agg(F.sum("size")).first()[0] or 1
    num_ranges = min(
        max(num_shards * RANGES_PER_SHARD, math.ceil(total_bytes / RANGE_BYTES)),
        MAX_RANGES,
    )

    range_index = find_range_index(
        F.col("key"), _compute_range_bounds(keys, num_ranges)
    )
    fill_ratios = keys.groupBy(range_index.alias("range")).agg(
        (F.sum("size") / total_bytes * num_ranges).alias("fill")
    )
    skewed_ranges = materialize(
        fill_ratios.filter(F.col("fill") > SKEW_FACTOR).selectExpr(
            "range", "ceil(fill) AS parts"
        ),
        "overfull",
    )

    def assign_ranges(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumns(
            {"range": range_index, "record": F.xxhash64("doc_id", "key")}
        )
        return hashed_df.join(F.broadcast(skewed_ranges), "range", "left")

    # Each hot key's rows exceed the target range size, so there are fewer hot keys than ranges.
    duplicates = (
        assign_ranges(keys)
        .filter("parts > 1")
        .groupBy("record", "size")
        .count()
        .filter("count > 1")
    )
    hot_keys = materialize(
        duplicates.filter(
            F.col("count") * F.col("size") > total_bytes / num_ranges
        ).select("record"),
        "heavy",
    )

    def assign_parts(df: DataFrame) -> DataFrame:
        num_parts = F.coalesce("parts", F.lit(1))
        part = (F.pmod("record", num_parts) + F.col("repeat")) % num_parts
        return number_hot_key_rows(assign_ranges(df), hot_keys).withColumn("part", part)

    layout = _compute_shard_layout(assign_parts(keys), num_shards, total_bytes)
    slot = (
        F.col("first_slot")
        + F.row_number().over(
            Window.partitionBy("range", "part").orderBy("key", "doc_id")
        )
        - 1
    )
    assigned_df = assign_parts(records).join(F.broadcast(layout), ["range", "part"])
    return assigned_df.select("doc_id", "size", "shard", slot.alias("slot"), "carried")


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write one Parquet file per shard to a new directory. Rows hold `slot` and the full `document`, in slot order."""
    assigned_df = assign_shards(docs, num_shards, F.struct("*")).select(
        "shard", "slot", F.col("carried").alias("document")
    )
    sorted_df = assigned_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_range_index(key: Column, range_bounds: Sequence[int]) -> Column:
    """Binary search the ascending `range_bounds` and return how many are less than the integer `key`."""
    if not range_bounds:
        return F.lit(0)
    # Pass the bounds as one string so they reach Spark in a single call and are constant-folded into an array.
    bounds_array = F.split(F.lit(",".join(map(str, range_bounds))), ",").cast(
        "array<bigint>"
    )
    steps = F.lit(
        [2**power for power in reversed(range(len(range_bounds).bit_length()))]
    )

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) < key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index)


def _compute_range_bounds(keys: DataFrame, num_ranges: int) -> list[int]:
    """Compute inclusive upper range bounds as quantiles of a size-weighted priority sample (Duffield et al., 2007)."""
    sample_size = num_ranges * SAMPLES_PER_RANGE
    candidates = keys.select(
        "key", "size", (F.col("size") / uniform("key", "doc_id")).alias("priority")
    )
    sample = get_top_rows(candidates, F.col("priority"), sample_size)
    # A sampled row's weight is its size, floored at the minimum sampled priority if the sample hit its limit.
    global_window = Window.partitionBy()
    weight = F.greatest(
        "size",
        F.when(
            F.count("*").over(global_window) == sample_size,
            F.min("priority").over(global_window),
        ),
    )
    key_weights = (
        sample.withColumn("weight", weight.cast("bigint"))
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"))
    )
    cumulative_weight = F.sum("weight").over(Window.orderBy("key"))
    range_weight = F.sum("weight").over(global_window) / num_ranges
    is_range_end = F.floor(cumulative_weight / range_weight) > F.floor(
        (cumulative_weight - F.col("weight")) / range_weight
    )
    return sorted(
        row["key"]
        for row in key_weights.withColumn("ends_range", is_range_end)
        .filter("ends_range")
        .collect()
    )


def _compute_shard_layout(
    df: DataFrame, num_shards: int, total_bytes: int
) -> DataFrame:
    """Assign each range part to the `shard` containing its byte midpoint, and compute its `first_slot` there."""
    part_stats = df.groupBy("range", "part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    midpoint = F.sum("bytes").over(Window.orderBy("range", "part")) - F.col("bytes") / 2
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("range", "part")
    ) - F.col("rows")
    sharded_df = part_stats.withColumn(
        "shard", F.floor(midpoint / total_bytes * num_shards).cast("int")
    )
    return sharded_df.select(
        "range", "part", "shard", preceding_rows.alias("first_slot")
    )
