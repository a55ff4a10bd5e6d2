"""Skew-tolerant group operations that stay parallel when a single key holds much of the data."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewhouse.session import materialize


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, sorted ascending by `order_by`, plus any extra group aggregates.

    Uses an aggregation so that each task reduces a hot key to one row before the shuffle.
    """
    return _select_row_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorted ascending by `order_by`; see `first_per_key`."""
    return _select_row_per_key(F.max_by, df, keys, order_by, ())


def desc_nulls_last_keys(value: Column) -> list[Column]:
    """Return `first_per_key` sort keys that order an integer column descending, nulls last."""
    return [value.isNull(), F.bitwise_not(value)]


def asc_nulls_last_keys(value: Column) -> list[Column]:
    """Return `first_per_key` sort keys that order a column ascending, nulls last."""
    return [value.isNull(), value]


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target`, replacing rows that match on `keys` and inserting the rest."""
    return target.join(updates, list(keys), "left_anti").unionByName(updates)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value` per group, including the current row. Scales to groups of any size."""
    partitioned, partition_window = _partition_with_carry(
        df, keys, order_by, F.sum, value
    )
    total = F.sum(value).over(partition_window) + F.coalesce("_carried", F.lit(0))
    return partitioned.select(*df.columns, total.alias(output_col))


def preceding_max(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the maximum of `value` over all preceding rows in the DataFrame; null for the first row."""
    partitioned, partition_window = _partition_with_carry(
        df, [], order_by, F.max, value
    )
    max_value = F.greatest(
        F.max(value).over(partition_window.rowsBetween(Window.unboundedPreceding, -1)),
        "_carried",
    )
    return partitioned.select(*df.columns, max_value.alias(output_col))


def sum_overlapping_intervals(
    intervals: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum measures over overlapping date intervals without exploding them into daily rows.

    Intervals are half-open: [`since`, `until`). The result has the same two columns and, per key, one row for each
    segment between consecutive boundaries, with the total of every measure. Deltas are pre-aggregated by day, so the
    window holds at most one row per key and calendar day.
    """
    start_event = F.struct("since", F.lit(1).alias("_sign"))
    end_event = F.struct(F.col("until").alias("since"), F.lit(-1).alias("_sign"))
    deltas = (
        intervals.filter(F.col("since") < F.col("until"))
        .select(
            *keys,
            *[value.alias(name) for name, value in measures.items()],
            F.inline(F.array(start_event, end_event))
        )
        .groupBy(*keys, "since")
        .agg(
            *[
                F.sum(F.col(name).cast("bigint") * F.col("_sign")).alias(name)
                for name in measures
            ]
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("since")
    running_totals = [F.sum(name).over(key_window).alias(name) for name in measures]
    segments = deltas.select(
        *keys, "since", F.lead("since").over(key_window).alias("until"), *running_totals
    )
    return segments.filter(F.col("until").isNotNull())


def _select_row_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    extra_aggs: Sequence,
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in df.columns if name not in keys])
    aggregated = df.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    return aggregated.select("*", "_row.*").drop("_row")


def _partition_with_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable,
    value: Column,
) -> tuple[DataFrame, WindowSpec]:
    """Range-partition the rows evenly so that no window partition has to hold an entire group.

    Returns the rows with `_carried`, their group's aggregate over preceding partitions, and a per-partition window.
    Range boundaries are sampled, so the partitioned data is materialized before being read twice. Only the first group
    in a partition can have started earlier, so the broadcast has at most one row per partition. Keys must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_values = (
        partitioned.groupBy("_slice", *keys)
        .agg(agg_func(value).alias("_total"))
        .select(
            "_slice",
            *keys,
            agg_func("_total").over(preceding_partitions).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        partitioned.join(F.broadcast(carry_values), ["_slice", *keys], "left"),
        partition_window,
    )
