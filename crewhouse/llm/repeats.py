"""Numbers hot-key rows that hashing cannot distinguish, such as exact duplicates or rows with a null id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.session import materialize

# Hot-key rows are numbered in slices of at most 2^16 rows.
_SLICE_BITS = 16


def number_hot_key_rows(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add a `repeat` column: a zero-based row number within each key in `hot_keys`, and 0 for all other rows.

    `hot_keys` must be materialized and contain only the key column, with no nulls. It is broadcast, so the caller must
    limit its size. Only hot-key rows are shuffled. Their order is materialized first, so task retries assign the same
    numbers.
    """
    default_repeat = F.lit(0).cast("bigint")
    if hot_keys.isEmpty():
        return df.withColumn("repeat", default_repeat)
    [key], hot_keys = hot_keys.columns, F.broadcast(hot_keys)
    hot_rows = df.join(hot_keys, key, "left_semi").withColumn(
        "_place", F.monotonically_increasing_id()
    )
    sliced_df = materialize(hot_rows, "repeats").withColumn(
        "_slice", F.shiftright("_place", _SLICE_BITS)
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy(key).orderBy("_slice")
    ) - F.col("count")
    slice_offsets = (
        sliced_df.groupBy(key, "_slice")
        .count()
        .select(key, "_slice", preceding_rows.alias("_first"))
    )
    repeat = (
        F.col("_first")
        + F.row_number().over(Window.partitionBy(key, "_slice").orderBy("_place"))
        - 1
    )
    numbered_df = (
        sliced_df.join(slice_offsets, [key, "_slice"])
        .withColumn("repeat", repeat)
        .drop("_place", "_slice", "_first")
    )
    return (
        df.join(hot_keys, key, "left_anti")
        .withColumn("repeat", default_repeat)
        .unionByName(numbered_df)
    )
