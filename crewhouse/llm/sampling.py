"""Bounded-size sampling for tables of any size. Results are deterministic and independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS_PER_DOUBLING = 32


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 1) / 2**53


def get_top_rows(df: DataFrame, priority: Column, limit: int) -> DataFrame:
    """Return the top `limit` rows in descending `priority` order. Priorities must be positive and have few ties.

    A plain sort and limit would send `limit` rows from every partition to a single task. To avoid that, a histogram
    first finds a priority cutoff that keeps roughly `limit` rows, at the cost of an extra pass over `df`.
    """
    priority_bin = F.floor(F.log2(priority) * _BINS_PER_DOUBLING)
    cutoff_bin, cumulative_count = 0, 0
    for cutoff_bin, row_count in sorted(
        df.groupBy(priority_bin).count().collect(), reverse=True
    ):
        cumulative_count += row_count
        if cumulative_count >= limit:
            break
    return df.filter(priority_bin >= cutoff_bin).orderBy(priority.desc()).limit(limit)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash and attach their binary `label`.

    Null ids and null labels are dropped. Conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sampled_labels = get_top_rows(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        1 / uniform("doc_id"),
        max_rows,
    )
    return docs.join(F.broadcast(sampled_labels), "doc_id")
