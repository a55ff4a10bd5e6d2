"""Filter documents by id, avoiding a shuffle of the document text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.session import materialize

MAX_BROADCAST_IDS = 4_000_000


def filter_by_ids(
    docs: DataFrame,
    ids: DataFrame,
    keep: bool,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`, or is not in `ids` if `keep=False`. The join is null-safe.

    The distinct ids are counted first and broadcast if there are at most `max_broadcast_ids`. Otherwise both sides are
    shuffled.
    """
    distinct_ids = materialize(
        ids.select(F.col("doc_id").alias("listed_id")).distinct(), "ids"
    )
    lookup = (
        F.broadcast(distinct_ids)
        if distinct_ids.count() <= max_broadcast_ids
        else distinct_ids
    )
    return docs.join(
        lookup,
        docs["doc_id"].eqNullSafe(distinct_ids["listed_id"]),
        "left_semi" if keep else "left_anti",
    )
