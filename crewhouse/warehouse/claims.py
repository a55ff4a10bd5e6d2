"""Exactly-once processing across redeliveries and job failures.

Rows are first written to a deduplication table (`seen`), which skips existing keys and tags new rows with a claim
number. The target table commits that number as a mark, atomically with its data. Until then the claim stays open and
its rows are redelivered, even to a consumer that has lost its checkpoint.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.warehouse.journal import Marks
from crewhouse.warehouse.keyed import KeyedTable
from crewhouse.warehouse.table import Table


@dataclass(frozen=True)
class Claim:
    """Rows not yet applied to a target table. Storing `mark` on the target commits the claim."""

    rows: DataFrame
    number: int
    mark: Marks


def claim_pending_rows(df: DataFrame, seen: Table, target: Table | KeyedTable) -> Claim:
    """Append the new rows of `df` to `seen`, and claim all seen rows that `target` has not committed."""
    claim_number = _get_last_committed_claim(seen, target) + 1
    is_retry = seen.mark("opened") == claim_number
    seen.set_marks({"opened": claim_number})
    affected_partitions = seen.append_missing(
        df.withColumn("claim", F.lit(claim_number))
    )
    claimed_df = seen.read(None if is_retry else affected_partitions).filter(
        F.col("claim") == claim_number
    )
    return Claim(claimed_df.drop("claim"), claim_number, {seen.spec.name: claim_number})


def read_committed_rows(
    seen: Table, target: Table | KeyedTable, predicate: Column | str = "true"
) -> DataFrame:
    """Return the rows committed by `target` that match `predicate`, which may reference partition columns."""
    last_claim = _get_last_committed_claim(seen, target)
    committed_df = (
        seen.scan(None if last_claim else [])
        .filter(F.col("claim") <= last_claim)
        .filter(predicate)
    )
    return committed_df.select(seen.columns).drop("claim")


def _get_last_committed_claim(seen: Table, target: Table | KeyedTable) -> int:
    return target.mark(seen.spec.name) or 0
