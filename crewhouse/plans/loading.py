"""Shared feed loading logic: choose between first and incremental load, discover new files and record the run."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.operators.runs import FIRST_LOAD
from crewhouse.session import cached
from crewhouse.sources.feeds import Feed
from crewhouse.sources.landing import Landing, filter_valid_lines
from crewhouse.warehouse import Table, TableSpec, Warehouse, tables

# Concurrent loads share the quarantine table, which like every table supports only one writer at a time.
_QUARANTINE_LOCK = threading.Lock()


@dataclass(frozen=True)
class LoadContext:
    """The target table and input rows of a load in progress."""

    table: Table
    rows: DataFrame
    is_first: bool
    has_files: bool


@contextmanager
def feed_load(
    warehouse: Warehouse, landing: Landing, feed: Feed, spec: TableSpec, run_date: date
) -> Iterator[LoadContext]:
    """Yield a `LoadContext` for the files delivered by the run date, and record the run in the ledger.

    A first load reads all files; an incremental load reads those not recorded by a successful run. Files only count as
    processed once the `with` block succeeds, so the block must be idempotent. Invalid lines are quarantined instead of
    yielded, and are counted in the run record.
    """
    mode = warehouse.ledger.last_run(spec.name).next_mode
    with warehouse.ledger.attempt(
        spec.name, f"load_{feed.name}", mode, run_date
    ) as attempt:
        all_files = landing.files(feed, run_date)
        attempt.files = (
            all_files
            if mode == FIRST_LOAD
            else warehouse.ledger.unprocessed(spec.name, all_files)
        )
        table = warehouse.table(spec)
        with cached(landing.lines(feed, attempt.files)) as lines:
            attempt.bad_lines = (
                _quarantine_bad_lines(warehouse, feed, lines) if attempt.files else 0
            )
            yield LoadContext(
                table,
                filter_valid_lines(lines),
                mode == FIRST_LOAD,
                bool(attempt.files),
            )
        attempt.row_count = table.count()


def load_append_only(
    warehouse: Warehouse,
    landing: Landing,
    feed: Feed,
    spec: TableSpec,
    run_date: date,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> None:
    """Load an append-only table. Incremental loads insert new keys and never update existing rows."""
    with feed_load(warehouse, landing, feed, spec, run_date) as load:
        if load.is_first:
            load.table.replace(deduplicate(load.rows))
        elif load.has_files:
            load.table.append_missing(deduplicate(load.rows))


def _quarantine_bad_lines(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> int:
    """Quarantine new invalid lines and return the count of all invalid lines. File splits provide no line numbers."""
    rejects = lines.filter(F.col("reject").isNotNull()).select("reject.*")
    reject_count = rejects.count()
    if reject_count:
        quarantine = warehouse.inspect(tables.QUARANTINE)
        new_rejects = rejects.join(
            quarantine.read(), ["file_path", "text"], "left_anti"
        )
        with _QUARANTINE_LOCK:
            quarantine.append(
                new_rejects.withColumns(
                    {"line_no": F.lit(None).cast("int"), "feed": F.lit(feed.name)}
                )
            )
    return reject_count
