"""Streaming updates to the employee and leave tables, from CSV files (`Landing.stream`) or Parquet extracts.

Positions and leave requests are deduplicated to the top-ranked row per key, so results are unaffected by duplicate or
out-of-order rows.
"""

from pyspark.sql import DataFrame

from crewhouse.operators.leave import (
    get_valid_leave_requests,
    compute_monthly_totals,
    standing_requests,
)
from crewhouse.operators.timeline import (
    FRAME_COLUMNS,
    get_current_positions,
    extract_valid_frames,
)
from crewhouse.plans.intake import ingest_files
from crewhouse.sources.landing import Landing, add_arrival_sort_key
from crewhouse.streaming.reader import CATCH_UP, Reader, run_stream
from crewhouse.warehouse import Warehouse, tables


def track_positions(
    warehouse: Warehouse, feed_df: DataFrame, config: Reader = CATCH_UP
) -> None:
    """Upsert each employee's latest designation, salary and status. Late timeframes never overwrite newer ones."""

    def merge_positions(existing_df: DataFrame, timeframes_df: DataFrame) -> DataFrame:
        return get_current_positions(
            existing_df.select(FRAME_COLUMNS).unionByName(timeframes_df)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(tables.POSITIONS).merge(batch_df, merge_positions)

    run_stream(
        warehouse,
        "track_positions",
        extract_valid_frames(feed_df),
        config,
        process_batch,
    )


def track_leave_totals(
    warehouse: Warehouse,
    feed_df: DataFrame,
    calendar_df: DataFrame,
    config: Reader = CATCH_UP,
) -> None:
    """Upsert the latest leave request per employee and day, and recompute totals for the affected months."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        requests_table = warehouse.table(tables.STANDING_REQUESTS)
        requests_df = get_valid_leave_requests(
            add_arrival_sort_key(batch_df), calendar_df
        )
        months = requests_table.merge(
            requests_df,
            lambda existing, new: standing_requests(existing.unionByName(new)),
        )
        warehouse.table(tables.LEAVE_TOTALS).replace(
            compute_monthly_totals(requests_table.read(months)), months
        )

    run_stream(warehouse, "track_leave_totals", feed_df, config, process_batch)


def validate_new_files(
    warehouse: Warehouse, landing: Landing, config: Reader = CATCH_UP
) -> None:
    """Validate each line of the files that have landed since the last checkpoint; see `ingest_files`."""
    files_df = landing.stream_whole_files(warehouse.ledger.site_id)
    run_stream(
        warehouse,
        "check_new_files",
        files_df,
        config,
        lambda batch_df, _: ingest_files(warehouse, batch_df),
    )
