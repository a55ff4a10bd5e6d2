"""Micro-batch runner for streaming queries, which run until caught up or until stopped."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from crewhouse.warehouse import Warehouse


@dataclass(frozen=True)
class Reader:
    """Trigger and checkpoint settings for a streaming query.

    `every` is the trigger interval. If set, the query runs until stopped; otherwise it processes the available data and
    terminates. The checkpoint is stored in the warehouse under `name`. A new name replays the source from the beginning
    without data loss or duplicates.
    """

    every: timedelta | None = None
    name: str = "main"


CATCH_UP = Reader()
LIVE = Reader(every=timedelta(seconds=20))


def run_stream(
    warehouse: Warehouse,
    job_name: str,
    df: DataFrame,
    config: Reader,
    process_batch: Callable[[DataFrame, int], None],
    on_timer: Callable[[], None] = lambda: None,
) -> None:
    """Call `process_batch` with each micro-batch and its ID, blocking until the query terminates. Errors propagate.

    Spark does not trigger a batch while the source is idle. Put time-based work in `on_timer`, which is called between
    batches at the trigger interval, and once after the query terminates.
    """
    checkpoint = warehouse.root / "_checkpoints" / job_name / config.name
    callback_lock = threading.Lock()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with callback_lock:
            process_batch(batch_df, batch_id)

    interval_seconds = config.every.total_seconds() if config.every else None
    trigger = (
        {"processingTime": f"{interval_seconds} seconds"}
        if interval_seconds
        else {"availableNow": True}
    )
    writer = df.writeStream.queryName(f"{warehouse.database}.{job_name}").option(
        "checkpointLocation", checkpoint.path
    )
    query = writer.foreachBatch(on_batch).trigger(**trigger).start()
    try:
        while query.awaitTermination(interval_seconds) is False:
            with callback_lock:
                on_timer()
    finally:
        query.stop()
    on_timer()
