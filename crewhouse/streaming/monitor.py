"""The chat monitor: archives topic records, stores message history and enqueues flagged messages as strikes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.functions.dates import utc_date
from crewhouse.operators.lexicon import Lexicon
from crewhouse.operators.messages import (
    get_valid_messages,
    format_flag,
    deduplicate_deliveries,
)
from crewhouse.policy import FLAGGED
from crewhouse.streaming.reader import CATCH_UP, Reader, run_stream
from crewhouse.warehouse import JdbcDatabase, Warehouse, tables
from crewhouse.warehouse.claims import claim_pending_rows


def archive_topic(
    warehouse: Warehouse, records: DataFrame, config: Reader = CATCH_UP
) -> None:
    """Archive every raw topic record exactly once, including those with malformed payloads."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = deduplicate_deliveries(batch_df).withColumn(
            "sent_date", utc_date("sent_at")
        )
        warehouse.table(tables.TOPIC_ARCHIVE).append_missing(deduplicated_df)

    run_stream(warehouse, "archive_topic", records, config, process_batch)


def monitor_messages(
    warehouse: Warehouse,
    records: DataFrame,
    lexicon: Lexicon,
    config: Reader = CATCH_UP,
    database: JdbcDatabase | None = None,
) -> None:
    """Flag incoming messages, store their history, and append the flagged ones to the strike queue."""
    lexicon.flagging.freeze()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with newly_flagged(warehouse, batch_df, lexicon) as flagged_df:
            strikes_df = flagged_df.withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            warehouse.table(tables.STRIKE_QUEUE).append_missing(strikes_df)
            if database:
                database.append_missing(
                    tables.STRIKE_QUEUE.name, strikes_df, "strike_id"
                )

    run_stream(warehouse, "monitor_messages", records, config, process_batch)


@contextmanager
def newly_flagged(
    warehouse: Warehouse, records: DataFrame, lexicon: Lexicon
) -> Iterator[DataFrame]:
    """Append new messages to the history table and yield the flagged ones as strikes.

    If the `with` block fails, the strikes are redelivered with the next batch, so the block must be idempotent.
    """
    messages_df = get_valid_messages(records, lexicon).select(
        "*", format_flag(F.col("flagged"))
    )
    history = warehouse.table(tables.MESSAGES)
    claim = claim_pending_rows(messages_df, seen=history, target=history)
    flagged_df = claim.rows.filter(F.col("is_flagged") == FLAGGED)
    yield flagged_df.selectExpr(
        "msg_offset AS strike_id", "sender", "is_flagged", "sent_at AS strike_time"
    )
    history.set_marks(claim.mark)
