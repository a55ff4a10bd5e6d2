"""Streaming metrics and alerts for chat messages. Each job consumes the topic independently."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.functions.dates import shift_timestamp
from crewhouse.operators import chat_activity, exchanges
from crewhouse.operators.lexicon import Lexicon
from crewhouse.operators.messages import (
    ENVELOPE_COLUMNS,
    get_valid_messages,
    flagged_messages,
)
from crewhouse.streaming.reader import CATCH_UP, Reader, run_stream
from crewhouse.warehouse import KeyedTable, Table, TableSpec, Warehouse, tables
from crewhouse.warehouse.claims import Claim, claim_pending_rows


def count_flagged(
    warehouse: Warehouse,
    records: DataFrame,
    lexicon: Lexicon,
    config: Reader = CATCH_UP,
) -> None:
    """Maintain running counts of the flagged messages each employee sent and received."""

    def update(counts: KeyedTable, claim: Claim) -> None:
        counts.merge(
            chat_activity.flagged_counts(claim.rows),
            chat_activity.add_flagged_counts,
            claim.mark,
        )

    _consume_messages(
        warehouse,
        tables.FLAGGED_COUNTS,
        records,
        lexicon,
        config,
        update,
        only_flagged=True,
    )


def watch_flag_rate(
    warehouse: Warehouse,
    records: DataFrame,
    lexicon: Lexicon,
    config: Reader = CATCH_UP,
) -> None:
    """Maintain message volume and flag rate over one-hour sliding windows. Late messages update their windows."""

    def update(windows: Table, claim: Claim) -> None:
        windows.merge(
            chat_activity.aggregate_sliding_windows(claim.rows),
            chat_activity.add_sliding_totals,
            claim.mark,
        )

    _consume_messages(
        warehouse,
        tables.FLAG_RATE_PERIODS,
        records,
        lexicon,
        config,
        update,
        only_flagged=False,
    )


def detect_flagged_replies(
    warehouse: Warehouse,
    records: DataFrame,
    lexicon: Lexicon,
    config: Reader = CATCH_UP,
) -> None:
    """Record an alert for each flagged message that receives a flagged reply, regardless of arrival order."""

    def update(alerts: Table, claim: Claim) -> None:
        start_ts, end_ts = _get_time_bounds(claim.rows, exchanges.REPLY_WITHIN)
        seen_df = warehouse.table(
            tables.messages_seen_by(tables.FLAGGED_REPLIES)
        ).scan()
        partition_filter = F.col("period").between(
            warehouse.layout.period_of(start_ts), warehouse.layout.period_of(end_ts)
        )
        candidates_df = seen_df.filter(
            partition_filter & F.col("sent_at").between(start_ts, end_ts)
        )
        answered_df = exchanges.match_replies(claim.rows, candidates_df)
        new_replies_df = exchanges.match_replies(
            candidates_df.filter(F.col("claim") < claim.number), claim.rows
        )
        alerts.append_missing(answered_df.unionByName(new_replies_df))
        alerts.set_marks(claim.mark)

    _consume_messages(
        warehouse,
        tables.FLAGGED_REPLIES,
        records,
        lexicon,
        config,
        update,
        only_flagged=True,
    )


def track_conversations(
    warehouse: Warehouse,
    records: DataFrame,
    lexicon: Lexicon,
    config: Reader = CATCH_UP,
) -> None:
    """Sessionize messages into conversations per participant pair. A late message may extend one or merge two."""

    def update(conversations: Table, claim: Claim) -> None:
        partials_df = exchanges.build_partial_conversations(claim.rows)
        if not conversations.has_files():
            conversations.replace(
                exchanges.merge_conversations(partials_df), marks=claim.mark
            )
            return
        start_ts, _ = _get_time_bounds(claim.rows, exchanges.CONVERSATION_PAUSE)
        recent_df = (
            conversations.scan()
            .filter(F.col("period") >= warehouse.layout.period_of(start_ts))
            .drop("period")
        )
        bounds_df, join_condition = exchanges.get_conversation_merge_bounds(partials_df)
        partials_df = partials_df.unionByName(
            recent_df.join(bounds_df, join_condition, "left_semi")
        )
        # A merged conversation shares its end time with one of its inputs, so it stays within their partitions.
        partitions = conversations.partitions_of(partials_df)
        unchanged_df = conversations.read(partitions).join(
            bounds_df, join_condition, "left_anti"
        )
        conversations.replace(
            unchanged_df.unionByName(exchanges.merge_conversations(partials_df)),
            partitions,
            claim.mark,
        )

    _consume_messages(
        warehouse,
        tables.CONVERSATIONS,
        records,
        lexicon,
        config,
        update,
        only_flagged=False,
    )


def _consume_messages(
    warehouse: Warehouse,
    target_spec: TableSpec,
    records: DataFrame,
    lexicon: Lexicon,
    config: Reader,
    update: Callable[[Table | KeyedTable, Claim], None],
    only_flagged: bool,
) -> None:
    """Consume the topic, calling `update` on each micro-batch with the target table and its unprocessed messages."""
    lexicon.flagging.freeze()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if only_flagged:
            messages_df = flagged_messages(batch_df, lexicon).withColumn(
                "flagged", F.lit(True)
            )
        else:
            messages_df = get_valid_messages(batch_df, lexicon).select(
                *ENVELOPE_COLUMNS, "flagged"
            )
        target_table = warehouse.table(target_spec)
        seen_table = warehouse.table(tables.messages_seen_by(target_spec))
        update(target_table, claim_pending_rows(messages_df, seen_table, target_table))

    run_stream(warehouse, target_spec.name, records, config, process_batch)


def _get_time_bounds(
    messages_df: DataFrame, margin: timedelta
) -> tuple[Column, Column]:
    """Return the min and max `sent_at`, widened by `margin`, as constants that scans can use for file skipping."""
    bounds = messages_df.agg(
        F.unix_micros(F.min("sent_at")), F.unix_micros(F.max("sent_at"))
    ).first()
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds
    )
    return shift_timestamp(min_ts, -margin), shift_timestamp(max_ts, margin)
