"""Streaming jobs that update strikes, cooldowns and pay."""

from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.errors import NotReady
from crewhouse.operators.lexicon import Lexicon
from crewhouse.operators.salaries import pay_at_counts
from crewhouse.operators.strikes import (
    Cooldown,
    advance_standings,
    build_opening_strikes,
    get_queued_strikes,
)
from crewhouse.plans.pay import (
    consume_strikes,
    copy_pay,
    build_history_marks,
    has_published_updates,
    reconcile_salaries,
    open_initialized_pay,
)
from crewhouse.streaming.monitor import newly_flagged
from crewhouse.streaming.reader import CATCH_UP, Reader, run_stream
from crewhouse.warehouse import JdbcDatabase, Warehouse, tables
from crewhouse.warehouse.claims import claim_pending_rows, read_committed_rows


def consume_queue(
    warehouse: Warehouse,
    config: Reader = CATCH_UP,
    database: JdbcDatabase | None = None,
) -> None:
    """Apply the warehouse's strike queue to the pay table, reading only files added since the last checkpoint."""
    open_initialized_pay(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        consume_strikes(warehouse, batch_df)

    queue_df = warehouse.inspect(tables.STRIKE_QUEUE).stream()
    run_stream(
        warehouse,
        "consume_queue",
        queue_df,
        config,
        process_batch,
        partial(copy_pay, warehouse, database),
    )


def reconcile_with_queue(warehouse: Warehouse, run_date: date) -> None:
    """Run `reconcile_salaries` on the warehouse's strike queue, reading it incrementally.

    The queue consumer catches up first, which the snapshot accounts for. That step is skipped if the day's updates are
    missing, since a blocked job must not modify pay, or if the monitor updates pay directly and the queue is no longer
    growing.
    """
    pending_df = warehouse.read(tables.STRIKE_QUEUE)
    uses_queue = (
        warehouse.inspect(tables.PAY).mark("history") != tables.STREAMED_STRIKES.name
    )
    if uses_queue and has_published_updates(warehouse, run_date):
        consume_queue(warehouse)
        pending_df = pending_df.limit(0)
    reconcile_salaries(warehouse, pending_df, run_date)


def track_strikes(
    warehouse: Warehouse,
    queue_df: DataFrame,
    config: Reader = CATCH_UP,
    run_date: date | None = None,
    cooldown: Cooldown = Cooldown.MONTHLY,
) -> None:
    """Maintain each sender's active strikes and deactivation time as of `run_date` (default: the current UTC date)."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _add_strikes(
            warehouse, get_queued_strikes(batch_df), run_date or _today(), cooldown
        )

    def on_timer() -> None:
        _advance_day(warehouse, run_date or _today(), cooldown)

    run_stream(warehouse, "track_strikes", queue_df, config, process_batch, on_timer)


def run_chat_monitor(
    warehouse: Warehouse,
    records: DataFrame,
    lexicon: Lexicon,
    config: Reader = CATCH_UP,
    run_date: date | None = None,
    cooldown: Cooldown = Cooldown.MONTHLY,
    database: JdbcDatabase | None = None,
    keep_stored_counts: bool = False,
) -> None:
    """Run the end-to-end monitor as one job: message history, strikes, cooldown, deductions and deactivation.

    Strike counts start at zero or, with `keep_stored_counts`, are seeded from the pay table on the first run.
    Raises `NotReady` if the pay table is empty, since every sender would get a placeholder row.
    """
    if warehouse.read(tables.PAY).isEmpty():
        raise NotReady("the pay table is empty; load the timeline first")
    lexicon.flagging.freeze()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with newly_flagged(warehouse, batch_df, lexicon) as flagged_df:
            strikes = get_queued_strikes(flagged_df)
            day = run_date or _today()
            _add_strikes(warehouse, strikes, day, cooldown)
            if keep_stored_counts:
                _import_existing_strikes(warehouse, day, cooldown)
            _update_pay(warehouse, cooldown, strikes)

    def on_timer() -> None:
        day = run_date or _today()
        _advance_day(warehouse, day, cooldown)
        if keep_stored_counts:
            _import_existing_strikes(warehouse, day, cooldown)
        _update_pay(warehouse, cooldown)
        copy_pay(warehouse, database)

    run_stream(warehouse, "chat_monitor", records, config, process_batch, on_timer)


def _import_existing_strikes(
    warehouse: Warehouse, day: date, cooldown: Cooldown
) -> None:
    """Backfill strikes applied from the queue, and any that predate it, before the monitor's first pay update."""
    pay = warehouse.table(tables.PAY)
    if pay.mark("history") == tables.STREAMED_STRIKES.name:
        return
    strikes = read_committed_rows(warehouse.inspect(tables.CLAIMED_STRIKES), pay)
    if not pay.mark("history"):
        recorded_df = (
            warehouse.read(tables.STREAMED_STRIKES).drop("claim").unionByName(strikes)
        )
        strikes = strikes.unionByName(
            build_opening_strikes(pay.read(), strikes, recorded_df, day)
        )
    _add_strikes(warehouse, strikes, day, cooldown)


def _add_strikes(
    warehouse: Warehouse, strikes: DataFrame, day: date, cooldown: Cooldown
) -> None:
    """Append strikes to the history table and update their senders' standings."""
    _advance_day(warehouse, day, cooldown)
    history = warehouse.table(tables.STREAMED_STRIKES)
    standings = warehouse.table(tables.STRIKE_STANDINGS)
    claim = claim_pending_rows(strikes, history, standings)
    standings.merge(
        claim.rows,
        partial(advance_standings, run_date=day, cooldown=cooldown),
        claim.mark,
    )


def _advance_day(warehouse: Warehouse, day: date, cooldown: Cooldown) -> None:
    """Incrementally advance the standings to `day`, applying the cooldown and strikes dated after their as-of date.

    A full recompute from history is only needed if the cooldown policy changes or the date moves backwards.
    """
    history = warehouse.table(tables.STREAMED_STRIKES)
    standings = warehouse.table(tables.STRIKE_STANDINGS)
    target_marks = {"day": day.isoformat(), "cooldown": str(cooldown)}
    if standings.has_marks(target_marks):
        return
    if not standings.version:
        standings.set_marks(target_marks)
        return
    last_run_date = date.fromisoformat(standings.mark("day"))
    if standings.mark("cooldown") == cooldown and last_run_date < day:
        start_ts = F.lit(
            datetime.combine(last_run_date + timedelta(days=1), time(), UTC)
        )
        is_pending = (F.col("period") >= warehouse.layout.period_of(start_ts)) & (
            F.col("strike_time") >= start_ts
        )
        base_df = standings.read()
        pending_df = read_committed_rows(history, standings, is_pending)
    else:
        base_df = standings.read().limit(0)
        pending_df = read_committed_rows(history, standings)
    standings.replace(
        advance_standings(base_df, pending_df, day, cooldown), marks=target_marks
    )


def _update_pay(
    warehouse: Warehouse, cooldown: Cooldown, strikes: DataFrame | None = None
) -> None:
    """Update pay from the standings: a full refresh once a day, otherwise only for the senders in `strikes`."""
    pay = warehouse.table(tables.PAY)
    standings = warehouse.table(tables.STRIKE_STANDINGS)
    target_marks = {
        "day": standings.mark("day"),
        **build_history_marks(tables.STREAMED_STRIKES, cooldown),
    }
    if not pay.has_marks(target_marks):
        pay.replace(pay_at_counts(pay.read(), standings.read()), marks=target_marks)
    elif strikes is not None:
        changed_df = standings.read().join(
            strikes.select("emp_id").distinct(), "emp_id"
        )
        pay.merge(changed_df, partial(pay_at_counts, how="right"))


def _today() -> date:
    return datetime.now(UTC).date()
