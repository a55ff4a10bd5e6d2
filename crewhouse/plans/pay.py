"""Jobs that update the pay table: strikes, the cooldown and the daily salary merge.

No update may be applied twice. Each job commits a mark to the pay table atomically with its rows, and is a no-op if
that mark is already present. Jobs that count strikes raise `NotReady` until the table is initialized.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.errors import NotReady
from crewhouse.operators import salaries, strikes
from crewhouse.operators.runs import INCREMENTAL
from crewhouse.operators.strikes import Cooldown
from crewhouse.policy import SNAPSHOT_TIME
from crewhouse.warehouse import JdbcDatabase, KeyedTable, TableSpec, Warehouse, tables
from crewhouse.warehouse.claims import Claim, claim_pending_rows, read_committed_rows
from crewhouse.warehouse.journal import Marks


def open_initialized_pay(warehouse: Warehouse) -> KeyedTable:
    """Open the pay table for writing. Raise if it is uninitialized, since strikes applied earlier would be lost."""
    pay = warehouse.table(tables.PAY)
    if not pay.version:
        raise NotReady(
            "the pay table has not been started; load the timeline or import it first"
        )
    return pay


def build_history_marks(history_spec: TableSpec, cooldown: Cooldown) -> Marks:
    """Build the marks for a pay table whose counts are derived from a full strike history rather than incremented."""
    return {"history": history_spec.name, "cooldown": str(cooldown)}


def import_pay(warehouse: Warehouse, df: DataFrame) -> None:
    """Initialize the pay table from another system. Imported counts are treated as strikes preceding all others."""
    warehouse.table(tables.PAY).replace(df, marks={"history": None})


def copy_pay(warehouse: Warehouse, database: JdbcDatabase | None) -> None:
    """Sync the pay table to the JDBC database, if one is configured and the table has changed since the last sync."""
    if database:
        pay = warehouse.table(tables.PAY)
        if pay.version and not pay.has_marks(marks := {"copied": pay.version}):
            database.replace(tables.PAY.name, pay.read())
            pay.set_marks(marks)


def consume_strikes(warehouse: Warehouse, queue: DataFrame) -> None:
    """Apply the queued strikes that have not been consumed, and add them to the strike history."""
    pay = open_initialized_pay(warehouse)
    claim = _claim_strikes(warehouse, queue, pay)
    pay.merge(claim.rows, salaries.apply_strikes, claim.mark)


def rebuild_pay(
    warehouse: Warehouse,
    pay: DataFrame,
    all_strikes: DataFrame,
    run_date: date,
    cooldown: Cooldown,
    marks: Marks | None = None,
) -> None:
    """Rebuild the pay table as of the run date from the salaries in `pay` and the full strike history."""
    counts = strikes.count_live_strikes(all_strikes, run_date, cooldown)
    warehouse.table(tables.PAY).replace(
        salaries.pay_at_counts(pay, counts), marks=marks
    )


def recount_strikes(
    warehouse: Warehouse, queue: DataFrame, run_date: date, cooldown: Cooldown
) -> None:
    """Consume the strikes dated up to the run date and rebuild the pay table from the full strike history.

    This replaces the nightly sweep. It supports every cooldown policy and orders late-arriving strikes by event time.
    The first recount seeds the history with the table's pre-existing counts, so no deactivation is undone.
    """
    pay = open_initialized_pay(warehouse)
    claimed = warehouse.table(tables.CLAIMED_STRIKES)
    pending = strikes.filter_through_date(strikes.get_queued_strikes(queue), run_date)
    if not pay.mark("history"):
        recorded = claimed.read().drop("claim").unionByName(pending)
        pending = pending.unionByName(
            strikes.build_opening_strikes(
                pay.read(), read_committed_rows(claimed, pay), recorded, run_date
            )
        )
    marks = {
        **claim_pending_rows(pending, claimed, pay).mark,
        **build_history_marks(tables.CLAIMED_STRIKES, cooldown),
    }
    rebuild_pay(warehouse, pay.read(), claimed.read(), run_date, cooldown, marks)


def sweep_strikes(warehouse: Warehouse, run_date: date) -> None:
    """Run the nightly cooldown: subtract expired strikes from the counts and prune them from the history.

    The outcome is persisted before it is applied, so an interrupted sweep can resume from it, even on a later day.
    """
    outcome = warehouse.table(tables.COOLDOWN_SWEEP)
    last_sweep = outcome.mark("sweep")
    if last_sweep:
        _apply_sweep(warehouse, date.fromisoformat(last_sweep))
    if not last_sweep or date.fromisoformat(last_sweep) < run_date:
        history = warehouse.read(tables.STRIKE_HISTORY)
        outcome.replace(
            strikes.compute_sweep_outcome(history, run_date),
            marks={"sweep": run_date.isoformat()},
        )
        _apply_sweep(warehouse, run_date)


def take_snapshot(warehouse: Warehouse, queue: DataFrame, as_of: datetime) -> None:
    """Overwrite the snapshot with each employee's pay and strike count at `as_of`, unless already taken for that time.

    Counts derived by a recount or the monitor are capped at the limit, so later strikes cannot be subtracted from them.
    They are recomputed instead, from the same history and under the same cooldown policy.
    """
    pay = open_initialized_pay(warehouse)
    snapshot = warehouse.table(tables.SALARY_SNAPSHOT)
    marks = {"as_of": as_of.isoformat()}
    if snapshot.has_marks(marks):
        return
    queued = strikes.get_queued_strikes(queue)
    if history_name := pay.mark("history"):
        all_strikes = (
            warehouse.read(tables.BY_NAME[history_name])
            .drop("claim")
            .unionByName(queued)
            .dropDuplicates(["strike_id"])
        )
        strikes_as_of = all_strikes.filter(F.col("strike_time") <= F.lit(as_of))
        counts = strikes.count_live_strikes(
            strikes_as_of, as_of.astimezone(UTC).date(), Cooldown(pay.mark("cooldown"))
        )
        rows = salaries.pay_at_counts(pay.read(), counts).withColumn(
            "as_of", F.lit(as_of)
        )
    else:
        applied = read_committed_rows(warehouse.table(tables.CLAIMED_STRIKES), pay)
        rows = salaries.build_pay_snapshot(
            pay.read(), applied, queued.join(applied, "strike_id", "left_anti"), as_of
        )
    snapshot.replace(rows, marks=marks)


def has_published_updates(warehouse: Warehouse, run_date: date) -> bool:
    """Return whether the ledger shows that the run date's salary updates were published successfully."""
    return warehouse.ledger.last_run(tables.SALARY_UPDATE.name).succeeded_on(run_date)


def reconcile_salaries(warehouse: Warehouse, queue: DataFrame, run_date: date) -> None:
    """Take the morning snapshot, apply pending strikes, and merge the day's salary updates into the pay table.

    Raises `NotReady` unless the ledger shows that this run date's updates were published successfully.
    """
    with warehouse.job(tables.PAY, "reconcile_salaries", run_date, INCREMENTAL) as pay:
        take_snapshot(warehouse, queue, datetime.combine(run_date, SNAPSHOT_TIME))
        if not has_published_updates(warehouse, run_date):
            raise NotReady(
                f"the salary updates of {run_date} have not been handed over"
            )
        claim = _claim_strikes(warehouse, queue, pay)
        snapshot = warehouse.read(tables.SALARY_SNAPSHOT)
        updates = warehouse.read(tables.SALARY_UPDATE)
        marks = {"hand_over": warehouse.inspect(tables.SALARY_UPDATE).mark("hand_over")}
        if pay.has_marks(marks):
            updates = updates.limit(0)

        def apply_strikes_and_updates(existing: DataFrame, _: DataFrame) -> DataFrame:
            return salaries.reconcile_salaries(
                salaries.apply_strikes(existing, claim.rows), updates, snapshot
            )

        pay.merge(
            claim.rows.select("emp_id").union(updates.select("emp_id")),
            apply_strikes_and_updates,
            {**claim.mark, **marks},
        )


def _claim_strikes(warehouse: Warehouse, queue: DataFrame, pay: KeyedTable) -> Claim:
    claim = claim_pending_rows(
        strikes.get_queued_strikes(queue), warehouse.table(tables.CLAIMED_STRIKES), pay
    )
    warehouse.table(tables.STRIKE_HISTORY).append_missing(claim.rows)
    return claim


def _apply_sweep(warehouse: Warehouse, sweep_date: date) -> None:
    pay = warehouse.table(tables.PAY)
    history = warehouse.table(tables.STRIKE_HISTORY)
    outcome = warehouse.read(tables.COOLDOWN_SWEEP)
    marks = {"sweep": sweep_date.isoformat()}
    if pay.version and not pay.has_marks(marks):
        pay.merge(
            outcome.filter(F.col("strikes_lapsed") > 0), salaries.forgive_strikes, marks
        )
    if not history.has_marks(marks):
        history.replace(
            strikes.prune_strike_history(history.read(), outcome, sweep_date),
            marks=marks,
        )
