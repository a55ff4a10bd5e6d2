"""The daily staff workflow: employee and timeline loads, salary updates for the pay table, and the headcount report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.operators import raw_frames, staffing, timeline
from crewhouse.operators.employees import employee_master
from crewhouse.operators.runs import INCREMENTAL
from crewhouse.operators.salaries import pay_at_counts, build_initial_pay
from crewhouse.plans.loading import feed_load, load_append_only
from crewhouse.plans.pay import copy_pay
from crewhouse.policy import ACTIVE
from crewhouse.session import run_in_parallel
from crewhouse.sources import feeds
from crewhouse.sources.landing import Landing
from crewhouse.warehouse import JdbcDatabase, Warehouse, tables


def run_staff_day(
    warehouse: Warehouse,
    landing: Landing,
    run_date: date,
    database: JdbcDatabase | None = None,
) -> None:
    """Load employees and time frames in parallel, and report headcount once the timeline has loaded."""

    def load_timeline_and_report_headcount() -> None:
        load_timeline(warehouse, landing, run_date, database)
        report_headcount(warehouse, run_date)

    run_in_parallel(
        warehouse.spark,
        lambda: load_employees(warehouse, landing, run_date),
        load_timeline_and_report_headcount,
    )


def load_employees(warehouse: Warehouse, landing: Landing, run_date: date) -> None:
    load_append_only(
        warehouse, landing, feeds.EMPLOYEE, tables.EMPLOYEE, run_date, employee_master
    )


def load_timeline(
    warehouse: Warehouse,
    landing: Landing,
    run_date: date,
    database: JdbcDatabase | None = None,
) -> None:
    """Initialize the timeline and pay table on the first load; on later loads, merge new files and publish salary updates."""
    with feed_load(
        warehouse, landing, feeds.TIMEFRAME, tables.TIMELINE, run_date
    ) as load:
        frames = timeline.extract_valid_frames(load.rows)
        if load.is_first:
            load.table.replace(timeline.build_timeline(frames))
            start_pay_table(warehouse, run_date, database)
            return
        if load.has_files:
            load.table.merge(
                timeline.compute_timeline_changes(load.table.read(), frames),
                timeline.apply_changes,
            )
        publish_salary_updates(warehouse, frames, run_date, database)


def start_pay_table(
    warehouse: Warehouse, run_date: date, database: JdbcDatabase | None = None
) -> None:
    """Initialize the pay table for all active employees in the stored timeline, and record their frames as published.

    The table starts with no strikes, except those counted since an earlier attempt at the first load.
    """
    with warehouse.job(tables.PAY, "start_pay_table", run_date) as pay:
        active_frames = warehouse.read(tables.TIMELINE).filter(
            F.col("status") == ACTIVE
        )
        initial_pay = build_initial_pay(active_frames)
        if pay.mark(tables.CLAIMED_STRIKES.name) or pay.mark("history"):
            initial_pay = pay_at_counts(
                initial_pay, pay.read().filter(F.col("strike_cnt") > 0)
            )
        run_in_parallel(
            warehouse.spark,
            lambda: pay.replace(initial_pay),
            lambda: warehouse.table(tables.HANDED_FRAMES).replace(
                active_frames.withColumn("hand_over", F.lit(0))
            ),
        )
        copy_pay(warehouse, database)


def publish_salary_updates(
    warehouse: Warehouse,
    frames: DataFrame,
    run_date: date,
    database: JdbcDatabase | None = None,
) -> None:
    """Overwrite the salary update table with one update per employee from newly delivered frames.

    A frame is published only if it supersedes all earlier frames for its employee, so a stale frame in a late-arriving
    file does not change pay. Batches are numbered, and each includes all updates not yet applied to the pay table, so a
    failed or skipped salary merge loses no data.
    """
    with warehouse.job(
        tables.SALARY_UPDATE, "hand_over_salaries", run_date, INCREMENTAL
    ) as table:
        published = warehouse.table(tables.HANDED_FRAMES)
        batch_id = (table.mark("hand_over") or 0) + 1
        published.append(
            timeline.get_superseding_frames(published.read(), frames).withColumn(
                "hand_over", F.lit(batch_id)
            )
        )
        pending = published.read().filter(
            F.col("hand_over") > (warehouse.inspect(tables.PAY).mark("hand_over") or 0)
        )
        table.replace(
            timeline.get_salary_updates(pending), marks={"hand_over": batch_id}
        )
        if database:
            database.replace(tables.SALARY_UPDATE.name, table.read())


def report_headcount(warehouse: Warehouse, run_date: date) -> None:
    with warehouse.job(tables.HEADCOUNT, "report_headcount", run_date) as report:
        report.replace(
            staffing.count_active_by_designation(warehouse.read(tables.TIMELINE))
        )


def store_raw_frames(warehouse: Warehouse, feed: DataFrame) -> None:
    """Replace the open frames of the employees in the feed, as a simpler alternative to the timeline.

    The feed's closed frames are appended unchanged to a history table.
    """
    open_frames = warehouse.table(tables.OPEN_FRAMES)
    history = warehouse.table(tables.CLOSED_FRAMES)
    run_in_parallel(
        warehouse.spark,
        lambda: open_frames.replace(
            raw_frames.replace_open_frames(open_frames.read(), feed)
        ),
        lambda: history.append_missing(raw_frames.closed_frames(feed)),
    )
