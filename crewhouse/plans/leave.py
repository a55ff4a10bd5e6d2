"""The daily leave workflow: load quotas and holidays, update the leave table, then build the reports."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from crewhouse.functions.dates import year_start
from crewhouse.operators import leave_history, leave_reports
from crewhouse.operators.calendar import (
    exclude_holidays,
    holiday_calendar,
    filter_to_holidays,
    filter_to_working_days,
)
from crewhouse.operators.leave import build_leave_table, merge_leave, yearly_quotas
from crewhouse.operators.runs import INCREMENTAL, SUCCESS
from crewhouse.plans.loading import feed_load, load_append_only
from crewhouse.session import run_in_parallel
from crewhouse.sources import feeds
from crewhouse.sources.landing import Landing
from crewhouse.warehouse import Table, Warehouse, tables


def run_leave_day(warehouse: Warehouse, landing: Landing, run_date: date) -> None:
    """Run every step that is due. A failure stops the downstream steps.

    Quotas and holidays load on January 1, and on later days until they have succeeded that year. The quota report runs
    on the first of the month, and whenever its last run is missing or failed. All other steps run daily.
    """
    start_of_year = year_start(run_date)
    yearly_loads = [
        partial(load, warehouse, landing, run_date)
        for spec, load in [(tables.QUOTA, load_quotas), (tables.HOLIDAY, load_holidays)]
        if run_date == start_of_year
        or not warehouse.ledger.last_run(spec.name).succeeded_since(start_of_year)
    ]
    reports = [
        partial(report, warehouse, run_date)
        for report in (report_upcoming_leave, report_quota_usage)
    ]
    run_in_parallel(warehouse.spark, *yearly_loads)
    load_leave(warehouse, landing, run_date)
    run_in_parallel(warehouse.spark, *reports)


def load_quotas(warehouse: Warehouse, landing: Landing, run_date: date) -> None:
    load_append_only(
        warehouse, landing, feeds.QUOTA, tables.QUOTA, run_date, yearly_quotas
    )


def load_holidays(warehouse: Warehouse, landing: Landing, run_date: date) -> None:
    load_append_only(
        warehouse, landing, feeds.HOLIDAY, tables.HOLIDAY, run_date, holiday_calendar
    )


def load_leave(warehouse: Warehouse, landing: Landing, run_date: date) -> None:
    """Upsert new applications and cancellations, rewriting only the affected month partitions.

    If the calendar has been loaded since the last run, existing leave that falls on a holiday is deleted: first during
    the merge, for the partitions it already rewrites, and then from the remaining partitions.
    """
    with feed_load(warehouse, landing, feeds.LEAVE, tables.LEAVE, run_date) as load:
        calendar = warehouse.read(tables.HOLIDAY)
        calendar_marks = {
            "calendar_run": warehouse.ledger.last_run(tables.HOLIDAY.name).run_id
        }
        changes = build_leave_table(load.rows, calendar)
        if load.is_first:
            load.table.replace(changes, marks=calendar_marks)
        elif not load.table.has_marks(calendar_marks):
            merged = (
                load.table.merge(changes, partial(_merge_except_holidays, calendar))
                if load.has_files
                else []
            )
            _remove_leave_on_holidays(
                load.table, calendar, load.table.partitions_except(merged or [])
            )
            load.table.set_marks(calendar_marks)
        elif load.has_files:
            load.table.merge(changes, merge_leave)


def report_upcoming_leave(warehouse: Warehouse, run_date: date) -> None:
    with warehouse.job(
        tables.UPCOMING_LEAVE, "report_upcoming_leave", run_date
    ) as report:
        leave = warehouse.read(tables.LEAVE)
        calendar = warehouse.read(tables.HOLIDAY)
        report.replace(leave_reports.upcoming_leave(leave, calendar, run_date))


def report_upcoming_leave_flags(warehouse: Warehouse, run_date: date) -> None:
    with warehouse.job(
        tables.UPCOMING_LEAVE_FLAGS, "report_upcoming_leave_flags", run_date
    ) as report:
        leave = warehouse.read(tables.LEAVE)
        calendar = warehouse.read(tables.HOLIDAY)
        report.replace(leave_reports.upcoming_leave_flags(leave, calendar, run_date))


def report_quota_usage(warehouse: Warehouse, run_date: date) -> None:
    """Rebuild the quota report on the first of the month, or if its last run is missing or did not succeed.

    A later retry of a failed monthly run still reports as of the first of the month.
    """
    last_run = warehouse.ledger.last_run(tables.QUOTA_USAGE.name)
    if run_date.day != 1 and last_run.status == SUCCESS:
        return
    as_of = run_date.replace(day=1) if last_run.next_mode == INCREMENTAL else run_date
    with warehouse.job(
        tables.QUOTA_USAGE, "report_quota_usage", run_date, last_run.next_mode
    ) as report:
        leave = warehouse.read(tables.LEAVE)
        quotas = warehouse.read(tables.QUOTA)
        report.replace(leave_reports.quota_usage(leave, quotas, as_of))


def backfill_upcoming_leave(
    warehouse: Warehouse,
    feed: DataFrame,
    calendar: DataFrame,
    start_date: date,
    end_date: date,
) -> None:
    """Backfill the upcoming-leave reports for an inclusive range of run dates. Other partitions are left unchanged."""
    partitions = [
        f"run_date={start_date + timedelta(days=n)}"
        for n in range((end_date - start_date).days + 1)
    ]
    with warehouse.ledger.attempt(
        tables.UPCOMING_LEAVE_HISTORY.name,
        "backfill_upcoming_leave",
        INCREMENTAL,
        end_date,
    ):
        reports = leave_history.upcoming_leave_by_date(
            feed, calendar, start_date, end_date
        )
        warehouse.table(tables.UPCOMING_LEAVE_HISTORY).replace(reports, partitions)


def _merge_except_holidays(
    calendar: DataFrame, existing: DataFrame, changes: DataFrame
) -> DataFrame:
    return merge_leave(exclude_holidays(existing, "leave_date", calendar), changes)


def _remove_leave_on_holidays(
    leave: Table, calendar: DataFrame, partitions: list[str]
) -> None:
    affected = (
        leave.partitions_of(
            filter_to_holidays(leave.read(partitions), "leave_date", calendar)
        )
        if partitions
        else []
    )
    if affected:
        leave.replace(
            filter_to_working_days(leave.read(affected), "leave_date", calendar),
            affected,
        )
