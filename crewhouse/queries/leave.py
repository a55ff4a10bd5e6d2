"""Queries about leave, quotas and working days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewhouse.functions.dates import year_end, year_start
from crewhouse.operators import leave_history, leave_reports
from crewhouse.operators.calendar import build_working_day_calendar
from crewhouse.operators.timeline import summarize_careers
from crewhouse.plans import leave, notices
from crewhouse.queries.inputs import RUN_DATE, Inputs, create_seeded_warehouse
from crewhouse.warehouse import Warehouse, tables


def upcoming_leave_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report employees whose upcoming leave exceeds 8% of the year's working days."""
    warehouse = _create_leave_warehouse(Inputs(spark, data_dir))
    leave.report_upcoming_leave(warehouse, run_date)
    return warehouse.read(tables.UPCOMING_LEAVE)


def upcoming_leave_flags(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all employees with upcoming leave, flagging those above 8% of the year's remaining working days."""
    warehouse = _create_leave_warehouse(Inputs(spark, data_dir))
    leave.report_upcoming_leave_flags(warehouse, run_date)
    return warehouse.read(tables.UPCOMING_LEAVE_FLAGS)


def quota_usage_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report employees who have used more than 80% of this year's quota."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(
        spark, (tables.LEAVE, inputs.leave()), (tables.QUOTA, inputs.quotas())
    )
    leave.report_quota_usage(warehouse, run_date)
    return warehouse.read(tables.QUOTA_USAGE)


def quota_notices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write notices for each month start in the year to date, using point-in-time data, and return the notice log."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    usage = leave_history.quota_usage_by_month(
        inputs["leave_feed"],
        inputs.calendar(),
        inputs.quotas(),
        year_start(run_date),
        run_date,
    )
    due_notices = leave_reports.quota_notices(usage, inputs.employees())
    notices.write_notices(
        warehouse, due_notices, (warehouse.root / "outbox").path, run_date
    )
    return warehouse.read(tables.QUOTA_NOTICES)


def upcoming_leave_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the upcoming-leave report for each day in the year to date, using the files available as of that day."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    leave.backfill_upcoming_leave(
        warehouse,
        inputs["leave_feed"],
        inputs.calendar(),
        year_start(run_date),
        run_date,
    )
    return warehouse.read(tables.UPCOMING_LEAVE_HISTORY)


def working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date in the holiday calendar's years, with its year's total and remaining working days."""
    return build_working_day_calendar(Inputs(spark, data_dir)["holiday_feed"])


def leave_balance(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each employee's leave balance per year."""
    inputs = Inputs(spark, data_dir)
    return leave_reports.leave_balance(inputs.leave(), inputs.quotas(), run_date)


def leave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive leave days into periods that continue across weekends and holidays."""
    inputs = Inputs(spark, data_dir)
    return leave_reports.find_consecutive_leave_periods(
        inputs.leave(), inputs.calendar()
    )


def daily_absence(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute headcount and the number of employees on leave per designation for each working day of the year."""
    inputs = Inputs(spark, data_dir)
    year_bounds = year_start(run_date), year_end(run_date)
    return leave_reports.daily_absence(
        inputs.timeline(), inputs.leave(), inputs.calendar(), *year_bounds
    )


def leave_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, updates and cancellations in each daily file by leave month."""
    inputs = Inputs(spark, data_dir)
    return leave_history.build_change_log(inputs["leave_feed"], inputs.calendar())


def leave_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each leave file with the leave table, counting retained rows and dropped rows by reason."""
    inputs = Inputs(spark, data_dir)
    return leave_history.reconcile_row_counts(inputs["leave_feed"], inputs.calendar())


def quota_outlook(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Project the dates on which taken and booked leave exceeds 80% and 100% of the quota, as an early warning."""
    inputs = Inputs(spark, data_dir)
    return leave_reports.project_quota_breaches(
        inputs.leave(), inputs.quotas(), run_date
    )


def leave_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leave booked for days before an employee's hire or after their exit."""
    inputs = Inputs(spark, data_dir)
    return leave_reports.leave_outside_employment(
        inputs.leave(), summarize_careers(inputs.frames())
    )


def _create_leave_warehouse(inputs: Inputs) -> Warehouse:
    return create_seeded_warehouse(
        inputs.spark,
        (tables.LEAVE, inputs.leave()),
        (tables.HOLIDAY, inputs.calendar()),
    )
