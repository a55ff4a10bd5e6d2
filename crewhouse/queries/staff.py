"""Queries for employees, positions and headcount."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewhouse.operators import raw_frames, staffing
from crewhouse.operators.employees import build_employee_profiles
from crewhouse.operators.strikes import Cooldown, count_live_strikes
from crewhouse.operators.timeline import (
    summarize_careers,
    get_current_positions,
    convert_epoch_dates,
)
from crewhouse.plans import staff
from crewhouse.queries.inputs import RUN_DATE, Inputs, create_seeded_warehouse
from crewhouse.warehouse import Warehouse, tables


def active_by_designation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the active headcount per designation from the stored timeline."""
    warehouse = create_seeded_warehouse(
        spark, (tables.TIMELINE, Inputs(spark, data_dir).timeline())
    )
    staff.report_headcount(warehouse, run_date)
    return warehouse.read(tables.HEADCOUNT)


def timeframe_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw timeframes, keeping the highest salary, without repairing gaps or overlaps."""
    return raw_frames.get_highest_salary_frames(
        convert_epoch_dates(Inputs(spark, data_dir)["timeframe_feed"])
    )


def timeframe_active_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open timeframes, with each file overwriting those of the employees it contains."""
    warehouse = Warehouse.temporary(spark)
    staff.store_raw_frames(warehouse, Inputs(spark, data_dir)["timeframe_feed"])
    return warehouse.read(tables.OPEN_FRAMES)


def salary_update_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the extract for the salary system: one update per employee from the files after the initial load."""
    warehouse = Warehouse.temporary(spark)
    staff.publish_salary_updates(
        warehouse, Inputs(spark, data_dir).incremental_frames(), run_date
    )
    return warehouse.read(tables.SALARY_UPDATE)


def employee_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per employee with master data, latest position, current-year leave and live strike count."""
    inputs = Inputs(spark, data_dir)
    strike_counts = count_live_strikes(inputs.strikes(), run_date, Cooldown.MONTHLY)
    careers = summarize_careers(inputs.frames())
    return build_employee_profiles(
        inputs.employees(),
        careers,
        inputs.quotas(),
        inputs.leave(),
        strike_counts,
        run_date,
    )


def headcount_by_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute headcount and total salary per designation at the start of each month up to the run date."""
    return staffing.compute_monthly_headcount(
        Inputs(spark, data_dir).timeline(), run_date
    )


def staff_turnover(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute hires, exits, opening headcount and exit rate for each month up to the run date."""
    return staffing.compute_turnover(
        summarize_careers(Inputs(spark, data_dir).frames()), run_date
    )


def designation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize designation changes: count, average days in the previous designation and average salary ratio."""
    return staffing.summarize_designation_changes(Inputs(spark, data_dir).timeline())


def timeline_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and unclosed timeframes in the raw history."""
    return raw_frames.find_timeline_breaks(Inputs(spark, data_dir).frames())


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles of active employees per designation."""
    return staffing.estimate_salary_bands(
        get_current_positions(Inputs(spark, data_dir).frames())
    )
