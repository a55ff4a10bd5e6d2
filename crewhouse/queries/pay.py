"""Queries for strikes and the resulting salary deductions."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crewhouse.functions.dates import year_start
from crewhouse.operators import pay_review, payroll, salaries, strikes
from crewhouse.operators.strikes import Cooldown
from crewhouse.operators.timeline import summarize_careers
from crewhouse.plans import pay
from crewhouse.plans.staff import publish_salary_updates
from crewhouse.policy import SNAPSHOT_TIME
from crewhouse.queries.inputs import RUN_DATE, Inputs, create_seeded_warehouse
from crewhouse.warehouse import Warehouse, tables


def strike_queue_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all queued strikes without a cooldown and return the updated pay table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, (tables.PAY, inputs["pay_state"]))
    pay.consume_strikes(warehouse, inputs["strike_queue"])
    return warehouse.read(tables.PAY)


def strike_state_monthly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the pay table with the monthly cooldown: one strike expires at the start of each month."""
    return _rebuild_and_read_pay(Inputs(spark, data_dir), run_date, Cooldown.MONTHLY)


def strike_state_rolling(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the pay table with the rolling cooldown: each strike expires after 30 days."""
    return _rebuild_and_read_pay(Inputs(spark, data_dir), run_date, Cooldown.ROLLING)


def strike_cooldown_sweep(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the first nightly cooldown sweep on the strike history and return the result per sender."""
    warehouse = create_seeded_warehouse(
        spark, (tables.STRIKE_HISTORY, Inputs(spark, data_dir).strikes())
    )
    pay.sweep_strikes(warehouse, run_date)
    return warehouse.read(tables.COOLDOWN_SWEEP)


def salary_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each employee's net salary and strike count as of 07:00 on the run date."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, (tables.PAY, inputs["pay_state"]))
    pay.take_snapshot(
        warehouse, inputs["strike_queue"], datetime.combine(run_date, SNAPSHOT_TIME)
    )
    return warehouse.read(tables.SALARY_SNAPSHOT)


def salary_reconcile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge queued strikes and salary and designation updates into the pay table, and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, (tables.PAY, inputs["pay_state"]))
    publish_salary_updates(warehouse, inputs.incremental_frames(), run_date)
    pay.reconcile_salaries(warehouse, inputs["strike_queue"], run_date)
    return warehouse.read(tables.PAY)


def strike_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strike with its sequence number, the resulting live strike count and its effect on the employee."""
    return strikes.build_strike_ledger(Inputs(spark, data_dir).strikes())


def monthly_payroll(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute pay before and after deductions for each completed month of the year."""
    inputs = Inputs(spark, data_dir)
    period_end = run_date.replace(day=1) - timedelta(days=1)
    return payroll.compute_monthly_payroll(
        inputs.timeline(), inputs.strikes(), year_start(period_end), period_end
    )


def pay_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored statuses, salaries and salary steps that are inconsistent with the employee's strike count."""
    return salaries.audit_pay(Inputs(spark, data_dir)["pay_state"])


def cooldown_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare employee deactivation times with no cooldown, the monthly cooldown and the rolling 30-day cooldown."""
    return strikes.compare_cooldowns(Inputs(spark, data_dir).strikes())


def top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three employees by strike count for each month and designation."""
    inputs = Inputs(spark, data_dir)
    return strikes.top_offenders(inputs.strikes(), inputs["pay_state"])


def pay_timeline_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find and classify mismatches between the pay table and the timeline for each employee."""
    inputs = Inputs(spark, data_dir)
    return pay_review.detect_timeline_drift(
        inputs["pay_state"], summarize_careers(inputs.frames()), run_date
    )


def duplicate_strike_impact(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each sender's salary loss from suspected duplicate strikes queued by a later batch."""
    inputs = Inputs(spark, data_dir)
    return pay_review.compute_duplicate_impact(
        inputs["strike_queue"], inputs["pay_state"], run_date
    )


def strike_outlook(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the strikes left until deactivation and the date full pay resumes for employees with live strikes."""
    inputs = Inputs(spark, data_dir)
    return pay_review.strike_outlook(inputs.strikes(), inputs["pay_state"], run_date)


def _rebuild_and_read_pay(
    inputs: Inputs, run_date: date, cooldown: Cooldown
) -> DataFrame:
    warehouse = Warehouse.temporary(inputs.spark)
    pay.rebuild_pay(
        warehouse, inputs["pay_state"], inputs.strikes(), run_date, cooldown
    )
    return warehouse.read(tables.PAY)
