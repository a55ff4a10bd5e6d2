"""Salary deductions, computed with exact decimal arithmetic to avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewhouse.policy import (
    ACTIVE,
    INACTIVE,
    MAX_DEDUCTIONS,
    PAY_MULTIPLIER_PER_STRIKE,
    STRIKE_LIMIT,
)

SALARY_STEP_COLUMNS = {
    step: f"strike_{step}_salary" for step in range(1, MAX_DEDUCTIONS + 1)
}


def salary_multiplier(strikes: Column | int) -> Column:
    """Return the fraction of salary remaining after `strikes` strikes. The count is clamped to 0..9."""
    if isinstance(strikes, int):
        return F.lit(PAY_MULTIPLIER_PER_STRIKE ** min(max(strikes, 0), MAX_DEDUCTIONS))
    multipliers = F.array(
        *[salary_multiplier(step) for step in range(MAX_DEDUCTIONS + 1)]
    )
    return multipliers[F.least(F.greatest(strikes, F.lit(0)), F.lit(MAX_DEDUCTIONS))]


def apply_deductions(salary: Column, strikes: Column | int) -> Column:
    """Return the salary after deductions, rounded to the nearest integer with ties away from zero."""
    return F.round(salary * salary_multiplier(strikes)).cast("bigint")


def reverse_deductions(paid_salary: Column, strikes: Column) -> Column:
    """Recover the salary before deductions from the amount paid, rounding down."""
    return F.floor(paid_salary.cast("decimal(19,0)") / salary_multiplier(strikes)).cast(
        "bigint"
    )


def status_from_strikes(strikes: Column) -> Column:
    return F.when(strikes >= STRIKE_LIMIT, INACTIVE).otherwise(ACTIVE)


def build_deduction_columns(salary: Column, strikes: Column) -> dict[str, Column]:
    """Return `active_salary` and the nine salary steps, keyed by column name. Steps not yet reached are 0."""
    step_cols = {
        name: F.when(strikes >= step, apply_deductions(salary, step)).otherwise(0)
        for step, name in SALARY_STEP_COLUMNS.items()
    }
    return {"active_salary": apply_deductions(salary, strikes), **step_cols}
