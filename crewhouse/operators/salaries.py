"""The pay table: one row per employee with the base salary, the strike count and the salary after each strike."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.functions.pay import (
    SALARY_STEP_COLUMNS,
    build_deduction_columns,
    apply_deductions,
    reverse_deductions,
    status_from_strikes,
)
from crewhouse.policy import (
    ACTIVE,
    INACTIVE,
    MAX_DEDUCTIONS,
    PLACEHOLDER_DESIGNATION,
    PLACEHOLDER_SALARY,
    STRIKE_LIMIT,
)

# Default values for an unknown employee.
_PLACEHOLDER_VALUES = {
    "designation": PLACEHOLDER_DESIGNATION,
    "salary": PLACEHOLDER_SALARY,
    "status": ACTIVE,
    "active_salary": PLACEHOLDER_SALARY,
    "strike_cnt": 0,
    **dict.fromkeys(SALARY_STEP_COLUMNS.values(), 0),
}
PAY_COLUMNS = ["emp_id", *_PLACEHOLDER_VALUES]


def build_initial_pay(timeline: DataFrame) -> DataFrame:
    """Build a pay table with zero strikes for every employee who has an active frame."""
    active_frames = timeline.filter(F.col("status") == ACTIVE)
    base_pay = active_frames.select(
        "emp_id",
        "designation",
        F.col("salary").cast("bigint"),
        F.lit(0).alias("strike_cnt"),
    )
    return _derive_pay(base_pay)


def pay_at_counts(pay: DataFrame, counts: DataFrame, how: str = "full") -> DataFrame:
    """Recompute status and deductions from live strike counts, taking only designation and salary from `pay`.

    The default full outer join keeps employees from either table; `how="right"` keeps only those in `counts`.
    """
    base_pay = pay.select("emp_id", "designation", "salary")
    return _derive_pay(
        base_pay.join(counts.select("emp_id", "strike_cnt"), "emp_id", how)
    )


def apply_strikes(pay: DataFrame, strikes: DataFrame) -> DataFrame:
    """Add strikes to the stored counts, applying only the newly reached steps and leaving other values unchanged."""
    added_counts = strikes.groupBy("emp_id").agg(F.count("*").alias("added"))
    salary = F.col("salary")
    old_count = F.col("strike_cnt")
    new_count = F.col("new_cnt")
    has_new_deduction = F.least(new_count, F.lit(MAX_DEDUCTIONS)) > F.greatest(
        old_count, F.lit(0)
    )
    changes = {
        "status": F.when(
            (new_count > old_count) & (new_count >= STRIKE_LIMIT), INACTIVE
        ).otherwise(F.col("status")),
        "active_salary": F.when(
            has_new_deduction, apply_deductions(salary, new_count)
        ).otherwise(F.col("active_salary")),
        "strike_cnt": new_count,
    }
    for step, name in SALARY_STEP_COLUMNS.items():
        changes[name] = F.when(
            (old_count < step) & (new_count >= step), apply_deductions(salary, step)
        ).otherwise(F.col(name))
    return (
        _fill_placeholders(pay.join(added_counts, "emp_id", "full"))
        .withColumn("new_cnt", (old_count + F.coalesce("added", F.lit(0))).cast("int"))
        .withColumns(changes)
        .select(PAY_COLUMNS)
    )


def forgive_strikes(pay: DataFrame, lapsed_counts: DataFrame) -> DataFrame:
    """Reduce strike counts by `strikes_lapsed` and recompute pay for the new count. Deactivation is never reversed."""
    is_eligible = (F.col("strikes_lapsed") > 0) & (F.col("strike_cnt") < STRIKE_LIMIT)
    new_count = F.greatest(
        F.col("strike_cnt") - F.col("strikes_lapsed"), F.lit(0)
    ).cast("int")
    joined = pay.join(
        lapsed_counts.select("emp_id", "strikes_lapsed"), "emp_id", "left"
    )
    return _update_where(
        joined,
        is_eligible,
        {
            "strike_cnt": new_count,
            **build_deduction_columns(F.col("salary"), new_count),
        },
    )


def build_pay_snapshot(
    pay: DataFrame,
    applied_strikes: DataFrame,
    pending_strikes: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build a point-in-time snapshot of salary after deductions and strike count, regardless of consumer progress.

    Pending strikes dated up to `as_of` are added, and applied strikes dated after it are rolled back. This assumes
    the counts have only ever been incremented and were not capped at the strike limit.
    """
    is_within_cutoff = F.col("strike_time") <= F.lit(as_of)
    later_counts = (
        applied_strikes.filter(~is_within_cutoff)
        .groupBy("emp_id")
        .agg(F.count("*").alias("later"))
    )
    rollback_count = F.least(
        F.coalesce("later", F.lit(0)), F.greatest("strike_cnt", F.lit(0))
    )
    snapshot_count = (F.col("strike_cnt") - rollback_count).cast("int")
    has_later_deduction = snapshot_count < F.least("strike_cnt", F.lit(MAX_DEDUCTIONS))
    snapshot_salary = F.when(
        has_later_deduction, apply_deductions(F.col("salary"), snapshot_count)
    ).otherwise(F.col("active_salary"))
    return (
        apply_strikes(pay, pending_strikes.filter(is_within_cutoff))
        .join(later_counts, "emp_id", "left")
        .select(
            "emp_id",
            snapshot_salary.alias("active_salary"),
            snapshot_count.alias("strike_cnt"),
            F.lit(as_of).alias("as_of"),
        )
    )


def reconcile_salaries(
    pay: DataFrame, updates: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Upsert salaries and designations into the pay table without changing strike counts or statuses.

    An incoming salary already includes the snapshot's deductions. If it equals the snapshot salary, the update is
    skipped. Otherwise those deductions are reversed and the current ones applied. A placeholder has none to reverse.
    """
    incoming = updates.select(
        "emp_id",
        F.col("designation").alias("new_designation"),
        F.col("salary").alias("delivered"),
    )
    baseline = snapshot.select(
        "emp_id",
        F.col("active_salary").alias("paid_then"),
        F.col("strike_cnt").alias("cnt_then"),
    )
    incoming_salary = F.col("delivered")
    snapshot_salary = F.col("paid_then")
    new_salary = F.col("new_salary")
    base_salary = F.when(
        snapshot_salary != PLACEHOLDER_SALARY,
        reverse_deductions(incoming_salary, F.col("cnt_then")),
    ).otherwise(incoming_salary)
    incoming = incoming.join(baseline, "emp_id", "left").select(
        "emp_id",
        "new_designation",
        F.when(~snapshot_salary.eqNullSafe(incoming_salary), base_salary).alias(
            "new_salary"
        ),
    )
    changes = {"designation": F.col("new_designation"), "salary": new_salary}
    changes |= build_deduction_columns(new_salary, F.col("strike_cnt"))
    return _update_where(
        _fill_placeholders(pay.join(incoming, "emp_id", "full")),
        new_salary.isNotNull(),
        changes,
    )


def audit_pay(pay: DataFrame) -> DataFrame:
    """Return one row per stored status, salary or salary step that is inconsistent with the employee's strike count."""
    expected = {
        "status": status_from_strikes(F.col("strike_cnt")),
        **build_deduction_columns(F.col("salary"), F.col("strike_cnt")),
    }
    mismatches = [
        F.when(
            F.col(name) != value,
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("stored_value"),
                value.cast("string").alias("expected_value"),
            ),
        )
        for name, value in expected.items()
    ]
    return pay.select("emp_id", F.inline(F.array(*mismatches))).filter(
        F.col("column_name").isNotNull()
    )


def _derive_pay(base_pay: DataFrame) -> DataFrame:
    strike_count = F.col("strike_cnt")
    derived_cols = {
        "status": status_from_strikes(strike_count),
        **build_deduction_columns(F.col("salary"), strike_count),
    }
    return _fill_placeholders(base_pay).withColumns(derived_cols).select(PAY_COLUMNS)


def _fill_placeholders(df: DataFrame) -> DataFrame:
    return df.fillna(
        {
            name: value
            for name, value in _PLACEHOLDER_VALUES.items()
            if name in df.columns
        }
    )


def _update_where(
    df: DataFrame, condition: Column, changes: dict[str, Column]
) -> DataFrame:
    updated_cols = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in changes.items()
    }
    return df.withColumns(updated_cols).select(PAY_COLUMNS)
