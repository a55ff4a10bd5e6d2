"""Employee attrition risk, predicted from historical departures."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.models.logistic import fit_logistic_regression
from crewhouse.operators.timeline import is_effective_on
from crewhouse.session import materialize

VALID_AGE_RANGE = (15, 80)


def attrition_risk(
    timeline: DataFrame,
    employees: DataFrame,
    cutoff_date: date,
    horizon_months: int = 9,
    training_periods: int = 2,
) -> DataFrame:
    """Return the `risk` of leaving within `horizon_months` and the outcome (`has_left`) for staff at the cutoff date.

    The model is trained on staff snapshots from the start of the equal-length periods just before the cutoff, whose
    outcomes were all known by that date. The features are salary, tenure and age.
    """
    employee_window = Window.partitionBy("emp_id")
    snapshot_date = F.col("day")
    features = {
        "log_salary": F.log("salary"),
        "log_tenure": F.log1p(F.datediff(snapshot_date, "hired_on")),
        "known_age": F.when(F.col("age").between(*VALID_AGE_RANGE), F.col("age")),
    }
    period_starts = [
        F.add_months(F.lit(cutoff_date), -horizon_months * lag)
        for lag in range(training_periods + 1)
    ]
    snapshots = materialize(
        timeline.withColumn("hired_on", F.min("start_date").over(employee_window))
        .withColumn(
            "last", F.max(F.struct("start_date", "end_date")).over(employee_window)
        )
        .withColumn("day", F.explode(F.array(*period_starts)))
        .filter(is_effective_on(snapshot_date))
        .join(employees.select("emp_id", "age"), "emp_id", "left")
        .withColumns(features)
        .withColumn(
            "has_left",
            F.coalesce(
                F.col("last.end_date") < F.add_months(snapshot_date, horizon_months),
                F.lit(False),
            ),
        )
        .withColumn(
            "known_exit", F.col("has_left") & (F.col("last.start_date") <= cutoff_date)
        )
        .select("emp_id", snapshot_date, *features, "has_left", "known_exit"),
        "staff",
    )
    risk = fit_logistic_regression(
        snapshots.filter(snapshot_date < cutoff_date), list(features), "known_exit"
    )
    return snapshots.filter(snapshot_date == cutoff_date).select(
        "emp_id", risk.alias("risk"), "has_left"
    )
