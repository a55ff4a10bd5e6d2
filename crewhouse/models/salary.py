"""Expected salary by designation and tenure."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.operators.skew import salted_join
from crewhouse.policy import ACTIVE
from crewhouse.session import materialize


def predict_salary(careers: DataFrame, run_date: date) -> DataFrame:
    """Fit log salary by least squares, with an intercept per designation and a shared slope for tenure.

    The solution has a closed form: the slope comes from the variation within designations, and each designation's
    line passes through its means. Fitting therefore takes one aggregation, regardless of the number of designations.
    """
    active_employees = careers.filter(
        (F.col("status") == ACTIVE) & (F.col("salary") > 0)
    )
    tenure = F.datediff(F.lit(run_date), "hired_on").alias("tenure_days")
    employees = materialize(
        active_employees.select("emp_id", "designation", "salary", tenure), "staff"
    )
    # Wrap the designation in a struct to make the join key null-safe.
    keyed_employees = employees.withColumn("group", F.struct("designation"))
    group_stats = keyed_employees.groupBy("group").agg(
        F.count("*").alias("members"),
        F.avg("tenure_days").alias("mean_tenure"),
        F.avg(F.log("salary")).alias("mean_log_salary"),
        F.regr_sxy(F.log("salary"), "tenure_days").alias("sxy"),
        F.regr_sxx(F.log("salary"), "tenure_days").alias("sxx"),
    )
    slope = group_stats.select(
        F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0.0))
    ).scalar()
    fitted_salary = F.exp(
        F.col("mean_log_salary") + slope * (F.col("tenure_days") - F.col("mean_tenure"))
    )
    return (
        salted_join(keyed_employees, group_stats, ["group"], "members", "emp_id")
        .select(*employees.columns, fitted_salary.alias("fitted_salary"))
        .withColumn("pay_ratio", F.col("salary") / F.col("fitted_salary"))
    )
