"""Build the employee master table and denormalized employee profiles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.functions.dates import year_end, year_start
from crewhouse.operators.groups import first_per_key
from crewhouse.operators.leave import get_leave_days


def employee_master(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by employee, taking all values from the earliest delivered record."""
    earliest_records = first_per_key(
        feed.dropna(subset="emp_id"), ["emp_id"], ["file_date", "row_id"]
    )
    return earliest_records.select(
        "emp_id", "emp_name", "age", F.col("file_date").alias("first_file_date")
    )


def build_employee_profiles(
    employees: DataFrame,
    careers: DataFrame,
    quotas: DataFrame,
    leave: DataFrame,
    strike_counts: DataFrame,
    run_date: date,
) -> DataFrame:
    """Enrich each employee with their latest position, current-year leave and active strike count.

    Leave on the run date counts as both availed and upcoming, consistent with the two leave reports.
    """
    positions = careers.select(
        "emp_id",
        "hired_on",
        "designation",
        "salary",
        F.col("status").alias("frame_status"),
    )
    current_quotas = quotas.filter(F.col("quota_year") == run_date.year).select(
        "emp_id", "leave_quota"
    )
    leave_usage = (
        get_leave_days(leave, year_start(run_date), year_end(run_date))
        .groupBy("emp_id")
        .agg(
            F.count_if(F.col("leave_date") <= run_date).alias("availed_leaves"),
            F.count_if(F.col("leave_date") >= run_date).alias("upcoming_leaves"),
        )
    )
    return (
        employees.select("emp_id", "emp_name", "age")
        .join(positions, "emp_id", "left")
        .join(current_quotas, "emp_id", "left")
        .join(leave_usage, "emp_id", "left")
        .join(strike_counts.select("emp_id", "strike_cnt"), "emp_id", "left")
        .fillna(0, ["availed_leaves", "upcoming_leaves", "strike_cnt"])
    )
