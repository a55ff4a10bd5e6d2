"""Build the leave and quota tables. A leave day is a row of the leave table whose status is exactly ACTIVE."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.functions.dates import month_start
from crewhouse.operators.calendar import filter_to_working_days
from crewhouse.operators.groups import last_per_key
from crewhouse.policy import ACTIVE

LEAVE_KEY = ["emp_id", "leave_date"]


def yearly_quotas(feed: DataFrame) -> DataFrame:
    """Deduplicate quotas by employee and year, keeping the last row of the earliest file that contains the key."""
    keys = ["emp_id", "quota_year"]
    deduplicated = last_per_key(
        feed.dropna(subset=keys), keys, [-F.unix_date("file_date"), "row_id"]
    )
    return deduplicated.select(*keys, "leave_quota", "file_date")


def get_valid_leave_requests(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the applications and cancellations that have a non-null `emp_id` and fall on a working day."""
    return filter_to_working_days(
        feed.filter(F.col("emp_id").isNotNull()), "leave_date", calendar
    )


def standing_requests(requests: DataFrame) -> DataFrame:
    """Return the latest request per employee and leave date, regardless of status."""
    return last_per_key(requests, LEAVE_KEY, ["file_date", "row_id"])


def get_latest_requests_per_file(requests: DataFrame) -> DataFrame:
    """Return the last request per employee and leave date within each file."""
    return last_per_key(requests, [*LEAVE_KEY, "file_date"], ["row_id"]).drop("row_id")


def build_leave_table(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest status per employee and working day, with the date of its source file."""
    latest_requests = standing_requests(get_valid_leave_requests(feed, calendar))
    year = F.year("leave_date").alias("leave_year")
    month = F.month("leave_date").alias("leave_month")
    return latest_requests.select(*LEAVE_KEY, "status", year, month, "file_date")


def merge_leave(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the leave table. A late-arriving file does not overwrite rows from a newer one."""
    combined = target.withColumn("is_new", F.lit(False)).unionByName(
        updates.withColumn("is_new", F.lit(True))
    )
    return last_per_key(combined, LEAVE_KEY, ["file_date", "is_new"]).select(
        target.columns
    )


def compute_monthly_totals(latest_requests: DataFrame) -> DataFrame:
    """Count the days whose latest request is ACTIVE, and those with any other status, per employee and month."""
    is_active = F.col("status").eqNullSafe(ACTIVE)
    return latest_requests.groupBy(
        "emp_id", month_start("leave_date").alias("month_start")
    ).agg(
        F.count_if(is_active).alias("active_days"),
        F.count_if(~is_active).alias("other_days"),
    )


def get_leave_days(
    leave: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return leave days, optionally within an inclusive date range. The month predicates enable partition pruning."""
    month_index = F.col("leave_year") * 12 + F.col("leave_month")
    predicate = F.col("status") == ACTIVE
    if start_date:
        predicate &= (F.col("leave_date") >= start_date) & (
            month_index >= start_date.year * 12 + start_date.month
        )
    if end_date:
        predicate &= (F.col("leave_date") <= end_date) & (
            month_index <= end_date.year * 12 + end_date.month
        )
    return leave.filter(predicate).select(LEAVE_KEY)
