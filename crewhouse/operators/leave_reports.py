"""Reports on the current leave table. Percentage comparisons use integer arithmetic, so thresholds are exact."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.functions.dates import days, weekday_number, year_end, year_start
from crewhouse.operators.calendar import (
    count_preceding_holidays,
    filter_to_working_days,
    working_day_count,
)
from crewhouse.operators.leave import get_leave_days
from crewhouse.operators.staffing import compute_staffing_levels
from crewhouse.operators.timeline import join_designation_as_of
from crewhouse.policy import QUOTA_USED_PERCENT, UPCOMING_LEAVE_PERCENT


def exceeds_percent(value: Column, percent: int, total: Column) -> Column:
    """Check that `total` is positive and `value` is strictly greater than the given percentage of it."""
    return (total > 0) & (value * 100 > total.cast("bigint") * percent)


def upcoming_leave(
    leave: DataFrame,
    calendar: DataFrame,
    run_date: date,
    percent: int = UPCOMING_LEAVE_PERCENT,
) -> DataFrame:
    """Find employees whose leave from the run date to year end exceeds `percent` of the full year's working days."""
    working_days = working_day_count(calendar, year_start(run_date), year_end(run_date))
    counts = _count_leave_days(leave, run_date, year_end(run_date), "upcoming_leaves")
    return counts.filter(
        exceeds_percent(F.col("upcoming_leaves"), percent, working_days)
    )


def upcoming_leave_flags(
    leave: DataFrame,
    calendar: DataFrame,
    run_date: date,
    percent: int = UPCOMING_LEAVE_PERCENT,
) -> DataFrame:
    """Return all employees with upcoming leave, flagging those above `percent` of the year's remaining working days."""
    exceeds_limit = exceeds_percent(
        F.col("leave_count"), percent, F.col("remaining_working_days")
    )
    return (
        _count_leave_days(leave, run_date, year_end(run_date), "leave_count")
        .withColumn(
            "remaining_working_days",
            working_day_count(calendar, run_date, year_end(run_date)),
        )
        .withColumn("exceeds_limit", F.when(exceeds_limit, "yes").otherwise("no"))
    )


def quota_usage(
    leave: DataFrame,
    quotas: DataFrame,
    run_date: date,
    percent: int = QUOTA_USED_PERCENT,
) -> DataFrame:
    """Find employees who have used more than `percent` of the current year's quota as of the run date."""
    availed = F.col("availed_leaves")
    quota = F.col("leave_quota")
    return (
        _count_leave_days(leave, year_start(run_date), run_date, "availed_leaves")
        .join(quotas.filter(F.col("quota_year") == run_date.year), "emp_id")
        .filter(exceeds_percent(availed, percent, quota))
        .select("emp_id", availed, quota, (availed * 100 / quota).alias("used_percent"))
    )


def quota_notices(usage: DataFrame, employees: DataFrame) -> DataFrame:
    """Format a one-line notice for each quota usage row. `usage` must have a `notice_date` column.

    The employee's name is omitted unless their record had been delivered by that date.
    """
    known_name = F.when(
        F.col("first_file_date") <= F.col("notice_date"), F.col("emp_name")
    )
    display_name = F.coalesce(
        F.trim(F.regexp_replace("emp_name", r"(?U)\s+", " ")), F.lit("name unknown")
    )
    notice_text = F.format_string(
        "%s: employee %s (%s) has used %s of %s leave days this year.",
        F.col("notice_date").cast("string"),
        "emp_id",
        display_name,
        "availed_leaves",
        "leave_quota",
    )
    return (
        usage.join(employees, "emp_id", "left")
        .select(
            "notice_date",
            "emp_id",
            known_name.alias("emp_name"),
            "availed_leaves",
            "leave_quota",
        )
        .withColumn("notice_text", notice_text)
    )


def extract_notice_employee_id(notice_text: Column | str) -> Column:
    """Extract the employee ID from a notice produced by `quota_notices`."""
    return F.regexp_extract(notice_text, r"employee (-?[0-9]+) ", 1).try_cast("bigint")


def leave_balance(leave: DataFrame, quotas: DataFrame, run_date: date) -> DataFrame:
    """Compute each employee's yearly balance: quota, days taken by the run date, days booked after it, and days left."""
    leave_usage = (
        get_leave_days(leave)
        .groupBy("emp_id", F.year("leave_date").alias("leave_year"))
        .agg(
            F.count_if(F.col("leave_date") <= run_date).alias("taken_days"),
            F.count_if(F.col("leave_date") > run_date).alias("booked_days"),
        )
    )
    return (
        quotas.select("emp_id", F.col("quota_year").alias("leave_year"), "leave_quota")
        .join(leave_usage, ["emp_id", "leave_year"], "full")
        .fillna(0, ["taken_days", "booked_days"])
        .withColumn(
            "days_left",
            F.col("leave_quota") - F.col("taken_days") - F.col("booked_days"),
        )
    )


def project_quota_breaches(
    leave: DataFrame,
    quotas: DataFrame,
    run_date: date,
    percent: int = QUOTA_USED_PERCENT,
) -> DataFrame:
    """Find the dates on which this year's leave, taken or booked, first exceeds the notice threshold and the quota.

    Employees who stay within the threshold are excluded. Each window partition holds at most one year of days.
    """
    days_used = F.col("days_used")
    quota = F.col("leave_quota")

    def first_date_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("leave_date")))

    return (
        get_leave_days(leave, year_start(run_date), year_end(run_date))
        .withColumn(
            "days_used",
            F.row_number().over(Window.partitionBy("emp_id").orderBy("leave_date")),
        )
        .join(quotas.filter(F.col("quota_year") == run_date.year), "emp_id")
        .groupBy("emp_id", quota)
        .agg(
            F.count("*").alias("planned_days"),
            first_date_where(exceeds_percent(days_used, percent, quota)).alias(
                "over_limit_on"
            ),
            first_date_where(days_used > quota).alias("overdrawn_on"),
        )
        .filter(F.col("over_limit_on").isNotNull())
    )


def leave_outside_employment(leave: DataFrame, careers: DataFrame) -> DataFrame:
    """Find leave days before an employee's hire or after their exit. The leave reports still count these days."""
    leave_date = F.col("leave_date")
    reason = F.when(leave_date < F.col("hired_on"), "BEFORE_HIRE").when(
        leave_date >= F.col("left_on"), "AFTER_EXIT"
    )
    return (
        get_leave_days(leave)
        .join(careers, "emp_id")
        .filter(reason.isNotNull())
        .groupBy("emp_id", reason.alias("reason"))
        .agg(
            F.count("*").alias("leave_days"),
            F.min(leave_date).alias("first_day"),
            F.max(leave_date).alias("last_day"),
        )
    )


def find_consecutive_leave_periods(leave: DataFrame, calendar: DataFrame) -> DataFrame:
    """Group leave days with no working day between them into consecutive periods (gaps and islands).

    The window holds at most one row per employee and calendar day, and the broadcast one row per run of holidays.
    """
    employee_window = Window.partitionBy("emp_id").orderBy("leave_date")
    weekday_gap = (
        F.col("weekday_number") - F.lag("weekday_number").over(employee_window) - 1
    )
    is_continuation = weekday_gap <= F.coalesce("holidays_before", F.lit(0))
    return (
        get_leave_days(leave)
        .withColumn("weekday_number", weekday_number("leave_date"))
        .join(F.broadcast(count_preceding_holidays(calendar)), "weekday_number", "left")
        .withColumn(
            "spell_start", F.when(is_continuation, None).otherwise(F.col("leave_date"))
        )
        .withColumn("first_day", F.max("spell_start").over(employee_window))
        .groupBy("emp_id", "first_day")
        .agg(
            F.max("leave_date").alias("last_day"),
            F.count("*").cast("int").alias("leave_days"),
        )
        .withColumn("calendar_days", F.datediff("last_day", "first_day") + 1)
    )


def daily_absence(
    timeline: DataFrame,
    leave: DataFrame,
    calendar: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute headcount, employees on leave and absence rate per designation for each working day in the range."""
    dates = days(F.greatest("since", F.lit(start_date)), F.date_sub("until", 1))
    daily_headcount = compute_staffing_levels(timeline, end_date).select(
        F.explode(dates).alias("work_date"), "designation", "headcount"
    )
    absences = join_designation_as_of(
        get_leave_days(leave, start_date, end_date),
        timeline,
        "emp_id",
        "leave_date",
        "inner",
    ).select(F.col("leave_date").alias("work_date"), "designation", "emp_id")
    return (
        filter_to_working_days(daily_headcount, "work_date", calendar)
        .unionByName(absences, allowMissingColumns=True)
        .groupBy("work_date", "designation")
        .agg(F.sum("headcount").alias("headcount"), F.count("emp_id").alias("on_leave"))
        .withColumn("absence_rate", F.col("on_leave") / F.col("headcount"))
    )


def _count_leave_days(
    leave: DataFrame, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    return (
        get_leave_days(leave, start_date, end_date)
        .groupBy("emp_id")
        .agg(F.count("*").alias(output_col))
    )
