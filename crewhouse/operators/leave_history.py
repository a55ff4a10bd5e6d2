"""Point-in-time history of the leave table, computed from the feed in one pass instead of one run per date.

A record for an employee and leave date is valid from its file date until the next file with the same key. Multi-date
reports aggregate these validity intervals, so their cost does not grow with the number of dates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewhouse.functions.dates import (
    days,
    is_weekday,
    month_start_from,
    month_starts,
    year_end,
    year_start,
)
from crewhouse.operators.calendar import with_holiday_flag, working_day_count
from crewhouse.operators.groups import sum_overlapping_intervals
from crewhouse.operators.leave import (
    LEAVE_KEY,
    get_latest_requests_per_file,
    get_valid_leave_requests,
    build_leave_table,
)
from crewhouse.operators.leave_reports import exceeds_percent
from crewhouse.policy import ACTIVE, QUOTA_USED_PERCENT, UPCOMING_LEAVE_PERCENT


def build_change_log(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count inserted, changed, unchanged and cancelled leave table rows per file and leave month."""
    requests = get_latest_requests_per_file(get_valid_leave_requests(feed, calendar))
    previous = F.col("before")
    is_unchanged = previous.isNotNull() & previous["status"].eqNullSafe(F.col("status"))
    is_changed = previous.isNotNull() & ~is_unchanged
    return (
        requests.withColumn(
            "before", F.lag(F.struct("status")).over(_file_history_window())
        )
        .groupBy(
            "file_date",
            F.year("leave_date").alias("leave_year"),
            F.month("leave_date").alias("leave_month"),
        )
        .agg(
            F.count_if(previous.isNull()).alias("inserted"),
            F.count_if(is_changed).alias("changed"),
            F.count_if(is_unchanged).alias("unchanged"),
            F.count_if(is_changed & (previous["status"] == ACTIVE)).alias("cancelled"),
        )
    )


def reconcile_row_counts(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count each file's rows by outcome: dropped (null key, weekend or holiday), superseded, or current (`standing`)."""
    leave_date = F.col("leave_date")
    outcome = (
        F.when(F.col("emp_id").isNull() | leave_date.isNull(), "without_key")
        .when(~is_weekday(leave_date), "on_weekend")
        .when(F.col("is_holiday"), "on_holiday")
        .otherwise("requested")
    )
    source_rows = with_holiday_flag(feed, "leave_date", calendar).select(
        "file_date", outcome.alias("fate")
    )
    current_rows = build_leave_table(feed, calendar).select(
        "file_date", F.lit("standing").alias("fate")
    )
    outcomes = ("without_key", "on_weekend", "on_holiday", "standing")
    count_aggs = [F.count_if(F.col("fate") == name).alias(name) for name in outcomes]
    return (
        source_rows.unionByName(current_rows)
        .groupBy("file_date")
        .agg(F.count_if(F.col("fate") != "standing").alias("total_rows"), *count_aggs)
        .withColumn(
            "superseded",
            F.expr("total_rows - without_key - on_weekend - on_holiday - standing"),
        )
    )


def upcoming_leave_by_date(
    feed: DataFrame,
    calendar: DataFrame,
    start_date: date,
    end_date: date,
    percent: int = UPCOMING_LEAVE_PERCENT,
) -> DataFrame:
    """Build the upcoming-leave report for each run date in the inclusive range, using the files received by then."""
    requests = get_valid_leave_requests(
        _filter_to_years(feed, start_date, end_date), calendar
    )
    intervals = _get_active_entries(requests).withColumns(
        {
            "since": F.greatest(
                "file_date", F.trunc("leave_date", "year"), F.lit(start_date)
            ),
            "until": F.least(
                "replaced_on",
                F.date_add("leave_date", 1),
                F.lit(end_date + timedelta(days=1)),
            ),
        }
    )
    years = range(start_date.year, end_date.year + 1)
    working_days = F.array(
        *[
            working_day_count(calendar, date(year, 1, 1), date(year, 12, 31))
            for year in years
        ]
    )
    run_dates = days(F.col("since"), F.date_sub("until", 1))
    return (
        sum_overlapping_intervals(
            intervals, ["emp_id", "leave_year"], {"upcoming_leaves": F.lit(1)}
        )
        .filter(
            exceeds_percent(
                F.col("upcoming_leaves"),
                percent,
                F.get(working_days, F.col("leave_year") - start_date.year),
            )
        )
        .select(F.explode(run_dates).alias("run_date"), "emp_id", "upcoming_leaves")
    )


def quota_usage_by_month(
    feed: DataFrame,
    calendar: DataFrame,
    quotas: DataFrame,
    start_date: date,
    end_date: date,
    percent: int = QUOTA_USED_PERCENT,
) -> DataFrame:
    """Find employees over the quota usage threshold at each month start (`notice_date`) in the inclusive range.

    Each date uses only the files received by then. This also applies to holidays: leave on a holiday counts until
    the holiday is announced.
    """
    requests = _filter_to_years(feed, start_date, end_date).filter(
        F.col("emp_id").isNotNull() & is_weekday("leave_date")
    )
    holidays = calendar.select(
        F.col("holiday_date").alias("leave_date"),
        F.col("file_date").alias("announced_on"),
    )
    next_year_start = F.add_months(F.trunc("leave_date", "year"), 12)
    since = F.greatest("file_date", "leave_date", F.lit(start_date))
    until = F.least(
        "replaced_on",
        "announced_on",
        next_year_start,
        F.lit(end_date + timedelta(days=1)),
    )
    intervals = (
        _get_active_entries(requests)
        .join(F.broadcast(holidays), "leave_date", "left")
        .withColumns(
            {"since": month_start_from(since), "until": month_start_from(until)}
        )
    )
    notice_dates = month_starts(
        month_start_from(F.greatest("since", "file_date")), F.date_sub("until", 1)
    )
    return (
        sum_overlapping_intervals(
            intervals, ["emp_id", "leave_year"], {"availed_leaves": F.lit(1)}
        )
        .join(
            quotas.withColumnRenamed("quota_year", "leave_year"),
            ["emp_id", "leave_year"],
        )
        .filter(exceeds_percent(F.col("availed_leaves"), percent, F.col("leave_quota")))
        .select(
            F.explode(notice_dates).alias("notice_date"),
            "emp_id",
            "availed_leaves",
            "leave_quota",
        )
    )


def build_booking_curves(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Track the number of employees `on_leave` for each leave date over time, as intervals of file dates.

    The current interval is open-ended, with `until` set to `date.max`.
    """
    active_entries = _get_active_entries(get_valid_leave_requests(feed, calendar))
    intervals = active_entries.withColumns(
        {
            "since": F.col("file_date"),
            "until": F.coalesce("replaced_on", F.lit(date.max)),
        }
    )
    return sum_overlapping_intervals(intervals, ["leave_date"], {"on_leave": F.lit(1)})


def _filter_to_years(feed: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep rows delivered by `end_date` whose leave date falls in a year that the date range overlaps."""
    return feed.filter(
        F.col("leave_date").between(year_start(start_date), year_end(end_date))
        & (F.col("file_date") <= end_date)
    )


def _get_active_entries(requests: DataFrame) -> DataFrame:
    """Return each file's ACTIVE entries, with the date of the next file that has the same key (`replaced_on`)."""
    return (
        get_latest_requests_per_file(requests)
        .withColumn("replaced_on", F.lead("file_date").over(_file_history_window()))
        .filter(F.col("status") == ACTIVE)
        .withColumn("leave_year", F.year("leave_date"))
    )


def _file_history_window() -> WindowSpec:
    """Return a window per employee and leave date, ordered by file date. Expects at most one row per file date."""
    return Window.partitionBy(*LEAVE_KEY).orderBy("file_date")
