"""Holiday calendar and working day calculations. Working days are Monday to Friday, excluding holidays.

The calendar has at most one row per day, so its size depends on the date range rather than the data volume. This makes
it safe to broadcast.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.functions.dates import days, is_weekday, weekday_number
from crewhouse.operators.groups import first_per_key


def holiday_calendar(feed: DataFrame) -> DataFrame:
    """Return one row per weekday holiday, with the reason and file date from its earliest record."""
    earliest_records = first_per_key(
        feed.filter(is_weekday("holiday_date")),
        ["holiday_date"],
        ["file_date", "row_id"],
    )
    return earliest_records.select(
        "holiday_date",
        "reason",
        F.year("holiday_date").alias("holiday_year"),
        "file_date",
    )


def filter_to_working_days(
    df: DataFrame, date_col: str, calendar: DataFrame
) -> DataFrame:
    """Return the rows where `date_col` is a working day."""
    return df.filter(is_weekday(date_col)).join(
        _broadcast_holidays(calendar), F.col(date_col) == F.col("_holiday"), "left_anti"
    )


def filter_to_holidays(df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    return df.join(
        _broadcast_holidays(calendar), F.col(date_col) == F.col("_holiday"), "left_semi"
    )


def exclude_holidays(df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Drop rows on holidays. The calendar is collected eagerly and inlined in the plan to avoid a join hash table."""
    holidays = [
        epoch_day
        for (epoch_day,) in calendar.select(F.unix_date("holiday_date")).collect()
    ]
    return df.filter(~F.unix_date(date_col).isin(holidays).eqNullSafe(True))


def with_holiday_flag(df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Add an `is_holiday` column indicating whether `date_col` is a holiday."""
    joined = df.join(
        _broadcast_holidays(calendar), F.col(date_col) == F.col("_holiday"), "left"
    )
    return joined.withColumn("is_holiday", F.col("_holiday").isNotNull()).drop(
        "_holiday"
    )


def get_working_dates(
    calendar: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per working day (`work_date`) from `start_date` to `end_date`, inclusive."""
    dates = calendar.sparkSession.range(1).select(
        F.explode(days(F.lit(start_date), F.lit(end_date))).alias("work_date")
    )
    return filter_to_working_days(dates, "work_date", calendar)


def working_day_count(calendar: DataFrame, start_date: date, end_date: date) -> Column:
    """Return the number of working days from `start_date` to `end_date`, inclusive, as a scalar subquery."""
    weekday_count = int(np.busday_count(start_date, end_date + timedelta(days=1)))
    holidays = calendar.filter(F.col("holiday_date").between(start_date, end_date))
    return holidays.select((weekday_count - F.count("*")).cast("int")).scalar()


def build_working_day_calendar(feed: DataFrame) -> DataFrame:
    """Return every date in the years covered by the holiday feed, with its year's total and remaining working days."""
    year = F.col("year")
    dates = (
        feed.select(F.year("holiday_date").alias("year"))
        .distinct()
        .withColumn(
            "calendar_date",
            F.explode(days(_make_date(year, 1, 1), _make_date(year, 12, 31))),
        )
        .join(
            _broadcast_holidays(holiday_calendar(feed)),
            F.col("calendar_date") == F.col("_holiday"),
            "left",
        )
        .withColumn(
            "is_working_day", is_weekday("calendar_date") & F.col("_holiday").isNull()
        )
    )
    year_window = Window.partitionBy("year")
    working_days = F.count_if("is_working_day")
    return dates.select(
        "calendar_date",
        F.date_format("calendar_date", "EEEE").alias("day_name"),
        "is_working_day",
        working_days.over(year_window).cast("int").alias("year_working_days"),
        working_days.over(year_window.orderBy(F.desc("calendar_date")))
        .cast("int")
        .alias("remaining_working_days"),
    )


def count_preceding_holidays(calendar: DataFrame) -> DataFrame:
    """Return the next working day (`weekday_number`) and length (`holidays_before`) of each run of holidays."""
    sorted_holidays = calendar.select(
        F.sort_array(F.collect_list(weekday_number("holiday_date"))).alias("numbers")
    )
    return (
        sorted_holidays.select(F.posexplode("numbers").alias("place", "number"))
        .groupBy((F.col("number") - F.col("place")).alias("run"))
        .agg(
            (F.max("number") + 1).alias("weekday_number"),
            F.count("*").alias("holidays_before"),
        )
        .drop("run")
    )


def _broadcast_holidays(calendar: DataFrame) -> DataFrame:
    return F.broadcast(calendar.select(F.col("holiday_date").alias("_holiday")))


def _make_date(year: Column, month: int, day: int) -> Column:
    return F.make_date(year, F.lit(month), F.lit(day))
