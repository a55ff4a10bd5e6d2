"""Forecast of the number of employees on leave, based on current bookings and historical booking curves."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.operators.calendar import get_working_dates
from crewhouse.operators.leave_history import build_booking_curves
from crewhouse.session import materialize

# Leave records can arrive late, so a day's count is only treated as final after this delay.
FINALIZATION_DELAY = timedelta(days=30)


def forecast_leave(
    feed: DataFrame, calendar: DataFrame, cutoff_date: date, end_date: date
) -> DataFrame:
    """Return `booked` (as of the cutoff), `forecast` and `actual` leave for each later working day through `end_date`.

    Historical data gives the fraction of the final count booked at each lead time, and a weight for each weekday.
    These are used to estimate each week's demand level from its bookings, which captures seasonality without modelling
    it. The forecast is current bookings plus the expected unbooked fraction of that demand (the Cape Cod method).
    """
    work_date = F.col("work_date")
    curves = materialize(
        build_booking_curves(feed.filter(F.col("leave_date") <= end_date), calendar),
        "bookings",
    )
    curves = curves.withColumnRenamed("leave_date", "work_date")
    is_valid_at_cutoff = (F.col("since") <= cutoff_date) & (
        F.col("until") > cutoff_date
    )
    daily_counts = curves.groupBy(work_date).agg(
        F.sum(F.when(is_valid_at_cutoff, F.col("on_leave")).otherwise(0)).alias(
            "booked"
        ),
        F.sum(F.when(F.col("until") == date.max, F.col("on_leave")).otherwise(0)).alias(
            "actual"
        ),
    )
    is_final = work_date <= cutoff_date - FINALIZATION_DELAY
    weekday_weights = daily_counts.filter(is_final & (F.col("booked") > 0)).groupBy(
        F.weekday(work_date).alias("weekday")
    )
    weekday_weights = weekday_weights.agg(F.avg("booked").alias("weight"))
    booking_ratios = _compute_booking_ratios(
        curves.filter(is_final & (F.col("since") <= cutoff_date)),
        cutoff_date,
        (end_date - cutoff_date).days,
    )

    week_window = Window.partitionBy(F.trunc(work_date, "week"))
    demand_level = F.try_divide(
        F.sum("booked").over(week_window),
        F.sum(F.col("weight") * F.col("share")).over(week_window),
    )
    remaining_demand = (
        F.coalesce(demand_level, F.lit(1.0)) * F.col("weight") * (1 - F.col("share"))
    )
    forecast = F.greatest(
        F.col("booked") + F.coalesce(remaining_demand, F.lit(0.0)), F.lit(0.0)
    )
    return (
        get_working_dates(calendar, cutoff_date + timedelta(days=1), end_date)
        .withColumns(
            {
                "weekday": F.weekday(work_date),
                "days_ahead": F.datediff(work_date, F.lit(cutoff_date)),
            }
        )
        .join(daily_counts, "work_date", "left")
        .join(weekday_weights, "weekday", "left")
        .join(booking_ratios, "days_ahead", "left")
        .fillna(0, ["booked", "actual"])
        .select(work_date, "booked", forecast.alias("forecast"), "actual")
    )


def _compute_booking_ratios(
    curves: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Return the `share` of a day's final count that was already booked at each lead time (`days_ahead`).

    Observations whose as-of date precedes the first file are excluded, since no bookings had been recorded yet.
    """
    observation_date = F.date_sub("work_date", "days_ahead")

    def sum_leave_as_of(as_of_date: Column) -> Column:
        return F.sum(
            F.when(
                (F.col("since") <= as_of_date) & (F.col("until") > as_of_date),
                F.col("on_leave"),
            ).otherwise(0)
        )

    return (
        curves.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
        )
        .filter(observation_date >= curves.select(F.min("since")).scalar())
        .groupBy("days_ahead")
        .agg(
            F.try_divide(
                sum_leave_as_of(observation_date), sum_leave_as_of(F.lit(cutoff_date))
            ).alias("share")
        )
    )
