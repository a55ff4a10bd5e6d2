"""Monthly pay before and after strike deductions, prorated by day without exploding to one row per day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.functions.dates import month_index, month_starts, utc_date
from crewhouse.operators.strikes import Cooldown, filter_through_date, effective_strikes
from crewhouse.policy import MAX_DEDUCTIONS, PAY_MULTIPLIER_PER_STRIKE, STRIKE_LIMIT


def compute_monthly_payroll(
    timeline: DataFrame, strikes: DataFrame, period_start: date, period_end: date
) -> DataFrame:
    """Compute paid days, base pay and net pay per employee and month within a period.

    Daily pay is the prorated annual salary, less deductions for the strikes that are live at the end of that day.
    """
    frames = timeline.filter(F.col("salary") > 0)
    paid_intervals = _split_intervals_by_month(
        frames, F.col("start_date"), F.col("end_date"), period_start, period_end
    )
    paid_days = F.datediff("last_day", "first_day") + 1

    def add_days_lost(acc: Column, deduction: Column) -> Column:
        overlap_days = (
            F.datediff(
                F.least("last_day", deduction["last_day"]),
                F.greatest("first_day", deduction["first_day"]),
            )
            + 1
        )
        return acc + F.greatest(overlap_days, F.lit(0)) * deduction["share_lost"]

    days_lost = F.coalesce(F.aggregate("cuts", F.lit(0.0), add_days_lost), F.lit(0.0))
    days_in_year = F.dayofyear(F.make_date(F.year("month_start"), F.lit(12), F.lit(31)))
    daily_pay = F.col("salary") / days_in_year
    return (
        paid_intervals.join(
            _get_deduction_intervals(strikes, period_start, period_end),
            ["emp_id", "month_start"],
            "left",
        )
        .groupBy("emp_id", "month_start")
        .agg(
            F.sum(paid_days).cast("int").alias("paid_days"),
            F.sum(daily_pay * paid_days).alias("base_pay"),
            F.sum(daily_pay * (paid_days - days_lost)).alias("net_pay"),
        )
    )


def _get_deduction_intervals(
    strikes: DataFrame, period_start: date, period_end: date
) -> DataFrame:
    """Collect the date intervals with a deduction, per employee and month.

    Within a month the strike count only increases and is capped at the limit, so each array has at most ten intervals.
    """
    day = F.col("day")
    live_strikes = F.col("live_strikes")
    next_day = F.lead("day").over(
        Window.partitionBy("emp_id").orderBy("strike_time", "strike_id")
    )
    strike_intervals = (
        effective_strikes(filter_through_date(strikes, period_end), Cooldown.MONTHLY)
        .withColumn("day", utc_date("strike_time"))
        .withColumn("next_day", next_day)
    )
    count_after_cooldown = live_strikes - (
        month_index("month_start") - month_index(day)
    )
    share_lost = 1 - F.pow(float(PAY_MULTIPLIER_PER_STRIKE), F.col("deductions"))
    return (
        _split_intervals_by_month(
            strike_intervals, day, F.col("next_day"), period_start, period_end
        )
        .withColumn(
            "deductions",
            F.when(live_strikes >= STRIKE_LIMIT, MAX_DEDUCTIONS).otherwise(
                count_after_cooldown
            ),
        )
        .filter(F.col("deductions") > 0)
        .groupBy("emp_id", "month_start")
        .agg(
            F.collect_list(
                F.struct("first_day", "last_day", share_lost.alias("share_lost"))
            ).alias("cuts")
        )
    )


def _split_intervals_by_month(
    df: DataFrame, start: Column, end: Column, period_start: date, period_end: date
) -> DataFrame:
    """Clip [start, end) intervals to a period and split them by month, with inclusive `first_day` and `last_day`."""
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    return (
        df.withColumn("first_day", F.greatest(start, F.lit(period_start)))
        .withColumn("last_day", F.least(F.date_sub(end, 1), F.lit(period_end)))
        .filter(first_day <= last_day)
        .withColumn("month_start", F.explode(month_starts(first_day, last_day)))
        .withColumn("first_day", F.greatest(first_day, "month_start"))
        .withColumn("last_day", F.least(last_day, F.last_day("month_start")))
    )
