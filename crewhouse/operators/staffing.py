"""Headcount, turnover and career reports over the timeline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.functions.dates import month_start, month_start_from, month_starts
from crewhouse.operators.groups import sum_overlapping_intervals
from crewhouse.policy import ACTIVE


def count_active_by_designation(timeline: DataFrame) -> DataFrame:
    """Count active employees per designation. Each has at most one active frame, so no distinct count is needed."""
    return (
        timeline.filter(F.col("status") == ACTIVE)
        .groupBy("designation")
        .agg(F.count("*").alias("no_of_active_emp"))
    )


def compute_staffing_levels(timeline: DataFrame, through_date: date) -> DataFrame:
    """Return the [`since`, `until`) intervals of constant, positive headcount and salary total per designation."""
    until = F.least("end_date", F.lit(through_date + timedelta(days=1)))
    intervals = timeline.withColumns({"since": F.col("start_date"), "until": until})
    measures = {
        "headcount": F.lit(1),
        "salaried": F.col("salary").isNotNull(),
        "salary_total": F.col("salary"),
    }
    return (
        sum_overlapping_intervals(intervals, ["designation"], measures)
        .filter(F.col("headcount") > 0)
        .withColumn(
            "salary_total", F.when(F.col("salaried") > 0, F.col("salary_total"))
        )
        .drop("salaried")
    )


def compute_monthly_headcount(timeline: DataFrame, through_date: date) -> DataFrame:
    """Compute headcount and salary total per designation at each month start up to `through_date`."""
    months = month_starts(month_start_from("since"), F.date_sub("until", 1))
    levels = compute_staffing_levels(timeline, through_date)
    return levels.select(
        F.explode(months).alias("month_start"),
        "designation",
        "headcount",
        "salary_total",
    )


def compute_turnover(careers: DataFrame, through_date: date) -> DataFrame:
    """Compute opening headcount, hires, exits and exit rate for each month from the first hire up to `through_date`.

    Events are pre-aggregated by month. Each row of that small result is then exploded across the following months,
    which yields the opening headcounts and fills in months without events in one step.
    """
    events = careers.select(
        F.posexplode(F.array("hired_on", "left_on")).alias("kind", "day")
    )
    monthly_counts = events.groupBy(month_start("day").alias("event_month")).agg(
        F.count_if(F.col("kind") == 0).alias("hired"),
        F.count_if(F.col("kind") == 1).alias("left"),
    )
    is_prior = F.col("event_month") < F.col("month_start")
    return (
        monthly_counts.withColumn(
            "month_start",
            F.explode(month_starts(F.col("event_month"), F.lit(through_date))),
        )
        .groupBy("month_start")
        .agg(
            F.sum(F.when(is_prior, F.col("hired") - F.col("left")).otherwise(0)).alias(
                "opening_headcount"
            ),
            F.sum(F.when(is_prior, 0).otherwise(F.col("hired"))).alias("hires"),
            F.sum(F.when(is_prior, 0).otherwise(F.col("left"))).alias("exits"),
        )
        .withColumn("exit_rate", F.try_divide("exits", "opening_headcount"))
    )


def summarize_designation_changes(timeline: DataFrame) -> DataFrame:
    """Return the count, average days in the previous designation and average salary ratio for each transition."""
    window = Window.partitionBy("emp_id").orderBy("start_date")
    previous = F.col("frame_before")
    stint_starts = timeline.withColumn(
        "frame_before", F.lag(F.struct("designation", "salary")).over(window)
    ).filter(
        previous.isNull() | ~previous["designation"].eqNullSafe(F.col("designation"))
    )
    salary_ratio = F.when(
        (F.col("salary") > 0) & (previous["salary"] > 0),
        F.col("salary") / previous["salary"],
    )
    return (
        stint_starts.withColumn(
            "days_before", F.datediff("start_date", F.lag("start_date").over(window))
        )
        .filter(F.col("days_before").isNotNull())
        .groupBy(
            previous["designation"].alias("from_designation"),
            F.col("designation").alias("to_designation"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg("days_before").alias("avg_days_before"),
            F.avg(salary_ratio).alias("avg_salary_ratio"),
        )
    )


def estimate_salary_bands(positions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate salary quantiles of active employees per designation, with a rank error of 1 / `accuracy`."""
    bands = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        positions.filter((F.col("status") == ACTIVE) & F.col("salary").isNotNull())
        .groupBy("designation")
        .agg(
            F.count("*").alias("employees"),
            F.percentile_approx("salary", [*bands.values()], accuracy).alias("at"),
        )
        .select(
            "designation",
            "employees",
            *[F.col("at")[index].alias(name) for index, name in enumerate(bands)]
        )
    )
