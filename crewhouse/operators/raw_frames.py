"""Raw time frames from the feed, without the timeline's gap and overlap corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.operators.timeline import convert_epoch_dates, frame_status


def get_highest_salary_frames(frames: DataFrame) -> DataFrame:
    """Return the highest salary per employee, designation and period in dated rows. Null is a valid grouping value."""
    max_salaries = frames.groupBy(
        "emp_id", "designation", "start_date", "end_date"
    ).agg(F.max("salary").alias("salary"))
    return max_salaries.select("*", frame_status())


def closed_frames(feed: DataFrame) -> DataFrame:
    """Return the frames that have an end date, deduplicated within each file by keeping the highest salary."""
    closed_frames = convert_epoch_dates(feed).dropna(subset=["emp_id", "end_date"])
    grouped = closed_frames.groupBy(
        "emp_id", "designation", "start_date", "end_date", "file_date"
    )
    return grouped.agg(F.max("salary").alias("salary"))


def replace_open_frames(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the open frames after each file overwrites those of the employees it contains.

    Only an employee's latest file is used. If it has only closed rows for them, they are left with no open frame.
    """
    incoming = convert_epoch_dates(feed.dropna(subset="emp_id")).select(
        *existing.columns, "end_date"
    )
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    latest_files = combined.groupBy("emp_id").agg(F.max("file_date").alias("file_date"))
    return (
        combined.filter(F.col("end_date").isNull())
        .groupBy("emp_id", "designation", "start_date", "file_date")
        .agg(F.max("salary").alias("salary"))
        .join(latest_files, ["emp_id", "file_date"], "left_semi")
        .select(existing.columns)
    )


def find_timeline_breaks(frames: DataFrame) -> DataFrame:
    """Find the gaps, overlaps and unclosed frames that the timeline fixes by closing each frame at the next start."""
    end = F.col("delivered_end")
    next_start = F.col("next_start")
    return (
        frames.groupBy("emp_id", "start_date")
        .agg(F.max("end_date").alias("delivered_end"))
        .withColumn(
            "next_start",
            F.lead("start_date").over(
                Window.partitionBy("emp_id").orderBy("start_date")
            ),
        )
        .filter(next_start.isNotNull() & ~end.eqNullSafe(next_start))
        .withColumn(
            "kind",
            F.when(end.isNull(), "UNCLOSED")
            .when(end < next_start, "GAP")
            .otherwise("OVERLAP"),
        )
        .withColumn("break_days", F.abs(F.datediff(next_start, end)))
    )
