"""The salary and designation timeline (SCD Type 2): effective-dated frames, each closed by the employee's next one.

A frame covers [`start_date`, `end_date`); a null end date means it is still open. Source rows are deduplicated by
employee and start date before any window or join. This bounds skew: even an employee who accounts for a third of the
feed has at most one frame per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.functions.dates import epoch_date
from crewhouse.operators.groups import (
    first_per_key,
    desc_nulls_last_keys,
    asc_nulls_last_keys,
)
from crewhouse.policy import ACTIVE, INACTIVE
from crewhouse.session import materialize

FRAME_COLUMNS = ["emp_id", "designation", "start_date", "end_date", "salary"]


def convert_epoch_dates(feed: DataFrame) -> DataFrame:
    """Convert `start_date` and `end_date` from epoch seconds to UTC dates."""
    return feed.withColumns(
        {name: epoch_date(F.col(name)) for name in ("start_date", "end_date")}
    )


def extract_valid_frames(feed: DataFrame) -> DataFrame:
    """Convert feed rows with a non-null employee ID and start date into frames. Duplicates are not removed."""
    return convert_epoch_dates(feed.dropna(subset=["emp_id", "start_date"])).select(
        FRAME_COLUMNS
    )


def build_timeline(frames: DataFrame) -> DataFrame:
    """Deduplicate frames and close each one at the employee's next start date.

    The source end date is preserved in `delivered_end`. Later merges need it to deduplicate consistently, regardless
    of how the files are ordered or batched.
    """
    deduped = first_per_key(frames, ["emp_id", "start_date"], _deduplication_order())
    next_start = F.lead("start_date").over(
        Window.partitionBy("emp_id").orderBy("start_date")
    )
    closed = deduped.withColumns(
        {
            "delivered_end": F.col("end_date"),
            "end_date": F.coalesce(next_start, "end_date"),
        }
    )
    return closed.select(*FRAME_COLUMNS, frame_status(), "delivered_end")


def compute_timeline_changes(timeline: DataFrame, frames: DataFrame) -> DataFrame:
    """Compute the inserts (`change` = 1) and deletes (`change` = -1) for new frames in one scan of the timeline."""
    before = materialize(
        timeline.join(frames.select("emp_id").distinct(), "emp_id", "left_semi"),
        "frames",
    )
    reopened = before.withColumn("end_date", F.col("delivered_end")).select(
        FRAME_COLUMNS
    )
    after = build_timeline(reopened.unionByName(frames))
    combined = after.withColumn("change", F.lit(1)).unionByName(
        before.withColumn("change", F.lit(-1))
    )
    return (
        combined.groupBy(after.columns)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def apply_changes(timeline: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `compute_timeline_changes` to a timeline, or any subset containing all rows to delete."""
    unchanged = timeline.join(
        changes.filter(F.col("change") < 0), ["emp_id", "start_date"], "left_anti"
    )
    return changes.filter(F.col("change") > 0).drop("change").unionByName(unchanged)


def summarize_careers(frames: DataFrame) -> DataFrame:
    """Return one row per employee with their latest frame, hire date and exit date, if any.

    The timeline has no gaps, so the employment period is exactly [`hired_on`, `left_on`).
    """
    hired_on = F.min("start_date").alias("hired_on")
    latest = first_per_key(
        frames.select(FRAME_COLUMNS), ["emp_id"], _latest_frame_order(), hired_on
    )
    left_on = F.when(
        F.col("end_date").isNotNull(), F.greatest("start_date", "end_date")
    )
    return latest.select(
        *FRAME_COLUMNS, frame_status(), "hired_on", left_on.alias("left_on")
    )


def get_current_positions(frames: DataFrame) -> DataFrame:
    """Return each employee's latest frame. Pass the result back in with new frames to update it incrementally."""
    return summarize_careers(frames).drop("hired_on", "left_on")


def get_salary_updates(frames: DataFrame) -> DataFrame:
    """Return pay table updates from each employee's latest open frame that has both a designation and a salary."""
    return get_current_positions(_filter_payable_frames(frames)).select(
        "emp_id", "designation", F.col("salary").cast("bigint")
    )


def get_superseding_frames(published: DataFrame, frames: DataFrame) -> DataFrame:
    """Return each employee's latest payable frame if it supersedes all of their previously published frames."""
    existing = published.join(
        frames.select("emp_id").distinct(), "emp_id", "left_semi"
    ).select(FRAME_COLUMNS)
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        _filter_payable_frames(frames).withColumn("is_new", F.lit(True))
    )
    return (
        first_per_key(combined, ["emp_id"], [*_latest_frame_order(), "is_new"])
        .filter("is_new")
        .select(FRAME_COLUMNS)
    )


def join_designation_as_of(
    df: DataFrame, timeline: DataFrame, emp_id_col: str, date_col: str, how: str
) -> DataFrame:
    """Join the designation in effect on `date_col` to a DataFrame that is unique per employee and date."""
    frames = timeline.select(
        F.col("emp_id").alias("_holder"), "designation", "start_date", "end_date"
    )
    joined = df.join(
        frames,
        (F.col(emp_id_col) == F.col("_holder")) & is_effective_on(F.col(date_col)),
        how,
    )
    return joined.select(*df.columns, "designation")


def is_effective_on(as_of: Column) -> Column:
    return (F.col("start_date") <= as_of) & (
        F.col("end_date").isNull() | (as_of < F.col("end_date"))
    )


def frame_status() -> Column:
    return (
        F.when(F.col("end_date").isNull(), ACTIVE).otherwise(INACTIVE).alias("status")
    )


def _filter_payable_frames(frames: DataFrame) -> DataFrame:
    return frames.filter(F.col("end_date").isNull()).dropna(
        subset=["designation", "salary"]
    )


def _latest_frame_order() -> list[Column]:
    return desc_nulls_last_keys(F.unix_date("start_date")) + _deduplication_order()


def _deduplication_order() -> list[Column]:
    """Return sort keys preferring closed frames, then the latest end date, highest salary and smallest designation."""
    return (
        desc_nulls_last_keys(F.unix_date("end_date"))
        + desc_nulls_last_keys(F.col("salary"))
        + asc_nulls_last_keys(F.col("designation"))
    )
