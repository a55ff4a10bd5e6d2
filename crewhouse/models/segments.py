"""Employee segmentation by chat activity and leave usage."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.errors import ConvergenceError
from crewhouse.operators.leave import get_leave_days
from crewhouse.session import materialize

BEHAVIOUR_COLUMNS = ["sent", "flagged_sent", "flagged_received", "leave_days"]


def employee_segments(
    employee_ids: DataFrame,
    message_counts: DataFrame,
    leave: DataFrame,
    num_segments: int = 5,
) -> DataFrame:
    """Return the four behaviour counts and the assigned `segment` for every employee."""
    leave_counts = (
        get_leave_days(leave).groupBy("emp_id").agg(F.count("*").alias("leave_days"))
    )
    counts = employee_ids.join(message_counts, "emp_id", "left").join(
        leave_counts, "emp_id", "left"
    )
    return cluster_by_counts(
        materialize(counts.select("emp_id", *BEHAVIOUR_COLUMNS).fillna(0), "behaviour"),
        BEHAVIOUR_COLUMNS,
        num_segments,
    )


def cluster_by_counts(
    df: DataFrame,
    count_cols: Sequence[str],
    num_segments: int,
    max_iterations: int = 1000,
) -> DataFrame:
    """Add a `segment` column using k-means on the log-transformed, standardised count columns.

    Many employees have identical counts, so the model is trained on the distinct points, weighted by their frequency.
    Raises `ConvergenceError` if k-means has not converged after `max_iterations`.
    """
    log_counts = [F.log1p(name) for name in count_cols]
    row_count, *moments = df.agg(
        F.count("*"),
        *[
            F.struct(F.avg(log_count), F.stddev_pop(log_count))
            for log_count in log_counts
        ],
    ).first()
    if not row_count:
        return df.withColumn("segment", F.lit(0))
    scaled_features = [
        (log_count - mean) / (stddev or 1)
        for log_count, (mean, stddev) in zip(log_counts, moments, strict=True)
    ]
    feature_vector = array_to_vector(F.array(*scaled_features))
    weighted_points = (
        df.groupBy(*count_cols)
        .count()
        .select(feature_vector.alias("features"), "count")
    )
    model = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=max_iterations,
        seed=0,
    ).fit(weighted_points)
    if model.summary.numIter >= max_iterations:
        raise ConvergenceError(
            f"the segments still change after {max_iterations} iterations"
        )
    return model.transform(df.withColumn("features", feature_vector)).drop("features")
