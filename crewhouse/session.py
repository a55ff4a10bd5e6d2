"""SparkSession setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crewhouse.files import HadoopDirectory

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so above this size per-operator codegen is faster than whole-stage.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("crewhouse").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing to one task per core unless already configured. By default Spark starts one per path."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> HadoopDirectory:
    """The folder that every executor can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a single-machine session without the setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="crewhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return HadoopDirectory(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> HadoopDirectory:
    """Create a temporary directory on shared storage for the lifetime of the application."""
    scratch_dir = get_shared_folder(spark) / f"{label}-{uuid.uuid4().hex}"
    scratch_dir.create_temporary()
    return scratch_dir


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of `rows` by writing to shared storage, which also gives Spark accurate size statistics."""
    path = (create_scratch_folder(rows.sparkSession, label) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` with a reliable checkpoint on shared storage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    if rows.storageLevel.useMemory:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, wait for all to finish, then re-raise the first exception, if any."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
