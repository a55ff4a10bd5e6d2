"""Queries on the run ledger, which has one record per load attempt for a site and table."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.functions.dates import utc_date
from crewhouse.operators.groups import last_per_key, running_sum

SUCCESS = "Success"
FAILED = "Failed"
FIRST_LOAD = "First Load"
INCREMENTAL = "Incremental"

NAMES_PER_LIST = 1000

_TARGET_COLUMNS = ["site_id", "table_name"]
_ORDER_COLUMNS = ["executed_at", "run_id"]


def has_been_loaded(
    status: Column | str | None, script_type: Column | str | None
) -> Column | bool:
    """Return whether a table's latest record implies a successful first load. Accepts columns or plain values."""
    return (status == SUCCESS) | ((status == FAILED) & (script_type == INCREMENTAL))


def get_loaded_files(ledger: DataFrame) -> DataFrame:
    """Explode each successful record into one row per distinct processed `file_name`."""
    file_names = F.array_distinct(F.array_remove(F.split("file_processed", ","), ""))
    return (
        ledger.filter(F.col("status") == SUCCESS)
        .withColumn("file_name", F.explode(file_names))
        .drop("file_processed")
    )


def get_next_load_modes(
    ledger: DataFrame, names_per_bucket: int = NAMES_PER_LIST
) -> DataFrame:
    """Return the latest record and next load mode for every site and table, including pairs never attempted."""
    latest_runs = last_per_key(
        ledger.select(*_TARGET_COLUMNS, *_ORDER_COLUMNS, "status", "script_type"),
        _TARGET_COLUMNS,
        _ORDER_COLUMNS,
    )
    is_loaded = has_been_loaded(F.col("status"), F.col("script_type"))
    return (
        _cross_join_sites_and_tables(ledger, names_per_bucket)
        .join(latest_runs, _TARGET_COLUMNS, "left")
        .select(
            *_TARGET_COLUMNS,
            *[
                F.col(name).alias(f"last_{name}")
                for name in ("run_id", "executed_at", "status")
            ],
            F.when(is_loaded, INCREMENTAL).otherwise(FIRST_LOAD).alias("next_mode"),
        )
    )


def compute_readiness(ledger: DataFrame, table_name: str) -> DataFrame:
    """Classify a table as READY (loaded), FAILED (only failures) or WAITING for each site and day in the ledger."""
    is_target_table = F.col("table_name") == table_name
    readiness = (
        F.when(F.col("ready_at").isNotNull(), "READY")
        .when(F.col("attempts") == 0, "WAITING")
        .otherwise("FAILED")
    )
    return (
        ledger.groupBy("site_id", utc_date("executed_at").alias("run_date"))
        .agg(
            F.count_if(is_target_table).alias("attempts"),
            F.min(
                F.when(
                    is_target_table & (F.col("status") == SUCCESS), F.col("executed_at")
                )
            ).alias("ready_at"),
        )
        .withColumn("gate", readiness)
    )


def find_outages(ledger: DataFrame) -> DataFrame:
    """Find streaks of consecutive unsuccessful loads per site and table, with their recovery times.

    Runs are grouped by their number of preceding successes, which an outage shares with the success that ends it.
    """
    succeeded = F.col("succeeded")
    records = ledger.select(
        *_TARGET_COLUMNS,
        *_ORDER_COLUMNS,
        F.col("status").eqNullSafe(SUCCESS).alias("succeeded"),
    )
    return (
        running_sum(
            records, _TARGET_COLUMNS, _ORDER_COLUMNS, succeeded.cast("int"), "successes"
        )
        .groupBy(
            *_TARGET_COLUMNS,
            (F.col("successes") - succeeded.cast("int")).alias("successes_before"),
        )
        .agg(
            F.min(F.struct(*_ORDER_COLUMNS)).alias("first"),
            F.count_if(~succeeded).alias("failed_runs"),
            F.max(F.when(succeeded, F.col("executed_at"))).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .select(
            F.col("first.run_id").alias("first_run_id"),
            *_TARGET_COLUMNS,
            F.col("first.executed_at").alias("started_at"),
            "failed_runs",
            "recovered_at",
        )
    )


def summarize_daily_loads(ledger: DataFrame) -> DataFrame:
    """Return the first load mode and final row count of the successful loads per run date and table."""
    return (
        ledger.filter(F.col("status") == SUCCESS)
        .groupBy("run_date", "table_name", "status")
        .agg(
            F.min_by("script_type", "run_id").alias("script_type"),
            F.max_by("row_count", "run_id").alias("row_count"),
        )
        .select("run_date", "table_name", "script_type", "status", "row_count")
    )


def _cross_join_sites_and_tables(ledger: DataFrame, names_per_bucket: int) -> DataFrame:
    """Return the Cartesian product of sites and table names.

    Table names are hashed into buckets to limit array size, and each site is joined to every bucket. In the usual
    case there is a single bucket, which is broadcast; otherwise Spark chooses the join strategy.
    """
    table_names = ledger.select("table_name").distinct()
    bucket_count = max(math.ceil(table_names.count() / names_per_bucket), 1)
    bucket_id = F.pmod(F.hash("table_name"), F.lit(bucket_count)).alias("list_no")
    buckets = table_names.groupBy(bucket_id).agg(
        F.collect_list("table_name").alias("names")
    )
    return (
        ledger.select("site_id")
        .distinct()
        .withColumn("list_no", F.explode(F.sequence(F.lit(0), F.lit(bucket_count - 1))))
        .join(F.broadcast(buckets) if bucket_count == 1 else buckets, "list_no")
        .select("site_id", F.explode("names").alias("table_name"))
    )
