"""Operational queries for file ingestion, the run ledger and data quality."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewhouse.operators import intake, quality, runs
from crewhouse.plans.intake import ingest_files, archive_files
from crewhouse.queries.inputs import Inputs
from crewhouse.sources.feeds import FEEDS
from crewhouse.warehouse import Warehouse, tables


def landing_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sites' raw files into one typed table per feed, and return the union of the five tables."""
    warehouse = Warehouse.temporary(spark)
    ingest_files(warehouse, Inputs(spark, data_dir)["landing_files"])
    accepted_df = _union_all(
        warehouse.read(tables.accepted_rows(feed))
        .withColumn("feed", F.lit(feed.name))
        .withColumnsRenamed({"leave_date": "entry_date", "holiday_date": "entry_date"})
        for feed in FEEDS
    )
    leading_cols = ["file_path", "line_no", "feed", "emp_id"]
    return accepted_df.select(
        *leading_cols,
        *[name for name in accepted_df.columns if name not in leading_cols]
    )


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's valid lines and invalid lines by reason, and report whether it can be loaded."""
    return intake.summarize_file_validation(
        intake.validate_lines(Inputs(spark, data_dir)["landing_files"])
    )


def landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the processed files, and return every file's load status and load count."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    archive_files(
        warehouse, intake.with_file_name(inputs["landing_files"]), inputs["run_ledger"]
    )
    return warehouse.read(tables.FILE_STATES)


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load latency and the number of pending files per site and feed."""
    inputs = Inputs(spark, data_dir)
    files = intake.with_file_name(inputs["landing_files"])
    return intake.compute_load_latency(intake.file_states(files, inputs["run_ledger"]))


def ledger_next_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next load mode, initial or incremental, for each site and table."""
    return runs.get_next_load_modes(Inputs(spark, data_dir)["run_ledger"])


def ledger_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the salary updates required by the salary merge had loaded, per site and day."""
    return runs.compute_readiness(
        Inputs(spark, data_dir)["run_ledger"], tables.SALARY_UPDATE.name
    )


def ledger_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's periods of consecutive load failures, with their recovery times."""
    return runs.find_outages(Inputs(spark, data_dir)["run_ledger"])


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, duplicate rows and conflicting rows in each delivered file."""
    inputs = Inputs(spark, data_dir)
    metrics_by_feed = {
        feed.extract: quality.compute_feed_quality(inputs[feed.extract], feed)
        for feed in FEEDS
    }
    return _union_all(
        df.select(F.lit(name).alias("feed"), "*")
        for name, df in metrics_by_feed.items()
    )


def unknown_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee IDs in time frames, leave, quotas, strikes or pay that are missing from the employee feed."""
    inputs = Inputs(spark, data_dir)
    sources = {
        name: inputs[name]
        for name in ("timeframe_feed", "leave_feed", "quota_feed", "pay_state")
    }
    return quality.unknown_employees(
        inputs["employee_feed"], sources | {"strike_queue": inputs.strikes()}
    )


def topic_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and out-of-order topic records per day."""
    return quality.compute_topic_lateness(Inputs(spark, data_dir)["chat_topic"])


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of topic records the monitor rejects, by reason, and of sender/key mismatches."""
    return quality.topic_rejects(Inputs(spark, data_dir).topic())


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
