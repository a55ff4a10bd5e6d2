"""Parquet extracts: the full history of each input, typed but not cleaned, stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from crewhouse.functions.pay import SALARY_STEP_COLUMNS
from crewhouse.sources.feeds import FEEDS

SCHEMAS = {
    **{feed.extract: f"row_id bigint, file_date date, {feed.schema}" for feed in FEEDS},
    "word_lists": "line_id bigint, list_name string, words_json string",
    "chat_topic": "msg_offset bigint, sent_at timestamp, sender_key bigint, payload string",
    "strike_queue": "strike_id bigint, sender bigint, is_flagged string, strike_time timestamp, batch_id bigint",
    "pay_state": (
        "emp_id bigint, designation string, salary bigint, status string, active_salary bigint, strike_cnt int, "
        + ", ".join(f"{name} bigint" for name in SALARY_STEP_COLUMNS.values())
    ),
    "landing_files": "file_path string, site_id bigint, feed string, modified_at timestamp, csv_text string",
    "run_ledger": (
        "run_id bigint, site_id bigint, table_name string, script_name string, executed_at timestamp, "
        "status string, script_type string, file_processed string, details string"
    ),
}

BATCH_BYTES = 32 * 2**30


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # The braces make the path a glob pattern, so the file source accepts a single file as well as a directory.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", name)


def stream_files(
    spark: SparkSession, path: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files with the named extract's schema as they arrive, about `batch_bytes` per micro-batch."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
