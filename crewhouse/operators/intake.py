"""Line-level validation of CSV files from branch sites. `files` has one row per file, with its content in `csv_text`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.functions import strict_csv
from crewhouse.operators.runs import get_loaded_files
from crewhouse.sources.feeds import BAD_HEADER, BAD_SHAPE, BAD_VALUE, FEEDS, Feed

VALID_OUTCOME = "GOOD"


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its unquoted `fields` and validation `outcome`.

    The header line is included with a null outcome so that a file with no data still produces a row. Each file is
    read once and validated without a shuffle.
    """
    fields = F.col("fields")
    lines = _lines(files).withColumns(
        {"line_no": F.col("place") + 1, "fields": strict_csv.fields(F.col("line"))}
    )
    expected_types = _lookup_by_feed(
        lambda feed: [field.data_type for field in feed.fields]
    )
    outcome = (
        F.when(F.col("place") == 0, None)
        .when(~F.col("header_ok"), BAD_HEADER)
        .when(~F.array_size(fields).eqNullSafe(F.array_size(expected_types)), BAD_SHAPE)
        .when(
            F.array_contains(
                F.zip_with(fields, expected_types, strict_csv.is_of_type), False
            ),
            BAD_VALUE,
        )
        .otherwise(VALID_OUTCOME)
    )
    return lines.withColumn("outcome", outcome).drop("place")


def parse_valid_rows(validated_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid lines into typed columns, keeping the source file path and line number."""
    valid_rows = validated_lines.filter(
        (F.col("feed") == feed.name) & (F.col("outcome") == VALID_OUTCOME)
    )
    typed_cols = [
        strict_csv.value(F.get("fields", index), field.data_type)
        for index, field in enumerate(feed.fields)
    ]
    return valid_rows.select("file_path", "line_no", *typed_cols).toDF(
        "file_path", "line_no", *feed.columns
    )


def get_rejected_rows(files: DataFrame, validated_lines: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and cause. A file with an invalid header appears in full as line 0."""
    rejected_files = files.filter(~_has_valid_header()).select(
        "file_path", F.lit(0), "feed", F.lit(BAD_HEADER), "csv_text"
    )
    invalid_lines = validated_lines.filter(F.col("outcome").isin(BAD_SHAPE, BAD_VALUE))
    rejected_rows = invalid_lines.select(
        "file_path", "line_no", "feed", "outcome", "line"
    ).union(rejected_files)
    return rejected_rows.withColumnsRenamed({"outcome": "cause", "line": "text"})


def summarize_file_validation(validated_lines: DataFrame) -> DataFrame:
    """Count each file's lines by outcome and classify the file as CLEAN, PARTIAL or REFUSED."""
    outcomes = {
        "good_lines": VALID_OUTCOME,
        "bad_shape": BAD_SHAPE,
        "bad_value": BAD_VALUE,
    }
    count_aggs = [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for name, outcome in outcomes.items()
    ]
    is_clean = F.col("good_lines") == F.col("data_lines")
    return (
        validated_lines.groupBy("file_path", "feed", "header_ok")
        .agg(F.count_if(F.col("line_no") > 1).alias("data_lines"), *count_aggs)
        .withColumn(
            "verdict",
            F.when(~F.col("header_ok"), "REFUSED")
            .when(is_clean, "CLEAN")
            .otherwise("PARTIAL"),
        )
    )


def with_file_name(files: DataFrame) -> DataFrame:
    """Add `file_name`, the basename of `file_path`, to match the format used in branch site ledgers."""
    return files.withColumn("file_name", F.substring_index("file_path", "/", -1))


def file_states(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each file's status (PROCESSED or PENDING), load count and first load time from its site's ledger."""
    load_stats = (
        get_loaded_files(ledger)
        .groupBy("site_id", "file_name")
        .agg(
            F.count("*").alias("times_loaded"),
            F.min("executed_at").alias("first_loaded_at"),
        )
    )
    return (
        files.join(load_stats, ["site_id", "file_name"], "left")
        .fillna(0, ["times_loaded"])
        .withColumn(
            "file_state",
            F.when(F.col("times_loaded") > 0, "PROCESSED").otherwise("PENDING"),
        )
    )


def compute_load_latency(file_statuses: DataFrame) -> DataFrame:
    """Compute the latency from delivery to first load, and the pending file backlog, per site and feed.

    A load that predates the file's last modification read an older version, so the file counts as `changed_since`.
    """
    is_pending = F.col("times_loaded") == 0
    modified_after_load = F.col("first_loaded_at") < F.col("modified_at")
    latency_seconds = F.when(
        ~modified_after_load,
        F.unix_seconds("first_loaded_at") - F.unix_seconds("modified_at"),
    )
    return file_statuses.groupBy("site_id", "feed").agg(
        F.count("*").alias("files"),
        F.count_if(is_pending).alias("pending"),
        F.count_if(modified_after_load).alias("changed_since"),
        F.avg(latency_seconds).alias("avg_wait_seconds"),
        F.max(latency_seconds).alias("max_wait_seconds"),
        F.min(F.when(is_pending, F.col("modified_at"))).alias("pending_since"),
    )


def _lines(files: DataFrame) -> DataFrame:
    return (
        files.withColumn("header_ok", _has_valid_header())
        .select(
            "file_path",
            "feed",
            "header_ok",
            F.posexplode(strict_csv.lines("csv_text")).alias("place", "line"),
        )
        .filter((F.col("place") == 0) | (F.col("line") != ""))
    )


def _has_valid_header() -> Column:
    return strict_csv.starts_with_line(
        F.col("csv_text"), _lookup_by_feed(lambda feed: feed.header)
    )


def _lookup_by_feed(get_value: Callable[[Feed], object]) -> Column:
    """Map each row's feed to the literal returned by `get_value`; null for an unknown feed."""
    return F.coalesce(
        *[F.when(F.col("feed") == feed.name, F.lit(get_value(feed))) for feed in FEEDS]
    )
