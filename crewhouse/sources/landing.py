"""The landing zone, where CSV files arrive as `<feed>/<yyyy-MM-dd>/<file>` or, if yearly, `<feed>/<yyyy>/<file>`."""

import re
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from crewhouse.files import VISIBLE_FILE_GLOB, HadoopDirectory
from crewhouse.sources.extracts import BATCH_BYTES
from crewhouse.sources.feeds import BAD_SHAPE, BAD_VALUE, Feed, Field

# The date directory may also use Hive-style partition naming: file_date=<yyyy-MM-dd>.
_DATED_FILE_PATTERN = r"(?:^|[/=])([0-9]{4}(?:-[0-9]{2}-[0-9]{2})?)/[^/]+$"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_FULL_DATE_PATTERN = r"\A[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}\z"
_CORRUPT_RECORD_COLUMN = "_misshapen"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_CSV_OPTIONS = {
    "header": True,
    # Fail if a header does not match the schema, instead of binding columns by position.
    "enforceSchema": False,
    "escape": '"',
    # Use a sentinel that no file contains to distinguish quoted empty strings from nulls.
    "nullValue": "\0no value\0",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Landing:
    """Lists and reads files in the landing zone.

    Set `multiline` if quoted fields may contain line breaks. Spark cannot split multiline files across tasks, so large
    inputs should then be delivered as multiple files.
    """

    def __init__(self, spark: SparkSession, root: str, multiline: bool = False):
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self.multiline = multiline

    def files(self, feed: Feed, end_date: date) -> list[str]:
        """List the feed's files dated on or before `end_date`, as paths relative to the landing zone."""
        dated_paths = (
            (path, _parse_file_date(path))
            for path in self.root.glob(f"{feed.name}/*/{VISIBLE_FILE_GLOB}")
        )
        return [
            path
            for path, file_date in dated_paths
            if file_date and file_date <= end_date
        ]

    def read(self, feed: Feed, relative_paths: list[str]) -> DataFrame:
        """Read the given files and return only the valid typed rows; see `lines`."""
        return filter_valid_lines(self.lines(feed, relative_paths))

    def lines(self, feed: Feed, relative_paths: list[str]) -> DataFrame:
        """Parse the given files into typed rows, including invalid ones. A header mismatch fails the read.

        Rows with the wrong field count or an unparseable value get a `reject` struct of `file_path`, `cause` and `text`.
        Sorting by `file_date`, then `row_id`, gives arrival order. `row_id` is only meaningful as a sort key: file name,
        then position in the file. This order is deterministic regardless of file splits or task retries.
        """
        if not relative_paths:
            schema = f"row_id bigint, file_date date, {feed.schema}, reject string"
            return self.spark.read.schema(schema).parquet().limit(0)
        paths = [
            (self.root / _GLOB_CHARACTER.sub(r"\\\g<0>", path)).path
            for path in relative_paths
        ]
        return add_arrival_sort_key(self._typed(self.spark.read, feed, paths))

    def stream(self, feed: Feed) -> DataFrame:
        """Stream valid rows as a feed's files arrive. Use `add_arrival_sort_key` to order rows within a micro-batch."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        parsed_df = self._typed(
            reader, feed, (self.root / feed.name / "*" / VISIBLE_FILE_GLOB).path
        )
        return filter_valid_lines(parsed_df).filter(F.col("file_date").isNotNull())

    def whole_files(self, site_id: int) -> DataFrame:
        """Read each file as a single row containing its raw text, for validation and archiving."""
        return self._whole(self.spark.read, site_id)

    def stream_whole_files(self, site_id: int) -> DataFrame:
        """Stream new files from the landing zone in the same format as `whole_files`."""
        return self._whole(
            self.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES), site_id
        )

    def _whole(
        self, reader: DataFrameReader | DataStreamReader, site_id: int
    ) -> DataFrame:
        reader = (
            reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return reader.load(self.root.path).select(
            F.substring_index("path", "/", -3).alias("file_path"),
            F.lit(site_id).cast("bigint").alias("site_id"),
            F.element_at(F.split("path", "/"), -3).alias("feed"),
            F.col("modificationTime").alias("modified_at"),
            F.col("content").cast("string").alias("csv_text"),
        )

    def _typed(
        self,
        reader: DataFrameReader | DataStreamReader,
        feed: Feed,
        paths: list[str] | str,
    ) -> DataFrame:
        raw_schema = ", ".join(
            f"{name} string"
            for name in [*feed.header.split(","), _CORRUPT_RECORD_COLUMN]
        )
        raw_df = (
            reader.schema(raw_schema)
            .options(**_CSV_OPTIONS, multiLine=self.multiline)
            .csv(paths)
        )
        parse_failed = reduce(
            or_,
            [
                (F.col(field.heading) != "") & _parse_field(field).isNull()
                for field in feed.fields
            ],
        )
        # Spark only validates the field count when every column is read. Rebuilding the line prevents column pruning.
        csv_line = F.to_csv(F.struct(*feed.header.split(",")), _VERBATIM_CSV_OPTIONS)
        reject_text = F.coalesce(_CORRUPT_RECORD_COLUMN, F.when(parse_failed, csv_line))
        path = F.url_decode(
            F.replace(
                F.substring_index("_metadata.file_path", "/", -3),
                F.lit("+"),
                F.lit("%2B"),
            )
        )
        cause = F.when(F.col(_CORRUPT_RECORD_COLUMN).isNull(), BAD_VALUE).otherwise(
            BAD_SHAPE
        )
        reject = F.struct(
            path.alias("file_path"), cause.alias("cause"), reject_text.alias("text")
        )
        return raw_df.select(
            "_metadata.file_name",
            F.col("_metadata.file_block_start").alias("row_id"),
            F.regexp_extract("_metadata.file_path", _DATED_FILE_PATTERN, 1)
            .try_cast("date")
            .alias("file_date"),
            *[_parse_field(field).alias(field.column) for field in feed.fields],
            F.when(F.length(reject_text) >= 0, reject).alias("reject"),
        )


def filter_valid_lines(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reject").isNull()).drop("reject")


def add_arrival_sort_key(df: DataFrame) -> DataFrame:
    """Convert `row_id` from a position within a file to a composite sort key, led by `file_name` if present.

    Ties are broken by read order.
    """
    file_name = (
        F.col("file_name")
        if "file_name" in df.columns
        else F.lit("").alias("file_name")
    )
    sort_key = F.struct(
        file_name,
        F.col("row_id").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    return df.withColumn("row_id", sort_key).drop("file_name")


def _parse_field(field: Field) -> Column:
    raw_value = F.col(field.heading)
    # A plain cast would parse a truncated date as the first day of its month or year.
    value = (
        F.when(raw_value.rlike(_FULL_DATE_PATTERN), raw_value)
        if field.data_type == "date"
        else raw_value
    )
    return value.try_cast(field.data_type)


def _parse_file_date(path: str) -> date | None:
    match = re.search(_DATED_FILE_PATTERN, path)
    if not match:
        return None
    return (
        date(int(match[1]), 1, 1)
        if match[1].isdigit()
        else date.fromisoformat(match[1])
    )
