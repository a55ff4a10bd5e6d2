"""A Parquet table with a small set of idempotent write operations.

Parquet has no MERGE, and Spark's overwrite deletes the old files before the new ones are in place. Changes to existing
rows are therefore written to a staging directory and recorded in the table's journal before being copied into the
table. If a job fails after the journal entry, the next job completes the copy; if it fails before, the table is
unchanged. The entry can include checkpoint marks, such as the last applied batch ID, which commit with the data.

A table supports one writer at a time. A writer that finds another's journal entry aborts before overwriting any data.
"""

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewhouse.files import VISIBLE_FILE_GLOB, HadoopDirectory
from crewhouse.functions import text
from crewhouse.session import cached
from crewhouse.sources.extracts import BATCH_BYTES
from crewhouse.warehouse.journal import Journal, Marks
from crewhouse.warehouse.layout import Layout

type Partitions = Sequence[str] | None


class DerivedPartition(NamedTuple):
    """A partition column computed from the table's other columns."""

    name: str
    data_type: str
    value: Callable[[Layout], Column]


@dataclass(frozen=True)
class TableSpec:
    """A table definition. In `views`, `{table}` is a placeholder for the table's catalog name.

    Columns in `looked_up_by` get Bloom filters, so point lookups can skip non-matching row groups. A table with
    `changes_often` set is stored as a `KeyedTable`. Columns in `word_arrays` must hold tokens as produced by
    `text.words`, so that each array can be serialized to a single string for the shuffle and sort before a write.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str | DerivedPartition, ...] = ()
    sort_by: tuple[str, ...] = ()
    views: Mapping[str, str] = field(default_factory=dict)
    looked_up_by: tuple[str, ...] = ()
    changes_often: bool = False
    word_arrays: tuple[str, ...] = ()


class _Replacement(NamedTuple):
    """The result of `replace`: the observed row count (`written`) and the untouched partitions (`kept`)."""

    written: Observation
    kept: Sequence[str] = ()


class Table:
    """A stored table. Partitions are named by their folders, as in `leave_year=2024/leave_month=3`."""

    def __init__(
        self, spec: TableSpec, root: HadoopDirectory, database: str, layout: Layout
    ):
        self.spec = spec
        self.spark = root.spark
        self.name = f"{database}.{spec.name}"
        self.folder = root / spec.name
        self._journal = Journal(root / "_journal" / spec.name)
        derived_columns = [
            part for part in spec.partition_by if isinstance(part, DerivedPartition)
        ]
        self._derived = {
            part.name: part.value(layout).cast(part.data_type)
            for part in derived_columns
        }
        self._partition_columns = [
            getattr(part, "name", part) for part in spec.partition_by
        ]
        self._ddl = ", ".join(
            [
                spec.schema,
                *[f"{part.name} {part.data_type}" for part in derived_columns],
            ]
        )
        self._schema = StructType.fromDDL(spec.schema)
        self.columns = self._schema.names
        self._published: set[str] = set()
        self._replacement: _Replacement | None = None
        self._create(database)

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current rows from the given partitions, or from the whole table by default."""
        return self.scan(partitions).select(self.columns)

    def scan(self, partitions: Partitions = None) -> DataFrame:
        """Like `read`, but include the derived partition columns to allow partition pruning."""
        if partitions is None:
            folders = [self.folder] if self.has_files() else []
        else:
            folders = [
                self.folder / name
                for name in sorted(set(partitions) & set(self.partitions()))
            ]
        if not folders:
            return self.spark.read.schema(self._ddl).parquet().limit(0)
        reader = self.spark.read.schema(self._ddl).option("basePath", self.folder.path)
        return reader.parquet(*[folder.path for folder in folders])

    def stream(self) -> DataFrame:
        """Read the table as a file stream. Compaction causes rows to be emitted again."""
        reader = self.spark.readStream.schema(self._ddl).option(
            "maxBytesPerTrigger", BATCH_BYTES
        )
        return reader.parquet(self.folder.path).select(self.columns)

    def count(self) -> int:
        """Return the row count as seen by this writer. Right after `replace`, only untouched partitions are scanned."""
        if self._replacement is None:
            return self.read().count()
        observation, untouched_partitions = self._replacement
        return observation.get["rows"] + (
            self.read(untouched_partitions).count() if untouched_partitions else 0
        )

    def has_files(self) -> bool:
        return self.folder.has_content()

    def partitions(self) -> list[str]:
        return self._partitions_in(self.folder)

    def partitions_except(self, names: Sequence[str]) -> list[str]:
        return sorted(set(self.partitions()) - set(names))

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the partitions that the rows of `df` belong to, or None (the whole table) if it is unpartitioned."""
        if not self._partition_columns:
            return None
        return [row.folder for row in self._per_partition(df)]

    def mark(self, name: str) -> str | int | list[int] | None:
        return self._journal.read()["marks"].get(name)

    def has_marks(self, marks: Marks) -> bool:
        return marks.items() <= self._journal.read()["marks"].items()

    def set_marks(self, marks: Marks) -> None:
        self._journal.update(marks)

    def append(self, df: DataFrame, observation: Observation | None = None) -> None:
        """Append rows, recording the row count in `observation` if provided."""
        self._replacement = None
        self._writer(self._arranged(df, observation)).mode("append").parquet(
            self.folder.path
        )
        self._publish_partitions()

    def fill(self, partition: str, df: DataFrame) -> None:
        """Overwrite one partition without staging. This is safe only if the partition has no concurrent readers."""
        self._replacement = None
        data_schema = StructType(
            [
                column
                for column in self._schema
                if column.name not in self._partition_columns
            ]
        )
        isolate_staging_dir(df.to(data_schema).write).mode("overwrite").parquet(
            (self.folder / partition).path
        )
        self._publish_partitions()

    def append_missing(self, df: DataFrame) -> Partitions:
        """Append the rows whose key is not in the table yet, and return the partitions that `df` covers.

        A key must always map to the same partition, and its first column must not be null. The lookup is limited to
        those partitions and to that column's per-partition min/max ranges in `df`, so a small batch scans little data.
        """
        if not self.has_files():
            self.append(df)
            return None
        with cached(df):
            first_key, *other_keys = self.spec.key
            key_ranges = self._per_partition(
                df, F.min(first_key).alias("lowest"), F.max(first_key).alias("highest")
            )
            if not key_ranges:
                return []
            affected_partitions = (
                [key_range.folder for key_range in key_ranges]
                if self._partition_columns
                else None
            )
            target_df = self.read(affected_partitions).filter(
                _in_any_range(F.col(first_key), key_ranges)
            )
            join_condition = [
                df[first_key] == target_df[first_key],
                *[df[key].eqNullSafe(target_df[key]) for key in other_keys],
            ]
            self.append(df.join(target_df, join_condition, "left_anti"))
            return affected_partitions

    def replace(
        self, df: DataFrame, partitions: Partitions = None, marks: Marks | None = None
    ) -> None:
        """Overwrite the table, or the given partitions, with `df`, which may be derived from the table itself."""
        if partitions is not None and not partitions:
            self.set_marks(marks or {})
        elif self.has_files():
            self._swap(df, partitions, marks)
        else:
            observation = Observation()
            self._journal.update(unfinished={"work": None, "partitions": None})
            self.append(df, observation)
            self._journal.update(marks, unfinished=None)
            self._replacement = _Replacement(observation)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: Marks | None = None,
    ) -> Partitions:
        """Overwrite the affected partitions with `merge_fn(target_df, changes_df)` and return their names."""
        if not self.has_files():
            self.replace(merge_fn(self.read(), changes_df), marks=marks)
            return None
        with cached(changes_df):
            affected_partitions = self.partitions_of(changes_df)
            self.replace(
                merge_fn(self.read(affected_partitions), changes_df),
                affected_partitions,
                marks,
            )
            return affected_partitions

    def compact(self, partitions: Partitions = None) -> None:
        """Compact the small files produced by frequent appends."""
        self.replace(self.read(partitions), partitions)

    def is_changing(self) -> bool:
        return bool(self._journal.read().get("unfinished"))

    def take_over(self) -> None:
        """Take write ownership, then complete a pending journaled change or roll back an interrupted initial write."""
        self._replacement = None
        pending_change = self._journal.take_over().get("unfinished")
        if not pending_change:
            return
        if pending_change["work"]:
            self._copy_in(
                self._journal.folder / pending_change["work"],
                pending_change["partitions"],
            )
        else:
            self._swap(self.read([]), None, None)

    def _swap(self, df: DataFrame, partitions: Partitions, marks: Marks | None) -> None:
        observation = Observation()
        with self._journal.folder.work_folder() as staging_dir:
            self._writer(self._arranged(df, observation)).parquet(staging_dir.path)
            self._journal.update(
                marks, unfinished={"work": staging_dir.name, "partitions": partitions}
            )
            self._copy_in(staging_dir, partitions)
            untouched_partitions = (
                []
                if partitions is None
                else self.partitions_except(
                    [*partitions, *self._partitions_in(staging_dir)]
                )
            )
            self._replacement = _Replacement(observation, untouched_partitions)

    def _copy_in(self, staging_dir: HadoopDirectory, partitions: Partitions) -> None:
        staged_df = self._sorted(
            self.spark.read.schema(self._ddl).parquet(staging_dir.path)
        )
        self._writer(staged_df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.folder.path)
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear them explicitly.
        stale_partitions = set(self.partitions()) - set(
            self._partitions_in(staging_dir)
        )
        for name in (
            stale_partitions
            if partitions is None
            else stale_partitions.intersection(partitions)
        ):
            self.fill(name, self.scan([]))
        self._publish_partitions()
        self._journal.update(unfinished=None)

    def _per_partition(self, df: DataFrame, *aggregates: Column) -> list[Row]:
        """Collect one row per table partition in `df`, with its path (`folder`) and the given aggregates."""
        path_parts = [
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self._partition_columns
        ]
        stats_df = (
            df.withColumns(self._derived)
            .groupBy(self._partition_columns)
            .agg(F.count("*").alias("n"), *aggregates)
        )
        return (
            stats_df.filter(F.col("n") > 0)
            .withColumn("folder", F.concat_ws("/", *path_parts))
            .collect()
        )

    def _arranged(self, df: DataFrame, observation: Observation | None) -> DataFrame:
        """Conform `df` to the schema, rebalance by partition columns and sort. Spark splits skewed partitions."""
        df = df.to(self._schema)
        for name in self.spec.word_arrays:
            df = df.withColumn(name, text.join_words(name))
        if self._partition_columns:
            df = df.withColumns(self._derived).hint(
                "rebalance", *self._partition_columns
            )
        if observation is not None:
            # Observe after the last shuffle, or rows from retried tasks may be counted twice.
            df = df.observe(observation, F.count("*").alias("rows"))
        df = self._sorted(df)
        for name in self.spec.word_arrays:
            df = df.withColumn(name, text.words(name))
        return df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(*self._partition_columns, *self.spec.sort_by)
            if self.spec.sort_by
            else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{name}": True
            for name in self.spec.looked_up_by
        }
        return (
            isolate_staging_dir(df.write)
            .options(**bloom_filter_options)
            .partitionBy(self._partition_columns)
        )

    def _partitions_in(self, folder: HadoopDirectory) -> list[str]:
        return (
            folder.glob("/".join([VISIBLE_FILE_GLOB] * len(self._partition_columns)))
            if self._partition_columns
            else []
        )

    def _create(self, database: str) -> None:
        self.folder.create()
        partition_by_clause = (
            f"PARTITIONED BY ({', '.join(self._partition_columns)})"
            if self._partition_columns
            else ""
        )
        storage_clause = f"USING parquet {partition_by_clause} LOCATION {quote_sql_string(self.folder.uri)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._ddl}) {storage_clause}"
        )
        for view, query in self.spec.views.items():
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {database}.{view} AS {query.format(table=self.name)}"
            )
        self._publish_partitions()

    def _publish_partitions(self) -> None:
        """Register new partitions in the catalog and refresh the table so that readers see new files."""
        new_partitions = set(self.partitions()) - self._published
        if new_partitions:
            clauses = " ".join(_partition_clause(name) for name in new_partitions)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
            self._published |= new_partitions
        self.spark.catalog.refreshTable(self.name)


def isolate_staging_dir(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a write to use its own output committer staging directory.

    By default, all writes to a path share one, so a job's commit would include files left behind by a killed job.
    """
    return writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))


def quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_any_range(column: Column, key_ranges: Sequence[Row]) -> Column:
    """Build a predicate testing whether `column` is in any [`lowest`, `highest`] range, merging overlapping ranges."""
    merged_ranges = []
    for lower, upper in sorted(
        (key_range.lowest, key_range.highest) for key_range in key_ranges
    ):
        if merged_ranges and lower <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], upper)
        else:
            merged_ranges.append([lower, upper])
    predicates = [column.between(*bounds) for bounds in merged_ranges]
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return predicates[0]


def _partition_clause(partition_path: str) -> str:
    parts = (part.split("=") for part in partition_path.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {quote_sql_string(value)}' for column, value in parts)})"
