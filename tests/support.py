"""Helpers for building test inputs, simulating job crashes and comparing results."""

import itertools
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from crewhouse.operators.lexicon import MAX_INLINE_WORDS, Lexicon, build_word_table
from crewhouse.sources.extracts import SCHEMAS
from crewhouse.sources.feeds import Feed
from crewhouse.sources.landing import Landing
from crewhouse.warehouse import Table, TableSpec, Warehouse
from crewhouse.warehouse.journal import Journal


class Stopped(RuntimeError):
    """Raised to simulate a failure of the machine running a job."""


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_seconds(text: str) -> int:
    return int(utc_datetime(text).timestamp())


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of an extract."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )


def make_topic_record(
    offset: int,
    sent_at: datetime,
    sender: object,
    receiver: object,
    message: str | None,
) -> tuple:
    """Build a chat topic record with a JSON payload."""
    return (
        offset,
        sent_at,
        None,
        json.dumps({"sender": sender, "receiver": receiver, "message": message}),
    )


def make_word_list_rows(vocab: Sequence[str], marked: Sequence[str]) -> list[tuple]:
    return [(1, "vocab", json.dumps(vocab)), (2, "marked", json.dumps(marked))]


def make_lexicon(
    spark: SparkSession,
    vocab: Sequence[str],
    marked: Sequence[str],
    limit: int = MAX_INLINE_WORDS,
) -> Lexicon:
    return Lexicon(
        build_word_table(
            make_df(spark, "word_lists", make_word_list_rows(vocab, marked))
        ),
        limit,
    )


def make_pay_row(
    emp_id: int, salary: int, strikes: int = 0, designation: str = "Clerk"
) -> tuple:
    """Build an internally consistent pay table row using integer arithmetic."""
    salaries = [
        (2 * salary * 9**strike + 10**strike) // (2 * 10**strike)
        for strike in range(10)
    ]
    strike_salaries = [
        salaries[strike] if strike <= strikes else 0 for strike in range(1, 10)
    ]
    return (
        emp_id,
        designation,
        salary,
        "ACTIVE" if strikes < 10 else "INACTIVE",
        salaries[min(strikes, 9)],
        strikes,
        *strike_salaries,
    )


def write_landing_file(
    landing: Landing,
    feed: Feed,
    folder: str,
    *lines: str,
    name: str = "data.csv",
    header: str = "",
) -> None:
    """Write a CSV file to the landing zone."""
    path = Path(landing.root.path, feed.name, folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header or feed.header, *lines]) + "\n")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return a new instance of the same warehouse, as a restarted job would see it."""
    return Warehouse(warehouse.spark, warehouse.root.path, warehouse.database)


@contextmanager
def stopping_at(target: type, method: str, after: int = 0) -> Iterator[None]:
    """Patch a method to run normally for the first `after` calls and raise `Stopped` on all later calls."""
    original = getattr(target, method)
    calls = itertools.count()

    def call_or_crash(*args, **kwargs):
        if next(calls) >= after:
            raise Stopped(method)
        return original(*args, **kwargs)

    with mock.patch.object(target, method, call_or_crash):
        yield


def run_with_crashes(warehouse: Warehouse, job: Callable[[Warehouse], None]) -> None:
    """Retry a job until it succeeds, allowing one more journal update per attempt before injecting a crash."""
    for max_updates in itertools.count():
        try:
            with stopping_at(Journal, "update", max_updates):
                job(reopen_warehouse(warehouse))
        except Stopped:
            continue
        except StreamingQueryException as error:
            assert Stopped.__name__ in str(error)
            continue
        assert max_updates > 0, "the job was never stopped"
        return


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original)


@contextmanager
def partitions_read(spec: TableSpec) -> Iterator[list[str]]:
    """Record every partition scan of a table, including repeats. An unpartitioned table is recorded by name."""
    scanned, original_scan = [], Table.scan

    def scan_spy(table, partitions=None):
        if table.spec == spec:
            scanned.extend(
                (table.partitions() or [spec.name])
                if partitions is None
                else partitions
            )
        return original_scan(table, partitions)

    with mock.patch.object(Table, "scan", scan_spy):
        yield scanned


def list_data_files(folder: str) -> set[str]:
    """Return the relative paths of all Parquet files under a folder. Rewritten files get new names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a directory of extracts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_results_equal(result: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual_table = result.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected_table.schema).simpleString()
    )
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual_table),
        collect_sorted_rows(expected_table),
        strict=True,
    ):
        assert all(
            map(_alike, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _alike(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is None, type(value).__name__, value) for value in floats_last]
