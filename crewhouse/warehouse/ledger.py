"""The run ledger: an audit log with one record per table load attempt and one row per ingested file."""

import json
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.files import HadoopDirectory
from crewhouse.operators.runs import (
    FAILED,
    FIRST_LOAD,
    INCREMENTAL,
    SUCCESS,
    has_been_loaded,
    get_loaded_files,
)
from crewhouse.sources.extracts import SCHEMAS

LEDGER_SCHEMA = (
    SCHEMAS["run_ledger"]
    + ", run_date date, file_count bigint, row_count bigint, bad_lines bigint"
)

_RUN_COLUMNS = ("run_id", "site_id", "table_name", "executed_at", "status")
_ENCODED_COMMA = "%2C"


@dataclass(frozen=True)
class LastRun:
    """The latest run record for a table. The defaults mean that no run has been recorded."""

    run_id: int = 0
    run_date: date | None = None
    status: str | None = None
    script_type: str | None = None

    @property
    def next_mode(self) -> str:
        return (
            INCREMENTAL
            if has_been_loaded(self.status, self.script_type)
            else FIRST_LOAD
        )

    def succeeded_on(self, run_date: date) -> bool:
        return self.status == SUCCESS and self.run_date == run_date

    def succeeded_since(self, run_date: date) -> bool:
        return self.status == SUCCESS and self.run_date >= run_date


@dataclass
class RunAttempt:
    """The loaded files and metrics to record if the run succeeds."""

    files: list[str] = field(default_factory=list)
    row_count: int | None = None
    bad_lines: int | None = None


class Ledger:
    """Stores each attempt as one JSON Lines file: the run record, followed by one line per loaded file.

    Using a single file commits both atomically. Writes need no executor, so cluster failures are still recorded.
    """

    def __init__(self, folder: HadoopDirectory, site_id: int):
        self.folder = folder
        self.site_id = site_id

    def records(self, table_name: str | None = None) -> DataFrame:
        """Return one row per run attempt."""
        return (
            self._lines(table_name)
            .filter(F.col("script_name").isNotNull())
            .drop("file_processed")
        )

    def processed_files(self, table_name: str | None = None) -> DataFrame:
        """Return each `file_processed`, encoded as in `encode_file_name`, with the run that loaded it."""
        return (
            self._lines(table_name)
            .filter(F.col("file_processed") != "")
            .select(*_RUN_COLUMNS, "file_processed")
        )

    def last_run(self, table_name: str) -> LastRun:
        table_dir = self.folder / table_name
        latest_file = max(table_dir.glob("[0-9]*.json"), default=None)
        if latest_file is None:
            return LastRun()
        record = json.loads(table_dir.read_first_line(latest_file))
        run_date = date.fromisoformat(record["run_date"])
        return LastRun(
            record["run_id"], run_date, record["status"], record["script_type"]
        )

    def unprocessed(self, table_name: str, files: list[str]) -> list[str]:
        """Return the subset of `files` that no successful run has loaded into the table."""
        files_df = self.folder.spark.createDataFrame(
            pa.table({"file_path": pa.array(files, pa.string())})
        )
        loaded_df = get_loaded_files(self.processed_files(table_name))
        pending_df = files_df.join(
            loaded_df, encode_file_name("file_path") == loaded_df.file_name, "left_anti"
        )
        return sorted(row.file_path for row in pending_df.collect())

    @contextmanager
    def attempt(
        self, table_name: str, script_name: str, script_type: str, run_date: date
    ) -> Iterator[RunAttempt]:
        """Record the outcome of the `with` block as Success or Failed, re-raising any exception."""
        run_metadata = {
            "script_name": script_name,
            "script_type": script_type,
            "run_date": run_date.isoformat(),
        }
        attempt = RunAttempt()
        try:
            yield attempt
        except Exception as error:
            self._add(
                table_name,
                [],
                **run_metadata,
                status=FAILED,
                details=f"{type(error).__name__}: {error}",
            )
            raise
        metrics = {"row_count": attempt.row_count, "bad_lines": attempt.bad_lines}
        self._add(table_name, attempt.files, **run_metadata, status=SUCCESS, **metrics)

    def _lines(self, table_name: str | None) -> DataFrame:
        folder = self.folder / table_name if table_name else self.folder
        reader = folder.spark.read.schema(LEDGER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.json([folder.path] if folder.exists() else [])

    def _add(self, table_name: str, files: Sequence[str], **values) -> None:
        """Write a run record. Run IDs are time-based, but increase per table even if the clock moves backwards."""
        run_id = max(time.time_ns(), self.last_run(table_name).run_id + 1)
        record = {
            "run_id": run_id,
            "site_id": self.site_id,
            "table_name": table_name,
            **values,
        }
        record |= {
            "executed_at": datetime.now(UTC).isoformat(),
            "file_count": len(files),
        }
        run_metadata = {column: record[column] for column in _RUN_COLUMNS}
        lines = [
            record,
            *[
                run_metadata | {"file_processed": name.replace(",", _ENCODED_COMMA)}
                for name in files
            ],
        ]
        (self.folder / table_name).add_text(
            f"{run_id:020}.json", "\n".join(map(json.dumps, lines))
        )


def encode_file_name(file_path: Column | str) -> Column:
    """Percent-encode commas in a file path, because branch site ledgers use commas to delimit file names."""
    return F.replace(file_path, F.lit(","), F.lit(_ENCODED_COMMA))
