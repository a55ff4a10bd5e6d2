"""The warehouse: a directory of tables with their catalog database and run ledger."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewhouse.errors import NotReady
from crewhouse.files import HadoopDirectory
from crewhouse.operators.runs import FIRST_LOAD
from crewhouse.session import limit_listing_tasks, create_scratch_folder
from crewhouse.warehouse.keyed import KeyedTable
from crewhouse.warehouse.layout import COARSE, Layout
from crewhouse.warehouse.ledger import Ledger
from crewhouse.warehouse.table import Table, TableSpec, quote_sql_string

_LAYOUT_FILE = "_layout.json"


class Warehouse:
    """Opens the warehouse at `root`, initializing it if needed. An existing warehouse keeps its original layout."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "workforce",
        site_id: int = 0,
        layout: Layout = COARSE,
    ):
        limit_listing_tasks(spark)
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        self.database = database
        self.ledger = Ledger(self.root / "run_ledger", site_id)
        if not self.root.glob(_LAYOUT_FILE):
            self.root.add_text(_LAYOUT_FILE, json.dumps(asdict(layout)))
        self.layout = Layout(**json.loads(self.root.read_text(_LAYOUT_FILE)))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_sql_string(self.root.uri)}"
        )
        self._tables: dict[str, Table | KeyedTable] = {}
        self._opening = threading.Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared cluster storage for the lifetime of the application."""
        root = create_scratch_folder(spark, "warehouse")
        return cls(spark, root.path, database=root.name.replace("-", "_"))

    def table(self, spec: TableSpec) -> Table | KeyedTable:
        """Open a table for writing and recover from any interrupted write."""
        table = self.inspect(spec)
        table.take_over()
        return table

    def inspect(self, spec: TableSpec) -> Table | KeyedTable:
        """Open a table without taking write ownership, creating it and its views if needed."""
        with self._opening:
            if spec.name not in self._tables:
                table_class = KeyedTable if spec.changes_often else Table
                self._tables[spec.name] = table_class(
                    spec, self.root, self.database, self.layout
                )
            return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table. Raises `NotReady` if a write is incomplete, unless `changes_often` is set."""
        table = self.inspect(spec)
        if table.is_changing():
            raise NotReady(f"the job that writes {table.name} has not finished")
        return table.read()

    @contextmanager
    def job(
        self,
        spec: TableSpec,
        script_name: str,
        run_date: date,
        script_type: str = FIRST_LOAD,
    ) -> Iterator[Table | KeyedTable]:
        """Open a table for writing, and record the run and its final row count in the ledger.

        A report that is fully refreshed on every run is always recorded as a first load.
        """
        with self.ledger.attempt(
            spec.name, script_name, script_type, run_date
        ) as attempt:
            table = self.table(spec)
            yield table
            attempt.row_count = table.count()
