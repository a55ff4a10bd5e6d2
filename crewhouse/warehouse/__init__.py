"""The storage layer: a directory of Parquet tables registered in the Spark catalog, and the run ledger."""

from crewhouse.warehouse.jdbc import JdbcDatabase
from crewhouse.warehouse.keyed import KeyedTable
from crewhouse.warehouse.layout import Layout
from crewhouse.warehouse.table import Table, TableSpec
from crewhouse.warehouse.warehouse import Warehouse

__all__ = ["JdbcDatabase", "KeyedTable", "Layout", "Table", "TableSpec", "Warehouse"]
