"""An optional relational database that holds table replicas for downstream systems."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database. `options` holds Spark JDBC options, such as `user` and `password`, and is omitted from the repr."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read a full table over parallel connections, range-partitioned by a numeric key."""
        min_key, max_key = (
            self._reader(spark, table).load().agg(F.min(key), F.max(key)).first()
        )
        return self._read_range(spark, table, key, min_key or 0, max_key or 0)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, truncating rather than dropping it to preserve its keys, defaults and grants."""
        self._write(table, df, "overwrite")

    def append_missing(self, table: str, df: DataFrame, key: str) -> None:
        """Append only rows whose numeric key is not already in the table, making batch retries idempotent."""
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return
        # Appending an empty DataFrame creates the table if it does not exist.
        self._write(table, df.limit(0), "append")
        existing_keys_df = self._read_range(
            df.sparkSession, table, key, min_key, max_key
        ).select(key)
        self._write(table, df.join(existing_keys_df, key, "left_anti"), "append")

    def _read_range(
        self, spark: SparkSession, table: str, key: str, min_key: int, max_key: int
    ) -> DataFrame:
        options = {
            "partitionColumn": key,
            "lowerBound": min_key,
            "upperBound": max_key,
            "numPartitions": self.connections,
        }
        return (
            self._reader(spark, table)
            .options(**options)
            .load()
            .filter(F.col(key).between(min_key, max_key))
        )

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=self.url, dbtable=table, **self.options
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        properties = {
            "truncate": "true",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode, properties)
