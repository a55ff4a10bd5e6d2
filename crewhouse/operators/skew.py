"""Salted joins that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.session import materialize

ROWS_PER_SALT = 128
MOST_SALTS = 16_384
MOST_HOT_KEYS = 50_000


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, each with the number of salt buckets that a join splits it into.

    The keys are broadcast, so they are capped at `MOST_HOT_KEYS`. Any other key is too infrequent to cause real skew.
    """

    salts: DataFrame
    keys: list[str]

    @classmethod
    def by_count(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        count: str,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> HotKeys:
        """Find hot keys from a table with one row per key, whose `count` column holds its approximate row count."""
        hot_keys = (
            counts.filter(F.col(count) > rows_per_salt)
            .orderBy(F.desc(count), *keys)
            .limit(MOST_HOT_KEYS)
        )
        salt_count = F.least(
            F.ceil(F.col(count) / rows_per_salt), F.lit(MOST_SALTS)
        ).cast("int")
        return cls(hot_keys.select(*keys, salt_count.alias("_salts")), list(keys))

    @classmethod
    def among(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
    ) -> HotKeys:
        """Find hot keys by counting `rows` per key, which costs one aggregation."""
        return cls.by_count(
            rows.groupBy(*keys).agg(F.count("*").alias("_rows")),
            keys,
            "_rows",
            rows_per_salt,
        )

    def stored(self) -> HotKeys:
        """Return a materialized copy for reuse in iterative joins."""
        return HotKeys(materialize(self.salts, "hot-keys"), self.keys)

    def dealt(self, rows: DataFrame, hash_col: str, output_col: str) -> DataFrame:
        """Assign each row one of its key's salts by hashing `hash_col`."""
        return self._salted(rows, output_col, F.pmod(F.hash(hash_col), "_salts"))

    def repeated(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Replicate each row once for each of its key's salts."""
        return self._salted(
            rows, output_col, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )

    def join(self, rows: DataFrame, table: DataFrame, hash_col: str) -> DataFrame:
        """Perform a salted inner join of `rows` with a `table` that has few rows per key."""
        salted = self.dealt(rows, hash_col, "_salt")
        replicated = self.repeated(table, "_salt")
        return salted.join(replicated, [*self.keys, "_salt"]).drop("_salt")

    def _salted(self, rows: DataFrame, output_col: str, salt: Column) -> DataFrame:
        with_salt_counts = rows.join(F.broadcast(self.salts), self.keys, "left").fillna(
            1, ["_salts"]
        )
        return with_salt_counts.withColumn(output_col, salt).drop("_salts")


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], count: str, hash_col: str
) -> DataFrame:
    """Join `rows` to a `table` with one row per key, whose `count` column holds the key's approximate row count.

    Rows with a hot key are salted by hashing `hash_col`, and the matching `table` row is replicated for each salt.
    """
    return HotKeys.by_count(table, keys, count).join(rows, table, hash_col)
