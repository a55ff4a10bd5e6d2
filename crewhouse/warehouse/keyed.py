"""A merge-on-read table with one row per key, designed for frequent small upserts and concurrent reads.

Data visible to readers is never overwritten. Each write stores only its own rows in an unused partition (a *slot*),
then marks that slot as live in a single journal commit. A view resolves the latest row per key, so readers see the
snapshot from either before or after the write. Slots retired by a rewrite are retained until the next one, then reused.
"""

import itertools
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from crewhouse.files import HadoopDirectory
from crewhouse.operators.groups import upsert
from crewhouse.session import cached
from crewhouse.warehouse.journal import Marks
from crewhouse.warehouse.layout import Layout
from crewhouse.warehouse.table import Table, TableSpec

# Once this many delta slots are live, they are merged into one to limit read amplification between full compactions.
MOST_CHANGES = 64


class KeyedTable:
    """Stores rows in the `<name>_changes` table and exposes the latest row per key through the `<name>` view."""

    def __init__(
        self, spec: TableSpec, root: HadoopDirectory, database: str, layout: Layout
    ):
        self.spec = spec
        self.spark = root.spark
        self.name = f"{database}.{spec.name}"
        changes_spec = replace(
            spec,
            name=f"{spec.name}_changes",
            schema=f"{spec.schema}, slot int",
            partition_by=("slot",),
        )
        self.slots = Table(replace(changes_spec, views={}), root, database, layout)
        self.mark, self.has_marks, self.set_marks = (
            self.slots.mark,
            self.slots.has_marks,
            self.slots.set_marks,
        )
        self._published: list[int] | None = None
        if not self.spark.catalog.tableExists(self.name):
            self._publish()
            for view, query in spec.views.items():
                self.spark.sql(
                    f"CREATE VIEW IF NOT EXISTS {database}.{view} AS {query.format(table=self.name)}"
                )

    @property
    def version(self) -> int:
        """The number of writes committed to the table."""
        return self.mark("version") or 0

    def read(self) -> DataFrame:
        return self._read(self._listed("live"))

    def count(self) -> int:
        return self.read().count()

    def replace(self, rows: DataFrame, marks: Marks | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._add(rows, [], marks)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: Marks | None = None,
    ) -> None:
        """Upsert `merge_fn(existing_df, updates_df)`, where `existing_df` holds only stored rows with matching keys."""
        live_slots = self._listed("live")
        if not live_slots:
            self.replace(merge_fn(self.read(), updates_df), marks)
            return
        with cached(updates_df):
            if updates_df.isEmpty():
                self.set_marks(marks or {})
                return
            key = list(self.spec.key)
            rows = merge_fn(
                self._read(live_slots).join(
                    updates_df.select(key).distinct(), key, "left_semi"
                ),
                updates_df,
            )
            if len(live_slots) > MOST_CHANGES:
                rows, live_slots = (
                    upsert(self._read(live_slots[1:]), rows, key),
                    live_slots[:1],
                )
            self._add(rows, live_slots, marks)

    def compact(self) -> None:
        """Compact the base and all deltas into a new base slot."""
        self.replace(self.read())

    def is_changing(self) -> bool:
        return False

    def take_over(self) -> None:
        """Become the table's writer and refresh the view, in case the previous writer stopped before publishing it."""
        self.slots.take_over()
        self._publish()

    def _add(
        self, rows: DataFrame, retained_slots: list[int], marks: Marks | None
    ) -> None:
        live_slots = self._listed("live")
        used_slots = {*live_slots, *self._listed("retired"), *self._listed("reserved")}
        slot = next(
            slot_id for slot_id in itertools.count() if slot_id not in used_slots
        )
        self.set_marks({"reserved": [slot]})
        self.slots.fill(f"slot={slot}", rows)
        retired = [
            slot_id for slot_id in live_slots if slot_id not in retained_slots
        ] or self._listed("retired")
        self.set_marks(
            {
                **(marks or {}),
                "live": [*retained_slots, slot],
                "retired": retired,
                "version": self.version + 1,
            }
        )
        self._publish()

    def _listed(self, name: str) -> list[int]:
        return self.mark(name) or []

    def _read(self, slots: list[int]) -> DataFrame:
        rows = self.slots.scan([f"slot={slot}" for slot in slots])
        return (
            self.spark.sql(self._latest_rows(slots), rows=rows)
            if slots[1:]
            else rows.drop("slot")
        )

    def _latest_rows(self, slots: list[int]) -> str:
        """Build SQL for the latest row per key in `{rows}`. The large first slot is only anti-joined, not ranked."""
        base_sql = f"SELECT * EXCEPT (slot) FROM {{rows}} WHERE slot = {slots[0] if slots else 'NULL'}"
        if not slots[1:]:
            return base_sql
        key = ", ".join(self.spec.key)
        delta_slots = ", ".join(map(str, slots[1:]))
        rank_sql = f"row_number() OVER (PARTITION BY {key} ORDER BY array_position(array({delta_slots}), slot) DESC)"
        deltas_sql = (
            f"SELECT *, {rank_sql} AS age FROM {{rows}} WHERE slot IN ({delta_slots})"
        )
        latest_sql = f"SELECT * EXCEPT (slot, age) FROM ({deltas_sql}) WHERE age = 1"
        return f"SELECT * FROM ({base_sql}) LEFT ANTI JOIN ({deltas_sql}) USING ({key}) UNION ALL {latest_sql}"

    def _publish(self) -> None:
        live_slots = self._listed("live")
        if live_slots != self._published:
            query = self._latest_rows(live_slots).format(rows=self.slots.name)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")
            self._published = live_slots
