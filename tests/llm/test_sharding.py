import bisect
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crewhouse.llm.sharding import assign_shards, find_range_index, write_shards
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "splitters", [[], [3], [-2, 0, 1, 4], [-(2**63), 1, 2, 3, 5, 6, 2**63 - 1]]
)
def test_find_range_index_matches_bisect_left(spark, splitters):
    actual = collect_sorted_rows(
        spark.range(-3, 8).select("id", find_range_index(F.col("id"), splitters))
    )
    assert actual == [(key, bisect.bisect_left(splitters, key)) for key in range(-3, 8)]


def test_shards_are_balanced_with_skewed_key(spark):
    rng = random.Random(17)
    rows = [
        (n, "hot" * 40 if n % 3 == 0 else f"{n} " + "é" * int(rng.expovariate(1 / 40)))
        for n in range(30_000)
    ]
    docs = make_documents_df(spark, rows)
    assigned = assign_shards(docs, 8, F.col("text"))
    actual = collect_sorted_rows(assigned)
    sizes = Counter()
    slots = defaultdict(list)
    for row, (doc_id, size, shard, slot, text) in zip(rows, actual, strict=True):
        assert row == (doc_id, text) and size == len(text.encode()) + 16
        sizes[shard] += size
        slots[shard].append(slot)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.03 * min(
        sizes.values()
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert (
        collect_sorted_rows(assign_shards(docs.repartition(7), 8, F.col("text")))
        == actual
    )
    assert "Python" not in get_executed_plan(assigned)


@pytest.mark.parametrize("hot_id", [None, -1])
def test_shards_are_balanced_with_skewed_duplicate_rows(spark, hot_id):
    rows = [
        (hot_id, "hot" * 20) if n % 3 == 0 else (n, f"{n} " * 10) for n in range(12_000)
    ]
    actual = collect_sorted_rows(
        assign_shards(make_documents_df(spark, rows), 8, F.col("text"))
    )
    assert Counter((doc_id, text) for doc_id, *_, text in actual) == Counter(rows)
    by_shard = [
        [(slot, size) for _, size, row_shard, slot, _ in actual if row_shard == shard]
        for shard in range(8)
    ]
    sizes = [sum(size for _, size in shard_rows) for shard_rows in by_shard]
    assert max(sizes) < 1.03 * min(sizes)
    assert all(
        sorted(slot for slot, _ in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in by_shard
    )


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [*make_edge_case_rows(0), (None, "no id")]
    write_shards(make_documents_df(spark, rows), 3, str(tmp_path / "shards"))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards")).select("document.*"),
            "doc_id",
            "text",
        )
        == rows
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        [slots] = [
            pq.read_table(file)["slot"].to_pylist()
            for file in shard_dir.glob("*.parquet")
        ]
        assert slots == list(range(len(slots)))


def test_null_text_and_empty_table(spark):
    assert collect_sorted_rows(
        assign_shards(make_documents_df(spark, [(1, None)]), 1, F.lit(0))
    ) == [(1, 16, 0, 0, 0)]
    assert (
        collect_sorted_rows(assign_shards(make_documents_df(spark, []), 40, F.lit(0)))
        == []
    )
