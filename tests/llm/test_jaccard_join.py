import itertools
import random

import duckdb
import pytest

from crewhouse.llm import jaccard_join
from crewhouse.llm.jaccard_join import (
    find_document_components,
    drop_near_duplicates,
    find_similar_documents,
)
from crewhouse.llm.queries import near_duplicate_components
from crewhouse.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from tests.llm.support import make_documents_df, make_edge_case_rows, split, words
from tests.support import assert_results_equal, data_dir, collect_sorted_rows


def shingles(text, width):
    tokens = split(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_join(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    pairs = [
        (a, b)
        for a, b in itertools.permutations(range(len(rows)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    component_ids = [doc_id for doc_id, _ in rows]
    while any(component_ids[a] != component_ids[b] for a, b in pairs):
        for a, b in pairs:
            component_ids[a] = min(component_ids[a], component_ids[b])
    return sorted(
        (rows[n][0], len(sets[n]), component_ids[n], sum(a == n for a, _ in pairs))
        for n in range(len(rows))
    )


def make_near_duplicate_corpus():
    """Build a corpus of edit chains, a dense cluster, exact duplicates, boilerplate and short low-vocabulary texts."""
    rng, texts = random.Random(1), []
    for length in (6, 12, 30, 80, 300):
        current = words(rng, length)
        for _ in range(15):
            pos = rng.randrange(len(current))
            current = (
                current[:pos]
                + words(rng, rng.randint(1, 2))
                + current[pos + rng.randint(0, 2) :]
            )
            texts += [current] * rng.choice([1, 1, 3])
    base = words(rng, 100)
    boilerplate = words(rng, 40)
    texts += [
        [word if rng.random() > 0.015 else "other" for word in base] for _ in range(100)
    ]
    texts += [boilerplate + words(rng, rng.randint(0, 12)) for _ in range(40)]
    texts += [rng.choices(["a", "B", "b", "c"], k=rng.randint(1, 9)) for _ in range(80)]
    rng.shuffle(texts)
    return [
        (i - 50, " ".join(text)) for i, text in enumerate(texts)
    ] + make_edge_case_rows(2**40)


@pytest.mark.parametrize(
    "width, percent, block_sets", [(4, 85, 8), (5, 80, 256), (1, 50, 16), (2, 100, 4)]
)
def test_links_and_components_match_brute_force(spark, width, percent, block_sets):
    rows = make_near_duplicate_corpus()
    result = find_similar_documents(
        make_documents_df(spark, rows), width, percent, block_sets
    )
    assert collect_sorted_rows(result) == brute_force_jaccard_join(rows, width, percent)


def test_find_document_components_matches_brute_force(spark):
    rows = make_near_duplicate_corpus()
    result = find_document_components(
        make_documents_df(spark, rows), 4, 85, block_sets=2
    )
    assert collect_sorted_rows(result) == [
        row[:3] for row in brute_force_jaccard_join(rows, 4, 85)
    ]


def test_components_limit_block_replication_for_large_cluster(spark, monkeypatch):
    base = " ".join(words(random.Random(2), 200))
    row_counts = []
    block_pairs = jaccard_join._block_pairs

    def block_pairs_spy(*args):
        pairs = block_pairs(*args)
        row_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_block_pairs", block_pairs_spy)
    docs = make_documents_df(spark, [(i, f"{base} ending{i}") for i in range(1_600)])
    assert (
        collect_sorted_rows(
            find_document_components(docs, block_sets=16), "component_id"
        )
        == [(0,)] * 1_600
    )
    # Verifying all pairs would replicate each shingle set to 100 blocks.
    assert sum(row_counts) < 5 * 1_600


def test_deduplication_threshold_is_inclusive_and_keeps_lowest_id(spark):
    tokens = [f"w{i}" for i in range(24)]
    # Document 3 has 20 shingles; document 2 shares the first 16 and document 1 the last 15.
    rows = [
        (3, tokens),
        (2, tokens[:20]),
        (1, tokens[5:]),
        (4, []),
        (5, []),
        (None, tokens),
    ]
    docs = make_documents_df(
        spark, [(doc_id, " ".join(doc_tokens)) for doc_id, doc_tokens in rows]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (None,),
    ]


def test_empty_table(spark):
    assert (
        collect_sorted_rows(find_similar_documents(make_documents_df(spark, []))) == []
    )
    assert (
        collect_sorted_rows(find_document_components(make_documents_df(spark, [])))
        == []
    )


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_results_equal(
            near_duplicate_components(spark, input_dir),
            connection.sql(NEAR_DUPLICATE_COMPONENTS).to_arrow_table(),
        )
