import random

import pytest
from pyspark.sql import functions as F

from crewhouse.llm.fingerprints import (
    TABLE_WIDTH,
    compute_fingerprint,
    diff_fingerprints,
    compute_paragraph_digests,
    diff_versions,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, prose
from tests.support import make_df, collect_sorted_rows


def compare_text_pairs(spark, pairs):
    versions_df = make_df(spark, "old string, new string", pairs).coalesce(1)
    return versions_df.select(
        diff_versions("old", "new"),
        diff_fingerprints(compute_fingerprint("old"), compute_fingerprint("new")),
        compute_paragraph_digests("old"),
        compute_paragraph_digests("new"),
    ).collect()


def test_diff_recovers_exactly_the_changed_paragraphs(spark):
    rng, cases = random.Random(14), []
    for _ in range(300):
        cases.append(
            [
                [f"{rng.random()} é" for _ in range(rng.choice([0, 1, 2, 9, 200]))]
                for _ in range(3)
            ]
        )
    pairs = [
        ("\n".join(shared + removed + removed), "\n\n ".join(added + shared))
        for shared, removed, added in cases
    ]
    results = compare_text_pairs(spark, pairs)
    for (shared, removed, added), (
        text_diff,
        fingerprint_diff,
        old_paragraphs,
        new_paragraphs,
    ) in zip(cases, results, strict=True):
        assert sorted(
            old_paragraphs[digest] for digest in text_diff["removed"]
        ) == sorted(removed)
        assert sorted(
            new_paragraphs[digest] for digest in text_diff["added"]
        ) == sorted(added)
        assert text_diff["likeness"] == pytest.approx(
            len(shared) / len(shared + removed + added)
            if old_paragraphs | new_paragraphs
            else 1
        )
        assert fingerprint_diff == (
            text_diff if text_diff["width"] == TABLE_WIDTH else None
        )
    assert len({text_diff["width"] for text_diff, *_ in results}) > 2


def test_small_edit_to_long_paragraph_fits_default_table_width(spark):
    text = prose(random.Random(15), 60_000)
    [(text_diff, fingerprint_diff, _, new_paragraphs)] = compare_text_pairs(
        spark, [(text, text[:5000] + " INSERTED " + text[5000:])]
    )
    assert text_diff == fingerprint_diff and 0.99 < text_diff["likeness"] < 1
    assert any("INSERTED" in new_paragraphs[digest] for digest in text_diff["added"])


def test_edge_case_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows(0))
    fingerprints = [
        value
        for _, value in collect_sorted_rows(
            docs_df.select("doc_id", compute_fingerprint("text"))
        )
    ]
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[-1] == fingerprints[-2]
    )
    assert (
        len(set(fingerprints)) == len(fingerprints) - 3
        and len(set(map(len, fingerprints))) == 1
    )
    assert set(
        collect_sorted_rows(docs_df.select(diff_versions("text", "text")["likeness"]))
    ) == {(1.0,)}
    similarity_to_null = diff_fingerprints(
        compute_fingerprint("text"), F.lit(None).cast("string")
    )["likeness"]
    assert collect_sorted_rows(
        docs_df.filter("doc_id IN (1, 3)").select("doc_id", similarity_to_null)
    ) == [(1, 1.0), (3, 0.0)]
    assert compare_text_pairs(spark, []) == []
