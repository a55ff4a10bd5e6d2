import itertools
import random

import numpy as np
import pytest

from crewhouse.llm.quality import compute_marginals, train_quality_model
from crewhouse.llm.queries import quality_scores, read_table
from tests.llm.support import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support import data_dir, collect_sorted_rows


def junk(rng, count):
    """Generate a synthetic, deliberately corrupted line of text."""
    return " ".join(word.upper() + "$$" for word in words(rng, count))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [
        (
            i,
            "\n".join(
                (prose if i % 3 else junk)(rng, rng.randint(5, 40))
                for _ in range(rng.randint(1, 12))
            ),
        )
        for i in range(200)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(200)] + [
        (300, 0),
        (301, 1),
        (303, None),
        (307, 1),
    ]
    return train_quality_model(
        make_documents_df(spark, rows + make_edge_case_rows(300)),
        make_labels_df(spark, labels),
    )


@pytest.mark.parametrize("agreement", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(agreement):
    offsets = np.array([0, 3, 3, 4, 10, 12])
    logits = np.random.default_rng(0).normal(0, 2, 12)
    good_probs, agreement_probs = compute_marginals(logits, offsets, agreement)
    for start, end in itertools.pairwise(np.unique(offsets)):
        labellings = np.array(list(itertools.product([0, 1], repeat=end - start)))
        matches_next = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(
            labellings @ logits[start:end] + agreement * matches_next.sum(axis=1)
        )
        assert good_probs[start:end] == pytest.approx(
            weights @ labellings / weights.sum()
        )
        assert agreement_probs[start:end] == pytest.approx(
            [*(weights @ matches_next / weights.sum()), 0]
        )


def test_document_score_is_byte_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(13)
    lines = [
        prose(rng, 30),
        prose(rng, 20),
        junk(rng, 10),
        junk(rng, 8),
        prose(rng, 40),
    ]
    docs = make_documents_df(spark, [(1, "\n\n".join(lines))])
    line_scores = docs.select(model.line_scores("text")).first()[0]
    sizes = [len(line.encode()) for line in lines]
    assert model.agreement > 0
    assert [round(score) for score in line_scores] == [1, 1, 0, 0, 1]
    assert model.score(docs).first()["score"] == pytest.approx(
        np.average(line_scores, weights=sizes)
    )


def test_edge_case_rows(spark, model):
    scores = collect_sorted_rows(
        model.score(
            make_documents_df(
                spark,
                [*make_edge_case_rows(0), (9, "Line.\n" * 20_000), (None, "No id.")],
            )
        )
    )
    assert scores[:3] == [(0, 0.0), (1, 0.0), (2, 0.0)] and scores[7] == pytest.approx(
        scores[8]
    )
    assert len(scores) == 11 and all(0 <= score <= 1 for _, score in scores)


def test_empty_tables(spark):
    untrained = train_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert collect_sorted_rows(untrained.score(make_documents_df(spark, []))) == []
    assert untrained.score(make_documents_df(spark, [(1, "a\nb")])).first()[
        "score"
    ] == pytest.approx(0.5)


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    predictions = (
        quality_scores(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    assert (
        predictions.filter("quality = predicted").count() > 0.95 * predictions.count()
    )
