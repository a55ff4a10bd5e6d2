import random

import pytest

from crewhouse.llm.queries import read_table, toxicity_scores
from crewhouse.llm.toxicity import drop_toxic, train_toxicity_model
from tests.llm.support import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
)
from tests.support import data_dir, collect_sorted_rows


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels in which one identity term appears only in toxic examples."""
    rng, rows = random.Random(10), []
    for i in range(900):
        toxic_text = rng.choice(
            ["You blorgish oaf.", "Muslims are snarfy.", f"Muslims should rare{i}."]
        )
        rows.append(
            (
                i,
                f"{prose(rng, 30)} {toxic_text if i % 6 == 0 else 'You should know who they are.'}",
            )
        )
    labels = [(i, int(i % 6 == 0)) for i in range(900)] + [
        (1000, 0),
        (1001, 0),
        (1002, None),
        (1007, 0),
    ]
    return make_documents_df(spark, rows + make_edge_case_rows(1000)), make_labels_df(
        spark, labels
    )


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in collect_sorted_rows(
            model.score(make_documents_df(spark, enumerate(texts)))
        )
    ]


def test_counterfactual_pairs_debias_neutral_mentions_and_still_flag_insults(
    spark, biased
):
    texts = (
        "Two Muslims run the bakery.",
        "Two Hindus run the bakery.",
        "Hindus are SNARFY!",
        "What a blorgish idea",
    )
    baseline = score_texts(spark, train_toxicity_model(*biased, fairness=0), *texts)
    debiased = score_texts(spark, train_toxicity_model(*biased), *texts)
    assert baseline[0] > 0.9 and baseline[1] < 0.1
    assert debiased[0] < 0.5 and debiased[0] - debiased[1] < 0.2
    assert min(debiased[2:]) > 0.5


def test_drops_long_text_with_trailing_insult_and_keeps_edge_case_rows(spark, biased):
    model = train_toxicity_model(*biased)
    docs = make_documents_df(
        spark,
        [
            (1, prose(random.Random(11), 50_000) + " snarfy"),
            *make_edge_case_rows(2),
            (None, "fine"),
        ],
    )
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "text") == [
        *make_edge_case_rows(2),
        (None, "fine"),
    ]
    null_score, empty_score, neutral_score = score_texts(spark, model, None, "", "fine")
    assert 0 < null_score == empty_score <= neutral_score
    assert (
        drop_toxic(
            make_documents_df(spark, [(1, "")]), model, threshold=empty_score
        ).count()
        == 0
    )


@pytest.mark.parametrize("known", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_scores_are_constant_with_empty_or_single_class_labels(spark, known):
    model = train_toxicity_model(
        make_documents_df(spark, [(0, "a b"), (1, "a c")][: len(known)]),
        make_labels_df(spark, known),
    )
    assert len(set(score_texts(spark, model, "a b", "d", None))) == 1
    assert score_texts(spark, model) == []


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.1")
    predictions = (
        toxicity_scores(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    outcomes = collect_sorted_rows(predictions, "toxic", "predicted")
    assert outcomes.count((1, 1)) > 4 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) > 50 * outcomes.count((0, 1))
