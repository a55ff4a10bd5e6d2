import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crewhouse.llm import language_model
from crewhouse.llm.language_model import ENDINGS, WIDTH, train_language_model
from crewhouse.llm.softmax_tree import SoftmaxTree
from tests.llm.support import make_documents_df, make_edge_case_rows, prose, split
from tests.support import collect_sorted_rows


def make_skip_gram_text(rng):
    """Generate trigrams whose first word determines the third, which only a longer-context feature can capture."""
    trigrams = ((rng.randrange(8), rng.randrange(300)) for _ in range(60))
    return " ".join(f"open{key} any{filler} close{key}" for key, filler in trigrams)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    docs = make_documents_df(spark, [(i, make_skip_gram_text(rng)) for i in range(600)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "_MERGED_AT_ONCE", 2)
        return train_language_model(docs, learner_tokens=9_000)


def test_model_beats_unigram_baseline_on_held_out_but_not_shuffled_text(spark, model):
    rng = random.Random(5)
    text = make_skip_gram_text(rng)
    docs = make_documents_df(
        spark, [(1, text), (2, " ".join(rng.sample(text.split(), 180)))]
    )
    (_, base, score), (_, shuffled_base, shuffled_score) = collect_sorted_rows(
        model.score(docs), "doc_id", "base_score", "score"
    )
    optimal = 60 * math.log10(1 / 8 / 300)
    assert base == pytest.approx(shuffled_base)
    assert shuffled_score < base < base + 0.75 * (optimal - base) < score < optimal


@pytest.fixture(
    scope="module", params=[language_model.FREQUENT_WORDS, 0], ids=["sent", "joined"]
)
def paired_model(spark, request):
    """Train a model on synthetic word pairs that share a suffix and are rarer than 1,100 filler words."""
    phrases = [f"filler{i}" for i in range(1100)] * 70 + [
        f"a{key}ing b{key}ing" for key in range(40)
    ] * 60
    random.Random(8).shuffle(phrases)
    docs = make_documents_df(
        spark, [(i, " ".join(phrases[i::400])) for i in range(400)]
    )
    return train_language_model(docs, frequent_words=request.param)


def test_learns_rare_word_collocations(spark, paired_model):
    pairs = [(key, key) for key in range(40)] + [
        (key, (key + 1) % 40) for key in range(40)
    ]
    docs = make_documents_df(
        spark,
        [(i, f"a{first}ing b{second}ing") for i, (first, second) in enumerate(pairs)],
    )
    seen, unseen = np.reshape(
        [
            score
            for _, score in collect_sorted_rows(
                paired_model.score(docs), "doc_id", "score"
            )
        ],
        (2, 40),
    )
    assert seen.mean() > unseen.mean() + math.log10(2)


def total_probability(model, context):
    """Sum the conditional probabilities of all known words and each suffix's out-of-vocabulary token."""
    rare_words = model.rare_words
    leaves = np.arange(ENDINGS + len(model.vocabulary.value.counts))
    log_probs = model.weights.log_probabilities(
        np.tile(context, (len(leaves), 1)), leaves
    )
    classes, positions = np.array(
        [(suffix, 0) for suffix in range(ENDINGS)]
        + collect_sorted_rows(rare_words.table, "kind", "place")
    ).T
    contexts = np.tile(context, (len(classes), 1))
    rare_log_probs = model.rare_weights.log_probabilities(
        contexts, rare_words.kinds.searchsorted(classes), positions
    )
    return (10 ** log_probs[ENDINGS:]).sum() + (
        10 ** (log_probs[classes % ENDINGS] + rare_log_probs)
    ).sum()


def test_next_token_probabilities_sum_to_one(model, paired_model):
    for trained, history in (
        (model, "close1 open3 any40"),
        (paired_model, "filler3 filler40 a5ing"),
    ):
        context = language_model._hash_contexts(
            *language_model._tokenize(pa.array([history]))
        )[-1]
        assert total_probability(trained, context) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize(
    ("learner_tokens", "learners"), [(language_model.LEARNER_TOKENS, 3), (20, 6)]
)
def test_single_partition_is_split_across_learners_with_per_learner_rate_decay(
    spark, monkeypatch, learner_tokens, learners
):
    monkeypatch.setattr(language_model, "_MERGED_AT_ONCE", 2)
    docs = make_documents_df(spark, [(i, "a b c") for i in range(30)]).coalesce(1)
    weights = train_language_model(docs, steps=1, learner_tokens=learner_tokens).weights
    # With this small vocabulary, each of the 120 tokens is one softmax decision, counted in one row per feature.
    assert weights.seen.sum() / len(language_model.FEATURES) == pytest.approx(
        120 / learners
    )


def test_counts_and_base_scores_match_reference_unigram_model(spark):
    rng = random.Random(6)
    train_rows = [(i, prose(rng, 200)) for i in range(40)] + make_edge_case_rows(100)
    rows = [*train_rows, (200, "unseen Words unseen"), (None, prose(rng, 50))]
    counts = Counter(token for _, text in train_rows for token in [*split(text), None])
    total = counts.total() + 0.1 * (len(counts) + 1)
    scores = train_language_model(
        make_documents_df(spark, train_rows), steps=2, frequent_words=0
    ).score(make_documents_df(spark, rows))
    assert len(counts) > WIDTH**2
    for (doc_id, text), (*actual, base, score) in zip(
        rows, collect_sorted_rows(scores), strict=True
    ):
        tokens = [*split(text), None]
        assert actual == [
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        ]
        assert base == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens), rel=1e-9
        )
        assert -math.inf < score < 0


def test_training_scans_input_twice_and_covers_all_rare_tokens(spark, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    materialized = {}
    materialize = language_model.materialize

    @F.udf("string")
    def generate_text(doc_id):
        reads.add(1)
        return " ".join(f"word{doc_id}x{pos}" for pos in range(100))

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    docs = spark.range(30, numPartitions=2).select(
        F.col("id").alias("doc_id"), generate_text("id").alias("text")
    )
    rare_words = train_language_model(docs, steps=2, frequent_words=0).rare_words
    assert reads.value == 2 * 30
    assert rare_words.tokens == 30 * 100 + 1 - WIDTH**2
    assert sorted(
        collect_sorted_rows(materialized["rare-tokens"], "kind", "place")
    ) == sorted(collect_sorted_rows(rare_words.table, "kind", "place"))


def test_partial_counts_have_bounded_rows_and_merge_across_batch_boundaries():
    texts = [
        " ".join(f"word{i % vocab_size}" for i in range(30_000))
        for vocab_size in (20_000, 9_000, 7)
    ]
    partial_counts = [
        pa.table(next(language_model._count([pa.record_batch({"text": [text]})])))
        for text in texts
    ]
    assert max(map(len, partial_counts)) <= 4096
    batches = pa.concat_tables(partial_counts).sort_by("range").to_batches(7)
    actual = [
        pair
        for batch in language_model._merge_counts(batches)
        for pair in zip(batch["word"], batch["count"])
    ]
    assert actual == sorted(
        Counter(language_model._tokenize(pa.array(texts))[0]).items()
    )


@pytest.mark.parametrize("spread", [0.5, 6.0], ids=["small", "clipped"])
def test_training_and_scoring_match_reference_formulas(spread):
    rng = np.random.default_rng(3)
    n_features = len(language_model.FEATURES)
    feature_rows = language_model.FEATURE_ROWS
    tree = SoftmaxTree(
        rng.integers(1, 50, 700).astype(float), np.arange(700) % 9, joined=True
    )
    weights = language_model.Weights(
        tree, rng.normal(0, spread, (n_features * feature_rows, WIDTH)), 2.5
    )
    contexts = rng.integers(2**16 - 40, 2**16, (2500, n_features), np.uint16)
    leaves = rng.integers(0, 700, 2500)
    token_indices, softmaxes, cells = tree.decisions(leaves)
    rows = (contexts[token_indices] + softmaxes[:, None]) % feature_rows + np.arange(
        n_features
    ) * feature_rows
    priors = tree.unigrams[cells // WIDTH]
    targets = cells % WIDTH
    table = weights.table.astype(float)
    update_counts = weights.seen.copy()

    odds = np.exp(table.clip(-10, 10)[rows].sum(axis=1)) * priors
    log_probs = np.log10(odds[np.arange(len(odds)), targets] / odds.sum(axis=1))
    assert weights.log_probabilities(contexts, leaves) == pytest.approx(
        np.bincount(token_indices, log_probs), abs=1e-5
    )

    sample_rng = np.random.default_rng(len(rows))
    stride = math.ceil(len(rows) / language_model.BATCH_TOKENS)
    assert len(rows) % stride
    for batch in (np.arange(start, len(rows), stride) for start in range(stride)):
        cumulative = np.cumsum(
            np.exp(table[rows[batch]].sum(axis=1).clip(-20, 20)) * priors[batch], axis=1
        )
        sampled = (
            cumulative
            < cumulative[:, -1:] * sample_rng.random((len(batch), 1), np.float32)
        ).sum(axis=1)
        np.add.at(update_counts, rows[batch], 1)
        for sign, column in ((1, targets[batch]), (-1, sampled)):
            rates = (
                sign
                * language_model.LEARNING_RATE
                / np.sqrt((priors[batch, column] + 1 / WIDTH) / 2)
            )
            updates = rates[:, None] / np.sqrt(
                update_counts[rows[batch]] + language_model.PRIOR_TOKENS
            )
            np.add.at(table, (rows[batch], column[:, None]), updates)
    weights.learn(contexts, leaves)
    assert np.array_equal(weights.seen, update_counts)
    assert np.abs(weights.table - table).max() < 1e-4


def test_empty_tables(spark):
    untrained = train_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(untrained.score(make_documents_df(spark, []))) == []
    scores = untrained.score(make_documents_df(spark, [(1, "a b")]))
    assert collect_sorted_rows(scores, "n_tokens", "n_known", "train_tokens") == [
        (3, 0, 0)
    ]
