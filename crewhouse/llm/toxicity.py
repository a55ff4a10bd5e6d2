"""A toxicity classifier regularised with counterfactual pairs (Garg et al., AIES 2019).

A single insult makes a document toxic regardless of its length, so the classifier is a noisy-OR over the words and word
stems in a text. The score is `1 - exp(-evidence)`, where the evidence is the sum of their weights.

In labelled data, identity terms tend to appear in texts that attack those groups, so an unregularised classifier learns
to reject any mention of a group. To reduce this bias, each labelled sentence with an identity term is paired with a
copy about another group, and the squared difference of their evidence is added to the loss.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.llm.batches import (
    Columns,
    prepare_corpus,
    to_list_array,
    map_chunks,
    map_partitions,
    iter_value_counts,
    apply_text_udf,
)
from crewhouse.llm.hashing import HashIndex
from crewhouse.llm.sampling import sample_labelled_documents
from crewhouse.llm.words import distinct, get_parent_indices, tokenize_alphanumeric
from crewhouse.session import materialize

# Terms in the same group are interchangeable in a sentence.
IDENTITY_TERM_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "migrants", "refugees"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("autistic", "blind", "deaf", "disabled", "elderly"),
)

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 100_000
MAX_FEATURES = 4096
FAIRNESS_WEIGHT = 5.0

STEM_BYTES = (4, 6)
# Minimum likelihood-ratio statistic to select a feature (p < 0.005), and the L1 penalty on feature weights.
MIN_ASSOCIATION = 7.9
SPARSITY_PENALTY = 0.5

_ITERATIONS = 400


@dataclass(frozen=True)
class ToxicityModel:
    features: HashIndex
    weights: np.ndarray
    background: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a toxicity `score` from 0 to 1 for each row, computed on the full text.

        Null and empty texts get the minimum score. Duplicate rows and rows with null ids are scored normally.
        """
        return prepare_corpus(docs).select(
            "doc_id", self.score_of("text").alias("score")
        )

    def score_of(self, text: Column | str) -> Column:
        return apply_text_udf(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_indices, feature_indices = _flatten_list_column(
            _get_feature_indices(self.features, texts)
        )
        return pa.array(
            -np.expm1(
                -self.background
                - np.bincount(text_indices, self.weights[feature_indices], len(texts))
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    fairness: float = FAIRNESS_WEIGHT,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERM_GROUPS,
) -> ToxicityModel:
    """Train on at most `max_training_rows` documents that have a `label` (1 = toxic), sampled by a hash of their id.

    Feature selection and extraction run on Spark; only the short feature lists are collected to fit on the driver.
    `fairness` is the weight of the counterfactual penalty. Null labels are ignored, and documents are not deduplicated.
    If either class has no examples, every text gets the same score.
    """
    sample = sample_labelled_documents(prepare_corpus(docs), labels, max_training_rows)
    features = _select_features(sample)
    build_examples = partial(
        _build_training_examples, features, _IdentityTermSwapper(identity_terms)
    )
    examples = map_chunks(
        sample, build_examples, "kind string, own array<int>, other array<int>"
    )
    examples = examples.groupBy("kind", "own", "other").count().toArrow()
    examples_by_kind = (
        examples.filter(pc.field("kind") == kind) for kind in ("toxic", "clean", "pair")
    )
    return ToxicityModel(features, *_fit(len(features), *examples_by_kind, fairness))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score strictly below `threshold`, preserving all columns."""
    return docs.filter(model.score_of("text") < threshold)


class _IdentityTermSwapper:
    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        self._others = {
            term: [other for other in group if other != term]
            for group in identity_terms
            for term in group
        }
        self._terms = re.compile(
            rf"(?i)\b(?:{'|'.join(map(re.escape, self._others))})\b"
        )

    def pairs(self, texts: pa.Array) -> Iterator[tuple[str, str]]:
        """Yield each sentence that contains identity terms, paired with a copy in which those terms are swapped."""
        for text in texts.filter(
            pc.match_substring_regex(texts, self._terms.pattern)
        ).to_pylist():
            for sentence in re.split(r"[.!?\n]+", text):
                swapped = self._terms.sub(
                    partial(self._another, zlib.crc32(sentence.encode())), sentence
                )
                if swapped != sentence:
                    yield sentence, swapped

    def _another(self, seed: int, match: re.Match) -> str:
        replacements = self._others.get(match[0].lower()) or [match[0]]
        return replacements[seed % len(replacements)]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem. The lowest hash bit is cleared so it can hold a label."""
    words = tokenize_alphanumeric(texts)
    text_indices = get_parent_indices(words.bounds)
    feature_arrays = [(text_indices, words.hashes)]
    for stem_length in STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts > stem_length)
        feature_arrays.append(
            (
                text_indices[word_indices],
                ~words.spelling.of(
                    words.starts[word_indices], words.starts[word_indices] + stem_length
                ),
            )
        )
    text_indices, hashes = map(np.concatenate, zip(*feature_arrays))
    return text_indices, hashes & -2


def _get_feature_indices(features: HashIndex, texts: pa.Array) -> pa.ListArray:
    """Return the distinct indices of the model features present in each text."""
    text_indices, hashes = _extract_features(texts)
    feature_indices = features.find(hashes)
    packed_indices = distinct(
        text_indices[feature_indices >= 0] << 32 | feature_indices[feature_indices >= 0]
    )
    return to_list_array(
        packed_indices.astype(np.int32),
        np.searchsorted(packed_indices >> 32, np.arange(len(texts) + 1)),
    )


def _flatten_list_column(
    column: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    lengths = pc.list_value_length(column).to_numpy()
    return (
        np.repeat(np.arange(len(lengths)), lengths),
        pc.list_flatten(column).to_numpy(),
    )


def _select_features(sample: DataFrame) -> HashIndex:
    """Select the features most associated with toxic texts, using a likelihood-ratio test against the base rate."""

    def encode_labelled_features(chunk: pa.RecordBatch) -> np.ndarray:
        text_indices, hashes = _extract_features(chunk["text"])
        hashes_by_text = np.split(
            hashes[np.argsort(text_indices, kind="stable")],
            np.cumsum(np.bincount(text_indices, None, len(chunk))),
        )
        # Add sentinel feature 0 to every text so that its counts give the document totals.
        labelled_hashes = (
            np.append(distinct(text_hashes), 0) | label
            for text_hashes, label in zip(hashes_by_text, chunk["label"].to_pylist())
        )
        return np.concatenate(list(labelled_hashes))

    def count_features(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, counts in iter_value_counts(map(encode_labelled_features, chunks)):
            yield {"feature": keys & -2, "toxic": counts * (keys & 1), "texts": counts}

    counts = map_partitions(
        sample, count_features, "feature bigint, toxic bigint, texts bigint"
    ).groupBy("feature")
    counts = materialize(
        counts.sum("toxic", "texts")
        .toDF("feature", "toxic", "texts")
        .filter("toxic > 1"),
        "features",
    )
    _, total_toxic, total_texts = counts.filter("feature = 0").first() or (0, 0, 0)
    base_rate = (total_toxic + 1) / (total_texts + 2)
    toxic = F.col("toxic")
    texts = F.col("texts")
    clean = F.col("texts") - F.col("toxic")
    association = 2 * (
        toxic * F.ln(toxic / texts / base_rate)
        + F.nvl(clean * F.ln(clean / texts / (1 - base_rate)), F.lit(0))
    )
    # Also require more than twice the base odds; otherwise a large sample would make every common word significant.
    significant_features = counts.filter(
        (association >= MIN_ASSOCIATION)
        & (toxic * (1 - base_rate) > 2 * clean * base_rate)
    )
    top_features = significant_features.orderBy(association.desc(), "feature").limit(
        MAX_FEATURES
    )
    return HashIndex(top_features.toArrow()["feature"].to_numpy())


def _build_training_examples(
    features: HashIndex, swapper: _IdentityTermSwapper, chunk: pa.RecordBatch
) -> Columns:
    """Return each text's features and, for each counterfactual pair, the features unique to each sentence."""
    kinds = ["toxic" if label else "clean" for label in chunk["label"].to_pylist()]
    rows = [
        (kind, feature_indices, [])
        for kind, feature_indices in zip(
            kinds, _get_feature_indices(features, chunk["text"]).to_pylist()
        )
    ]
    if pairs := list(swapper.pairs(chunk["text"])):
        for original, swapped in zip(
            *(
                map(
                    set, _get_feature_indices(features, pa.array(sentences)).to_pylist()
                )
                for sentences in zip(*pairs)
            )
        ):
            rows.append(
                ("pair", sorted(original - swapped), sorted(swapped - original))
            )
    return dict(zip(("kind", "own", "other"), zip(*rows)))


def _fit(
    num_features: int,
    toxic: pa.Table,
    clean: pa.Table,
    pairs: pa.Table,
    fairness: float,
) -> tuple[np.ndarray, float]:
    """Minimise the convex loss by multiplicative updates, using the ratio of negative to positive gradient terms."""

    def compute_evidence(entries: tuple, num_rows: int) -> np.ndarray:
        return np.bincount(entries[0], weights[entries[1]], num_rows)

    def sum_by_feature(entries: tuple, values: np.ndarray) -> np.ndarray:
        return np.bincount(entries[1], values[entries[0]], num_features)

    toxic_entries, clean_entries, original_entries, swapped_entries = map(
        _flatten_list_column, (toxic["own"], clean["own"], pairs["own"], pairs["other"])
    )
    toxic_counts, clean_counts, pair_counts = (
        examples["count"].to_numpy() for examples in (toxic, clean, pairs)
    )
    constant_grad = (
        sum_by_feature(toxic_entries, toxic_counts)
        + sum_by_feature(clean_entries, clean_counts)
        + SPARSITY_PENALTY
    )
    weights, background = np.full(num_features, 0.1), 0.01
    for _ in range(_ITERATIONS):
        toxic_grad = toxic_counts / -np.expm1(
            -background - compute_evidence(toxic_entries, len(toxic))
        )
        original_grad, swapped_grad = (
            2 * fairness * pair_counts * compute_evidence(entries, len(pairs))
            for entries in (original_entries, swapped_entries)
        )
        negative_grad = (
            sum_by_feature(toxic_entries, toxic_grad)
            + sum_by_feature(original_entries, swapped_grad)
            + sum_by_feature(swapped_entries, original_grad)
        )
        weights = weights * np.sqrt(
            negative_grad
            / (
                constant_grad
                + sum_by_feature(original_entries, original_grad)
                + sum_by_feature(swapped_entries, swapped_grad)
            )
        )
        background = (background * toxic_grad.sum() + 0.1) / (
            toxic_counts.sum() + clean_counts.sum() + 2
        )
    return weights, float(background)
