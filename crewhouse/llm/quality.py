"""Scores document quality with a line-level linear-chain conditional random field (CRF; Lafferty et al., ICML 2001).

Each line is either good or bad. The CRF uses features of the line and its two neighbours, and rewards adjacent lines
that share a label. A document's quality score is the expected fraction of its text that is in good lines.

Lines inherit their document's label, so a single document contains no label transitions. Training chains are therefore
built by concatenating short segments from different documents, which gives the CRF transitions to learn from.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.llm.batches import (
    Columns,
    prepare_corpus,
    to_list_array,
    map_chunks,
    apply_text_udf,
)
from crewhouse.llm.sampling import sample_labelled_documents
from crewhouse.llm.words import (
    sizes_to_offsets,
    distinct,
    get_parent_indices,
    get_local_indices,
    tokenize_whitespace,
)

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 10_000

LINES_PER_SEGMENT = 8
SEGMENTS_PER_CHAIN = 4

# The fraction of a line's bytes in each class is a feature. All remaining bytes (symbols) form one extra class.
BYTE_CLASSES = {
    "lower": bytes([*b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]),
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "pause": b".,;:'\"()-",
    "outcry": b"!?",
}
NUM_LINE_FEATURES = len(BYTE_CLASSES) + 11

_BYTE_CLASS_LOOKUP = np.array(
    [
        [byte in members for members in (*BYTE_CLASSES.values(), [byte])].index(True)
        for byte in range(256)
    ]
)
_ITERATIONS = 250
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A trained line-level CRF.

    `weights` apply to the standardised features of a line and its neighbours. `agreement` is the transition weight
    for adjacent lines that share a label.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    agreement: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and a `score` from 0 to 1, the byte-weighted mean of its line probabilities.

        Blank lines are skipped, and null, empty or blank text scores 0. Duplicate rows and rows with null ids are
        scored like any other.
        """
        return prepare_corpus(docs).select(
            "doc_id", apply_text_udf(self._scores, "double", "text").alias("score")
        )

    def line_scores(self, text: Column | str) -> Column:
        """Return the probability that each non-blank line of the text is good."""
        return apply_text_udf(self._line_scores, "array<double>", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features, line_sizes, offsets = _lines(texts)
        doc_indices = get_parent_indices(offsets)
        good_bytes = np.bincount(
            doc_indices, line_sizes * self._good(features, offsets), len(texts)
        )
        return pa.array(
            good_bytes / np.maximum(np.bincount(doc_indices, line_sizes, len(texts)), 1)
        )

    def _line_scores(self, texts: pa.Array) -> pa.Array:
        features, _, offsets = _lines(texts)
        return to_list_array(self._good(features, offsets), offsets)

    def _good(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        emissions = np.einsum(
            "ij,j->i",
            _add_neighbour_features((features - self.mean) / self.scale, offsets),
            self.weights,
        )
        return compute_marginals(emissions, offsets, self.agreement)[0]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit the CRF on up to `max_rows` segments from up to `max_rows` labelled documents, both sampled by hash.

    A `label` of 1 means good, and null labels are ignored. With no labelled lines, the model scores every line 0.5.
    """
    sample = sample_labelled_documents(prepare_corpus(docs), labels, max_rows)
    segments = map_chunks(
        sample,
        _extract_segments,
        "doc_id bigint, line bigint, label int, features array<double>",
    )
    train_table = (
        segments.orderBy(F.xxhash64("line", "doc_id")).limit(max_rows).toArrow()
    )
    if not len(train_table):
        return QualityModel(
            np.zeros(NUM_LINE_FEATURES),
            np.ones(NUM_LINE_FEATURES),
            np.zeros(3 * NUM_LINE_FEATURES + 1),
            0.0,
        )
    segment_features = train_table["features"].combine_chunks()
    features = segment_features.flatten().to_numpy().reshape(-1, NUM_LINE_FEATURES)
    line_counts = segment_features.value_lengths().to_numpy() // NUM_LINE_FEATURES
    offsets = np.append(
        sizes_to_offsets(line_counts)[:-1:SEGMENTS_PER_CHAIN], len(features)
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    inputs = _add_neighbour_features((features - mean) / scale, offsets)
    return QualityModel(
        mean,
        scale,
        *_fit_crf(
            inputs, np.repeat(train_table["label"].to_numpy(), line_counts), offsets
        ),
    )


def compute_marginals(
    emissions: np.ndarray, offsets: np.ndarray, agreement: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on a batch of chains, using log odds of good versus bad.

    Returns each line's probability of being good, and of sharing the next line's label (0 for a chain's last line).
    """

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + agreement, 0) - np.logaddexp(log_odds, agreement)

    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    first_lines = offsets[:-1][longest_first]
    last_lines = offsets[1:][longest_first] - 1
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    forward = emissions.copy()
    backward = emissions.copy()
    for step, num_active in enumerate(active_counts, 1):
        forward_indices = first_lines[:num_active] + step
        backward_indices = last_lines[:num_active] - step
        forward[forward_indices] += compute_message(forward[forward_indices - 1])
        backward[backward_indices] += compute_message(backward[backward_indices + 1])
    next_backward = np.roll(backward, -1)
    agreement_probs = _sigmoid(
        agreement
        + np.logaddexp(forward + next_backward, 0)
        - np.logaddexp(forward, next_backward)
    )
    agreement_probs[offsets[1:][lengths > 0] - 1] = 0
    return _sigmoid(forward + backward - emissions), agreement_probs


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_crf(
    inputs: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Maximise the conditional log-likelihood with Adam. The gradient is observed minus expected feature totals."""
    num_agreements = (
        (labels == np.roll(labels, 1)) & (get_local_indices(offsets) > 0)
    ).sum()
    params, first_moment, second_moment = np.zeros((3, inputs.shape[1] + 1))
    for step in range(1, _ITERATIONS + 1):
        good_probs, agreement_probs = compute_marginals(
            inputs @ params[:-1], offsets, params[-1]
        )
        gradient = (
            np.append(
                (labels - good_probs) @ inputs, num_agreements - agreement_probs.sum()
            )
            / len(labels)
            - _WEIGHT_DECAY * params
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        params += (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return params[:-1], float(params[-1])


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and byte sizes of all non-blank lines, and the offsets of each text's lines."""
    words = tokenize_whitespace(texts)
    newlines = np.flatnonzero(words.data == ord("\n"))
    word_offsets = distinct(np.append(0, np.searchsorted(words.starts, newlines)))
    line_offsets = np.searchsorted(word_offsets, words.bounds)
    word_counts = np.diff(word_offsets)
    starts = words.starts[word_offsets[:-1]]
    ends = words.ends[word_offsets[1:] - 1]
    line_sizes = ends - starts
    line_indices = get_parent_indices(word_offsets)
    word_sizes = words.ends - words.starts

    def average_by_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, values, len(line_sizes)) / word_counts

    def compute_distinct_ratio(hashes: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                distinct(line_indices << 32 | hashes & 0xFFFFFFFF) >> 32,
                None,
                len(line_sizes),
            )
            / word_counts
        )

    # Lines alternate with the gaps between them. Count the bytes in both, then discard the gaps.
    num_classes = len(BYTE_CLASSES) + 1
    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(words.data)]]
    )
    class_counts = np.bincount(
        get_parent_indices(edges) * num_classes + _BYTE_CLASS_LOOKUP.take(words.data),
        None,
        (len(edges) - 1) * num_classes,
    )
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[word_offsets[:-1]] = 0
    line_keys = (
        get_parent_indices(line_offsets) << 32
        | words.spelling.of(starts, ends) & 0xFFFFFFFF
    )
    _, key_indices, key_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    features = [
        np.sqrt(class_counts.reshape(-1, num_classes)[1::2] / line_sizes[:, None]),
        np.log(line_sizes),
        1 / word_counts,
        np.log(average_by_line(word_sizes)),
        average_by_line(word_sizes <= 3),
        average_by_line(words.hashes == prev_hashes),
        compute_distinct_ratio(words.hashes),
        compute_distinct_ratio(words.hashes + 3 * prev_hashes),
        key_counts[key_indices] > 1,
        np.isin(words.data[starts], list(BYTE_CLASSES["upper"])),
        np.isin(words.data[ends - 1], list(b'.!?"')),
    ]
    return np.column_stack(features), line_sizes, line_offsets


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features (zero-padded at chain boundaries) and a bias term to each line."""
    has_prev = get_local_indices(offsets)[:, None] > 0
    prev_features = np.roll(features, 1, axis=0) * has_prev
    next_features = np.roll(features * has_prev, -1, axis=0)
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )


def _extract_segments(chunk: pa.RecordBatch) -> Columns:
    features, _, offsets = _lines(chunk["text"])
    line_numbers = get_local_indices(offsets)
    segment_starts = np.flatnonzero(line_numbers % LINES_PER_SEGMENT == 0)
    doc_indices = get_parent_indices(offsets)[segment_starts]
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "line": line_numbers[segment_starts],
        "label": chunk["label"].take(doc_indices),
        "features": to_list_array(
            features.ravel(),
            np.append(segment_starts, len(features)) * NUM_LINE_FEATURES,
        ),
    }
