"""A hashed maximum-entropy language model (Mikolov et al., ASRU 2011) with a class-factored softmax.

    P(word | history) = P(class | history) * P(subclass | class, history) * ... * P(word | last subclass, history)

Every factor is a softmax over the summed weights of the history's n-gram and skip-gram features, which are hashed from
whole words into fixed-size tables. Classes are nested until every word in the corpus has its own path, however rare it
is. All but the most common words are grouped into classes by suffix. With all weights at zero this is a unigram model.

Training runs one epoch, split into a few steps. In each step, learners run mini-batch gradient ascent on their
partition of the documents, and Spark averages their updates. Only the most frequent words are broadcast. The rest form
one class per suffix; a join looks up their positions in it, and a second set of weights models the paths to them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewhouse.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    prepare_corpus,
    to_list_array,
    map_chunks,
    map_partitions,
    iter_value_counts,
)
from crewhouse.llm.hashing import HashIndex, mix64
from crewhouse.llm.sampling import get_top_rows, uniform
from crewhouse.llm.softmax_tree import WIDTH, SoftmaxTree
from crewhouse.llm.words import (
    sizes_to_offsets,
    get_parent_indices,
    tokenize_whitespace,
)
from crewhouse.session import cached, materialize

SMOOTHING = 0.1

# The number of suffix classes, and the number of most common words that get their own class instead of a suffix class.
ENDINGS = 512
COMMON_WORDS = 512

# Each feature is a bit mask for its words and their lookback distances: a bigram, a trigram and two skip-grams over
# whole words, plus the previous word's suffix, which is still informative after an out-of-vocabulary word.
FEATURES = ((-1, (1,)), (-1, (1, 2)), (-1, (2,)), (-1, (3,)), (ENDINGS - 1, (1,)))

FEATURE_ROWS = 2**15
FREQUENT_WORDS = 2**19

STEPS = 4
# The minimum number of learners, and the tokens per learner per step above which more learners are added.
FEWEST_LEARNERS = 3
LEARNER_TOKENS = 5_000_000
BATCH_TOKENS = 2048
LEARNING_RATE = 0.2
# Pseudocount added to each row's token count, which keeps the weights of rare features small.
PRIOR_TOKENS = 4 * WIDTH

_RUNNING_SUM = np.asfortranarray(np.tri(WIDTH, dtype=np.float32))
# BLAS multiplies up to this many rows without copying; larger matrices are copied first.
_PRODUCT_ROWS = 512
_LARGEST_LOGIT = 20
# Word counts are shuffled in ranges of hashes that differ only in this many low bits.
_RANGE_BITS = 52
_CONTEXT = pa.binary(2 * len(FEATURES))
_CACHE_LINE = 64
_BLOCK_ROWS = 2048
_MERGED_AT_ONCE = 64
_UPDATES = "block int, learner int, tokens binary, seen binary, change binary"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RARE_TOKEN = np.dtype([("word", np.int64), ("context", np.uint16, len(FEATURES))])


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: "Broadcast[Vocabulary]"
    weights: "Weights"
    rare_words: "RareWords"
    rare_weights: "Weights"

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and log10 probabilities for each row.

        `score` comes from the model and `base_score` from the smoothed unigram counts. Texts are split on ASCII
        whitespace, A to Z are lowercased, and an EOS token is appended; a null or empty text has only that token.
        Texts are never truncated, and duplicate rows and null ids are scored like any other.
        """
        schema = "doc_id bigint, n_tokens bigint, frequent bigint, log_counts double, log_model double, rare binary"
        # Workers cache broadcasts across tasks, so each deserializes the weights only once.
        broadcast = docs.sparkSession.sparkContext.broadcast
        scored = map_chunks(
            prepare_corpus(docs),
            partial(_score_chunk, self.vocabulary, broadcast(self.weights)),
            schema,
        )
        scored = materialize(
            scored.withColumn("row", F.monotonically_increasing_id()), "scored"
        )
        rare_tokens = self.rare_words.located(
            _explode_rare_tokens(scored.select("row", "rare"))
        )
        score_batches = partial(
            _score_rare_tokens, self.rare_words.kinds, broadcast(self.rare_weights)
        )
        rare_scores = (
            _map_batches(
                rare_tokens,
                score_batches,
                "row bigint, known bigint, log_rare double, log_rest double",
            )
            .groupBy("row")
            .agg(
                *[F.sum(name).alias(name) for name in ("known", "log_rare", "log_rest")]
            )
        )
        vocabulary = self.vocabulary.value
        n_known = F.col("frequent") + F.coalesce("known", F.lit(0))
        log_unknown = (F.col("n_tokens") - n_known) * math.log10(SMOOTHING)
        log_counts = (
            F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0)) + log_unknown
        )
        log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1))
        return scored.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (F.col("log_model") + F.coalesce("log_rest", F.lit(0.0))).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    steps: int = STEPS,
    learner_tokens: int = LEARNER_TOKENS,
    frequent_words: int = FREQUENT_WORDS,
) -> LanguageModel:
    """Train on every token of every row, including duplicates. Empty input gives a model with an empty vocabulary."""
    with _eager_shuffle_cleanup(docs.sparkSession):
        return _train(prepare_corpus(docs), steps, learner_tokens, frequent_words)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends, so they do not accumulate across training steps."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _train(
    texts: DataFrame, steps: int, learner_tokens: int, frequent_words: int
) -> LanguageModel:
    broadcast = texts.sparkSession.sparkContext.broadcast
    counts = materialize(_count_words(texts), "word-counts")
    top_words = materialize(
        get_top_rows(
            counts, F.col("count") + uniform("word"), max(frequent_words, WIDTH**2)
        ),
        "top-words",
    )
    rare_words = _index_rare_words(
        counts.join(F.broadcast(top_words.select("word")), "word", "left_anti")
    )
    vocabulary = broadcast(Vocabulary(top_words.toArrow(), rare_words))
    rare_token_dfs = []

    def fit_weights(
        tree: SoftmaxTree, rows: DataFrame, key: str, tokens: int, train_step: Callable
    ) -> Weights:
        weights = Weights(tree)
        num_learners = max(math.ceil(tokens / steps / learner_tokens), FEWEST_LEARNERS)
        for step in range(steps if tokens else 0):
            step_df = _partition_by_learner(
                rows.filter(F.pmod(F.xxhash64(key), steps) == step), num_learners
            )
            start = broadcast(weights)
            weights = weights.updated(train_step(step_df, start, num_learners))
            start.destroy()
        return weights

    def run_text_step(
        step_df: DataFrame, start: Broadcast[Weights], num_learners: int
    ) -> pa.Table:
        """Return one step's averaged updates. Rare tokens are also materialized, saving a pass over the texts."""
        with cached(
            map_partitions(
                step_df,
                partial(_train_on_texts, vocabulary, start),
                f"{_UPDATES}, rare binary",
            )
        ) as outputs:
            if rare_words.tokens:
                rare_token_dfs.append(
                    materialize(outputs.select("rare").dropna(), "set-aside")
                )
            return _average_updates(
                outputs.drop("rare").dropna(), num_learners
            ).toArrow()

    def run_rare_token_step(
        step_df: DataFrame, start: Broadcast[Weights], num_learners: int
    ) -> pa.Table:
        updates = _map_batches(
            step_df, partial(_train_on_rare_tokens, rare_words.kinds, start), _UPDATES
        )
        return _average_updates(updates, num_learners).toArrow()

    weights = fit_weights(
        vocabulary.value.tree(rare_words),
        texts,
        "doc_id",
        vocabulary.value.tokens,
        run_text_step,
    )
    if not rare_words.tokens:
        return LanguageModel(
            vocabulary, weights, rare_words, Weights(rare_words.tree())
        )
    rare_tokens = rare_words.located(
        _explode_rare_tokens(reduce(DataFrame.union, rare_token_dfs))
    )
    # The join clusters tokens by word, but training needs them in random order.
    rare_tokens = materialize(
        rare_tokens.sortWithinPartitions(F.xxhash64("context", "place")), "rare-tokens"
    )
    rare_weights = fit_weights(
        rare_words.tree(),
        rare_tokens,
        "context",
        rare_words.tokens,
        run_rare_token_step,
    )
    return LanguageModel(vocabulary, weights, rare_words, rare_weights)


class RareWords:
    """A lookup table of non-broadcast words, each with a `kind` and an index (`place`) among that kind's `sizes` words.

    A kind is `count * ENDINGS + suffix`. For each suffix, one word with count 0 represents all out-of-vocabulary words.
    """

    def __init__(self, table: DataFrame, kinds: np.ndarray, sizes: np.ndarray):
        self.table = table
        self.tokens = int(kinds // ENDINGS @ sizes)
        self.words = int(sizes.sum())
        self.kinds = np.append(np.arange(ENDINGS), kinds)
        self.sizes = np.append(np.ones(ENDINGS, np.int64), sizes)
        self.masses = (self.kinds // ENDINGS + SMOOTHING) * self.sizes

    def located(self, tokens: DataFrame) -> DataFrame:
        """Replace each token's `word` with its `kind` and `place`."""
        location_cols = {
            "kind": F.coalesce("kind", F.pmod("word", ENDINGS)),
            "place": F.coalesce("place", F.lit(0)),
        }
        return (
            tokens.join(self.table, "word", "left")
            .withColumns(location_cols)
            .drop("word")
        )

    def tree(self) -> SoftmaxTree:
        return SoftmaxTree(
            self.masses, self.kinds % ENDINGS, joined=False, sizes=self.sizes
        )


class Vocabulary:
    """The most frequent words. Each is a leaf of the first tree, after one leaf per suffix for the rare words."""

    def __init__(self, top_words: pa.Table, rare: RareWords):
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        words = top_words["word"].to_numpy()
        self.counts = top_words["count"].to_numpy()
        self.frequent = HashIndex(words)
        self._endings = (words % ENDINGS).astype(np.int16)
        self.tokens = int(self.counts.sum()) + rare.tokens
        self.words = len(words) + rare.words

    @cached_property
    def log_counts(self) -> np.ndarray:
        """The log10 of each leaf's smoothed count, or 0 for the leaves of rare words."""
        return np.append(np.zeros(ENDINGS), np.log10(self.counts + SMOOTHING))

    def leaves(self, words: np.ndarray) -> np.ndarray:
        ranks = self.frequent.find(words)
        return np.where(ranks >= 0, ENDINGS + ranks, words & (ENDINGS - 1))

    def tree(self, rare: RareWords) -> SoftmaxTree:
        masses = np.append(
            np.bincount(rare.kinds % ENDINGS, rare.masses), self.counts + SMOOTHING
        )
        class_ids = np.append(
            np.arange(min(len(masses), ENDINGS + COMMON_WORDS)),
            self._endings[COMMON_WORDS:],
        )
        return SoftmaxTree(masses, class_ids, joined=True)


class Weights:
    """A row of `WIDTH` weights per hashed feature and softmax, and the number of tokens each row was trained on."""

    def __init__(
        self,
        tree: SoftmaxTree,
        table: np.ndarray | float = 0.0,
        seen: np.ndarray | float = 0.0,
    ):
        self.tree = tree
        # Allocate instead of copying: with the dtype object of an unpickled array, `np.add.at` takes a far slower path.
        self.table = _allocate_aligned_rows(len(FEATURES) * FEATURE_ROWS, table)
        self.seen = np.full(len(self.table), seen, np.float64)

    def __reduce__(self) -> tuple:
        """Pickle compressed and, like the updates, in half precision, since every executor keeps a copy on disk."""
        arrays = self.table.astype(np.float16), self.seen.astype(np.float32)
        return _deserialize_weights, (
            self.tree,
            *[pa.compress(array.tobytes(), "zstd", asbytes=True) for array in arrays],
        )

    def log_probabilities(
        self,
        contexts: np.ndarray,
        leaves: np.ndarray,
        positions: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log10 probability of each token's path through the tree, given its context."""
        decisions = self.tree.decisions(leaves, positions)
        # Decisions in the same softmax share many rows, so processing them consecutively improves cache locality.
        order = _stable_argsort(decisions[-1])
        token_indices, softmaxes, cells = (
            values.take(order, mode="clip") for values in decisions
        )
        rows = _get_feature_row_indices(contexts, token_indices, softmaxes)
        unigram_rows = cells // WIDTH
        target_indices = (
            np.arange(len(cells), dtype=np.int32) & (BATCH_TOKENS - 1)
        ) * WIDTH + (cells & (WIDTH - 1))
        (target_odds, totals), ones = np.empty((2, len(cells)), np.float32), np.ones(
            WIDTH, np.float32
        )
        for offset in range(0, len(cells), BATCH_TOKENS):
            batch = slice(offset, offset + BATCH_TOKENS)
            odds = self._with_unigrams(
                self._gathered(self._factors, rows[:, batch], np.multiply),
                unigram_rows[batch],
            )
            odds.take(target_indices[batch], out=target_odds[batch], mode="clip")
            np.matmul(odds, ones, out=totals[batch])
        return np.bincount(
            token_indices,
            np.log10(np.divide(target_odds, totals, dtype=np.float64)),
            len(leaves),
        )

    def learn(
        self,
        contexts: np.ndarray,
        leaves: np.ndarray,
        positions: np.ndarray | None = None,
    ) -> None:
        """Run gradient ascent on the log likelihood, with smaller steps for common outcomes and frequent features.

        The gradient is the observed outcome minus the expected one. One outcome sampled from the model is an unbiased
        estimate of the latter, so each token updates two weights per row instead of all of them.
        """
        decisions = self.tree.decisions(leaves, positions)
        if not (num_decisions := len(decisions[0])):
            return
        rng = np.random.default_rng(num_decisions)
        # Each mini-batch takes every n-th decision, so that no single text dominates it.
        stride = math.ceil(num_decisions / BATCH_TOKENS)
        batch_sizes = [
            len(range(offset, num_decisions, stride)) for offset in range(stride)
        ]
        token_indices, softmaxes, targets = (
            _deinterleave(values, stride) for values in decisions
        )
        all_rows = _get_feature_row_indices(contexts, token_indices, softmaxes)
        all_unigram_rows = targets // WIDTH
        rate_divisors = self._inertia(all_rows, batch_sizes)
        tables = self.table.reshape(len(FEATURES), -1)
        for batch, size in enumerate(batch_sizes):
            rows = all_rows[:, batch, :size].astype(np.intp)
            unigram_rows = all_unigram_rows[batch, :size]
            sampled = self._drawn(rows, unigram_rows, rng.random(size, np.float32))
            cells = np.array(
                [targets[batch, :size], unigram_rows * WIDTH + sampled], np.intp
            )
            rates = self._rates.take(cells, mode="clip")
            rates[1] *= -1
            cells &= WIDTH - 1
            rows *= WIDTH
            # Iterate in reverse: the most recently read rows are the most likely to still be in the CPU cache.
            for feature in reversed(range(len(FEATURES))):
                deltas = rates / rate_divisors[feature, batch, :size]
                np.add.at(
                    tables[feature], (rows[feature] + cells).ravel(), deltas.ravel()
                )

    def copy(self) -> "Weights":
        return Weights(self.tree, self.table, self.seen)

    def updated(self, updates: pa.Table) -> "Weights":
        result = self.copy()
        for update in updates.to_pylist():
            _, seen, change = _unpack_update(update)
            block = slice(
                update["block"] * _BLOCK_ROWS, (update["block"] + 1) * _BLOCK_ROWS
            )
            result.seen[block] += seen
            result.table[block] += change
        return result

    @cached_property
    def _unigrams(self) -> np.ndarray:
        return _allocate_aligned_rows(len(self.tree.unigrams), self.tree.unigrams)

    @cached_property
    def _rates(self) -> np.ndarray:
        return LEARNING_RATE / np.sqrt((self._unigrams + 1 / WIDTH) / 2)

    @cached_property
    def _factors(self) -> np.ndarray:
        """The exponentiated final weights, precomputed so that scoring needs no exponential per token."""
        return _allocate_aligned_rows(len(self.table), np.exp(self.table.clip(-10, 10)))

    @cached_property
    def _buffers(self) -> np.ndarray:
        """Scratch space for two rows per token in a batch, reused across batches so that it stays in the CPU cache."""
        return _allocate_aligned_rows(2 * BATCH_TOKENS, 0.0).reshape(
            2, BATCH_TOKENS, WIDTH
        )

    def _inertia(self, rows: np.ndarray, sizes: list[int]) -> np.ndarray:
        """Update `seen` and return each decision's learning rate divisor: the square root of its row's running count.

        The counts do not depend on the weights, so they are precomputed one feature at a time for cache locality.
        """
        counts = np.zeros(rows.shape, np.float32)
        for feature, seen in enumerate(self.seen.reshape(len(FEATURES), -1)):
            for batch, size in enumerate(sizes):
                batch_rows = rows[feature, batch, :size].astype(np.intp)
                np.add.at(seen, batch_rows, 1.0)
                counts[feature, batch, :size] = seen.take(batch_rows, mode="clip")
        counts += PRIOR_TOKENS
        return np.sqrt(counts, out=counts)

    def _drawn(
        self, rows: np.ndarray, unigram_rows: np.ndarray, uniforms: np.ndarray
    ) -> np.ndarray:
        """Sample one outcome per decision in a batch by evaluating the inverse CDF at `uniforms`."""
        logits = self._gathered(self.table, rows, np.add)
        if logits.max() > _LARGEST_LOGIT or logits.min() < -_LARGEST_LOGIT:
            logits.clip(-_LARGEST_LOGIT, _LARGEST_LOGIT, out=logits)
        self._with_unigrams(np.exp(logits, out=logits), unigram_rows)
        odds = self._buffers[0].reshape(-1, _PRODUCT_ROWS, WIDTH)
        cumulative = self._buffers[1].reshape(WIDTH, -1)
        np.matmul(
            _RUNNING_SUM,
            odds.mT,
            out=cumulative.reshape(WIDTH, -1, _PRODUCT_ROWS).swapaxes(0, 1),
        )
        below_threshold = (
            cumulative[:-1, : len(uniforms)]
            < cumulative[-1, : len(uniforms)] * uniforms
        )
        return below_threshold.view(np.int8).sum(axis=0, dtype=np.int8)

    def _gathered(
        self, table: np.ndarray, rows: np.ndarray, combine: np.ufunc
    ) -> np.ndarray:
        """Gather each token's feature rows and reduce them with `combine` into the first buffer."""
        result, scratch = self._buffers[:, : rows.shape[1]]
        tables = table.reshape(len(FEATURES), FEATURE_ROWS, WIDTH)
        tables[0].take(rows[0], axis=0, out=result, mode="clip")
        for feature in range(1, len(FEATURES)):
            combine(
                result,
                tables[feature].take(rows[feature], axis=0, out=scratch, mode="clip"),
                out=result,
            )
        return result

    def _with_unigrams(self, odds: np.ndarray, unigram_rows: np.ndarray) -> np.ndarray:
        priors = self._unigrams.take(
            unigram_rows, axis=0, out=self._buffers[1, : len(odds)], mode="clip"
        )
        return np.multiply(odds, priors, out=odds)


def _deserialize_weights(tree: SoftmaxTree, table: bytes, seen: bytes) -> Weights:
    num_rows = len(FEATURES) * FEATURE_ROWS
    weights = np.frombuffer(
        pa.decompress(table, num_rows * WIDTH * 2, "zstd"), np.float16
    ).reshape(num_rows, WIDTH)
    return Weights(
        tree,
        weights,
        np.frombuffer(pa.decompress(seen, num_rows * 4, "zstd"), np.float32),
    )


def _allocate_aligned_rows(count: int, values: np.ndarray | float) -> np.ndarray:
    """Allocate cache-line-aligned rows of `WIDTH` weights, so that reading one fetches two lines instead of three."""
    buffer = np.empty(count * WIDTH + _CACHE_LINE, np.float32)
    rows = buffer[-buffer.ctypes.data % _CACHE_LINE // buffer.itemsize :][
        : count * WIDTH
    ].reshape(count, WIDTH)
    rows[:] = values
    return rows


def _stable_argsort(cells: np.ndarray) -> np.ndarray:
    """Compute a stable argsort faster than `np.argsort` by packing each cell and its index into one sort key."""
    keys = cells.astype(np.int64) << 32 | np.arange(len(cells))
    keys.sort()
    return np.bitwise_and(keys, 2**32 - 1, out=keys)


def _deinterleave(values: np.ndarray, stride: int) -> np.ndarray:
    """Return a matrix whose row `n` is `values[n::stride]`, zero-padded to the length of the first row."""
    return (
        np.append(values, np.zeros(-len(values) % stride, values.dtype))
        .reshape(-1, stride)
        .T.copy()
    )


def _get_feature_row_indices(
    contexts: np.ndarray, token_indices: np.ndarray, softmaxes: np.ndarray
) -> np.ndarray:
    """Return each decision's row index in each feature's weight table."""
    rows = contexts.T.take(token_indices, axis=1, mode="clip")
    rows += softmaxes.astype(np.uint16)
    rows &= FEATURE_ROWS - 1
    return rows


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets. A word's low bits hash its last two bytes; the EOS token is 0."""
    words = tokenize_whitespace(texts)
    suffix_hashes = words.spelling.of(
        np.maximum(words.starts, words.ends - 2), words.ends
    )
    tokens = (words.hashes & -ENDINGS) | (suffix_hashes & (ENDINGS - 1))
    return np.insert(tokens, words.bounds[1:], 0), words.bounds + np.arange(
        len(words.bounds)
    )


def _hash_contexts(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one context hash per token and feature. Positions before the start of a text count as EOS tokens."""
    history = {}
    for distance in {distance for _, distances in FEATURES for distance in distances}:
        history[distance] = np.roll(words, distance)
        history[distance][
            np.minimum(offsets[:-1, None] + np.arange(distance), offsets[1:, None] - 1)
        ] = 0
    contexts = np.empty((len(words), len(FEATURES)), np.uint16, order="F")
    for feature, (mask, distances) in enumerate(FEATURES):
        context_hash = feature + 1
        for distance in distances:
            context_hash = mix64(
                (history[distance] & mask).view(np.uint64) + context_hash
            )
        contexts[:, feature] = context_hash
    return contexts


def _serialize_contexts(contexts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        _CONTEXT, len(contexts), [None, pa.py_buffer(contexts.tobytes())]
    ).cast(pa.binary())


def _map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_partitions`, but for rows with no text column to chunk by."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in work(batches)
        ),
        schema,
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each `word`. Shuffles by hash range, as a row per word and task would cost about as much as counting."""
    partial_counts = map_partitions(
        texts, _count, "range bigint, words array<bigint>, counts array<bigint>"
    )
    return _map_batches(
        partial_counts.repartition("range").sortWithinPartitions("range"),
        _merge_counts,
        "word bigint, count bigint",
    )


def _count(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for words, counts in iter_value_counts(
        _tokenize(chunk["text"])[0] for chunk in chunks
    ):
        ranges, starts = np.unique(words >> _RANGE_BITS, return_index=True)
        offsets = np.append(starts, len(words))
        yield {
            "range": ranges,
            "words": to_list_array(words, offsets),
            "counts": to_list_array(counts, offsets),
        }


def _merge_counts(partial_counts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum partial counts that are sorted by hash range. Only a batch's last range can continue in the next batch."""
    words = counts = np.empty(0, np.int64)
    for batch in partial_counts:
        words, inverse = np.unique(
            np.append(words, batch["words"].flatten()), return_inverse=True
        )
        totals = np.zeros(len(words), np.int64)
        np.add.at(totals, inverse, np.append(counts, batch["counts"].flatten()))
        last_range_start = np.searchsorted(
            words, words[-1] >> _RANGE_BITS << _RANGE_BITS
        )
        yield {"word": words[:last_range_start], "count": totals[:last_range_start]}
        words = words[last_range_start:]
        counts = totals[last_range_start:]
    yield {"word": words, "count": counts}


def _index_rare_words(counts: DataFrame) -> RareWords:
    """Assign each word an index within its kind. Kinds are split into parts so that a large one does not cause skew."""
    kind = F.col("count") * ENDINGS + F.pmod("word", ENDINGS)
    # Pack the kind and the word hash's high byte into one key: Spark joins and sorts faster on one column than on two.
    words = counts.select(
        "word", (F.shiftleft(kind, 8) + F.shiftrightunsigned("word", 56)).alias("part")
    )
    parts = words.groupBy("part").count().withColumn("kind", F.shiftright("part", 8))
    part_offset = F.sum("count").over(
        Window.partitionBy("kind").orderBy("part")
    ) - F.col("count")
    parts = materialize(parts.withColumn("first", part_offset), "word-parts")
    sizes = (
        parts.groupBy("kind")
        .agg(F.sum("count").alias("size"))
        .toArrow()
        .sort_by("kind")
    )
    position = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("part").orderBy("word"))
        - 1
    )
    table = materialize(
        words.join(parts, "part").select("word", "kind", position.alias("place")),
        "rare-words",
    )
    return RareWords(table, sizes["kind"].to_numpy(), sizes["size"].to_numpy())


def _serialize_rare_tokens(
    words: np.ndarray, contexts: np.ndarray, rare: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Serialize the tokens at indices `rare`, one binary value per slice of `rare` between consecutive `offsets`."""
    tokens = np.empty(len(rare), _RARE_TOKEN)
    tokens["word"], tokens["context"] = words[rare], contexts[rare]
    byte_offsets = (
        pa.array(offsets * _RARE_TOKEN.itemsize).cast(pa.int32()).buffers()[1]
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(tokens.tobytes())],
    )


def _explode_rare_tokens(rows: DataFrame) -> DataFrame:
    """Explode the binary column `rare` into one row per token, appending `word` and `context` to the other columns."""
    passthrough_types = dict(rows.drop("rare").dtypes)

    def explode_batches(batches):
        for batch in batches:
            values = batch["rare"].to_pylist()
            tokens = np.frombuffer(b"".join(values), _RARE_TOKEN)
            parent_indices = get_parent_indices(
                sizes_to_offsets(
                    [len(value) // _RARE_TOKEN.itemsize for value in values]
                )
            )
            passthrough_cols = {
                name: batch[name].take(parent_indices) for name in passthrough_types
            }
            yield passthrough_cols | {
                "word": tokens["word"].copy(),
                "context": _serialize_contexts(tokens["context"]),
            }

    return _map_batches(
        rows,
        explode_batches,
        ", ".join(
            [*map(" ".join, passthrough_types.items()), "word bigint", "context binary"]
        ),
    )


def _build_rare_examples(
    kinds: np.ndarray, tokens: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    packed = tokens["context"].cast(_CONTEXT)
    contexts = np.ndarray((len(packed), len(FEATURES)), np.uint16, packed.buffers()[1])
    return (
        contexts,
        np.searchsorted(kinds, tokens["kind"].to_numpy()),
        tokens["place"].to_numpy(),
    )


def _partition_by_learner(rows: DataFrame, num_learners: int) -> DataFrame:
    """Create one partition per learner. Small inputs are always shuffled, as all their rows may be in one partition."""
    if num_learners > FEWEST_LEARNERS and rows.rdd.getNumPartitions() >= num_learners:
        return rows.coalesce(num_learners)
    return rows.repartition(num_learners)


def _train_on_texts(
    vocabulary: Broadcast[Vocabulary],
    start: Broadcast[Weights],
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Train on one partition, yielding a row of `rare` tokens per chunk, then update rows. Unused columns are null."""
    local_weights = start.value.copy()
    null_row = dict.fromkeys(
        ("block", "learner", "tokens", "seen", "change", "rare"), [None]
    )
    for chunk in chunks:
        words, offsets = _tokenize(chunk["text"])
        contexts = _hash_contexts(words, offsets)
        leaves = vocabulary.value.leaves(words)
        rare_indices = np.flatnonzero(leaves < ENDINGS)
        yield null_row | {
            "rare": _serialize_rare_tokens(
                words, contexts, rare_indices, np.array([0, len(rare_indices)])
            )
        }
        local_weights.learn(contexts, leaves)
    for update in _iter_weight_updates(start.value, local_weights):
        yield null_row | update


def _train_on_rare_tokens(
    kinds: np.ndarray, start: Broadcast[Weights], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    local_weights = start.value.copy()
    for tokens in batches:
        local_weights.learn(*_build_rare_examples(kinds, tokens))
    yield from _iter_weight_updates(start.value, local_weights)


def _iter_weight_updates(start: Weights, local_weights: Weights) -> Iterator[Columns]:
    seen = (local_weights.seen - start.seen).reshape(-1, _BLOCK_ROWS)
    change = (local_weights.table - start.table).reshape(-1, _BLOCK_ROWS, WIDTH)
    for block in np.flatnonzero(seen.any(axis=1)):
        yield _pack_update(block, 0, seen[block], seen[block], change[block])


def _average_updates(updates: DataFrame, num_learners: int) -> DataFrame:
    """Tree-aggregate to one update per block, weighting each learner's change to a row by its token count.

    `seen` is averaged the same way: a row moves only as far as one learner moves it, so its rate must decay no faster.
    """
    arrow_schema = ddl_to_arrow_schema(_UPDATES)

    def merge_updates(key, group):
        unpacked = [_unpack_update(update) for update in group.to_pylist()]
        total = sum(tokens for tokens, _, _ in unpacked)
        seen = sum(tokens * seen for tokens, seen, _ in unpacked) / np.maximum(total, 1)
        change = (
            sum(tokens[:, None] * change for tokens, _, change in unpacked)
            / np.maximum(total, 1)[:, None]
        )
        return pa.table(
            _pack_update(key[0].as_py(), key[1].as_py(), total, seen, change),
            arrow_schema,
        )

    updates = updates.withColumn("learner", F.spark_partition_id())
    while num_learners > 1:
        bucketed = updates.withColumn(
            "learner", F.floor(F.col("learner") / _MERGED_AT_ONCE).cast("int")
        )
        updates = bucketed.groupBy("block", "learner").applyInArrow(
            merge_updates, _UPDATES
        )
        num_learners = math.ceil(num_learners / _MERGED_AT_ONCE)
    return updates


def _pack_update(
    block: int, learner: int, tokens: np.ndarray, seen: np.ndarray, change: np.ndarray
) -> dict:
    """Serialize a block update: total `tokens`, per-learner `seen`, and half-precision `change` for seen rows only."""
    arrays = {
        "tokens": tokens,
        "seen": seen,
        "change": change[seen > 0].astype(np.float16),
    }
    return {"block": [block], "learner": [learner]} | {
        name: [array.tobytes()] for name, array in arrays.items()
    }


def _unpack_update(update: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    seen = np.frombuffer(update["seen"])
    change = np.zeros((_BLOCK_ROWS, WIDTH), np.float32)
    change[seen > 0] = np.frombuffer(update["change"], np.float16).reshape(-1, WIDTH)
    return np.frombuffer(update["tokens"]), seen, change


def _score_chunk(
    vocabulary: Broadcast[Vocabulary],
    weights: Broadcast[Weights],
    chunk: pa.RecordBatch,
) -> Columns:
    """Score each text, except for the decisions among rare words. Those tokens are returned in `rare` to be joined."""
    words, offsets = _tokenize(chunk["text"])
    contexts = _hash_contexts(words, offsets)
    leaves = vocabulary.value.leaves(words)
    rare_indices = np.flatnonzero(leaves < ENDINGS)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": np.diff(offsets),
        "frequent": np.diff(offsets - rare_offsets),
        "log_counts": np.add.reduceat(
            vocabulary.value.log_counts.take(leaves), offsets[:-1]
        ),
        "log_model": np.add.reduceat(
            weights.value.log_probabilities(contexts, leaves), offsets[:-1]
        ),
        "rare": _serialize_rare_tokens(words, contexts, rare_indices, rare_offsets),
    }


def _score_rare_tokens(
    kinds: np.ndarray, weights: Broadcast[Weights], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tokens in batches:
        counts = tokens["kind"].to_numpy() // ENDINGS
        yield {
            "row": tokens["row"],
            "known": np.minimum(counts, 1),
            "log_rare": np.where(counts > 0, np.log10(counts + SMOOTHING), 0.0),
            "log_rest": weights.value.log_probabilities(
                *_build_rare_examples(kinds, tokens)
            ),
        }
