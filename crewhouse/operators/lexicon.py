"""Build the vocabulary and reserved ("marked") word sets, and match message words against them."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.functions import strict_json
from crewhouse.session import materialize
from crewhouse.sources.word_files import MARKED, VOCAB

MAX_INLINE_WORDS = 50_000
MAX_INLINE_BYTES = 2**22

# Salt the join key to avoid skew, since the most frequent words account for much of the text.
NUM_SALT_BUCKETS = 32


def build_word_table(lines: DataFrame) -> DataFrame:
    """Return one row per word in either list. A reserved word can only flag a message if it is also in the vocabulary."""
    words_json = F.col("words_json")
    list_name = F.col("list_name")
    return (
        lines.filter(
            list_name.isin(VOCAB, MARKED)
            & words_json.rlike(r"\A\s*\[")
            & strict_json.is_single_json_value(words_json)
        )
        .select(
            list_name,
            F.explode(strict_json.parse(words_json, "array<string>")).alias("word"),
        )
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.bool_or(list_name == VOCAB).alias("in_vocab"),
            F.bool_or(list_name == MARKED).alias("in_marked"),
        )
        .withColumn("can_flag", F.col("in_vocab") & F.col("in_marked"))
    )


class WordSet:
    """A set of words, built from a `word` column, for membership tests on the word arrays of messages.

    A set within the word count and byte size limits is inlined in the query plan, which avoids a shuffle. Larger sets
    fall back to an equivalent join, with the parsed messages materialized so that they are parsed only once.
    """

    def __init__(self, words: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        self.words = words.select("word")
        self.inline_limit = inline_limit

    @property
    def is_inline(self) -> bool:
        return self._inline_test is not None

    def freeze(self) -> None:
        """Snapshot the words so that a long-running stream is unaffected by later changes to the source files."""
        if not self.is_inline:
            self.words = materialize(self.words, "words")

    def has_any(self, messages: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether any of `words` is in the set."""
        if not self.is_inline:
            return self.keep(messages, words, output_col).withColumn(
                output_col, F.size(output_col) > 0
            )
        return messages.withColumn(output_col, words).withColumn(
            output_col, F.expr(f"exists({output_col}, word -> {self._inline_test})")
        )

    def keep(self, messages: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add an array column of the `words` that are in the set, preserving order."""
        return self._filter(messages, words, output_col, listed=True)

    def remove(self, messages: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add an array column of the `words` that are not in the set, preserving order."""
        return self._filter(messages, words, output_col, listed=False)

    def _filter(
        self, messages: DataFrame, words: Column, output_col: str, listed: bool
    ) -> DataFrame:
        messages = messages.withColumn(output_col, words)
        if not self.is_inline:
            return self._filter_by_join(messages, output_col, listed)
        predicate = self._inline_test if listed else f"NOT ({self._inline_test})"
        return messages.withColumn(
            output_col, F.expr(f"filter({output_col}, word -> {predicate})")
        )

    def _filter_by_join(
        self, messages: DataFrame, output_col: str, listed: bool
    ) -> DataFrame:
        messages = materialize(messages, "messages")
        salted_words = self.words.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        filtered_words = (
            messages.dropDuplicates(["msg_offset"])
            .select("msg_offset", F.posexplode(output_col).alias("place", "word"))
            .withColumn("salt", F.pmod(F.hash("msg_offset"), F.lit(NUM_SALT_BUCKETS)))
            .join(
                salted_words, ["word", "salt"], "left_semi" if listed else "left_anti"
            )
            .groupBy("msg_offset")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                    output_col
                )
            )
        )
        joined = messages.drop(output_col).join(filtered_words, "msg_offset", "left")
        return joined.withColumn(
            output_col, F.coalesce(output_col, F.array().cast("array<string>"))
        )

    @cached_property
    def _inline_test(self) -> str | None:
        """SQL predicate that tests `word` for membership, or None if the set is too large to inline."""
        within_limits = (F.count("*") <= self.inline_limit) & (
            F.nvl(F.sum(F.octet_length("word")), F.lit(0)) <= MAX_INLINE_BYTES
        )
        words_agg = F.when(within_limits, F.collect_list(F.col("word").cast("binary")))
        encoded_words = (
            self.words.limit(self.inline_limit + 1).agg(words_agg).first()[0]
        )
        if encoded_words is None:
            return None
        literals = ", ".join(_to_sql_literal(word) for word in encoded_words)
        return f"word IN ({literals})" if literals else "false"


class Lexicon:
    """The word table and the word sets used by the message jobs. Each set is loaded lazily, once, on first use."""

    def __init__(self, table: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        self.table = table
        marked = table.filter("in_marked")
        self.vocabulary = WordSet(table.filter("in_vocab"), inline_limit)
        self.marked = WordSet(marked, inline_limit)
        self.marked_lower_case = WordSet(
            marked.withColumn("word", F.lower("word")), inline_limit
        )
        self.flagging = WordSet(table.filter("can_flag"), inline_limit)


def _to_sql_literal(word: bytes) -> str:
    """Format a word as a SQL literal. Words that are not ASCII alphanumeric are hex-encoded to avoid escaping."""
    return (
        f"'{word.decode()}'" if word.isalnum() else f"CAST(X'{word.hex()}' AS STRING)"
    )
