"""Word usage reports over messages, used to maintain the two word lists.

The `deliveries` input may contain duplicate messages. Most reports extract the few relevant words before
deduplicating, to avoid shuffling the message text.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.functions import text
from crewhouse.operators.lexicon import Lexicon
from crewhouse.operators.messages import (
    format_flag,
    deduplicate_deliveries,
    add_flagged_column,
)

SKETCH_MERGERS = 256


def compute_marked_word_usage(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the uses of each reserved word and the flags for which it is the sole cause."""
    matched = deduplicate_deliveries(
        _filter_with_matches(
            lexicon.marked.keep(deliveries, text.split_on_spaces("message"), "found")
        )
    )
    matched = lexicon.flagging.keep(matched, F.array_distinct("found"), "causes")
    matched = matched.withColumn(
        "only_cause", F.when(F.size("causes") == 1, F.col("causes")[0])
    )
    sole_cause = F.count_if(
        F.col("per_message") & (F.col("only_cause") == F.col("word"))
    ).alias("sole_cause")
    usage = _aggregate_word_usage(
        matched, sole_cause, F.sum("sole_cause").alias("sole_cause")
    )
    return (
        lexicon.table.filter("in_marked")
        .select("word", "in_vocab")
        .join(usage, "word", "left")
        .fillna(0)
    )


def find_unknown_words(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return out-of-vocabulary words with their usage counts and first-seen timestamp."""
    matched = deduplicate_deliveries(
        _filter_with_matches(
            lexicon.vocabulary.remove(deliveries, text.words("message"), "found")
        )
    )
    return _aggregate_word_usage(
        matched,
        F.min("sent_at").alias("first_seen"),
        F.min("first_seen").alias("first_seen"),
    )


def find_flag_evasions(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Find unflagged messages with a reserved word missed due to case, punctuation or absence from the vocabulary."""
    matched = _filter_with_matches(
        lexicon.marked_lower_case.keep(deliveries, text.plain_words("message"), "found")
    )
    hit_words = F.sort_array(F.array_distinct("found")).alias("hit_words")
    unflagged = add_flagged_column(matched, lexicon).filter(~F.col("flagged"))
    return deduplicate_deliveries(
        unflagged.select("msg_offset", "sender", "sent_at", hit_words)
    )


def estimate_frequent_words(
    deliveries: DataFrame, lexicon: Lexicon, min_share: float = 0.002
) -> DataFrame:
    """Estimate the words making up at least `min_share` of all words, separately for flagged and unflagged messages.

    Each task keeps a fixed-size frequent-items sketch per class. Its error is below a quarter of `min_share`, so no
    qualifying word is missed and none below half of `min_share` is reported. The sketches are merged in two stages so
    that no single task has to read all of them.
    """
    max_items_tracked = math.ceil(20 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("word"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_words = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_share))
    )
    return (
        add_flagged_column(deduplicate_deliveries(deliveries), lexicon)
        .select("flagged", F.explode(text.words("message")).alias("word"))
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGERS)
        .groupBy("flagged", "merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("all_words"))
        .groupBy("flagged")
        .agg(top_words.alias("top_words"), F.sum("all_words").alias("all_words"))
        .select("flagged", "all_words", F.inline("top_words").alias("word", "uses"))
        .filter(F.col("uses") >= F.col("all_words") * (0.75 * min_share))
        .select(format_flag(F.col("flagged")), "word", "uses")
    )


def _filter_with_matches(messages: DataFrame) -> DataFrame:
    return messages.filter(F.size("found") > 0)


def _aggregate_word_usage(
    messages: DataFrame, sender_agg: Column, word_agg: Column
) -> DataFrame:
    """Count uses, messages and senders for each word in `found`, with one extra aggregate at each grouping level.

    Each message is exploded into one row per distinct word (`per_message`) plus one row per occurrence, so both
    metrics are simple counts that can be partially aggregated before the shuffle.
    """
    per_message = F.col("per_message")
    return (
        messages.withColumn("distinct_words", F.array_distinct("found"))
        .withColumn("distinct_count", F.size("distinct_words"))
        .select(
            "*",
            F.posexplode(F.concat("distinct_words", "found")).alias("place", "word"),
        )
        .withColumn("per_message", F.col("place") < F.col("distinct_count"))
        .groupBy("word", "sender")
        .agg(
            F.count_if(~per_message).alias("uses"),
            F.count_if(per_message).alias("messages"),
            sender_agg,
        )
        .groupBy("word")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("messages").alias("messages"),
            F.count("*").alias("senders"),
            word_agg,
        )
    )
