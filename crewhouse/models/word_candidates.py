"""Candidates for the reserved word list: unreserved words associated with flagged messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.session import materialize


def marked_word_candidates(
    messages: DataFrame, min_messages: int = 20, smoothing: float = 1.0
) -> DataFrame:
    """Score the unreserved vocabulary words by their weight in a Bernoulli naive Bayes model of the flag.

    The weight is the log odds ratio of the word between flagged and unflagged messages. Counts are smoothed towards
    the overall flag rate to avoid inflating the scores of rare words.
    """
    # Append a null sentinel word to every message so that the same aggregation also gives the message totals.
    features = F.array_append(
        F.array_except("vocab_words", "marked_words"), F.lit(None).cast("string")
    )
    word_counts = materialize(
        messages.select(
            (F.size("marked_words") > 0).alias("flagged"),
            F.explode(features).alias("word"),
        )
        .groupBy("word")
        .agg(F.count("*").alias("messages"), F.count_if("flagged").alias("flagged")),
        "word-counts",
    )
    total_messages, total_flagged = word_counts.filter(F.col("word").isNull()).select(
        "messages", "flagged"
    ).first() or (0, 0)
    flag_rate = (total_flagged + 1) / (total_messages + 2)

    def log_odds(word_count: Column, class_count: int, prior: float) -> Column:
        return F.log(
            (word_count + smoothing * prior)
            / (class_count - word_count + smoothing * prior)
        )

    flagged_log_odds = log_odds(F.col("flagged"), total_flagged, flag_rate)
    unflagged_log_odds = log_odds(
        F.col("messages") - F.col("flagged"),
        total_messages - total_flagged,
        1 - flag_rate,
    )
    frequent_words = word_counts.filter(
        F.col("word").isNotNull() & (F.col("messages") >= min_messages)
    )
    return frequent_words.withColumn("score", flagged_log_odds - unflagged_log_odds)
