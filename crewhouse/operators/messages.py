"""Parse raw topic records into deduplicated, flagged messages.

The topic may deliver a record several times, always with the same `msg_offset`. Parsing and flagging are row-level
operations and run first, so the deduplication shuffle carries only the few columns needed downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewhouse.functions import strict_json, text
from crewhouse.operators.lexicon import Lexicon, WordSet
from crewhouse.policy import FLAGGED, NOT_FLAGGED

ENVELOPE_COLUMNS = ["msg_offset", "sent_at", "sender", "receiver"]
PAYLOAD_SCHEMA = f"sender string, receiver string, message string, {strict_json.CORRUPT_RECORD_COLUMN} string"


def parse_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse sender, receiver and message, keep `extra_cols`, and add a `verdict`: OK, MALFORMED, BAD_ID or SELF."""
    payload = F.col("payload")
    body = F.col("body")
    sender = F.col("sender")
    receiver = F.col("receiver")
    ids = [
        strict_json.parse_integer_field(payload, name, body[name]).alias(name)
        for name in ("sender", "receiver")
    ]
    is_well_formed = body[
        strict_json.CORRUPT_RECORD_COLUMN
    ].isNull() & strict_json.has_no_trailing_content(payload)
    # The inline generator makes Spark parse each payload once. With a plain projection, the optimizer would duplicate
    # the parse expression in every downstream filter.
    parsed = (
        records.withColumn("body", strict_json.parse(payload, PAYLOAD_SCHEMA))
        .withColumn(
            "body",
            F.when(
                is_well_formed,
                F.struct(*ids, "body.message", F.lit(True).alias("complete")),
            ),
        )
        .select("msg_offset", "sent_at", *extra_cols, F.inline(F.array(body)))
    )
    verdict = (
        F.when(sender != receiver, "OK")
        .when(sender == receiver, "SELF")
        .when(F.col("complete"), "BAD_ID")
        .otherwise("MALFORMED")
    )
    return parsed.select(
        *ENVELOPE_COLUMNS, "message", *extra_cols, verdict.alias("verdict")
    )


def get_valid_deliveries(records: DataFrame) -> DataFrame:
    """Return the parsed deliveries whose sender and receiver are valid, distinct IDs."""
    return (
        parse_records(records)
        .filter(F.col("sender") != F.col("receiver"))
        .drop("verdict")
    )


def prefilter_deliveries_by_words(records: DataFrame, word_set: WordSet) -> DataFrame:
    """Return valid deliveries that may contain a word from a set of rare words. False positives are possible.

    For an inline word set, other records are dropped before parsing. A payload without escape sequences contains the
    message verbatim, so each of its words is delimited by spaces or quotes.
    """
    if word_set.is_inline:
        records = word_set.has_any(records, F.split("payload", '[ "]'), "mentions")
        records = records.filter(F.col("payload").contains("\\") | F.col("mentions"))
    return get_valid_deliveries(records)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate on `msg_offset`. Map-side deduplication keeps a heavily duplicated record from causing skew."""
    return deliveries.dropDuplicates(["msg_offset"])


def add_flagged_column(deliveries: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `flagged`: whether the message contains a word that is both reserved and in the vocabulary."""
    return lexicon.flagging.has_any(
        deliveries, text.split_on_spaces("message"), "flagged"
    )


def get_valid_messages(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return deduplicated valid messages with their text and a `flagged` column."""
    return deduplicate_deliveries(
        add_flagged_column(get_valid_deliveries(records), lexicon)
    )


def flagged_messages(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the deduplicated envelopes of flagged messages, filtering out the rest before the shuffle."""
    candidates = prefilter_deliveries_by_words(records, lexicon.flagging)
    return deduplicate_deliveries(
        add_flagged_column(candidates, lexicon)
        .filter("flagged")
        .select(ENVELOPE_COLUMNS)
    )


def messages_with_words(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return deduplicated valid messages with their distinct vocabulary and reserved words in first-seen order."""
    tokenized = lexicon.vocabulary.keep(
        get_valid_deliveries(records), text.split_on_spaces("message"), "vocab_words"
    )
    tokenized = tokenized.select(
        *ENVELOPE_COLUMNS,
        text.join_words(F.array_distinct("vocab_words")).alias("vocab_text"),
    )
    messages = deduplicate_deliveries(tokenized).select(
        *ENVELOPE_COLUMNS, text.words("vocab_text").alias("vocab_words")
    )
    messages = lexicon.flagging.keep(messages, F.col("vocab_words"), "marked_words")
    return messages.select(
        *ENVELOPE_COLUMNS,
        "vocab_words",
        "marked_words",
        format_flag(F.size("marked_words") > 0),
    )


def format_flag(is_flagged: Column) -> Column:
    """Convert a boolean column to the `is_flagged` format used in stored tables."""
    return F.when(is_flagged, FLAGGED).otherwise(NOT_FLAGGED).alias("is_flagged")


def explode_by_participant(messages: DataFrame) -> DataFrame:
    """Explode each message into SENT and RECEIVED rows, with participant `emp_id` and counterparty `other_id`."""

    def build_side(side: str, emp_col: str, other_col: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(emp_col).alias("emp_id"),
            F.col(other_col).alias("other_id"),
        )

    sides = F.array(
        build_side("SENT", "sender", "receiver"),
        build_side("RECEIVED", "receiver", "sender"),
    )
    return messages.select("*", F.inline(sides)).drop("sender", "receiver")
