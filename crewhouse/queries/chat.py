"""Queries over the backlog of chat messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewhouse.operators import (
    chat_activity,
    exchanges,
    network,
    pay_review,
    word_usage,
)
from crewhouse.operators.messages import (
    prefilter_deliveries_by_words,
    messages_with_words,
    deduplicate_deliveries,
    parse_records,
)
from crewhouse.operators.strikes import Cooldown, count_live_strikes
from crewhouse.operators.timeline import summarize_careers
from crewhouse.plans.chat import store_chat_history
from crewhouse.queries.inputs import RUN_DATE, Inputs
from crewhouse.warehouse import Warehouse, tables


def word_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vocabulary and the reserved words into one table."""
    return Inputs(spark, data_dir).lexicon().table


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate topic records, returning a typed message or a rejection reason for each."""
    return deduplicate_deliveries(parse_records(Inputs(spark, data_dir).topic()))


def message_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its vocabulary words, reserved words and flag."""
    inputs = Inputs(spark, data_dir)
    return messages_with_words(inputs.topic(), inputs.lexicon())


def chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each employee's history of sent and received messages."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    store_chat_history(warehouse, inputs.topic(), inputs.lexicon())
    return warehouse.read(tables.CHAT_HISTORY)


def flagged_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and flagged messages that each person sent and received."""
    return chat_activity.count_messages_by_person(Inputs(spark, data_dir).messages())


def flag_rate_by_designation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of flagged messages by the sender's designation at send time."""
    inputs = Inputs(spark, data_dir)
    return chat_activity.flag_rate_by_designation(inputs.messages(), inputs.timeline())


def messages_while_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that sent messages while their owner was on leave or not employed."""
    inputs = Inputs(spark, data_dir)
    return chat_activity.messages_while_absent(
        inputs.messages(), summarize_careers(inputs.frames()), inputs.leave()
    )


def repeated_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders who sent the same colleague three or more flagged messages within a week."""
    return exchanges.detect_repeated_targeting(
        Inputs(spark, data_dir).flagged_messages()
    )


def deactivation_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that led to each deactivation, with the reserved words they contain."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon()
    return pay_review.deactivation_evidence(
        prefilter_deliveries_by_words(inputs.topic(), lexicon.flagging), lexicon
    )


def marked_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uses of each reserved word and the messages flagged solely because of it."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon()
    return word_usage.compute_marked_word_usage(
        prefilter_deliveries_by_words(inputs.topic(), lexicon.marked), lexicon
    )


def flag_evasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged messages that contain an obfuscated reserved word."""
    inputs = Inputs(spark, data_dir)
    return word_usage.find_flag_evasions(inputs.deliveries(), inputs.lexicon())


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary words in messages."""
    inputs = Inputs(spark, data_dir)
    return word_usage.find_unknown_words(inputs.deliveries(), inputs.lexicon())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in flagged and in unflagged messages, with approximate counts."""
    inputs = Inputs(spark, data_dir)
    return word_usage.estimate_frequent_words(inputs.deliveries(), inputs.lexicon())


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct receivers per sender, overall and for flagged messages."""
    return chat_activity.estimate_contacts(Inputs(spark, data_dir).messages())


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct senders per day and over trailing 7-day and 30-day windows."""
    return chat_activity.estimate_active_senders(
        deduplicate_deliveries(Inputs(spark, data_dir).deliveries())
    )


def conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components linked by mutual flagged messages, so that each dispute becomes one case."""
    return network.find_conflict_groups(Inputs(spark, data_dir).flagged_messages())


def message_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank in the message graph and the number of flagged messages they sent."""
    return network.influence(
        chat_activity.build_contact_edges(Inputs(spark, data_dir).messages())
    )


def flag_exposure_hops(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute shortest-path hop counts from deactivated employees in the graph of flagged messages."""
    inputs = Inputs(spark, data_dir)
    deactivated = count_live_strikes(
        inputs.strikes(), run_date, Cooldown.MONTHLY
    ).filter(F.col("inactive_at").isNotNull())
    return network.compute_shortest_hops(deactivated, inputs.flagged_messages())


def chat_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's community in the message graph, with its size and share of flagged messages."""
    return network.detect_communities(
        chat_activity.build_contact_edges(Inputs(spark, data_dir).messages())
    )
