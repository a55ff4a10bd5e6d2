"""Queries that run a streaming job over all available data in an extract and return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewhouse.queries.inputs import RUN_DATE, Inputs, create_seeded_warehouse
from crewhouse.streaming import chat_metrics, feeds, monitor, strikes
from crewhouse.warehouse import Warehouse, tables


def stream_message_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor that flags messages and queues strikes, and return the message history."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    monitor.monitor_messages(warehouse, inputs.stream("chat_topic"), inputs.lexicon())
    return warehouse.read(tables.MESSAGES).drop("claim")


def stream_messages_to_salary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the pay table after the full monitor pipeline: flags, strikes, cooldown, deductions and deactivation."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(spark, (tables.PAY, inputs["pay_state"]))
    strikes.run_chat_monitor(
        warehouse, inputs.stream("chat_topic"), inputs.lexicon(), run_date=run_date
    )
    return warehouse.read(tables.PAY)


def stream_strike_state(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each sender's total and live strike counts and deactivation time from the strike queue."""
    warehouse = Warehouse.temporary(spark)
    strikes.track_strikes(
        warehouse, Inputs(spark, data_dir).stream("strike_queue"), run_date=run_date
    )
    return warehouse.read(tables.STRIKE_STANDINGS).drop("effective_strikes")


def stream_flagged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged messages that each person sent and received."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    chat_metrics.count_flagged(warehouse, inputs.stream("chat_topic"), inputs.lexicon())
    return warehouse.read(tables.FLAGGED_COUNTS)


def stream_flag_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message volume and flag rate over one-hour sliding windows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    chat_metrics.watch_flag_rate(
        warehouse, inputs.stream("chat_topic"), inputs.lexicon()
    )
    return warehouse.read(tables.FLAG_RATE_PERIODS)


def stream_flagged_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flagged messages that received a flagged reply within an hour."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    chat_metrics.detect_flagged_replies(
        warehouse, inputs.stream("chat_topic"), inputs.lexicon()
    )
    return warehouse.read(tables.FLAGGED_REPLIES)


def stream_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages into conversations per participant pair, so flagged messages can be read in context."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    chat_metrics.track_conversations(
        warehouse, inputs.stream("chat_topic"), inputs.lexicon()
    )
    return warehouse.read(tables.CONVERSATIONS)


def stream_leave_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly leave totals per employee from applications and cancellations."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feeds.track_leave_totals(warehouse, inputs.stream("leave_feed"), inputs.calendar())
    return warehouse.read(tables.LEAVE_TOTALS)


def stream_current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's current designation, salary and status."""
    warehouse = Warehouse.temporary(spark)
    feeds.track_positions(warehouse, Inputs(spark, data_dir).stream("timeframe_feed"))
    return warehouse.read(tables.POSITIONS)
