"""Batch ingestion of a message backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.operators.lexicon import Lexicon
from crewhouse.operators.messages import explode_by_participant, messages_with_words
from crewhouse.warehouse import Warehouse, tables


def store_chat_history(
    warehouse: Warehouse, records: DataFrame, lexicon: Lexicon
) -> None:
    """Append each new message to the chat history of both its sender and its receiver."""
    warehouse.table(tables.CHAT_HISTORY).append_missing(
        explode_by_participant(messages_with_words(records, lexicon))
    )


def read_chat_history(warehouse: Warehouse, emp_id: int) -> DataFrame:
    """Read one employee's chat history. Only their bucket is scanned, and its files are sorted by employee."""
    history = warehouse.inspect(tables.CHAT_HISTORY).scan()
    bucket = warehouse.layout.bucket_of(F.lit(emp_id).cast("bigint"))
    return history.filter(
        (F.col("bucket") == bucket) & (F.col("emp_id") == emp_id)
    ).drop("bucket")
