"""Chat topic sources: Kafka (requires the Spark Kafka connector on the classpath) or a directory of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewhouse.sources.extracts import SCHEMAS, stream_files

MAX_TOPIC_PARTITIONS = 2**16


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_batch_records: int = 100_000_000,
    skip_lost: bool = False,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offset, using all cores even for a single-partition topic.

    The stream fails if Kafka has deleted unread records, unless `skip_lost` is set.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": not skip_lost,
        "minPartitions": spark.sparkContext.defaultParallelism,
        "maxOffsetsPerTrigger": max_batch_records,
    }
    return topic_records(spark.readStream.format("kafka").options(**options).load())


def stream_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream topic records from a Parquet directory."""
    return stream_files(spark, path, "chat_topic")


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Batch-read topic records from a Parquet directory."""
    return spark.read.schema(SCHEMAS["chat_topic"]).parquet(path)


def topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows to chat records. `msg_offset` is unique across partitions; `sent_at` is the record timestamp."""
    return kafka_df.select(
        (F.col("offset") * MAX_TOPIC_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("sent_at"),
        F.col("key").cast("string").try_cast("bigint").alias("sender_key"),
        F.col("value").cast("string").alias("payload"),
    )
