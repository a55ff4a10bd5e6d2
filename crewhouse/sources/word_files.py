"""Reader for the two word list files, which contain one JSON array of strings per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCAB = "vocab"
MARKED = "marked"


def read_word_files(
    spark: SparkSession, vocab_path: str, marked_path: str
) -> DataFrame:
    """Read the vocabulary and reserved word files as `list_name` and `words_json`, one row per line."""

    def read_lines(list_name: str, path: str) -> DataFrame:
        return spark.read.text(path).select(
            F.lit(list_name).alias("list_name"), F.col("value").alias("words_json")
        )

    return read_lines(VOCAB, vocab_path).unionByName(read_lines(MARKED, marked_path))
