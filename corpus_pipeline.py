"""Build packed training sequences from raw documents: `spark-submit corpus_pipeline.py FOLDER OUTPUT`.

FOLDER contains the `documents`, `labels` and `benchmark` tables. Each stage reads the output of the previous one, and
all but the last preserve the input schema. Null and empty texts pass through the filters unchanged, and empty input
produces empty output. See each operator's docstring for how it handles ties, duplicate rows and null ids.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewhouse.llm.decontamination import drop_contaminated
from crewhouse.llm.jaccard_join import drop_near_duplicates
from crewhouse.llm.packing import build_sequences, tokenize_and_split, pack_pieces
from crewhouse.llm.personal_data import masked
from crewhouse.llm.queries import read_labels, read_table, resolve_tokenizer_path
from crewhouse.llm.toxicity import drop_toxic, train_toxicity_model
from crewhouse.session import build_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it classifies as toxic."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_labels(spark, sf_dir, "toxic"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`. No rows are dropped."""
    masked_df = docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), masked("text"))
    )
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1024-token sequence."""
    return pack_pieces(
        tokenize_and_split(docs, resolve_tokenizer_path()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    build_sequences(run(build_session(), sys.argv[1])).write.parquet(sys.argv[2])
