"""Predefined corpus queries over a directory containing the `documents`, `labels`, `benchmark` and `pages` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewhouse.llm import quality, toxicity
from crewhouse.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
)
from crewhouse.llm.jaccard_join import find_similar_documents
from crewhouse.llm.language_model import train_language_model
from crewhouse.llm.packing import tokenize_and_split, pack_pieces
from crewhouse.llm.personal_data import PATTERN_PII_KINDS, find_personal_data
from crewhouse.llm.sharding import assign_shards
from crewhouse.llm.url_filter import UrlRule, classify_urls, label_by_content

TOKENIZER_FILENAME = "byte_bpe_50k.json"
NUM_SHARDS = 40

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model and a unigram baseline trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_language_model(docs.filter(~_is_held_out(10))).score(docs)
    return scores.select(
        "doc_id", _is_held_out(10).alias("held_out"), *scores.columns[1:]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, and report the tiles of its best match."""
    docs = read_table(spark, data_dir, "documents")
    return summarize_contamination(
        docs, find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 1024-token sequences, with a checksum instead of token ids."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at 85% Jaccard similarity of four-word shingles."""
    return find_similar_documents(
        read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~_is_held_out(5))
    )
    return _build_predictions(model.score(docs), toxicity.TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~_is_held_out(5))
    )
    return _build_predictions(model.score(docs), quality.QUALITY_THRESHOLD)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans detected by pattern alone."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PATTERN_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to the content of pages with the same template."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, label_by_content(pages), URL_RULES)


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, and include a checksum of its text.

    `law` names the metric the shards are balanced on. Adding a shard would shift every boundary, so `grown_shard` is
    null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, checksum
    ).selectExpr(
        "doc_id",
        "size",
        "carried AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(0)


def _build_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
