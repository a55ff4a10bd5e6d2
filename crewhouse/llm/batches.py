"""Apply NumPy functions to DataFrame text columns in chunks small enough to fit in the CPU cache."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**18
BATCH_BYTES = 2**22

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Approximate per-row Python overhead, expressed as the equivalent number of text bytes.
_ROW_BYTES = 64

Columns = Mapping[str, object]


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of chunks. It may yield any number of name-to-column mappings."""
    arrow_schema = ddl_to_arrow_schema(schema)
    _limit_arrow_batch_size(df.sparkSession)

    def process_partition(batches):
        for columns in func(itertools.chain.from_iterable(map(chunks, batches))):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of rows. It may return any number of output rows."""
    return map_partitions(df, lambda chunk_iter: map(func, chunk_iter), schema)


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *text_cols: Column | str
) -> Column:
    """Apply `func` to `text_cols` as a scalar Arrow UDF, one chunk at a time."""
    _limit_arrow_batch_size(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {str(i): column.fill_null("") for i, column in enumerate(columns)}
        )
        return pa.concat_arrays([func(*chunk.columns) for chunk in chunks(batch)])

    return F.arrow_udf(process_batch, return_type)(*text_cols)


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batch` with about `CHUNK_BYTES` per text column. Individual texts are never split."""
    text_cols = [
        column
        for column in batch.columns
        if column.type in (pa.string(), pa.large_string())
    ]
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
        for column in text_cols
    )
    starts = np.flatnonzero(
        np.diff(
            (np.cumsum(sizes) - sizes) // (CHUNK_BYTES * len(text_cols)), prepend=-1
        )
    )
    for start, end in itertools.pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def iter_value_counts(
    arrays: Iterable[np.ndarray], at_once: int = 2**22
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct values and their partial counts, buffering about `at_once` values at a time to bound memory."""
    buffer, buffered_count = [], 0
    for values in arrays:
        buffer.append(values)
        buffered_count += len(values)
        if buffered_count >= at_once:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, buffered_count = [], 0
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, since each task holds several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
