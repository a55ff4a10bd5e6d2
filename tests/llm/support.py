"""Small synthetic test corpora, generated from random syllables."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu än ço".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bad carried count coverage host ids item_id key label length links listed_id node offset part path piece range "
    "record repeat row rows score sequence_id set_id shape shard size slot spans start template word _salt _salts"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count)).capitalize() + "."


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_edge_case_rows(first_id: int) -> list[tuple[int, str | None]]:
    """Return rows with null, empty, blank, very short, special-character and very long texts, plus one duplicate."""
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "É é\x00\u00a0\U0001f600\x0b\x1c\x85 A\na",
        "y" * 300_000,
    ]
    texts += [prose(random.Random(7), 60_000), "twice the same row in the table"]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1]]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with three partitions and extra columns to expose name collisions."""
    return add_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(make_df(spark, "doc_id bigint, label int", rows))
