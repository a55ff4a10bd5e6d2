"""Word tokenization for message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_on_spaces(text: Column | str) -> Column:
    """Split on spaces, keeping empty tokens. This is sufficient for word list lookups."""
    return F.split(F.coalesce(text, F.lit("")), " ")


def words(text: Column | str) -> Column:
    """Split on spaces into non-empty tokens, preserving case and punctuation. Null text returns an empty array."""
    return F.array_remove(split_on_spaces(text), "")


def join_words(tokens: Column | str) -> Column:
    """Join tokens into a string that `words` can split again. It is much smaller than an array in a shuffle or sort."""
    return F.concat_ws(" ", tokens)


def plain_words(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens, so that matching ignores case and punctuation."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )
