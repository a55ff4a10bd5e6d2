"""Strict JSON parsing. By default, `from_json` accepts single quotes and ignores content after the first value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD_COLUMN = "_broken"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "maxStringLen": str(2**31 - 1),
}


def parse(text: Column, schema: str) -> Column:
    """Parse standard JSON. If the schema includes `CORRUPT_RECORD_COLUMN`, it is populated for malformed records."""
    return F.from_json(text, schema, _PARSER_OPTIONS)


def is_single_json_value(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value.

    Wrapping it in brackets must produce an array of one element, or two with another element appended. The second
    check catches trailing content that closes the array itself.
    """
    wrapped_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    appended_length = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return wrapped_length.eqNullSafe(1) & appended_length.eqNullSafe(2)


def has_no_trailing_content(text: Column) -> Column:
    """Return whether nothing follows the JSON object in `text`, which must already have parsed as an object.

    An object must end with a closing brace, so a second parse is skipped in the common case where the only closing
    brace is the last character.
    """
    return text.rlike(r"\A[^}]*+\}\z") | is_single_json_value(text)


def parse_integer_field(text: Column, field_name: str, raw_value: Column) -> Column:
    """Convert a field read as a string to bigint. Return null unless it is a JSON integer or a string of ASCII digits.

    A minus sign is only valid outside quotes, so the rare negative value is re-parsed from `text` as a number.
    """
    return F.when(raw_value.rlike(r"\A[0-9]+\z"), raw_value.try_cast("bigint")).when(
        raw_value.startswith("-"), parse(text, f"{field_name} bigint")[field_name]
    )
