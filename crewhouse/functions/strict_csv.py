"""Strict parsing of the CSV format required from branch sites. Spark's CSV reader silently repairs malformed quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def lines(text: Column | str) -> Column:
    """Split file contents into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def starts_with_line(text: Column, line: Column) -> Column:
    """Return whether the first line of `text` equals `line`, or false if `line` is null."""
    matches_lf, matches_crlf = (
        text.startswith(F.concat(line, F.lit(line_ending)))
        for line_ending in ("\n", "\r\n")
    )
    return F.coalesce((text == line) | matches_lf | matches_crlf, F.lit(False))


def fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null unless every quote encloses a field or is doubled inside one."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, _unquote),
    )


def is_of_type(field: Column, data_type: Column) -> Column:
    """Return whether a field is either empty or a well-formed, in-range value of `data_type`."""
    type_checks = [
        F.when(data_type == type_name, _is_valid_for_type(field, type_name))
        for type_name in _TYPE_PATTERNS
    ]
    return (field == "") | (data_type == "string") | F.coalesce(*type_checks)


def value(field: Column, data_type: str) -> Column:
    """Cast a validated field to `data_type`. Empty fields become null."""
    return F.when(field != "", field).try_cast(data_type)


def _is_valid_for_type(field: Column, data_type: str) -> Column:
    parsed = field.try_cast(data_type)
    in_range = (
        F.abs(parsed) < float("inf") if data_type == "double" else parsed.isNotNull()
    )
    return field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z") & in_range


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
