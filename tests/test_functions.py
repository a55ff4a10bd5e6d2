"""Compare column expressions with expected results in plain Python."""

import math
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crewhouse.functions import dates, pay, strict_csv, text
from tests.support import utc_datetime, day, make_df, collect_sorted_rows


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", expression(F.col("value")).alias("result"))
        )
    ]


def assert_maps(spark, data_type, expression, cases):
    assert (
        dict(zip(cases, evaluate(spark, data_type, cases, expression), strict=True))
        == cases
    )


def test_epoch_seconds_convert_to_utc_date(spark):
    cases = {
        0.0: day("1970-01-01"),
        86_399.9: day("1970-01-01"),
        -0.5: day("1969-12-31"),
        2.0**31 - 1: day("2038-01-19"),
        2.0**31: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert_maps(spark, "double", dates.epoch_date, cases)


def test_timestamp_functions_use_utc_across_dst_transition(spark):
    timestamps = [
        utc_datetime("2024-03-01T00:00:00"),
        utc_datetime("2024-03-09T23:59:59.999999"),
        utc_datetime("1969-12-31T23:59:59.5"),
    ]
    week = timedelta(hours=168)
    assert_maps(
        spark, "timestamp", dates.utc_date, {ts: ts.date() for ts in timestamps}
    )
    assert_maps(
        spark,
        "timestamp",
        lambda value: dates.shift_timestamp(value, week),
        {ts: ts + week for ts in timestamps},
    )


def test_month_start_from_rounds_up_to_first_of_month(spark):
    cases = {
        day("2024-03-01"): day("2024-03-01"),
        day("2024-12-02"): day("2025-01-01"),
        None: None,
    }
    assert_maps(spark, "date", dates.month_start_from, cases)


def test_weekday_numbers_skip_weekends(spark):
    weekdays = [
        date
        for n in range(-20, 20)
        if (date := day("1970-01-01") + timedelta(n)).weekday() < 5
    ]
    numbers = evaluate(spark, "date", weekdays, dates.weekday_number)
    assert numbers == list(range(numbers[0], numbers[0] + len(weekdays)))


def test_deductions_are_exact(spark):
    amounts = [0, 1, 5, -5, 15, 72_900, 100_005, -100_005, 2**31 - 1, 10**17 + 5]
    df = make_df(
        spark,
        "amount bigint, strikes int",
        [(amount, n) for amount in amounts for n in range(-1, 12)],
    )
    input_cols = F.col("amount"), F.col("strikes")
    result_df = df.withColumns(
        {
            "after": pay.apply_deductions(*input_cols),
            "before": pay.reverse_deductions(*input_cols),
        }
    )
    for amount, strikes, after, before in collect_sorted_rows(result_df):
        multiplier = Fraction(9, 10) ** min(max(strikes, 0), 9)
        assert abs(after) == math.floor(abs(amount) * multiplier + Fraction(1, 2))
        assert after * amount >= 0
        assert before == math.floor(amount / multiplier)


def test_csv_fields_allow_quotes_only_around_a_whole_field(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c': ["a,b", "c"],
        '"say ""hi""",""': ['say "hi"', ""],
        'a"b,c': None,
        '"a"b,c': None,
        '"open,c': None,
        ' "a",b': None,
    }
    assert_maps(spark, "string", strict_csv.fields, cases)


def test_long_quoted_csv_field_is_not_truncated(spark):
    line = '"' + 'x""' * 200_000 + '",end'
    assert evaluate(spark, "string", [line], strict_csv.fields) == [
        ['x"' * 200_000, "end"]
    ]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "-7": -7,
                "007": 7,
                "+7": None,
                " 7": None,
                "7.0": None,
                "2147483648": None,
                "٧": None,
            },
        ),
        (
            "double",
            {
                "1.5": 1.5,
                "-3": -3.0,
                "1e3": None,
                "NaN": None,
                ".5": None,
                "9" * 400: None,
            },
        ),
        (
            "date",
            {
                "2024-02-29": day("2024-02-29"),
                "2023-02-29": None,
                "2024-2-9": None,
                "0000-01-01": None,
            },
        ),
        ("string", {" 7": " 7"}),
    ],
)
def test_csv_values_are_parsed_strictly(spark, data_type, cases):
    valid_cases = {"": None} | {
        field: value for field, value in cases.items() if value is not None
    }
    expected_validity = {field: field in valid_cases for field in cases | valid_cases}
    assert_maps(
        spark,
        "string",
        lambda field: strict_csv.is_of_type(field, F.lit(data_type)),
        expected_validity,
    )
    assert_maps(
        spark, "string", lambda field: strict_csv.value(field, data_type), valid_cases
    )


def test_words_are_split_on_spaces_only(spark):
    assert_maps(
        spark, "string", text.words, {" a  B,\nc ": ["a", "B,\nc"], "": [], None: []}
    )


def test_plain_words_lowercases_and_strips_punctuation_but_keeps_accents(spark):
    assert_maps(
        spark,
        "string",
        text.plain_words,
        {"Café-x2,\nÜBER_all!": ["café", "x2", "über", "all"], None: []},
    )
