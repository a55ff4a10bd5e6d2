"""Tests that every query with an exact result matches its reference SQL in DuckDB."""

import pytest
from pyspark.sql import DataFrameWriter

from crewhouse.queries import (
    chat_sql,
    leave_sql,
    operations_sql,
    pay_sql,
    predictions_sql,
    staff_sql,
    streams_sql,
)
from crewhouse.queries.catalog import QUERIES
from tests.support import assert_results_equal, data_dir, get_executed_plan, run_sql

SQL = {
    name: getattr(module, name.upper())
    for module in (
        staff_sql,
        leave_sql,
        pay_sql,
        chat_sql,
        streams_sql,
        operations_sql,
        predictions_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Approximate and model-based queries have no exact expected result. Their accuracy is tested on data with known patterns.
NONDETERMINISTIC_QUERY_KEYS = {
    "approx_active_senders": ["sent_date"],
    "approx_distinct_contacts": ["sender"],
    "approx_frequent_words": ["is_flagged", "word"],
    "approx_salary_quantiles": ["designation"],
    "attrition_risk": ["emp_id"],
    "chat_communities": ["emp_id"],
    "employee_segments": ["emp_id"],
    "leave_demand_forecast": ["work_date"],
    "marked_word_candidates": ["word"],
    "strike_risk": ["emp_id"],
}

NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# At the smallest scale factor, no employee is deactivated because of their messages.
SCALE_FACTOR_OVERRIDES = {"deactivation_evidence": "sf0.01"}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of every table and intermediate result written during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_every_query_is_covered():
    assert sorted([*SQL, *NONDETERMINISTIC_QUERY_KEYS]) == sorted(QUERIES)


@pytest.mark.parametrize("name", SQL)
def test_result_matches_reference_sql(spark, name, written_plans):
    input_dir = data_dir(SCALE_FACTOR_OVERRIDES.get(name, "sf0.001"))
    result_df = QUERIES[name](spark, input_dir)
    expected = run_sql(input_dir, SQL[name])
    plans = "".join([get_executed_plan(result_df), *written_plans])
    assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plans]
    assert expected.num_rows > 0
    assert_results_equal(result_df, expected)


@pytest.mark.parametrize(("name", "key"), NONDETERMINISTIC_QUERY_KEYS.items())
def test_nondeterministic_result_has_unique_keys_and_non_null_values(spark, name, key):
    result = QUERIES[name](spark, data_dir("sf0.001")).toArrow()
    assert result.num_rows == result.group_by(key).aggregate([]).num_rows > 0
    assert not [
        column
        for column in result.column_names
        if result[column].null_count and column not in key
    ]
