"""Queries that train models on historical data. Those with a cutoff date also return the actual outcomes after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewhouse.models import (
    attrition,
    leave_demand,
    salary,
    segments,
    strike_model,
    word_candidates,
)
from crewhouse.operators.chat_activity import count_messages_by_person
from crewhouse.operators.messages import messages_with_words
from crewhouse.operators.timeline import summarize_careers
from crewhouse.queries.inputs import RUN_DATE, Inputs


def attrition_risk(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the nine-month attrition risk of each employee active on the cutoff date."""
    inputs = Inputs(spark, data_dir)
    return attrition.attrition_risk(inputs.timeline(), inputs.employees(), cutoff_date)


def strike_risk(
    spark: SparkSession, data_dir: str, month: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict each employee's risk of a strike in the given month from earlier strikes."""
    inputs = Inputs(spark, data_dir)
    return strike_model.strike_risk(inputs.strikes(), inputs.employee_ids(), month)


def leave_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = date(2024, 7, 31),
    end_date: date = date(2024, 9, 30),
) -> DataFrame:
    """Forecast the number of employees on leave for each working day after the cutoff date."""
    inputs = Inputs(spark, data_dir)
    return leave_demand.forecast_leave(
        inputs["leave_feed"], inputs.calendar(), cutoff_date, end_date
    )


def marked_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unreserved words by their association with flagged messages."""
    inputs = Inputs(spark, data_dir)
    return word_candidates.marked_word_candidates(
        messages_with_words(inputs.topic(), inputs.lexicon())
    )


def expected_salary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each active employee's salary with the salary predicted from their designation and tenure."""
    return salary.predict_salary(
        summarize_careers(Inputs(spark, data_dir).frames()), run_date
    )


def employee_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into five segments by chat activity, flagged messages and leave."""
    inputs = Inputs(spark, data_dir)
    return segments.employee_segments(
        inputs.employee_ids(),
        count_messages_by_person(inputs.messages()),
        inputs.leave(),
    )
