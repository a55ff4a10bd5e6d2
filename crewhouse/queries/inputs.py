"""Shared query inputs derived from the extracts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewhouse.operators.calendar import holiday_calendar
from crewhouse.operators.employees import employee_master
from crewhouse.operators.leave import build_leave_table, yearly_quotas
from crewhouse.operators.lexicon import Lexicon, build_word_table
from crewhouse.operators.messages import (
    get_valid_messages,
    flagged_messages,
    get_valid_deliveries,
)
from crewhouse.operators.strikes import get_queued_strikes
from crewhouse.operators.timeline import build_timeline, extract_valid_frames
from crewhouse.session import run_in_parallel
from crewhouse.sources.extracts import read_extract, stream_extract
from crewhouse.warehouse import TableSpec, Warehouse

# Default reporting date for queries.
RUN_DATE = date(2024, 10, 1)


class Inputs:
    """Reader for a directory of extracts and the datasets derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_extract(self.spark, self.data_dir, name)

    def employees(self) -> DataFrame:
        return employee_master(self["employee_feed"])

    def employee_ids(self) -> DataFrame:
        return self["employee_feed"].select("emp_id").dropna().distinct()

    def frames(self) -> DataFrame:
        return extract_valid_frames(self["timeframe_feed"])

    def incremental_frames(self) -> DataFrame:
        """Return the frames from all files except the first, which contains the historical load."""
        first_file_date = self["timeframe_feed"].select(F.min("file_date")).scalar()
        return extract_valid_frames(
            self["timeframe_feed"].filter(F.col("file_date") > first_file_date)
        )

    def timeline(self) -> DataFrame:
        return build_timeline(self.frames())

    def calendar(self) -> DataFrame:
        return holiday_calendar(self["holiday_feed"])

    def quotas(self) -> DataFrame:
        return yearly_quotas(self["quota_feed"])

    def leave(self) -> DataFrame:
        return build_leave_table(self["leave_feed"], self.calendar())

    def strikes(self) -> DataFrame:
        return get_queued_strikes(self["strike_queue"])

    def lexicon(self) -> Lexicon:
        return Lexicon(build_word_table(self["word_lists"]))

    def topic(self) -> DataFrame:
        return self["chat_topic"]

    def deliveries(self) -> DataFrame:
        return get_valid_deliveries(self.topic())

    def messages(self) -> DataFrame:
        return get_valid_messages(self.topic(), self.lexicon())

    def flagged_messages(self) -> DataFrame:
        return flagged_messages(self.topic(), self.lexicon())


def create_seeded_warehouse(
    spark: SparkSession, *seed_tables: tuple[TableSpec, DataFrame]
) -> Warehouse:
    """Create a temporary warehouse seeded with a job's input tables."""
    warehouse = Warehouse.temporary(spark)
    run_in_parallel(
        spark, *[partial(warehouse.table(spec).replace, df) for spec, df in seed_tables]
    )
    return warehouse
