"""Notices to managers about employees over the quota limit. They are written to text files; no email is sent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.files import HadoopDirectory
from crewhouse.operators import leave_reports
from crewhouse.session import cached
from crewhouse.warehouse import Warehouse, tables
from crewhouse.warehouse.table import isolate_staging_dir

_KEY_COLUMNS = ["notice_date", "emp_id"]


def write_monthly_notices(warehouse: Warehouse, outbox: str, run_date: date) -> None:
    """Write the notices for the run date's month from the warehouse tables. Reruns do not create duplicates."""
    notice_date = run_date.replace(day=1)
    usage = leave_reports.quota_usage(
        warehouse.read(tables.LEAVE), warehouse.read(tables.QUOTA), notice_date
    )
    usage = usage.withColumn("notice_date", F.lit(notice_date))
    write_notices(
        warehouse,
        leave_reports.quota_notices(usage, warehouse.read(tables.EMPLOYEE)),
        outbox,
        run_date,
    )


def write_notices(
    warehouse: Warehouse, notices: DataFrame, outbox: str, run_date: date
) -> None:
    """Write new notices to `<outbox>/notice_date=<date>/`, one per line, and record them in the notices table.

    The files and the table cannot be updated atomically, so the files are written first. To avoid duplicates on retry,
    a notice missing from the table is also checked against the outbox before it is written.
    """
    mode = warehouse.ledger.last_run(tables.QUOTA_NOTICES.name).next_mode
    with warehouse.job(
        tables.QUOTA_NOTICES, "write_notices", run_date, mode
    ) as notices_table, cached(notices):
        unwritten = notices.join(notices_table.read(), _KEY_COLUMNS, "left_anti")
        if HadoopDirectory(warehouse.spark, outbox).has_content():
            lines = warehouse.spark.read.schema("value string, notice_date date").text(
                outbox
            )
            written = lines.withColumn(
                "emp_id", leave_reports.extract_notice_employee_id("value")
            )
            unwritten = unwritten.join(written, _KEY_COLUMNS, "left_anti")
        texts = unwritten.select("notice_date", "notice_text").hint(
            "rebalance", "notice_date"
        )
        isolate_staging_dir(texts.write).partitionBy("notice_date").mode("append").text(
            outbox
        )
        notices_table.append_missing(notices)
