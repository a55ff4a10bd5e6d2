"""Test data skipping: a lookup by employee scans only the files containing that employee's messages."""

from crewhouse.warehouse import tables
from tests.support import utc_datetime, make_df, setting


def count_scanned_rows(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_lookup_skips_files_despite_overlapping_id_ranges(spark, warehouse):
    messages_table = warehouse.table(tables.MESSAGES)
    for batch in range(4):
        # These synthetic messages interleave IDs across files, so min/max statistics cannot prune any file.
        rows = [
            (n, utc_datetime("2024-01-02"), n, -n, "fine", "No", batch)
            for n in range(batch, 20_000, 4)
        ]
        messages_table.append(make_df(spark, tables.MESSAGES.schema, rows))

    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        for view, emp_id in (("sent_messages", 10_001), ("received_messages", -10_001)):
            result_df = spark.table(f"{warehouse.database}.{view}").filter(
                f"emp_id = {emp_id}"
            )
            assert [row.msg_offset for row in result_df.collect()] == [10_001]
            assert 0 < count_scanned_rows(result_df) <= 5_000
