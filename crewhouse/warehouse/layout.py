"""Partition granularity for warehouse tables. An update reads and rewrites only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewhouse.functions.dates import utc_date, utc_month_start


@dataclass(frozen=True)
class Layout:
    """Employee tables are hash-partitioned by ID into `buckets`; time-based tables are partitioned by day or month."""

    buckets: int
    daily: bool

    def bucket_of(self, emp_id: Column | str) -> Column:
        return F.pmod(F.xxhash64(emp_id), F.lit(self.buckets))

    def period_of(self, timestamp_col: Column | str) -> Column:
        """Return the start date of the partition containing a timestamp."""
        return utc_date(timestamp_col) if self.daily else utc_month_start(timestamp_col)

    def era_of(self, date_col: Column) -> Column:
        """Return the start year of the one- or four-year partition containing a date, for tables that span decades."""
        return (
            F.year(date_col)
            if self.daily
            else F.year(date_col) - F.pmod(F.year(date_col), F.lit(4))
        )


# For infrequent bulk loads, which touch every partition anyway and benefit from fewer files.
COARSE = Layout(buckets=8, daily=False)
# For frequent small batches into large tables, which should read and rewrite as little data as possible.
FINE = Layout(buckets=1024, daily=True)
