"""Schema definitions for the five CSV feeds."""

from dataclasses import dataclass
from typing import NamedTuple

# Rejection reasons for input rows.
BAD_HEADER = "BAD_HEADER"
BAD_SHAPE = "BAD_SHAPE"
BAD_VALUE = "BAD_VALUE"


class Field(NamedTuple):
    heading: str
    column: str
    data_type: str


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition. Each field maps a CSV header name to a warehouse column."""

    name: str
    fields: tuple[Field, ...]

    @property
    def extract(self) -> str:
        """The name of the Parquet extract containing the rows from all of this feed's files."""
        return f"{self.name}_feed"

    @property
    def header(self) -> str:
        return ",".join(field.heading for field in self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def file_schema(self) -> str:
        return ", ".join(f"{field.heading} {field.data_type}" for field in self.fields)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.data_type}" for field in self.fields)


_EMP_ID = Field("emp_id", "emp_id", "bigint")

EMPLOYEE = Feed(
    "employee",
    (Field("name", "emp_name", "string"), Field("age", "age", "int"), _EMP_ID),
)
TIMEFRAME = Feed(
    "timeframe",
    (
        _EMP_ID,
        Field("designation", "designation", "string"),
        Field("start_date", "start_date", "int"),
        Field("end_date", "end_date", "double"),
        Field("salary", "salary", "int"),
    ),
)
LEAVE = Feed(
    "leave",
    (_EMP_ID, Field("date", "leave_date", "date"), Field("status", "status", "string")),
)
QUOTA = Feed(
    "quota",
    (
        _EMP_ID,
        Field("leave_quota", "leave_quota", "int"),
        Field("year", "quota_year", "int"),
    ),
)
HOLIDAY = Feed(
    "holiday",
    (Field("reason", "reason", "string"), Field("date", "holiday_date", "date")),
)

FEEDS = (EMPLOYEE, TIMEFRAME, LEAVE, QUOTA, HOLIDAY)
