"""Definitions of all warehouse tables.

Incrementally updated tables are partitioned only by columns that are immutable for a given key. Leave status, for
example, is mutable: a cancellation would be written to a different partition, leaving the original request in place.
The timeline is the exception, because its change sets list the rows to delete as well as the rows to insert.
"""

from pyspark.sql import functions as F

from crewhouse.functions.dates import month_start
from crewhouse.sources import feeds
from crewhouse.sources.extracts import SCHEMAS
from crewhouse.warehouse.table import DerivedPartition, TableSpec


def _period_partition(timestamp_column: str) -> DerivedPartition:
    return DerivedPartition(
        "period", "date", lambda layout: layout.period_of(timestamp_column)
    )


_BUCKET = DerivedPartition("bucket", "int", lambda layout: layout.bucket_of("emp_id"))
_FRAME = "emp_id bigint, designation string, start_date date, end_date date, salary int"
_ENVELOPE = "msg_offset bigint, sent_at timestamp, sender bigint, receiver bigint"
_STRIKE = "strike_id bigint, emp_id bigint, strike_time timestamp"

# Staff

EMPLOYEE = TableSpec(
    "employee",
    "emp_id bigint, emp_name string, age int, first_file_date date",
    key=("emp_id",),
)
# Closed timeframes are partitioned by the era of their end date, so closing them in a daily load rewrites no older era.
TIMELINE = TableSpec(
    "timeframe",
    f"{_FRAME}, status string, delivered_end date",
    partition_by=(
        "status",
        DerivedPartition(
            "era",
            "int",
            lambda layout: layout.era_of(F.coalesce("end_date", "start_date")),
        ),
    ),
)
HEADCOUNT = TableSpec("headcount", "designation string, no_of_active_emp bigint")
OPEN_FRAMES = TableSpec(
    "open_frames",
    "emp_id bigint, designation string, start_date date, salary int, file_date date",
)
CLOSED_FRAMES = TableSpec(
    "closed_frames",
    f"{_FRAME}, file_date date",
    key=("file_date", "emp_id", "designation", "start_date", "end_date"),
)
POSITIONS = TableSpec(
    "positions", f"{_FRAME}, status string", key=("emp_id",), changes_often=True
)

# Leave

QUOTA = TableSpec(
    "quota",
    "emp_id bigint, quota_year int, leave_quota int",
    key=("emp_id", "quota_year"),
    partition_by=("quota_year",),
)
HOLIDAY = TableSpec(
    "holiday",
    "holiday_date date, reason string, holiday_year int",
    key=("holiday_date",),
    partition_by=("holiday_year",),
)
LEAVE = TableSpec(
    "leave",
    "emp_id bigint, leave_date date, status string, leave_year int, leave_month int, file_date date",
    partition_by=("leave_year", "leave_month"),
)
UPCOMING_LEAVE = TableSpec("upcoming_leave", "emp_id bigint, upcoming_leaves bigint")
UPCOMING_LEAVE_FLAGS = TableSpec(
    "upcoming_leave_flags",
    "emp_id bigint, leave_count bigint, remaining_working_days int, exceeds_limit string",
)
UPCOMING_LEAVE_HISTORY = TableSpec(
    "upcoming_leave_history",
    f"run_date date, {UPCOMING_LEAVE.schema}",
    partition_by=("run_date",),
)
QUOTA_USAGE = TableSpec(
    "quota_usage",
    "emp_id bigint, availed_leaves bigint, leave_quota int, used_percent double",
)
QUOTA_NOTICES = TableSpec(
    "quota_notices",
    "notice_date date, emp_id bigint, emp_name string, availed_leaves bigint, leave_quota int, notice_text string",
    key=("emp_id", "notice_date"),
    partition_by=("notice_date",),
)
STANDING_REQUESTS = TableSpec(
    "standing_requests",
    f"row_id struct<file_name: string, block: bigint, line: bigint>, file_date date, {feeds.LEAVE.schema}",
    partition_by=(
        DerivedPartition("month_start", "date", lambda _: month_start("leave_date")),
    ),
)
LEAVE_TOTALS = TableSpec(
    "leave_totals",
    "emp_id bigint, month_start date, active_days bigint, other_days bigint",
    partition_by=("month_start",),
)

# Pay and strikes

PAY = TableSpec(
    "pay",
    SCHEMAS["pay_state"],
    key=("emp_id",),
    changes_often=True,
    views={
        "strike_counts": "SELECT emp_id, strike_cnt FROM {table}",
        "salaries": "SELECT emp_id, designation, salary, active_salary FROM {table}",
    },
)
HANDED_FRAMES = TableSpec("handed_frames", f"{_FRAME}, hand_over int")
SALARY_UPDATE = TableSpec(
    "salary_update", "emp_id bigint, designation string, salary bigint"
)
SALARY_SNAPSHOT = TableSpec(
    "salary_snapshot",
    "emp_id bigint, active_salary bigint, strike_cnt int, as_of timestamp",
)
STRIKE_QUEUE = TableSpec(
    "strike_queue",
    SCHEMAS["strike_queue"],
    key=("strike_id",),
    partition_by=(_period_partition("strike_time"),),
)
CLAIMED_STRIKES = TableSpec(
    "claimed_strikes",
    f"{_STRIKE}, claim int",
    key=("strike_id",),
    partition_by=(_period_partition("strike_time"),),
)
STRIKE_HISTORY = TableSpec("strike_history", _STRIKE, key=("strike_id",))
COOLDOWN_SWEEP = TableSpec(
    "cooldown_sweep",
    "emp_id bigint, strikes_before bigint, exempt boolean, strikes_lapsed bigint, strikes_after bigint, "
    "history_rows bigint",
)
STREAMED_STRIKES = TableSpec(
    "streamed_strikes",
    f"{_STRIKE}, claim int",
    key=("strike_id",),
    partition_by=(_period_partition("strike_time"),),
)
STRIKE_STANDINGS = TableSpec(
    "strike_standings",
    "emp_id bigint, total_strikes bigint, strike_cnt int, status string, inactive_at timestamp, "
    "effective_strikes array<struct<strike_time: timestamp, strike_id: bigint>>",
    key=("emp_id",),
    changes_often=True,
)

# Chat

TOPIC_ARCHIVE = TableSpec(
    "topic_archive",
    "msg_offset bigint, sent_at timestamp, sent_date date, sender_key bigint, payload string",
    key=("msg_offset",),
    partition_by=(_period_partition("sent_at"),),
)
MESSAGES = TableSpec(
    "messages",
    f"{_ENVELOPE}, message string, is_flagged string, claim int",
    key=("msg_offset",),
    partition_by=(_period_partition("sent_at"), "is_flagged"),
    looked_up_by=("sender", "receiver"),
    views={
        "sent_messages": "SELECT sender AS emp_id, * EXCEPT (sender, claim) FROM {table}",
        "received_messages": "SELECT receiver AS emp_id, * EXCEPT (receiver, claim) FROM {table}",
    },
)
CHAT_HISTORY = TableSpec(
    "chat_history",
    "msg_offset bigint, side string, emp_id bigint, other_id bigint, sent_at timestamp, vocab_words array<string>, "
    "is_flagged string",
    key=("msg_offset", "side"),
    partition_by=("side", "is_flagged", _BUCKET),
    sort_by=("emp_id",),
    word_arrays=("vocab_words",),
)
FLAGGED_COUNTS = TableSpec(
    "flagged_counts",
    "emp_id bigint, flagged_sent bigint, flagged_received bigint, last_flagged_at timestamp",
    key=("emp_id",),
    changes_often=True,
)
FLAG_RATE_PERIODS = TableSpec(
    "flag_rate_periods",
    "window_start timestamp, window_end timestamp, messages bigint, flagged bigint, flag_rate double",
    partition_by=(_period_partition("window_start"),),
)
FLAGGED_REPLIES = TableSpec(
    "flagged_replies",
    "first_offset bigint, reply_offset bigint, sender bigint, receiver bigint, first_at timestamp, reply_at timestamp",
    key=("reply_offset", "first_offset"),
    partition_by=(_period_partition("reply_at"),),
)
CONVERSATIONS = TableSpec(
    "conversations",
    "emp_low bigint, emp_high bigint, started_at timestamp, ended_at timestamp, messages bigint, flagged bigint",
    partition_by=(_period_partition("ended_at"),),
)


def messages_seen_by(target: TableSpec) -> TableSpec:
    """Return the table spec for the messages that a stream has consumed for `target`, each with its claim ID."""
    schema = f"{_ENVELOPE}, flagged boolean, claim int"
    return TableSpec(
        f"{target.name}_seen",
        schema,
        key=("msg_offset",),
        partition_by=(_period_partition("sent_at"),),
    )


# File ingestion

QUARANTINE = TableSpec(
    "quarantine",
    "file_path string, line_no int, feed string, cause string, text string",
    key=("file_path", "line_no"),
)
FILE_STATES = TableSpec(
    "file_states",
    "file_path string, site_id bigint, file_name string, times_loaded bigint, first_loaded_at timestamp, "
    "file_state string",
)
FILE_ARCHIVE = TableSpec("file_archive", SCHEMAS["landing_files"], key=("file_path",))


def accepted_rows(feed: feeds.Feed) -> TableSpec:
    """Return the table spec for a feed's validated, typed rows, with their source file and line number."""
    schema = f"file_path string, line_no int, {feed.schema}"
    return TableSpec(f"accepted_{feed.name}", schema, key=("file_path", "line_no"))


BY_NAME = {
    spec.name: spec
    for spec in (
        *[value for value in globals().values() if isinstance(value, TableSpec)],
        *map(
            messages_seen_by,
            (FLAGGED_COUNTS, FLAG_RATE_PERIODS, FLAGGED_REPLIES, CONVERSATIONS),
        ),
        *map(accepted_rows, feeds.FEEDS),
    )
}
