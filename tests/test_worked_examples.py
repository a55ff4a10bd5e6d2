"""Test reports against hand-calculated results for a small company. All names and messages are fictional."""

import pyarrow.parquet as pq
import pytest

from crewhouse.queries.catalog import QUERIES
from tests.support import (
    make_arrow_table,
    utc_datetime,
    day,
    to_epoch_seconds,
    make_pay_row,
    make_topic_record,
    collect_sorted_rows,
    make_word_list_rows,
)

FIRST = day("2024-01-01")
SECOND = day("2024-02-01")
MARCH = day("2024-03-01")
SEPTEMBER = day("2024-09-01")
MONDAY, TUESDAY, HOLIDAY, SATURDAY = (
    day(f"2024-03-0{day_of_month}") for day_of_month in (4, 5, 6, 9)
)
HIRED = day("2020-01-01")
RUN_DATE = day("2024-10-01")

FEEDS = {
    "employee_feed": [
        (FIRST, "Ann", 30, 1),
        (SECOND, "Anna", 31, 1),
        (FIRST, None, None, 2),
        (FIRST, "Cy", 20, 3),
    ],
    "timeframe_feed": [
        (FIRST, 1, "Clerk", to_epoch_seconds("2020-01-01"), None, 900),
        (FIRST, 1, "Clerk", to_epoch_seconds("2020-01-01T09:00"), None, None),
        (SECOND, 1, "Lead", to_epoch_seconds("2024-03-05"), None, 1000),
        (
            FIRST,
            2,
            "Cook",
            to_epoch_seconds("2020-01-01"),
            float(to_epoch_seconds("2024-03-05")),
            500,
        ),
        (
            FIRST,
            2,
            "Clerk",
            to_epoch_seconds("2020-01-01"),
            float(to_epoch_seconds("2024-03-05")),
            500,
        ),
        (SECOND, 4, None, to_epoch_seconds("2024-03-05"), None, 700),
        (SECOND, 5, "Clerk", to_epoch_seconds("2024-09-01"), None, None),
        (SECOND, None, "Aide", None, None, 1),
    ],
    "leave_feed": [
        (FIRST, 1, MONDAY, "CANCELLED"),
        (FIRST, 1, MONDAY, "ACTIVE"),
        (FIRST, 1, TUESDAY, "ACTIVE"),
        (FIRST, 1, HOLIDAY, "ACTIVE"),
        (FIRST, 1, SATURDAY, "ACTIVE"),
        (FIRST, None, SATURDAY, "ACTIVE"),
        (FIRST, 2, TUESDAY, "ACTIVE"),
        (SECOND, 1, TUESDAY, None),
        (SECOND, 1, RUN_DATE, "ACTIVE"),
        (SECOND, 1, day("2024-10-02"), "ACTIVE"),
        (SECOND, 2, TUESDAY, "ACTIVE"),
        (SECOND, 4, MONDAY, "ACTIVE"),
        (SECOND, 4, None, "ACTIVE"),
    ],
    "quota_feed": [
        (FIRST, 1, 5, 2024),
        (FIRST, 1, 10, 2024),
        (SECOND, 1, 99, 2024),
        (FIRST, 3, None, 2023),
    ],
    "holiday_feed": [
        (FIRST, "Spring", date) for date in (HOLIDAY, HOLIDAY, SATURDAY, None)
    ],
}
STRIKES = [
    *[(1, "2024-09-10", batch_id) for batch_id in (1, 1, 2)],
    *[(2, "2024-09-11", batch_id) for batch_id in [1] * 9 + [2]],
    *[(sender, f"2024-09-1{n}", 3) for sender in (4, 6) for n in (1, 2, 3)],
    (9, "2024-10-01", 4),
]
TOPIC_RECORDS = [
    make_topic_record(1, utc_datetime("2024-03-04T10:00"), 1, 2, "rude"),
    make_topic_record(1, utc_datetime("2024-03-04T10:00"), 1, 2, "rude"),
    make_topic_record(2, utc_datetime("2024-03-04T10:00"), "2", 1, None),
    (
        3,
        utc_datetime("2024-03-04T11:00"),
        7,
        '{"sender": 1, "receiver": 3, "message": "Rude"}',
    ),
    (4, utc_datetime("2024-03-04T12:00"), 1, None),
    make_topic_record(5, utc_datetime("2024-03-04T12:00"), 1, 1, "rude"),
    make_topic_record(6, utc_datetime("2024-03-04T12:00"), None, 1, "rude"),
    *[
        make_topic_record(offset, utc_datetime("2024-03-05"), 2, 3, "rude mean rude")
        for offset in range(10, 21)
    ],
]
TABLES = {
    **{
        name: [(row_id, *row) for row_id, row in enumerate(rows)]
        for name, rows in FEEDS.items()
    },
    "strike_queue": [
        (n, sender, "Yes", utc_datetime(time), batch_id)
        for n, (sender, time, batch_id) in enumerate(STRIKES)
    ],
    "pay_state": [
        make_pay_row(1, 1000),
        make_pay_row(2, 500),
        make_pay_row(4, 700),
        make_pay_row(5, 300),
        make_pay_row(6, 100, 10),
    ],
    "chat_topic": TOPIC_RECORDS,
    "word_lists": make_word_list_rows(["rude", "mean"], ["rude", "mean"]),
    "landing_files": [
        (f"raw/{name}", 1, "leave", utc_datetime("2024-03-04T10:00"), "")
        for name in "abcd"
    ],
    "run_ledger": [
        (
            n,
            1,
            "leave",
            "load",
            utc_datetime(f"2024-03-04T{time}"),
            status,
            None,
            files,
            None,
        )
        for n, (time, status, files) in enumerate(
            [
                ("10:00", "Success", "a"),
                ("10:01", "Success", "a,b"),
                ("09:00", "Success", "c"),
                ("11:00", None, "d"),
            ]
        )
    ],
}

EXPECTED = {
    "employee_profile": [
        (1, "Ann", 30, HIRED, "Lead", 1000, "ACTIVE", 10, 2, 2, 2),
        (2, None, None, HIRED, "Clerk", 500, "INACTIVE", None, 1, 0, 10),
        (3, "Cy", 20, None, None, None, None, None, 0, 0, 0),
    ],
    "timeframe_max_salary": [
        (1, "Clerk", HIRED, None, 900, "ACTIVE"),
        (1, "Lead", TUESDAY, None, 1000, "ACTIVE"),
        (2, "Clerk", HIRED, TUESDAY, 500, "INACTIVE"),
        (2, "Cook", HIRED, TUESDAY, 500, "INACTIVE"),
        (4, None, TUESDAY, None, 700, "ACTIVE"),
        (5, "Clerk", SEPTEMBER, None, None, "ACTIVE"),
        (None, "Aide", None, None, 1, "ACTIVE"),
    ],
    "leave_balance": [
        (1, 2024, 10, 2, 1, 7),
        (2, 2024, None, 1, 0, None),
        (3, 2023, None, 0, 0, None),
        (4, 2024, None, 1, 0, None),
    ],
    "leave_change_log": [
        (FIRST, 2024, 3, 3, 0, 0, 0),
        (SECOND, 2024, 3, 1, 1, 1, 1),
        (SECOND, 2024, 10, 2, 0, 0, 0),
    ],
    "leave_row_accounting": [(FIRST, 7, 1, 1, 1, 1, 3), (SECOND, 6, 1, 0, 0, 5, 0)],
    "leave_outside_employment": [
        (2, "AFTER_EXIT", 1, TUESDAY, TUESDAY),
        (4, "BEFORE_HIRE", 1, MONDAY, MONDAY),
    ],
    "cooldown_rule_comparison": [(2, 10, *[utc_datetime("2024-09-11")] * 3)],
    "top_offenders": [
        (SEPTEMBER, "Clerk", 1, 2, 10, 10 / 19),
        (SEPTEMBER, "Clerk", 2, 1, 3, 3 / 19),
        (SEPTEMBER, "Clerk", 3, 4, 3, 3 / 19),
        (RUN_DATE, "A", 1, 9, 1, 1.0),
    ],
    "pay_timeline_drift": [
        (1, "OTHER_DESIGNATION", "Lead", 1000, None, "Clerk", 1000, "ACTIVE"),
        (2, "PAID_AFTER_EXIT", "Clerk", 500, TUESDAY, "Clerk", 500, "ACTIVE"),
        (4, "OTHER_DESIGNATION", None, 700, None, "Clerk", 700, "ACTIVE"),
        (5, "OTHER_SALARY", "Clerk", None, None, "Clerk", 300, "ACTIVE"),
        (6, "NO_TIMELINE", None, None, None, "Clerk", 100, "INACTIVE"),
    ],
    "duplicate_strike_impact": [
        (1, 1, 1, 2, 1, 900 - 810, False),
        (2, 1, 8, 10, 8, 215 - 194, True),
    ],
    "strike_outlook": [
        (1, 2, 8, 190, day("2024-12-01")),
        (4, 2, 8, 133, day("2024-12-01")),
        (9, 1, 9, 0, day("2024-11-01")),
    ],
    "flagged_message_counts": [(1, 2, 1, 1, 0), (2, 12, 1, 11, 1), (3, 0, 12, 0, 11)],
    "flag_rate_by_designation": [
        (MARCH, "Clerk", 3, 1, 1, 1 / 3),
        (MARCH, None, 11, 11, 1, 1.0),
    ],
    "messages_while_absent": [
        (1, MONDAY, "ON_LEAVE", 2, 1),
        (2, TUESDAY, "NOT_EMPLOYED", 11, 11),
    ],
    "deactivation_evidence": [
        (
            2,
            9 + count,
            utc_datetime("2024-03-05"),
            3,
            "rude mean rude",
            ["rude", "mean"],
            count,
        )
        for count in range(1, 11)
    ],
    "landing_delays": [
        (1, "leave", 4, 1, 1, 30.0, 60, utc_datetime("2024-03-04T10:00"))
    ],
    "unknown_employees": [
        ("leave_feed", 4, 2),
        *[("pay_state", emp_id, 1) for emp_id in (4, 5, 6)],
        *[("strike_queue", *id_and_count) for id_and_count in ((4, 3), (6, 3), (9, 1))],
        *[("timeframe_feed", emp_id, 1) for emp_id in (4, 5)],
    ],
    "topic_rejects": [(MONDAY, 6, 1, 1, 1, 1, 0.5), (TUESDAY, 11, 0, 0, 0, 0, 0.0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("company")
    for name, rows in TABLES.items():
        pq.write_table(make_arrow_table(name, rows), path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert collect_sorted_rows(QUERIES[name](spark, folder)) == EXPECTED[name]


def test_working_days(spark, folder):
    calendar = {
        date: rest
        for date, *rest in collect_sorted_rows(QUERIES["working_days"](spark, folder))
    }
    # 2024 is a leap year with 262 weekdays, 46 of them before TUESDAY (March 5).
    assert len(calendar) == 366
    assert [
        calendar[date]
        for date in (FIRST, TUESDAY, HOLIDAY, SATURDAY, day("2024-12-31"))
    ] == [
        ["Monday", True, 261, 261],
        ["Tuesday", True, 261, 215],
        ["Wednesday", False, 261, 214],
        ["Saturday", False, 261, 212],
        ["Tuesday", True, 261, 1],
    ]


def test_daily_absence(spark, folder):
    assert [
        row
        for row in collect_sorted_rows(QUERIES["daily_absence"](spark, folder))
        if MONDAY <= row[0] <= HOLIDAY
    ] == [
        (MONDAY, "Clerk", 2, 1, 0.5),
        (TUESDAY, "Lead", 1, 0, 0.0),
        (TUESDAY, None, 1, 0, 0.0),
    ]
