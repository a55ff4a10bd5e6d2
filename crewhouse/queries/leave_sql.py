"""DuckDB reference SQL for the leave queries."""

from crewhouse.queries import inputs_sql as shared

_WORKING_DATES = shared.working_dates_sql("'2024-01-01'", "'2024-12-31'")

_FILE_ENTRIES = f"""
    SELECT * FROM leave_feed WHERE emp_id IS NOT NULL AND {shared.is_working_day_sql("leave_date")}
    QUALIFY row_number() OVER (PARTITION BY emp_id, leave_date, file_date ORDER BY row_id DESC) = 1
"""


def upcoming_leave_sql(
    run_date: str, leave: str = shared.LEAVE, holiday_filter: str = "true"
) -> str:
    start = f"'{run_date[:4]}-01-01'"
    end = f"'{run_date[:4]}-12-31'"
    return f"""
        SELECT emp_id, count(*) AS upcoming_leaves FROM ({leave})
        WHERE status = 'ACTIVE' AND leave_date BETWEEN '{run_date}' AND {end} GROUP BY emp_id
        HAVING 100 * upcoming_leaves > 8 * (SELECT count(*) FROM ({shared.working_dates_sql(start, end, holiday_filter)}))
    """


def quota_usage_sql(
    run_date: str, leave: str = shared.LEAVE, quotas: str = shared.QUOTAS
) -> str:
    return f"""
        SELECT emp_id, count(*) AS availed_leaves, leave_quota, 100 * availed_leaves / leave_quota AS used_percent
        FROM ({leave}) JOIN ({quotas}) USING (emp_id)
        WHERE status = 'ACTIVE' AND leave_year = {run_date[:4]} AND leave_date <= '{run_date}'
          AND quota_year = leave_year AND leave_quota > 0
        GROUP BY emp_id, leave_quota HAVING 100 * availed_leaves > 80 * leave_quota::BIGINT
    """


def _notices_sql(notice_date: str) -> str:
    as_of_filter = f"file_date <= '{notice_date}'"
    return rf"""
        SELECT DATE '{notice_date}' AS notice_date, emp_id, emp_name, availed_leaves, leave_quota,
               printf('{notice_date}: employee %d (%s) has used %d of %d leave days this year.', emp_id,
                      coalesce(trim(regexp_replace(emp_name, '[\s\pZ]+', ' ', 'g')), 'name unknown'),
                      availed_leaves, leave_quota) AS notice_text
        FROM ({quota_usage_sql(notice_date, shared.leave_table_sql(as_of_filter, as_of_filter), shared.quotas_sql(as_of_filter))})
        LEFT JOIN (SELECT * FROM ({shared.EMPLOYEES}) WHERE first_file_date <= '{notice_date}') USING (emp_id)
    """


UPCOMING_LEAVE_REPORT = upcoming_leave_sql("2024-10-01")

UPCOMING_LEAVE_FLAGS = f"""
    SELECT *, if(100 * leave_count > 8 * remaining_working_days, 'yes', 'no') AS exceeds_limit
    FROM (
        SELECT emp_id, count(*) AS leave_count,
               (SELECT count(*)::INT FROM ({_WORKING_DATES}) WHERE day >= '2024-10-01') AS remaining_working_days
        FROM ({shared.LEAVE_DAYS}) WHERE leave_date BETWEEN '2024-10-01' AND '2024-12-31' GROUP BY emp_id
    )
"""

QUOTA_USAGE_REPORT = quota_usage_sql("2024-10-01")

QUOTA_NOTICES = " UNION ALL ".join(
    _notices_sql(f"2024-{month:02}-01") for month in range(1, 11)
)

UPCOMING_LEAVE_BACKFILL = f"""
    WITH known AS (
        SELECT day, emp_id, status
        FROM ({shared.date_series_sql("'2024-01-01'", "'2024-10-01'")})
        JOIN ({_FILE_ENTRIES}) ON file_date <= day AND leave_date BETWEEN day AND '2024-12-31'
        QUALIFY row_number() OVER (PARTITION BY day, emp_id, leave_date ORDER BY file_date DESC) = 1
    )
    SELECT day AS run_date, emp_id, count(*) AS upcoming_leaves FROM known WHERE status = 'ACTIVE' GROUP BY ALL
    HAVING 100 * upcoming_leaves > 8 * (SELECT count(*) FROM ({_WORKING_DATES}))
"""

WORKING_DAYS = f"""
    WITH calendar AS (
        SELECT day, {shared.is_working_day_sql("day")} AS works
        FROM ({shared.date_series_sql("make_date(y, 1, 1)", "make_date(y, 12, 31)")}
              FROM (SELECT DISTINCT year(holiday_date) AS y FROM holiday_feed))
    )
    SELECT a.day AS calendar_date, dayname(a.day) AS day_name, a.works AS is_working_day,
           count(*) FILTER (b.works)::INT AS year_working_days,
           count(*) FILTER (b.works AND b.day >= a.day)::INT AS remaining_working_days
    FROM calendar a JOIN calendar b ON year(a.day) = year(b.day) GROUP BY ALL
"""

LEAVE_BALANCE = f"""
    WITH used AS (
        SELECT emp_id, leave_year, count(*) FILTER (leave_date <= '2024-10-01') AS taken, count(*) - taken AS booked
        FROM ({shared.LEAVE}) WHERE status = 'ACTIVE' GROUP BY emp_id, leave_year
    )
    SELECT emp_id, leave_year, leave_quota, coalesce(taken, 0) AS taken_days, coalesce(booked, 0) AS booked_days,
           leave_quota - taken_days - booked_days AS days_left
    FROM ({shared.QUOTAS}) quotas (emp_id, leave_year, leave_quota) FULL JOIN used USING (emp_id, leave_year)
"""

LEAVE_SPELLS = f"""
    WITH working AS (
        SELECT day, row_number() OVER (ORDER BY day) AS place
        FROM ({shared.date_series_sql("min(leave_date)", "max(leave_date)")} FROM leave_feed)
        WHERE {shared.is_working_day_sql("day")}
    ), runs AS (
        SELECT emp_id, day, place - row_number() OVER (PARTITION BY emp_id ORDER BY day) AS run
        FROM ({shared.LEAVE_DAYS}) JOIN working ON day = leave_date
    )
    SELECT emp_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS leave_days,
           (max(day) - min(day) + 1)::INT AS calendar_days
    FROM runs GROUP BY emp_id, run
"""

DAILY_ABSENCE = f"""
    SELECT day AS work_date, designation, count(*) AS headcount, count(leave_date) AS on_leave,
           on_leave / headcount AS absence_rate
    FROM ({_WORKING_DATES}) JOIN ({shared.TIMELINE}) frames ON {shared.is_effective_on_sql("day")}
    LEFT JOIN ({shared.LEAVE_DAYS}) away ON away.emp_id = frames.emp_id AND leave_date = day
    GROUP BY day, designation
"""

LEAVE_CHANGE_LOG = f"""
    WITH compared AS (
        SELECT *, row_number() OVER files = 1 AS is_new, lag(status) OVER files AS old_status
        FROM ({_FILE_ENTRIES}) WINDOW files AS (PARTITION BY emp_id, leave_date ORDER BY file_date)
    )
    SELECT file_date, year(leave_date)::INT AS leave_year, month(leave_date)::INT AS leave_month,
           count(*) FILTER (is_new) AS inserted,
           count(*) FILTER (NOT is_new AND status IS DISTINCT FROM old_status) AS changed,
           count(*) FILTER (NOT is_new AND status IS NOT DISTINCT FROM old_status) AS unchanged,
           count(*) FILTER (old_status = 'ACTIVE' AND status IS DISTINCT FROM old_status) AS cancelled
    FROM compared GROUP BY ALL
"""

LEAVE_ROW_ACCOUNTING = f"""
    WITH fates AS (
        SELECT file_date, CASE
            WHEN emp_id IS NULL OR leave_date IS NULL THEN 'no key'
            WHEN isodow(leave_date) > 5 THEN 'weekend'
            WHEN NOT {shared.is_working_day_sql("leave_date")} THEN 'holiday'
            WHEN row_number() OVER (PARTITION BY emp_id, leave_date ORDER BY file_date DESC, row_id DESC) = 1
            THEN 'stands' ELSE 'superseded' END AS fate
        FROM leave_feed
    )
    SELECT file_date, count(*) AS total_rows, count(*) FILTER (fate = 'no key') AS without_key,
           count(*) FILTER (fate = 'weekend') AS on_weekend, count(*) FILTER (fate = 'holiday') AS on_holiday,
           count(*) FILTER (fate = 'stands') AS standing, count(*) FILTER (fate = 'superseded') AS superseded
    FROM fates GROUP BY file_date
"""

QUOTA_OUTLOOK = f"""
    SELECT emp_id, leave_quota, len(planned) AS planned_days,
           planned[leave_quota::BIGINT * 80 // 100 + 1] AS over_limit_on,
           planned[leave_quota::BIGINT + 1] AS overdrawn_on
    FROM (
        SELECT emp_id, list(leave_date ORDER BY leave_date) AS planned
        FROM ({shared.LEAVE_DAYS}) WHERE year(leave_date) = 2024 GROUP BY emp_id
    ) JOIN ({shared.quotas_sql("quota_year = 2024")}) USING (emp_id)
    WHERE leave_quota > 0 AND over_limit_on IS NOT NULL
"""

LEAVE_OUTSIDE_EMPLOYMENT = f"""
    SELECT emp_id, if(leave_date < hired_on, 'BEFORE_HIRE', 'AFTER_EXIT') AS reason, count(*) AS leave_days,
           min(leave_date) AS first_day, max(leave_date) AS last_day
    FROM ({shared.LEAVE_DAYS}) away JOIN (SELECT emp_id, hired_on FROM ({shared.LATEST_FRAMES})) USING (emp_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM ({shared.TIMELINE}) frames WHERE frames.emp_id = away.emp_id AND {shared.is_effective_on_sql("leave_date")})
    GROUP BY ALL
"""
