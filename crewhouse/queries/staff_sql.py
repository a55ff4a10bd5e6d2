"""DuckDB SQL equivalents of the staff queries."""

from crewhouse.queries import inputs_sql as shared

ACTIVE_BY_DESIGNATION = f"""
    SELECT designation, count(*) AS no_of_active_emp FROM ({shared.TIMELINE}) WHERE status = 'ACTIVE' GROUP BY ALL
"""

TIMEFRAME_MAX_SALARY = f"""
    SELECT emp_id, designation, start_date, end_date, max(salary) AS salary,
           if(end_date IS NULL, 'ACTIVE', 'INACTIVE') AS status
    FROM ({shared.DATED_ROWS}) GROUP BY ALL
"""

TIMEFRAME_ACTIVE_REPLACE = f"""
    SELECT emp_id, designation, start_date, max(salary) AS salary, file_date
    FROM (SELECT * FROM ({shared.DATED_ROWS}) QUALIFY file_date = max(file_date) OVER (PARTITION BY emp_id))
    WHERE emp_id IS NOT NULL AND end_date IS NULL GROUP BY ALL
"""

SALARY_UPDATE_EXTRACT = f"""
    SELECT emp_id, designation, salary::BIGINT AS salary FROM ({shared.DATED_ROWS})
    WHERE file_date > (SELECT min(file_date) FROM timeframe_feed) AND end_date IS NULL
      AND emp_id IS NOT NULL AND designation IS NOT NULL AND start_date IS NOT NULL AND salary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY start_date DESC, salary DESC, designation) = 1
"""

EMPLOYEE_PROFILE = f"""
    WITH leave_use AS (
        SELECT emp_id, count(*) FILTER (leave_date BETWEEN '2024-01-01' AND '2024-10-01') AS availed,
               count(*) FILTER (leave_date BETWEEN '2024-10-01' AND '2024-12-31') AS upcoming
        FROM ({shared.LEAVE_DAYS}) GROUP BY ALL
    )
    SELECT emp_id, emp_name, age, hired_on, designation, salary, frame.status AS frame_status, leave_quota,
           coalesce(availed, 0) AS availed_leaves, coalesce(upcoming, 0) AS upcoming_leaves,
           coalesce(strike_cnt, 0) AS strike_cnt
    FROM ({shared.EMPLOYEES})
    LEFT JOIN ({shared.LATEST_FRAMES}) frame USING (emp_id)
    LEFT JOIN ({shared.quotas_sql("quota_year = 2024")}) USING (emp_id)
    LEFT JOIN leave_use USING (emp_id)
    LEFT JOIN ({shared.monthly_cooldown_counts_sql(shared.STRIKES_TO_DATE)}) USING (emp_id)
"""

HEADCOUNT_BY_MONTH = f"""
    SELECT day AS month_start, designation, count(*) AS headcount, sum(salary)::BIGINT AS salary_total
    FROM ({shared.date_series_sql("'1901-01-01'", "'2024-10-01'", "MONTH")}) JOIN ({shared.TIMELINE}) ON {shared.is_effective_on_sql("day")}
    GROUP BY ALL
"""

STAFF_TURNOVER = f"""
    WITH careers AS (
        SELECT hired_on, CASE WHEN end_date IS NOT NULL THEN greatest(start_date, end_date) END AS left_on
        FROM ({shared.LATEST_FRAMES})
    )
    SELECT day AS month_start,
           count(*) FILTER (hired_on < day) - count(*) FILTER (left_on < day) AS opening_headcount,
           count(*) FILTER (date_trunc('month', hired_on) = day) AS hires,
           count(*) FILTER (date_trunc('month', left_on) = day) AS exits,
           exits / nullif(opening_headcount, 0) AS exit_rate
    FROM ({shared.date_series_sql("'1901-01-01'", "'2024-10-01'", "MONTH")}) JOIN careers ON hired_on <= last_day(day)
    GROUP BY day
"""

DESIGNATION_MOVES = f"""
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY start_date)
                  - row_number() OVER (PARTITION BY emp_id, designation ORDER BY start_date) AS run
        FROM ({shared.TIMELINE})
    ), stints AS (
        SELECT emp_id, designation, min(start_date) AS began, first(salary ORDER BY start_date) AS first_salary,
               last(salary ORDER BY start_date) AS last_salary,
               row_number() OVER (PARTITION BY emp_id ORDER BY min(start_date)) AS place
        FROM runs GROUP BY emp_id, designation, run
    )
    SELECT a.designation AS from_designation, b.designation AS to_designation, count(*) AS moves,
           avg(b.began - a.began) AS avg_days_before,
           avg(b.first_salary / a.last_salary) FILTER (b.first_salary > 0 AND a.last_salary > 0) AS avg_salary_ratio
    FROM stints a JOIN stints b ON a.emp_id = b.emp_id AND b.place = a.place + 1 GROUP BY ALL
"""

TIMELINE_BREAKS = f"""
    WITH frames AS (
        SELECT emp_id, start_date, max(end_date) AS delivered_end,
               lead(start_date) OVER (PARTITION BY emp_id ORDER BY start_date) AS next_start
        FROM ({shared.DATED_ROWS}) WHERE emp_id IS NOT NULL AND start_date IS NOT NULL GROUP BY emp_id, start_date
    )
    SELECT *, CASE WHEN delivered_end IS NULL THEN 'UNCLOSED'
                   WHEN delivered_end < next_start THEN 'GAP' ELSE 'OVERLAP' END AS kind,
           abs(next_start - delivered_end)::INT AS break_days
    FROM frames WHERE next_start IS NOT NULL AND delivered_end IS DISTINCT FROM next_start
"""
