"""DuckDB SQL equivalents of the ingestion, run ledger and data quality queries."""

from crewhouse.queries.inputs_sql import PARSED_RECORDS
from crewhouse.sources.feeds import FEEDS, Feed

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_SPELLINGS = {
    "string": "(?s).*",
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

_LINES = rf"""
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '({_FIELD}),', 1)
    ] END AS fields
    FROM (
        SELECT file_path, feed, lines[1] AS header, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM landing_files)
    )
"""


def _validated_lines_sql(feed: Feed) -> str:
    projections, checks = [], []
    for position, field in enumerate(feed.fields, 1):
        raw_value = f"fields[{position}]"
        alias = "entry_date" if field.data_type == "date" else field.column
        matches_format = (
            f"regexp_full_match({raw_value}, '{_SPELLINGS[field.data_type]}')"
        )
        projections.append(
            f"CASE WHEN {matches_format} THEN try_cast({raw_value} AS {field.data_type}) END AS {alias}"
        )
        checks.append(f"({raw_value} IS NULL OR {alias} IS NOT NULL)")
    return f"""
        SELECT file_path, line_no, feed, {", ".join(projections)}, CASE
            WHEN line_no = 1 OR line = '' THEN NULL
            WHEN len(fields) IS DISTINCT FROM {len(feed.fields)} THEN 'shape'
            WHEN {" AND ".join(checks)} THEN 'good' ELSE 'value' END AS outcome
        FROM ({_LINES}) WHERE feed = '{feed.name}' AND header = '{feed.header}'
    """


_CHECKED_LINES = " UNION ALL BY NAME ".join(
    _validated_lines_sql(feed) for feed in FEEDS
)

LANDING_CSV_LOAD = f"""
    SELECT file_path, line_no, feed, emp_id, emp_name, age, designation, start_date, end_date, salary, entry_date,
           status, leave_quota, quota_year, reason
    FROM ({_CHECKED_LINES}) WHERE outcome = 'good'
"""

LANDING_FILE_VALIDATION = f"""
    SELECT file_path, l.feed, count(c.feed) > 0 AS header_ok,
           count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
           count(*) FILTER (outcome = 'good') AS good_lines, count(*) FILTER (outcome = 'shape') AS bad_shape,
           count(*) FILTER (outcome = 'value') AS bad_value,
           CASE WHEN NOT header_ok THEN 'REFUSED'
                WHEN good_lines = data_lines THEN 'CLEAN' ELSE 'PARTIAL' END AS verdict
    FROM ({_LINES}) l LEFT JOIN ({_CHECKED_LINES}) c USING (file_path, line_no) GROUP BY file_path, l.feed
"""

LANDING_ARCHIVE = """
    SELECT file_path, f.site_id, file_name, count(run_id) AS times_loaded, min(executed_at) AS first_loaded_at,
           if(times_loaded > 0, 'PROCESSED', 'PENDING') AS file_state
    FROM (SELECT *, string_split(file_path, '/')[-1] AS file_name FROM landing_files) f
    LEFT JOIN run_ledger r ON f.site_id = r.site_id AND status = 'Success' AND file_name <> ''
                          AND list_contains(string_split(file_processed, ','), file_name)
    GROUP BY file_path, f.site_id, file_name
"""

LANDING_DELAYS = f"""
    WITH waits AS (
        SELECT *, CASE WHEN first_loaded_at >= modified_at
                       THEN floor(epoch(first_loaded_at)) - floor(epoch(modified_at)) END::BIGINT AS wait
        FROM ({LANDING_ARCHIVE}) JOIN landing_files USING (file_path, site_id)
    )
    SELECT site_id, feed, count(*) AS files, count(*) FILTER (file_state = 'PENDING') AS pending,
           count(*) FILTER (first_loaded_at < modified_at) AS changed_since, avg(wait) AS avg_wait_seconds,
           max(wait) AS max_wait_seconds, min(modified_at) FILTER (file_state = 'PENDING') AS pending_since
    FROM waits GROUP BY site_id, feed
"""

LEDGER_NEXT_MODE = """
    WITH targets AS (
        SELECT site_id, unnest((SELECT list(DISTINCT table_name) FROM run_ledger)) AS table_name
        FROM (SELECT DISTINCT site_id FROM run_ledger)
    ), latest AS (
        SELECT * FROM run_ledger
        QUALIFY row_number() OVER (PARTITION BY site_id, table_name ORDER BY executed_at DESC, run_id DESC) = 1
    )
    SELECT site_id, table_name, run_id AS last_run_id, executed_at AS last_executed_at, status AS last_status,
           if(status = 'Success' OR status = 'Failed' AND script_type = 'Incremental', 'Incremental', 'First Load')
               AS next_mode
    FROM targets LEFT JOIN latest USING (site_id, table_name)
"""

LEDGER_READINESS = """
    SELECT site_id, executed_at::DATE AS run_date, count(*) FILTER (table_name = 'salary_update') AS attempts,
           min(executed_at) FILTER (table_name = 'salary_update' AND status = 'Success') AS ready_at,
           CASE WHEN ready_at IS NOT NULL THEN 'READY' WHEN attempts = 0 THEN 'WAITING' ELSE 'FAILED' END AS gate
    FROM run_ledger GROUP BY site_id, run_date
"""

LEDGER_OUTAGES = """
    WITH numbered AS (
        SELECT *, row_number() OVER attempts AS place, lead(executed_at) OVER attempts AS next_at
        FROM run_ledger WINDOW attempts AS (PARTITION BY site_id, table_name ORDER BY executed_at, run_id)
    ), failures AS (
        SELECT *, place - row_number() OVER (PARTITION BY site_id, table_name ORDER BY place) AS outage
        FROM numbered WHERE status IS DISTINCT FROM 'Success'
    )
    SELECT first(run_id ORDER BY place) AS first_run_id, site_id, table_name, min(executed_at) AS started_at,
           count(*) AS failed_runs, last(next_at ORDER BY place) AS recovered_at
    FROM failures GROUP BY site_id, table_name, outage
"""

_FEED_KEYS = {
    "employee_feed": ["emp_id"],
    "timeframe_feed": ["emp_id", "floor(start_date / 86400)"],
    "leave_feed": ["emp_id", "leave_date"],
    "quota_feed": ["emp_id", "quota_year"],
    "holiday_feed": ["holiday_date"],
}

FEED_QUALITY = " UNION ALL ".join(f"""
    SELECT '{feed_name}' AS feed, file_date, sum(copies)::BIGINT AS total_rows,
           sum(if(keyed, 0, copies))::BIGINT AS null_key_rows, count(*) FILTER (keyed) AS distinct_keys,
           total_rows - null_key_rows - distinct_keys AS repeated_rows,
           count(*) FILTER (keyed AND versions > 1) AS conflicting_keys
    FROM (
        SELECT file_date, {" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs)} AS keyed,
               sum(copies) AS copies, count(*) AS versions
        FROM (SELECT * EXCLUDE (row_id), count(*) AS copies FROM {feed_name} GROUP BY ALL)
        GROUP BY file_date, {", ".join(key_exprs)}
    ) GROUP BY file_date
    """ for feed_name, key_exprs in _FEED_KEYS.items())

UNKNOWN_EMPLOYEES = """
    SELECT source_table, emp_id, count(*) AS row_count FROM (
        SELECT 'timeframe_feed' AS source_table, emp_id FROM timeframe_feed
        UNION ALL SELECT 'leave_feed', emp_id FROM leave_feed
        UNION ALL SELECT 'quota_feed', emp_id FROM quota_feed
        UNION ALL SELECT 'pay_state', emp_id FROM pay_state
        UNION ALL SELECT 'strike_queue', sender FROM strike_queue
    ) ANTI JOIN employee_feed USING (emp_id)
    WHERE emp_id IS NOT NULL GROUP BY ALL
"""

TOPIC_LATENESS = """
    WITH records AS (
        SELECT sent_at, count(*) AS copies,
               epoch_us(max(sent_at) OVER (ORDER BY msg_offset)) - epoch_us(sent_at) AS late
        FROM chat_topic GROUP BY msg_offset, sent_at
    )
    SELECT sent_at::DATE AS sent_date, count(*) AS record_count, sum(copies - 1)::BIGINT AS redeliveries,
           count(*) FILTER (late > 60e6) AS late_over_minute, count(*) FILTER (late > 3600e6) AS late_over_hour,
           count(*) FILTER (late > 86400e6) AS late_over_day, max(late) // 1000000 AS max_late_seconds
    FROM records GROUP BY ALL
"""

TOPIC_REJECTS = f"""
    SELECT sent_at::DATE AS sent_date, count(*) AS record_count, count(*) FILTER (verdict = 'MALFORMED') AS malformed,
           count(*) FILTER (verdict = 'BAD_ID') AS bad_id, count(*) FILTER (verdict = 'SELF') AS to_self,
           count(*) FILTER (verdict = 'OK' AND sender_key <> sender) AS key_mismatch,
           avg((verdict <> 'OK')::INT) AS reject_rate
    FROM ({PARSED_RECORDS}) JOIN (SELECT DISTINCT msg_offset, sender_key FROM chat_topic) USING (msg_offset)
    GROUP BY sent_date
"""
