"""DuckDB reference SQL for the shared query inputs. It favors clarity and correctness over performance."""

DATED_ROWS = """
    SELECT * REPLACE (
        DATE '1970-01-01' + floor(start_date / 86400)::INT AS start_date,
        CASE WHEN end_date BETWEEN -2147483648 AND 2147483647
             THEN DATE '1970-01-01' + floor(end_date / 86400)::INT END AS end_date)
    FROM timeframe_feed
"""


def timeline_sql(feed_filter: str) -> str:
    """Return SQL that builds the timeline from the feed rows matching `feed_filter`."""
    return f"""
        WITH best AS (
            SELECT * FROM ({DATED_ROWS}) WHERE emp_id IS NOT NULL AND start_date IS NOT NULL AND {feed_filter}
            QUALIFY row_number() OVER (
                PARTITION BY emp_id, start_date
                ORDER BY end_date DESC NULLS LAST, salary DESC NULLS LAST, designation NULLS LAST) = 1
        ), closed AS (
            SELECT emp_id, designation, start_date,
                   coalesce(lead(start_date) OVER (PARTITION BY emp_id ORDER BY start_date), end_date) AS end_date,
                   salary
            FROM best
        )
        SELECT *, if(end_date IS NULL, 'ACTIVE', 'INACTIVE') AS status FROM closed
    """


def is_working_day_sql(day: str, holiday_filter: str = "true") -> str:
    holiday_query = (
        f"SELECT 1 FROM holiday_feed WHERE holiday_date = {day} AND {holiday_filter}"
    )
    return f"(isodow({day}) <= 5 AND NOT EXISTS ({holiday_query}))"


def leave_table_sql(feed_filter: str, holiday_filter: str = "true") -> str:
    """Return SQL that builds the leave table from the leave and holiday rows matching their respective filters."""
    return f"""
        SELECT emp_id, leave_date, status, year(leave_date)::INT AS leave_year, month(leave_date)::INT AS leave_month
        FROM leave_feed WHERE emp_id IS NOT NULL AND {feed_filter} AND {is_working_day_sql("leave_date", holiday_filter)}
        QUALIFY row_number() OVER (PARTITION BY emp_id, leave_date ORDER BY file_date DESC, row_id DESC) = 1
    """


def quotas_sql(feed_filter: str) -> str:
    return f"""
        SELECT emp_id, quota_year, leave_quota
        FROM quota_feed WHERE emp_id IS NOT NULL AND quota_year IS NOT NULL AND {feed_filter}
        QUALIFY row_number() OVER (PARTITION BY emp_id, quota_year ORDER BY file_date, row_id DESC) = 1
    """


def date_series_sql(start: str, end: str, step: str = "DAY") -> str:
    """Return SQL that generates one `day` row per step between two date expressions, inclusive."""
    return f"SELECT unnest(generate_series({start}::DATE, {end}::DATE, INTERVAL 1 {step}))::DATE AS day"


def working_dates_sql(start: str, end: str, holiday_filter: str = "true") -> str:
    return f"SELECT day FROM ({date_series_sql(start, end)}) WHERE {is_working_day_sql('day', holiday_filter)}"


def is_effective_on_sql(day: str) -> str:
    return f"(start_date <= {day} AND (end_date IS NULL OR {day} < end_date))"


def _id_field_sql(name: str) -> str:
    return f"""
        CASE WHEN json_type(body, '$.{name}') IN ('BIGINT', 'UBIGINT')
               OR json_type(body, '$.{name}') = 'VARCHAR' AND regexp_full_match(body ->> '{name}', '[0-9]+')
             THEN try_cast(body ->> '{name}' AS BIGINT) END AS {name}
    """


TIMELINE = timeline_sql("true")
LEAVE = leave_table_sql("true")
LEAVE_DAYS = f"SELECT emp_id, leave_date FROM ({LEAVE}) WHERE status = 'ACTIVE'"
QUOTAS = quotas_sql("true")

LATEST_FRAMES = f"""
    SELECT *, min(start_date) OVER (PARTITION BY emp_id) AS hired_on FROM ({TIMELINE})
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY start_date DESC) = 1
"""

EMPLOYEES = """
    SELECT emp_id, emp_name, age, file_date AS first_file_date FROM employee_feed WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY file_date, row_id) = 1
"""

WORDS = """
    SELECT word, bool_or(list_name = 'vocab') AS in_vocab, bool_or(list_name = 'marked') AS in_marked,
           in_vocab AND in_marked AS can_flag
    FROM (
        SELECT list_name, unnest(CASE WHEN json_valid(words_json) THEN words_json ->> '$[*]' END) AS word
        FROM word_lists WHERE list_name IN ('vocab', 'marked')
    )
    WHERE word <> '' GROUP BY word
"""

PARSED_RECORDS = f"""
    WITH valid AS MATERIALIZED (
        SELECT DISTINCT msg_offset, sent_at, CASE WHEN json_valid(payload) THEN payload END AS text FROM chat_topic
    ), bodies AS (SELECT *, CASE WHEN json_type(text) = 'OBJECT' THEN text END AS body FROM valid)
    SELECT msg_offset, sent_at, {_id_field_sql("sender")}, {_id_field_sql("receiver")}, body ->> 'message' AS message,
           CASE WHEN body IS NULL THEN 'MALFORMED' WHEN sender IS NULL OR receiver IS NULL THEN 'BAD_ID'
                WHEN sender = receiver THEN 'SELF' ELSE 'OK' END AS verdict
    FROM bodies
"""

MESSAGES = f"""
    WITH valid AS MATERIALIZED (
        SELECT *, [piece FOR piece IN string_split(coalesce(message, ''), ' ') IF piece <> ''] AS words
        FROM ({PARSED_RECORDS}) WHERE verdict = 'OK'
    ), known AS (
        SELECT msg_offset, word, in_marked, min(place) AS place
        FROM (SELECT msg_offset, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM valid)
        JOIN ({WORDS}) USING (word) WHERE in_vocab GROUP BY ALL
    ), lists AS (
        SELECT msg_offset, list(word ORDER BY place) AS vocab, list(word ORDER BY place) FILTER (in_marked) AS marked
        FROM known GROUP BY ALL
    )
    SELECT valid.*, coalesce(vocab, []) AS vocab_words, coalesce(marked, []) AS marked_words,
           if(marked IS NULL, 'No', 'Yes') AS is_flagged
    FROM valid LEFT JOIN lists USING (msg_offset)
"""

FLAGGED_MESSAGES = f"SELECT * FROM ({MESSAGES}) WHERE is_flagged = 'Yes'"
MESSAGE_TOTALS = "count(*) AS messages, count(*) FILTER (is_flagged = 'Yes') AS flagged"

MESSAGE_STRIKES = f"SELECT msg_offset AS strike_id, sender AS emp_id, sent_at AS strike_time FROM ({FLAGGED_MESSAGES})"
ALL_STRIKES = "SELECT strike_id, sender AS emp_id, strike_time FROM strike_queue"
STRIKES_TO_DATE = f"{ALL_STRIKES} WHERE strike_time::DATE <= '2024-10-01'"


def monthly_cooldown_ledger_sql(strikes: str) -> str:
    """Return SQL that numbers each employee's strikes and recursively computes the live count after each one."""
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY strike_time, strike_id) AS strike_no
            FROM ({strikes})
        ), walk AS (
            SELECT emp_id, strike_no, strike_time, 1::BIGINT AS live FROM numbered WHERE strike_no = 1
            UNION ALL
            SELECT n.emp_id, n.strike_no, n.strike_time,
                   greatest(w.live - date_diff('month', w.strike_time::DATE, n.strike_time::DATE), 0) + 1
            FROM walk w JOIN numbered n ON n.emp_id = w.emp_id AND n.strike_no = w.strike_no + 1
            WHERE w.live < 10
        )
        SELECT numbered.*, coalesce(live, 10)::INT AS live_strikes
        FROM numbered LEFT JOIN walk USING (emp_id, strike_no)
    """


def monthly_cooldown_counts_sql(strikes: str) -> str:
    return f"""
        SELECT emp_id, count(*) AS total_strikes,
               if(max(live_strikes) = 10, 10, greatest(0,
                  arg_max(live_strikes, strike_no) - date_diff('month', max(strike_time)::DATE, DATE '2024-10-01')
               ))::INT AS strike_cnt,
               if(strike_cnt = 10, 'INACTIVE', 'ACTIVE') AS status,
               min(strike_time) FILTER (live_strikes = 10) AS inactive_at
        FROM ({monthly_cooldown_ledger_sql(strikes)}) GROUP BY emp_id
    """
