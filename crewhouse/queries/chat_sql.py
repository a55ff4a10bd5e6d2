"""DuckDB reference SQL for the chat queries that have exact results."""

from crewhouse.queries import inputs_sql as shared

_WORD_USES = f"SELECT msg_offset, sent_at, sender, marked_words, unnest(words) AS word FROM ({shared.MESSAGES})"
_USAGE = "count(msg_offset) AS uses, count(DISTINCT msg_offset) AS messages, count(DISTINCT sender) AS senders"

WORD_LIST_LOAD = shared.WORDS

MESSAGE_PARSE = shared.PARSED_RECORDS

MESSAGE_FLAG = f"""
    SELECT msg_offset, sent_at, sender, receiver, vocab_words, marked_words, is_flagged FROM ({shared.MESSAGES})
"""

CHAT_HISTORY = f"""
    WITH m AS MATERIALIZED ({shared.MESSAGES})
    SELECT msg_offset, 'SENT' AS side, sender AS emp_id, receiver AS other_id, sent_at, vocab_words, is_flagged FROM m
    UNION ALL
    SELECT msg_offset, 'RECEIVED', receiver, sender, sent_at, vocab_words, is_flagged FROM m
"""

FLAGGED_MESSAGE_COUNTS = f"""
    SELECT emp_id, count(*) FILTER (side = 'SENT') AS sent, count(*) FILTER (side = 'RECEIVED') AS received,
           count(*) FILTER (side = 'SENT' AND is_flagged = 'Yes') AS flagged_sent,
           count(*) FILTER (side = 'RECEIVED' AND is_flagged = 'Yes') AS flagged_received
    FROM ({CHAT_HISTORY}) GROUP BY ALL
"""

FLAG_RATE_BY_DESIGNATION = f"""
    SELECT date_trunc('month', sent_at)::DATE AS month_start, designation, {shared.MESSAGE_TOTALS},
           count(DISTINCT sender) FILTER (is_flagged = 'Yes') AS flagged_senders, flagged / messages AS flag_rate
    FROM ({shared.MESSAGES}) LEFT JOIN ({shared.TIMELINE})
      ON sender = emp_id AND start_date <= sent_at::DATE AND sent_at::DATE < coalesce(end_date, 'infinity')
    GROUP BY month_start, designation
"""

MESSAGES_WHILE_ABSENT = f"""
    WITH frames AS MATERIALIZED ({shared.TIMELINE}), days AS (
        SELECT sender, sent_at::DATE AS sent_date, {shared.MESSAGE_TOTALS} FROM ({shared.MESSAGES}) GROUP BY ALL
    ), judged AS (
        SELECT sender, sent_date, CASE
            WHEN sender IN (SELECT emp_id FROM frames)
                 AND NOT EXISTS (SELECT 1 FROM frames WHERE emp_id = sender AND {shared.is_effective_on_sql("sent_date")})
            THEN 'NOT_EMPLOYED'
            WHEN EXISTS (SELECT 1 FROM ({shared.LEAVE_DAYS}) WHERE emp_id = sender AND leave_date = sent_date)
            THEN 'ON_LEAVE' END AS reason, messages, flagged
        FROM days
    )
    SELECT * FROM judged WHERE reason IS NOT NULL
"""

REPEATED_TARGETING = f"""
    WITH m AS MATERIALIZED ({shared.FLAGGED_MESSAGES}), loads AS (
        SELECT sender, receiver, a.msg_offset, a.sent_at, count(*) AS week_load
        FROM m a JOIN m b USING (sender, receiver)
        WHERE b.sent_at <= a.sent_at AND b.sent_at > a.sent_at - INTERVAL 168 HOURS GROUP BY ALL
    )
    SELECT sender, receiver, count(*) AS flagged, max(week_load) AS peak_load,
           min(sent_at) FILTER (week_load >= 3) AS first_alert_at
    FROM loads GROUP BY ALL HAVING peak_load >= 3
"""

DEACTIVATION_EVIDENCE = f"""
    SELECT emp_id, msg_offset, sent_at, receiver, message, marked_words, live_strikes
    FROM ({shared.monthly_cooldown_ledger_sql(shared.MESSAGE_STRIKES)}) JOIN ({shared.MESSAGES}) ON strike_id = msg_offset
    QUALIFY strike_no <= min(strike_no) FILTER (live_strikes = 10) OVER (PARTITION BY emp_id)
"""

MARKED_WORD_USAGE = f"""
    SELECT word, in_vocab, {_USAGE}, count(DISTINCT msg_offset) FILTER (marked_words = [word]) AS sole_cause
    FROM ({shared.WORDS}) LEFT JOIN ({_WORD_USES}) USING (word) WHERE in_marked GROUP BY word, in_vocab
"""

FLAG_EVASIONS = rf"""
    WITH pieces AS (
        SELECT msg_offset, sender, sent_at, unnest(regexp_split_to_array(lower(message), '[^\pL\p{{Nd}}]')) AS piece
        FROM ({shared.MESSAGES}) WHERE is_flagged = 'No'
    )
    SELECT msg_offset, sender, sent_at, list(DISTINCT piece ORDER BY piece) AS hit_words
    FROM pieces WHERE piece IN (SELECT lower(word) FROM ({shared.WORDS}) WHERE in_marked) GROUP BY ALL
"""

UNKNOWN_WORDS = f"""
    SELECT word, {_USAGE}, min(sent_at) AS first_seen
    FROM ({_WORD_USES}) WHERE word NOT IN (SELECT word FROM ({shared.WORDS}) WHERE in_vocab) GROUP BY word
"""

CONFLICT_GROUPS = f"""
    WITH RECURSIVE steps AS MATERIALIZED (SELECT DISTINCT sender, receiver FROM ({shared.FLAGGED_MESSAGES})),
    links AS MATERIALIZED (SELECT sender, receiver FROM steps INTERSECT SELECT receiver, sender FROM steps),
    reach AS (
        SELECT sender AS emp_id, sender AS origin FROM links
        UNION
        SELECT receiver, origin FROM reach JOIN links ON sender = emp_id WHERE origin < receiver
    ), members AS (SELECT emp_id, min(origin) AS group_id FROM reach GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
           (SELECT count(*) FROM links WHERE sender = emp_id) AS opponents
    FROM members
"""

_RANK_ITERATIONS = "".join(f""", scores_{step + 1} AS MATERIALIZED (
        SELECT emp_id, sent, n, 0.15 / n + 0.85 * (
            coalesce(inflow, 0) + (SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE sent = 0) / n) AS score
        FROM people LEFT JOIN (
            SELECT receiver AS emp_id, sum(score * messages / sent) AS inflow
            FROM links JOIN scores_{step} s ON sender = s.emp_id GROUP BY receiver
        ) USING (emp_id)
    )""" for step in range(20))

MESSAGE_INFLUENCE_RANK = f"""
    WITH links AS MATERIALIZED (SELECT sender, receiver, count(*) AS messages FROM ({shared.MESSAGES}) GROUP BY ALL),
    people AS MATERIALIZED (SELECT *, count(*) OVER () AS n FROM ({FLAGGED_MESSAGE_COUNTS})),
    scores_0 AS (SELECT emp_id, sent, n, 1 / n AS score FROM people){_RANK_ITERATIONS}
    SELECT emp_id, score AS influence, flagged_sent FROM scores_20 JOIN people USING (emp_id)
"""

FLAG_EXPOSURE_HOPS = f"""
    WITH RECURSIVE steps AS MATERIALIZED (SELECT DISTINCT sender, receiver FROM ({shared.FLAGGED_MESSAGES})),
    reached (emp_id, hops, nearest_source) USING KEY (emp_id) AS (
        SELECT emp_id, 0, emp_id FROM ({shared.monthly_cooldown_counts_sql(shared.STRIKES_TO_DATE)}) WHERE strike_cnt = 10
        UNION ALL
        SELECT receiver, min(hops) + 1, min(nearest_source) FROM reached JOIN steps ON sender = emp_id
        WHERE receiver NOT IN (SELECT emp_id FROM recurring.reached) GROUP BY receiver
    )
    SELECT * FROM reached
"""
