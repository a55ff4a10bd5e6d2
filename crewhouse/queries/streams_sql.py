"""DuckDB SQL equivalents of the streaming queries' final output tables."""

from crewhouse.queries import inputs_sql as shared
from crewhouse.queries.chat_sql import CHAT_HISTORY
from crewhouse.queries.pay_sql import pay_from_counts_sql

STREAM_MESSAGE_MONITOR = f"SELECT msg_offset, sent_at, sender, receiver, message, is_flagged FROM ({shared.MESSAGES})"

_MESSAGE_STRIKES = f"{shared.MESSAGE_STRIKES} WHERE sent_at::DATE <= '2024-10-01'"

STREAM_MESSAGES_TO_SALARY = pay_from_counts_sql(
    shared.monthly_cooldown_counts_sql(_MESSAGE_STRIKES)
)

STREAM_STRIKE_STATE = shared.monthly_cooldown_counts_sql(shared.STRIKES_TO_DATE)

STREAM_FLAGGED_COUNTS = f"""
    SELECT emp_id, count(*) FILTER (side = 'SENT') AS flagged_sent,
           count(*) FILTER (side = 'RECEIVED') AS flagged_received, max(sent_at) AS last_flagged_at
    FROM ({CHAT_HISTORY}) WHERE is_flagged = 'Yes' GROUP BY ALL
"""

STREAM_FLAG_RATE_WINDOWS = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, {shared.MESSAGE_TOTALS},
           flagged / messages AS flag_rate
    FROM (
        SELECT is_flagged, time_bucket('15 minutes', sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM ({shared.MESSAGES})
    ) GROUP BY window_start
"""

STREAM_FLAGGED_REPLIES = f"""
    WITH m AS MATERIALIZED ({shared.FLAGGED_MESSAGES})
    SELECT a.msg_offset AS first_offset, b.msg_offset AS reply_offset, a.sender, a.receiver,
           a.sent_at AS first_at, b.sent_at AS reply_at
    FROM m a JOIN m b ON a.sender = b.receiver AND a.receiver = b.sender
    WHERE b.sent_at > a.sent_at AND b.sent_at <= a.sent_at + INTERVAL 1 HOUR
"""

STREAM_CONVERSATIONS = f"""
    WITH paired AS (
        SELECT *, least(sender, receiver) AS emp_low, greatest(sender, receiver) AS emp_high FROM ({shared.MESSAGES})
    ), paused AS (
        SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY emp_low, emp_high ORDER BY sent_at) AS pause FROM paired
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY emp_low, emp_high ORDER BY sent_at) AS conversation
        FROM paused
    )
    SELECT emp_low, emp_high, min(sent_at) AS started_at, max(sent_at) AS ended_at, {shared.MESSAGE_TOTALS}
    FROM numbered GROUP BY emp_low, emp_high, conversation
"""

STREAM_LEAVE_TOTALS = f"""
    SELECT emp_id, make_date(leave_year, leave_month, 1) AS month_start,
           count(*) FILTER (status = 'ACTIVE') AS active_days, count(*) - active_days AS other_days
    FROM ({shared.LEAVE}) GROUP BY emp_id, month_start
"""

STREAM_CURRENT_POSITIONS = f"SELECT * EXCLUDE (hired_on) FROM ({shared.LATEST_FRAMES})"
