"""DuckDB SQL equivalents of the strike and pay queries. Salaries are computed with integer arithmetic."""

from crewhouse.queries import inputs_sql as shared
from crewhouse.queries.staff_sql import SALARY_UPDATE_EXTRACT

_STEPS = range(1, 10)


def _power_sql(base: int, strikes: str | int) -> str:
    return f"({base} ** least(greatest({strikes}, 0), 9))::HUGEINT"


def _net_salary_sql(strikes: str | int, salary: str = "salary") -> str:
    numerator = _power_sql(9, strikes)
    denominator = _power_sql(10, strikes)
    return f"(sign({salary}) * ((2 * abs({salary}::HUGEINT) * {numerator} + {denominator}) // (2 * {denominator})))::BIGINT"


def pay_from_counts_sql(counts: str) -> str:
    """Return SQL that builds the pay table from a subquery of live strike counts."""
    step_columns = ", ".join(
        f"if(strike_cnt >= {k}, {_net_salary_sql(k)}, 0) AS strike_{k}_salary"
        for k in _STEPS
    )
    return f"""
        SELECT emp_id, designation, salary, if(strike_cnt = 10, 'INACTIVE', 'ACTIVE') AS status,
               {_net_salary_sql("strike_cnt")} AS active_salary, strike_cnt, {step_columns}
        FROM (
            SELECT emp_id, coalesce(designation, 'A') AS designation, coalesce(salary, 1) AS salary,
                   coalesce(counts.strike_cnt, 0) AS strike_cnt
            FROM pay_state FULL JOIN ({counts}) counts USING (emp_id)
        )
    """


def _pay_after_strikes_sql(strikes: str) -> str:
    """Return SQL that applies a subquery of strikes to the stored pay table."""
    step_columns = ", ".join(
        f"if({k} IN reached, {_net_salary_sql(k)}, coalesce(strike_{k}_salary, 0)) AS strike_{k}_salary"
        for k in _STEPS
    )
    return f"""
        WITH joined AS (
            SELECT * REPLACE (coalesce(salary, 1) AS salary), coalesce(strike_cnt, 0) AS old_cnt,
                   old_cnt + coalesce(added, 0) AS new_cnt,
                   [k FOR k IN range(1, 10) IF k > old_cnt AND k <= new_cnt] AS reached
            FROM pay_state FULL JOIN (SELECT emp_id, count(*) AS added FROM ({strikes}) GROUP BY ALL) USING (emp_id)
        )
        SELECT emp_id, coalesce(designation, 'A') AS designation, salary,
               if(added > 0 AND new_cnt >= 10, 'INACTIVE', coalesce(status, 'ACTIVE')) AS status,
               if(reached = [], coalesce(active_salary, 1), {_net_salary_sql("list_max(reached)")}) AS active_salary,
               new_cnt::INT AS strike_cnt, {step_columns}
        FROM joined
    """


_ROLLING_COUNTS = """
    SELECT a.emp_id, a.strike_time, count(*) AS live
    FROM (SELECT DISTINCT emp_id, strike_time FROM strikes) a
    JOIN strikes b ON a.emp_id = b.emp_id AND b.strike_time <= a.strike_time
                  AND a.strike_time::DATE < b.strike_time::DATE + 30
    GROUP BY ALL
"""

STRIKE_QUEUE_CONSUME = _pay_after_strikes_sql(shared.ALL_STRIKES)

STRIKE_STATE_MONTHLY = pay_from_counts_sql(
    shared.monthly_cooldown_counts_sql(shared.STRIKES_TO_DATE)
)

STRIKE_STATE_ROLLING = pay_from_counts_sql(f"""
    WITH strikes AS ({shared.STRIKES_TO_DATE})
    SELECT emp_id, if(emp_id IN (SELECT emp_id FROM ({_ROLLING_COUNTS}) WHERE live >= 10), 10,
                      count(*) FILTER (strike_time::DATE + 30 > '2024-10-01'))::INT AS strike_cnt
    FROM strikes GROUP BY emp_id
""")

STRIKE_COOLDOWN_SWEEP = """
    SELECT sender AS emp_id, count(*) AS strikes_before, strikes_before >= 10 AS exempt,
           if(exempt, 0, count(*) FILTER (strike_time::DATE <= '2024-09-01')) AS strikes_lapsed,
           strikes_before - strikes_lapsed AS strikes_after, if(exempt, 0, strikes_after) AS history_rows
    FROM strike_queue GROUP BY sender
"""

SALARY_SNAPSHOT = f"""
    SELECT emp_id, active_salary, strike_cnt, TIMESTAMPTZ '2024-10-01 07:00:00+00' AS as_of
    FROM ({_pay_after_strikes_sql(shared.ALL_STRIKES + " WHERE strike_time <= '2024-10-01 07:00:00+00'")})
"""

_RECONCILED_STEPS = ", ".join(
    f"if(stays, strike_{k}_salary, if(strike_cnt >= {k}, {_net_salary_sql(k, 'new_salary')}, 0)) AS strike_{k}_salary"
    for k in _STEPS
)

SALARY_RECONCILE = f"""
    WITH joined AS (
        SELECT emp_id, c.* EXCLUDE (emp_id, strike_cnt), coalesce(c.strike_cnt, 0) AS strike_cnt,
               u.designation AS new_designation,
               u.salary IS NULL OR u.salary IS NOT DISTINCT FROM s.active_salary AS stays,
               u.salary * {_power_sql(10, "s.strike_cnt")} AS scaled, {_power_sql(9, "s.strike_cnt")} AS divisor,
               if(coalesce(s.active_salary, 1) = 1, u.salary,
                  (scaled - (scaled % divisor + divisor) % divisor) // divisor)::BIGINT AS new_salary
        FROM ({STRIKE_QUEUE_CONSUME}) c
        FULL JOIN ({SALARY_UPDATE_EXTRACT}) u USING (emp_id)
        LEFT JOIN ({SALARY_SNAPSHOT}) s USING (emp_id)
    )
    SELECT emp_id, if(stays, designation, new_designation) AS designation, if(stays, salary, new_salary) AS salary,
           coalesce(status, 'ACTIVE') AS status,
           if(stays, active_salary, {_net_salary_sql("strike_cnt", "new_salary")}) AS active_salary, strike_cnt,
           {_RECONCILED_STEPS}
    FROM joined
"""

STRIKE_LEDGER = f"""
    SELECT *, CASE WHEN live_strikes < 10 THEN 'DEDUCTION'
                   WHEN lag(live_strikes) OVER (PARTITION BY emp_id ORDER BY strike_no) < 10 THEN 'DEACTIVATION'
                   ELSE 'NONE' END AS effect
    FROM ({shared.monthly_cooldown_ledger_sql(shared.ALL_STRIKES)})
"""

MONTHLY_PAYROLL = f"""
    WITH strike_days AS (
        SELECT emp_id, strike_time::DATE AS day, arg_max(live_strikes, strike_no) AS live
        FROM ({STRIKE_LEDGER}) GROUP BY ALL
    ), paid AS (
        SELECT emp_id, day, salary / 366 AS base
        FROM ({shared.date_series_sql("'2024-01-01'", "'2024-09-30'")}) JOIN ({shared.TIMELINE}) ON {shared.is_effective_on_sql("day")}
        WHERE salary > 0
    ), counted AS (
        SELECT p.*, if(live = 10, 9, greatest(coalesce(live - date_diff('month', s.day, p.day), 0), 0)) AS deductions
        FROM paid p ASOF LEFT JOIN strike_days s ON p.emp_id = s.emp_id AND p.day >= s.day
    )
    SELECT emp_id, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS paid_days,
           sum(base) AS base_pay, sum(base * 0.9 ** deductions) AS net_pay
    FROM counted GROUP BY ALL
"""

_EXPECTED_PAY = {
    "status": "if(strike_cnt >= 10, 'INACTIVE', 'ACTIVE')",
    "active_salary": _net_salary_sql("strike_cnt"),
    **{
        f"strike_{k}_salary": f"if(strike_cnt >= {k}, {_net_salary_sql(k)}, 0)"
        for k in _STEPS
    },
}

PAY_STATE_AUDIT = " UNION ALL ".join(
    f"""SELECT emp_id, '{name}' AS column_name, {name}::VARCHAR AS stored_value, ({expr})::VARCHAR AS expected_value
        FROM pay_state WHERE stored_value <> expected_value"""
    for name, expr in _EXPECTED_PAY.items()
)

COOLDOWN_RULE_COMPARISON = f"""
    WITH strikes AS ({shared.ALL_STRIKES})
    SELECT * FROM (
        SELECT emp_id, count(*) AS total_strikes, min(strike_time) FILTER (strike_no = 10) AS inactive_at_plain,
               min(strike_time) FILTER (live_strikes = 10) AS inactive_at_monthly
        FROM ({STRIKE_LEDGER}) GROUP BY emp_id HAVING total_strikes >= 10
    ) LEFT JOIN (
        SELECT emp_id, min(strike_time) AS inactive_at_rolling FROM ({_ROLLING_COUNTS}) WHERE live >= 10 GROUP BY ALL
    ) USING (emp_id)
"""

TOP_OFFENDERS = """
    WITH counts AS (
        SELECT date_trunc('month', strike_time)::DATE AS month_start, coalesce(designation, 'A') AS designation,
               sender AS emp_id, count(*) AS strikes
        FROM strike_queue LEFT JOIN pay_state ON sender = pay_state.emp_id GROUP BY ALL
    )
    SELECT month_start, designation, row_number() OVER (peers ORDER BY strikes DESC, emp_id)::INT AS place,
           emp_id, strikes, strikes / sum(strikes) OVER peers AS strike_share
    FROM counts WINDOW peers AS (PARTITION BY month_start, designation) QUALIFY place <= 3
"""

PAY_TIMELINE_DRIFT = f"""
    WITH latest AS (
        SELECT *, CASE WHEN end_date IS NOT NULL THEN greatest(start_date, end_date) END AS left_on
        FROM ({shared.LATEST_FRAMES})
    )
    SELECT emp_id, CASE
        WHEN t.emp_id IS NULL THEN 'NO_TIMELINE'
        WHEN left_on <= '2024-10-01' THEN if(p.status = 'ACTIVE', 'PAID_AFTER_EXIT', NULL)
        WHEN p.emp_id IS NULL THEN 'NOT_ON_PAYROLL'
        WHEN p.status <> 'ACTIVE' THEN 'DEACTIVATED_BUT_EMPLOYED'
        WHEN p.designation = 'A' AND p.salary = 1 THEN 'PLACEHOLDER'
        WHEN p.designation IS DISTINCT FROM t.designation THEN 'OTHER_DESIGNATION'
        WHEN p.salary IS DISTINCT FROM t.salary THEN 'OTHER_SALARY' END AS finding,
        t.designation, t.salary, left_on, p.designation AS pay_designation, p.salary AS pay_salary,
        p.status AS pay_status
    FROM latest t FULL JOIN pay_state p USING (emp_id) WHERE finding IS NOT NULL
"""

_MARKED_COPIES = """
    SELECT strike_id, sender AS emp_id, strike_time,
           batch_id > min(batch_id) OVER (PARTITION BY sender, strike_time) AS is_copy
    FROM strike_queue WHERE strike_time::DATE <= '2024-10-01'
"""
_ORIGINALS = (
    f"SELECT strike_id, emp_id, strike_time FROM ({_MARKED_COPIES}) WHERE NOT is_copy"
)

DUPLICATE_STRIKE_IMPACT = f"""
    SELECT emp_id, likely_copies, possible_copies, actual.strike_cnt, fair.strike_cnt AS fair_strike_cnt,
           fair.active_salary - actual.active_salary AS salary_lost,
           actual.status <> fair.status AS deactivated_by_copies
    FROM (
        SELECT emp_id, count(*) FILTER (is_copy) AS likely_copies,
               count(*) FILTER (NOT is_copy) - count(DISTINCT strike_time) AS possible_copies
        FROM ({_MARKED_COPIES}) GROUP BY ALL
    )
    JOIN ({STRIKE_STATE_MONTHLY}) actual USING (emp_id)
    JOIN ({pay_from_counts_sql(shared.monthly_cooldown_counts_sql(_ORIGINALS))}) fair USING (emp_id)
    WHERE likely_copies + possible_copies > 0
"""

STRIKE_OUTLOOK = f"""
    SELECT emp_id, strike_cnt, 10 - strike_cnt AS strikes_left, salary - active_salary AS salary_withheld,
           (DATE '2024-10-01' + to_months(strike_cnt))::DATE AS full_pay_on
    FROM ({STRIKE_STATE_MONTHLY})
    WHERE strike_cnt BETWEEN 1 AND 9 AND emp_id NOT IN (SELECT emp_id FROM pay_state WHERE status <> 'ACTIVE')
"""
