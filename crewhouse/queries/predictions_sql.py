"""DuckDB SQL equivalent of the expected salary model, the only model with a unique solution."""

from crewhouse.queries import inputs_sql as shared

EXPECTED_SALARY = f"""
    WITH staff AS (
        SELECT emp_id, designation, salary, (DATE '2024-10-01' - hired_on)::INT AS tenure_days
        FROM ({shared.LATEST_FRAMES}) WHERE status = 'ACTIVE' AND salary > 0
    ), centred AS (
        SELECT *, avg(ln(salary)) OVER peers AS level, ln(salary) - level AS y,
               tenure_days - avg(tenure_days) OVER peers AS x
        FROM staff WINDOW peers AS (PARTITION BY designation)
    )
    SELECT emp_id, designation, salary, tenure_days,
           exp(level + x * coalesce(sum(x * y) OVER () / nullif(sum(x * x) OVER (), 0), 0)) AS fitted_salary,
           salary / fitted_salary AS pay_ratio
    FROM centred
"""
