"""HR reports for explaining, auditing and forecasting pay deductions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewhouse.functions import text
from crewhouse.functions.pay import apply_deductions
from crewhouse.operators.lexicon import Lexicon
from crewhouse.operators.messages import deduplicate_deliveries
from crewhouse.operators.salaries import pay_at_counts
from crewhouse.operators.strikes import (
    STRIKE_COLUMNS,
    Cooldown,
    filter_through_date,
    effective_strikes,
    count_live_strikes,
    get_queued_strikes,
)
from crewhouse.policy import (
    ACTIVE,
    PLACEHOLDER_DESIGNATION,
    PLACEHOLDER_SALARY,
    STRIKE_LIMIT,
)
from crewhouse.session import materialize


def detect_timeline_drift(
    pay: DataFrame, careers: DataFrame, run_date: date
) -> DataFrame:
    """Compare the pay table with each employee's latest time frame and report the most severe mismatch."""
    payroll = pay.select(
        "emp_id",
        *[
            F.col(name).alias(f"pay_{name}")
            for name in ("designation", "salary", "status")
        ],
    )
    has_timeline = F.col("hired_on").isNotNull()
    on_payroll = F.col("pay_status").isNotNull()
    has_left = F.col("left_on") <= run_date
    is_paid = F.col("pay_status") == ACTIVE
    is_placeholder = (payroll.pay_designation == PLACEHOLDER_DESIGNATION) & (
        payroll.pay_salary == PLACEHOLDER_SALARY
    )
    finding = (
        F.when(~has_timeline, "NO_TIMELINE")
        .when(has_left, F.when(is_paid, "PAID_AFTER_EXIT"))
        .when(~on_payroll, "NOT_ON_PAYROLL")
        .when(~is_paid, "DEACTIVATED_BUT_EMPLOYED")
        .when(is_placeholder, "PLACEHOLDER")
        .when(
            ~F.col("designation").eqNullSafe(F.col("pay_designation")),
            "OTHER_DESIGNATION",
        )
        .when(~F.col("salary").eqNullSafe(F.col("pay_salary")), "OTHER_SALARY")
    )
    return (
        careers.join(payroll, "emp_id", "full")
        .select(
            "emp_id",
            finding.alias("finding"),
            "designation",
            "salary",
            "left_on",
            *payroll.columns[1:],
        )
        .filter(F.col("finding").isNotNull())
    )


def compute_duplicate_impact(
    queue: DataFrame,
    pay: DataFrame,
    run_date: date,
    cooldown: Cooldown = Cooldown.MONTHLY,
) -> DataFrame:
    """Estimate the pay impact of duplicate writes for senders with several strikes at the same timestamp.

    A strike is a likely duplicate if an earlier batch wrote the same sender and timestamp. Extra strikes within the
    first batch are only possible duplicates, since two messages can share a timestamp. `fair_strike_cnt` is the live
    count excluding likely duplicates, and `salary_lost` is the additional annual pay withheld because of them.
    """
    dedup_keys = ["sender", "strike_time"]
    strike_count = F.col("strike_cnt")
    fair_count = F.col("fair_strike_cnt")
    batch_counts = (
        filter_through_date(queue, run_date).groupBy(*dedup_keys, "batch_id").count()
    )
    key_counts = batch_counts.groupBy(*dedup_keys).agg(
        F.expr("min_by(count, batch_id) AS first"), F.expr("sum(count) AS total")
    )
    duplicate_counts = (
        key_counts.filter("total > 1")
        .groupBy(F.col("sender").alias("emp_id"))
        .agg(
            F.expr("sum(total - first) AS likely_copies"),
            F.expr("sum(first - 1) AS possible_copies"),
        )
    )
    # Cap the strikes per timestamp at the limit, since any beyond it cannot affect the count.
    strike_ids = F.explode(F.sequence(F.lit(1), F.least("first", F.lit(STRIKE_LIMIT))))
    deduplicated_counts = count_live_strikes(
        get_queued_strikes(key_counts.withColumn("strike_id", strike_ids)),
        run_date,
        cooldown,
    )
    return (
        pay_at_counts(
            pay,
            count_live_strikes(get_queued_strikes(queue), run_date, cooldown),
            "right",
        )
        .join(duplicate_counts, "emp_id")
        .join(
            deduplicated_counts.select("emp_id", strike_count.alias("fair_strike_cnt")),
            "emp_id",
        )
        .withColumn(
            "salary_lost",
            apply_deductions(F.col("salary"), fair_count) - F.col("active_salary"),
        )
        .withColumn(
            "deactivated_by_copies",
            (strike_count >= STRIKE_LIMIT) & (fair_count < STRIKE_LIMIT),
        )
        .select(
            *duplicate_counts.columns,
            strike_count,
            fair_count,
            "salary_lost",
            "deactivated_by_copies",
        )
    )


def strike_outlook(strikes: DataFrame, pay: DataFrame, run_date: date) -> DataFrame:
    """Return strikes left until deactivation and the monthly cooldown's end for active employees with live strikes."""
    strike_count = F.col("strike_cnt")
    counts = count_live_strikes(strikes, run_date, Cooldown.MONTHLY).filter(
        strike_count.between(1, STRIKE_LIMIT - 1)
    )
    counts = counts.join(pay.filter(F.col("status") != ACTIVE), "emp_id", "left_anti")
    return pay_at_counts(pay, counts, "right").select(
        "emp_id",
        strike_count,
        (STRIKE_LIMIT - strike_count).alias("strikes_left"),
        (F.col("salary") - F.col("active_salary")).alias("salary_withheld"),
        F.add_months(F.lit(run_date.replace(day=1)), strike_count).alias("full_pay_on"),
    )


def deactivation_evidence(
    deliveries: DataFrame, lexicon: Lexicon, cooldown: Cooldown = Cooldown.MONTHLY
) -> DataFrame:
    """Return deactivated senders' flagged messages through deactivation, with matched words and live strike counts."""
    matched = lexicon.flagging.keep(
        deliveries, text.split_on_spaces("message"), "marked_words"
    )
    flagged = materialize(
        deduplicate_deliveries(matched.filter(F.size("marked_words") > 0)), "flagged"
    )
    strikes = flagged.select("msg_offset", "sender", "sent_at").toDF(*STRIKE_COLUMNS)
    return (
        effective_strikes(strikes, cooldown)
        .withColumn("peak", F.max("live_strikes").over(Window.partitionBy("emp_id")))
        .filter(F.col("peak") >= STRIKE_LIMIT)
        .join(flagged, F.col("strike_id") == F.col("msg_offset"))
        .withColumn("marked_words", F.array_distinct("marked_words"))
        .select(
            "emp_id",
            "msg_offset",
            "sent_at",
            "receiver",
            "message",
            "marked_words",
            "live_strikes",
        )
    )
