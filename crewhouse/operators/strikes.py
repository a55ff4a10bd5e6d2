"""Live strike counts under the cooldown rules, in closed form instead of one update per strike.

A strike has a `strike_id`, an `emp_id` and a `strike_time`. Whoever reaches the limit stays there for good. Strikes
only lapse at midnight, so under every rule the limit is reached within the first ten strikes of a day or not on that
day at all. Only those ten enter an employee's window; this is exact, and bounds the window for the busiest sender.
"""

from datetime import UTC, date, datetime, time
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewhouse.functions.dates import month_index, utc_date, utc_month_start
from crewhouse.functions.pay import status_from_strikes
from crewhouse.operators.groups import running_sum
from crewhouse.policy import (
    INACTIVE,
    PLACEHOLDER_DESIGNATION,
    STRIKE_EXPIRY_DAYS,
    STRIKE_LIMIT,
)

STRIKE_COLUMNS = ["strike_id", "emp_id", "strike_time"]
_ORDER_COLUMNS = ["strike_time", "strike_id"]


class Cooldown(StrEnum):
    """How strikes go away: never, one at every month start, or each of them 30 days after its date."""

    PLAIN = "plain"
    MONTHLY = "monthly"
    ROLLING = "rolling"


def get_queued_strikes(queue: DataFrame) -> DataFrame:
    """Every queued message is one strike for its sender."""
    return queue.withColumnRenamed("sender", "emp_id").select(STRIKE_COLUMNS)


def filter_through_date(strikes: DataFrame, last: date) -> DataFrame:
    return strikes.filter(utc_date("strike_time") <= last)


def effective_strikes(strikes: DataFrame, cooldown: Cooldown) -> DataFrame:
    """The strikes up to and including an employee's deactivation, each with the `live_strikes` just after it."""
    peak_before = F.max("live_strikes").over(
        _strike_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _limit_daily_strikes(strikes)
        .withColumn("live_strikes", _running_live_count(cooldown))
        .withColumn("peak_before", F.coalesce(peak_before, F.lit(0)))
        .filter(F.col("peak_before") < STRIKE_LIMIT)
        .select(*STRIKE_COLUMNS, "live_strikes")
    )


def count_live_strikes(
    strikes: DataFrame, run_date: date, cooldown: Cooldown
) -> DataFrame:
    """Each sender's `strike_cnt` at the end of the run date, and when they were deactivated if they were."""
    effective = effective_strikes(filter_through_date(strikes, run_date), cooldown)
    return effective.groupBy("emp_id").agg(
        *_strike_state_aggregates(run_date, cooldown)
    )


def advance_standings(
    standings: DataFrame, strikes: DataFrame, run_date: date, cooldown: Cooldown
) -> DataFrame:
    """Bring standings forward to the run date, with further strikes however late they come.

    A standing keeps its effective strikes, which is all that a late strike can interact with: it may bring a
    deactivation forward but never put it off. The list is short, as only the cooldown lets it exceed ten.
    """
    strikes = filter_through_date(strikes, run_date).select(STRIKE_COLUMNS)
    added = strikes.groupBy("emp_id").agg(F.count("*").alias("total_strikes"))
    total = F.sum("total_strikes").alias("total_strikes")
    totals = (
        added.unionByName(standings.select(added.columns)).groupBy("emp_id").agg(total)
    )
    kept = F.sort_array(F.collect_list(F.struct(*_ORDER_COLUMNS))).alias(
        "effective_strikes"
    )
    return (
        effective_strikes(
            strikes.unionByName(
                standings.select("emp_id", F.inline("effective_strikes"))
            ),
            cooldown,
        )
        .groupBy("emp_id")
        .agg(*_strike_state_aggregates(run_date, cooldown), kept)
        .withColumn("status", status_from_strikes(F.col("strike_cnt")))
        .join(totals, "emp_id")
    )


def build_opening_strikes(
    pay: DataFrame, applied: DataFrame, recorded: DataFrame, run_date: date
) -> DataFrame:
    """Strikes that stand for what the pay table has counted beyond the `applied` ones, unless already `recorded`.

    Someone who is deactivated below the limit gets the limit. The strikes come just before the employee's first
    recorded one, and no later than the run date. Their ids are negative, unlike those of the topic.
    """
    count = F.col("strike_cnt")
    deactivated_early = (F.col("status") == INACTIVE) & (count < STRIKE_LIMIT)
    opening = F.when(deactivated_early, STRIKE_LIMIT).otherwise(
        count - F.coalesce("applied", F.lit(0))
    )
    return (
        pay.join(
            applied.groupBy("emp_id").agg(F.count("*").alias("applied")),
            "emp_id",
            "left",
        )
        .filter(opening > 0)
        .join(
            recorded.groupBy("emp_id").agg(F.min("strike_time").alias("first_time")),
            "emp_id",
            "left",
        )
        .withColumn(
            "number",
            F.explode(F.sequence(F.lit(1), F.least(opening, F.lit(STRIKE_LIMIT)))),
        )
        .select(
            F.xxhash64("emp_id", "number").bitwiseOR(-(2**63)).alias("strike_id"),
            "emp_id",
            F.least("first_time", F.lit(datetime.combine(run_date, time(), UTC))).alias(
                "strike_time"
            ),
        )
        .join(recorded.select("strike_id"), "strike_id", "left_anti")
    )


def build_strike_ledger(
    strikes: DataFrame, cooldown: Cooldown = Cooldown.MONTHLY
) -> DataFrame:
    """Every strike with its number for the employee, the live count after it and its effect."""
    live = F.col("live_strikes")
    effect = (
        F.when(live < STRIKE_LIMIT, "DEDUCTION")
        .when(live == STRIKE_LIMIT, "DEACTIVATION")
        .otherwise("NONE")
    )
    return (
        running_sum(strikes, ["emp_id"], _ORDER_COLUMNS, F.lit(1), "strike_no")
        .join(
            effective_strikes(strikes, cooldown).select("strike_id", live),
            "strike_id",
            "left",
        )
        .withColumns(
            {"live_strikes": F.coalesce(live, F.lit(STRIKE_LIMIT)), "effect": effect}
        )
    )


def compare_cooldowns(strikes: DataFrame) -> DataFrame:
    """For everyone with enough strikes to be deactivated: when that happens under each rule, if it does."""
    totals = strikes.groupBy("emp_id").agg(F.count("*").alias("total_strikes"))
    times = (
        _limit_daily_strikes(strikes)
        .withColumns({f"live_{rule}": _running_live_count(rule) for rule in Cooldown})
        .groupBy("emp_id")
        .agg(
            *[
                _reached_limit_at(F.col(f"live_{rule}")).alias(f"inactive_at_{rule}")
                for rule in Cooldown
            ]
        )
    )
    return totals.filter(F.col("total_strikes") >= STRIKE_LIMIT).join(times, "emp_id")


def is_expired(run_date: date) -> Column:
    """Whether a strike is too old to count on the run date under the 30-day rule."""
    return F.date_add(utc_date("strike_time"), STRIKE_EXPIRY_DAYS) <= run_date


def compute_sweep_outcome(history: DataFrame, run_date: date) -> DataFrame:
    """What a nightly sweep does per employee. Those at the limit are exempt: nothing of theirs lapses."""
    before = F.col("strikes_before")
    exempt = F.col("exempt")
    return (
        history.groupBy("emp_id")
        .agg(
            F.count("*").alias("strikes_before"),
            F.count_if(is_expired(run_date)).alias("old"),
        )
        .withColumn("exempt", before >= STRIKE_LIMIT)
        .withColumn("strikes_lapsed", F.when(exempt, 0).otherwise(F.col("old")))
        .withColumn("strikes_after", before - F.col("strikes_lapsed"))
        .withColumn("history_rows", F.when(exempt, 0).otherwise(F.col("strikes_after")))
        .drop("old")
    )


def prune_strike_history(
    history: DataFrame, outcome: DataFrame, run_date: date
) -> DataFrame:
    """The strikes that a later sweep may still need: not lapsed, and not those of an exempt employee."""
    return history.filter(~is_expired(run_date)).join(
        outcome.filter("exempt").select("emp_id"), "emp_id", "left_anti"
    )


def top_offenders(strikes: DataFrame, pay: DataFrame, places: int = 3) -> DataFrame:
    """The employees with the most strikes in each month and designation, and their share of its strikes."""
    group = ["month_start", "designation"]
    counts = (
        strikes.groupBy(utc_month_start("strike_time").alias("month_start"), "emp_id")
        .agg(F.count("*").alias("strikes"))
        .join(pay.select("emp_id", "designation"), "emp_id", "left")
        .fillna({"designation": PLACEHOLDER_DESIGNATION})
    )
    place = F.row_number().over(
        Window.partitionBy(*group).orderBy(F.desc("strikes"), "emp_id")
    )
    return (
        counts.withColumn("place", place)
        .filter(F.col("place") <= places)
        .join(counts.groupBy(*group).agg(F.sum("strikes").alias("all_strikes")), group)
        .select(
            *group,
            "place",
            "emp_id",
            "strikes",
            (F.col("strikes") / F.col("all_strikes")).alias("strike_share"),
        )
    )


def _limit_daily_strikes(strikes: DataFrame) -> DataFrame:
    """An employee's first ten strikes of each day, numbered through as `nth`.

    Spark applies a limit on `row_number` in every task before the shuffle, so a flood of strikes is never gathered.
    """
    place_in_day = F.row_number().over(
        Window.partitionBy("emp_id", "day").orderBy(*_ORDER_COLUMNS)
    )
    return (
        strikes.withColumn("day", utc_date("strike_time"))
        .withColumn("nth", place_in_day)
        .filter(F.col("nth") <= STRIKE_LIMIT)
        .withColumn("nth", F.row_number().over(_strike_order_window()))
    )


def _running_live_count(cooldown: Cooldown) -> Column:
    """The live count just after each of the leading strikes, before the limit is applied."""
    nth = F.col("nth")
    match cooldown:
        case Cooldown.PLAIN:
            return nth
        case Cooldown.MONTHLY:
            # Strikes minus month starts. A count that cannot fall below zero is the rise since the lowest point.
            balance = nth - month_index("day")
            return balance - F.min(balance).over(_strike_order_window()) + 1
        case Cooldown.ROLLING:
            by_day = Window.partitionBy("emp_id").orderBy(F.unix_date("day"))
            lapsed = F.count("*").over(
                by_day.rangeBetween(Window.unboundedPreceding, -STRIKE_EXPIRY_DAYS)
            )
            return (nth - lapsed).cast("int")


def _strike_state_aggregates(run_date: date, cooldown: Cooldown) -> list[Column]:
    """Aggregates over an employee's effective strikes up to a date: `strike_cnt` at its end, and `inactive_at`."""
    live = F.col("live_strikes")
    day = utc_date("strike_time")
    match cooldown:
        case Cooldown.PLAIN:
            left = F.count("*")
        case Cooldown.MONTHLY:
            left = F.greatest(
                F.max(live + month_index(day)) - month_index(F.lit(run_date)), F.lit(0)
            )
        case Cooldown.ROLLING:
            left = F.count_if(~is_expired(run_date))
    strike_cnt = (
        F.when(F.max(live) >= STRIKE_LIMIT, STRIKE_LIMIT).otherwise(left).cast("int")
    )
    return [
        strike_cnt.alias("strike_cnt"),
        _reached_limit_at(live).alias("inactive_at"),
    ]


def _reached_limit_at(live: Column) -> Column:
    return F.min(F.when(live >= STRIKE_LIMIT, F.col("strike_time")))


def _strike_order_window() -> WindowSpec:
    return Window.partitionBy("emp_id").orderBy(*_ORDER_COLUMNS)
