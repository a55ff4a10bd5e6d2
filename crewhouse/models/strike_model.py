"""Prediction of each employee's risk of receiving a strike in the coming month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewhouse.functions.dates import month_index, utc_date
from crewhouse.models.logistic import fit_logistic_regression
from crewhouse.session import materialize


def strike_risk(
    strikes: DataFrame, employee_ids: DataFrame, month: date, training_months: int = 2
) -> DataFrame:
    """Return each employee's strike count before `month`, their `risk` of a strike in it, and the outcome (`struck`).

    The model is trained on the preceding months, using only features known at the start of each: the monthly strike
    rate to date and the previous month's strike count.
    """
    months_ago = month_index(F.lit(month)) - month_index(utc_date("strike_time"))
    lags = range(training_months + 1)
    snapshot_aggs = [
        F.struct(
            F.count_if(months_ago > lag).alias("earlier"),
            F.count_if(months_ago == lag + 1).alias("recent"),
            F.count_if(months_ago == lag).alias("during"),
        )
        for lag in lags
    ]
    strike_counts = strikes.groupBy("emp_id").agg(
        F.array(*snapshot_aggs).alias("views")
    )
    history_months = strikes.agg(F.max(months_ago)).first()[0] or 0
    lag = F.col("back")
    features = {
        "log_rate": F.log(
            (F.col("earlier") + 1) / F.greatest(history_months - lag, F.lit(1))
        ),
        "log_recent": F.log1p("recent"),
    }
    snapshots = materialize(
        employee_ids.join(strike_counts, "emp_id", "left")
        .withColumn("back", F.explode(F.lit(list(lags))))
        .select("emp_id", lag, F.inline(F.array(F.col("views")[lag])))
        .fillna(0, ["earlier", "recent", "during"])
        .withColumns({**features, "struck": F.col("during") > 0}),
        "strike-months",
    )
    risk = fit_logistic_regression(
        snapshots.filter(lag.between(1, history_months - 1)), list(features), "struck"
    )
    scored = snapshots.filter(lag == 0).withColumn("risk", risk)
    return scored.select(
        "emp_id", F.col("earlier").alias("earlier_strikes"), "risk", "struck"
    )
