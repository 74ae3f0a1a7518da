"""Forecast each city's daily transaction volume from its level and weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.times import event_day
from cardwarden.models.recency import DECAY_DAYS, MAX_WEIGHT, recency_weight
from cardwarden.rules.links import with_terminal

# Days below this fraction of the typical daily volume are treated as partially observed.
FULL_DAY_SHARE = 0.25

# Transaction count at which a city's own weekly seasonality weighs as much as the global one.
SEASONALITY_PRIOR_WEIGHT = 5000


def compute_daily_volumes(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Count transactions per city and day as `actual`, excluding null cities and timestamps."""
    return (
        with_terminal(transactions, terminals)
        .filter("terminal_city IS NOT NULL AND trans_date IS NOT NULL")
        .groupBy("terminal_city", event_day())
        .agg(F.count("*").alias("actual"))
    )


def forecast_week(
    volumes: DataFrame, start_date: date, decay_days: float = DECAY_DAYS
) -> DataFrame:
    """Return a seven-day `forecast` for every city with transactions before `start_date`.

    Uses the full history, weighted by recency, and allocates each city its share of each weekday's
    total. Seasonality for small cities is mostly noise, so it is shrunk toward the global pattern.
    """
    history = volumes.filter(F.col("event_day") < start_date).withColumns(
        {
            "ahead": F.pmod(F.datediff("event_day", F.lit(start_date)), F.lit(7)),
            "weight": recency_weight("event_day", start_date, decay_days) / MAX_WEIGHT,
        }
    )
    weekday_totals, weekday_means = _compute_weekday_totals(history)
    city_share = F.col("seen") / (sum(weekday_totals) or 1)
    expected = city_share * F.lit(weekday_totals)[F.col("ahead")]
    seasonal_factor = (F.col("on_weekday") + SEASONALITY_PRIOR_WEIGHT / 7) / (
        expected + SEASONALITY_PRIOR_WEIGHT / 7
    )
    return (
        history.groupBy("terminal_city")
        .agg(
            _sum_by_weekday("actual").alias("by_weekday"),
            F.expr("sum(weight * actual) AS seen"),
        )
        .select("*", F.posexplode("by_weekday").alias("ahead", "on_weekday"))
        .select(
            "terminal_city",
            F.date_add(F.lit(start_date), "ahead").alias("event_day"),
            F.round(
                F.lit(weekday_means)[F.col("ahead")] * city_share * seasonal_factor, 6
            ).alias("forecast"),
        )
    )


def _sum_by_weekday(value_col: str) -> Column:
    sum_exprs = (
        f"coalesce(sum(weight * {value_col}) FILTER (WHERE ahead = {n}), 0)"
        for n in range(7)
    )
    return F.array(*map(F.expr, sum_exprs))


def _compute_weekday_totals(history: DataFrame) -> tuple[list[float], list[float]]:
    """Return each weekday's weighted total across all cities and its mean per observed day.

    A day with only a few late-arriving rows counts as a partial day, in proportion to its share of
    the typical daily volume.
    """
    daily_df = history.groupBy("event_day", "ahead", "weight").agg(
        F.sum("actual").alias("actual")
    )
    (typical_volume,) = daily_df.selectExpr(
        "sum(weight * actual * actual) / sum(weight * actual)"
    ).first()
    typical_volume = typical_volume or 1.0
    fraction = F.col("actual") / typical_volume
    exposure_df = daily_df.withColumn(
        "observed", F.when(fraction < FULL_DAY_SHARE, fraction).otherwise(1)
    )
    totals, exposures = exposure_df.agg(
        _sum_by_weekday("actual"), _sum_by_weekday("observed")
    ).first()
    return totals, [
        total / exposure if exposure else typical_volume
        for total, exposure in zip(totals, exposures)
    ]


def backtest_week(volumes: DataFrame, start_date: date) -> DataFrame:
    """Join the forecast for the week starting at `start_date` with the actual volumes."""
    return (
        forecast_week(volumes, start_date)
        .join(volumes, ["terminal_city", "event_day"], "left")
        .fillna({"actual": 0})
        .select("terminal_city", "event_day", "actual", "forecast")
    )
