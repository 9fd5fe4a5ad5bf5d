"""Trend figures over the daily revenue series: anomalies, a linear fit and a forecast.

The series has one row per day with sales, so its windows and fits run over a small table
that Spark derives from the facts in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.summary import daily_revenue


def revenue_anomaly_days(facts: DataFrame, lookback: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than `threshold` sample deviations from the mean of the
    `lookback` preceding sales days."""
    w = Window.orderBy("sale_day").rowsBetween(-lookback, -1)
    stats = daily_revenue(facts).select(
        "sale_day",
        "revenue",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("revenue").over(w).alias("prior_mean"),
        F.stddev_samp("revenue").over(w).alias("prior_sd"),
    )
    return stats.where(
        (F.col("_n") == lookback)
        & (F.col("prior_sd") > 0)
        & (F.abs(F.col("revenue") - F.col("prior_mean")) > threshold * F.col("prior_sd"))
    ).select(
        "sale_day",
        "revenue",
        "prior_mean",
        "prior_sd",
        ((F.col("revenue") - F.col("prior_mean")) / F.col("prior_sd")).alias("z"),
    )


def _daily_points(facts: DataFrame) -> DataFrame:
    """Daily series as (sale_day, d, y): d is the day number, y the day's revenue."""
    return daily_revenue(facts).select(
        "sale_day", F.unix_date("sale_day").cast("double").alias("d"), F.col("revenue").alias("y")
    )


def _line_moments(points: DataFrame) -> DataFrame:
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.min("d").alias("_d0"),
        F.max("d").alias("_d1"),
        F.avg("d").alias("_md"),
        F.avg("y").alias("_my"),
        F.var_pop("d").alias("_vd"),
        F.var_pop("y").alias("_vy"),
        F.covar_pop("d", "y").alias("_cdy"),
    )


def _fit(moments: DataFrame) -> DataFrame:
    """Slope, intercept at the first day, and r2 from centred moments (shift-invariant)."""
    slope = F.when(F.col("_vd") > 0, F.col("_cdy") / F.col("_vd")).otherwise(F.lit(0.0))
    r2 = F.when(
        F.col("_vy") > 0,
        F.when(F.col("_vd") > 0, F.col("_cdy") * F.col("_cdy") / (F.col("_vd") * F.col("_vy"))).otherwise(F.lit(0.0)),
    )
    return moments.select(
        slope.alias("slope"),
        (F.col("_my") - slope * (F.col("_md") - F.col("_d0"))).alias("intercept"),
        r2.alias("r2"),
        F.col("points").cast("bigint").alias("points"),
        "_d0",
        "_d1",
    )


def daily_revenue_trend_fit(facts: DataFrame) -> DataFrame:
    """Least-squares line of daily revenue; x counts days from the first sales day."""
    return _fit(_line_moments(_daily_points(facts))).drop("_d0", "_d1")


def daily_revenue_forecast(facts: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Revenue forecast for the `horizon_days` days after the last sales day.

    Model: the linear trend of the daily series plus a day-of-week effect, the mean residual of
    each weekday. The fitted line is one aggregate row read back as four numbers. Columns:
    forecast_day, trend, weekday_effect, forecast.
    """
    points = _daily_points(facts)
    fit = _fit(_line_moments(points)).first()
    if fit is None or fit["points"] == 0:
        return points.select(
            F.col("sale_day").alias("forecast_day"),
            F.lit(0.0).alias("trend"),
            F.lit(0.0).alias("weekday_effect"),
            F.lit(0.0).alias("forecast"),
        ).where(F.lit(False))
    slope, intercept, d0, d1 = fit["slope"], fit["intercept"], fit["_d0"], fit["_d1"]

    def line(day_number):
        return F.lit(intercept) + F.lit(slope) * (day_number - F.lit(d0))

    weekday_effect = points.groupBy(F.dayofweek("sale_day").alias("_dow")).agg(
        F.avg(F.col("y") - line(F.col("d"))).alias("weekday_effect")
    )
    last_day = F.date_from_unix_date(F.lit(int(d1)))
    days = weekday_effect.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(last_day, F.col("id").cast("int")).alias("forecast_day")
    )
    trend = line(F.unix_date("forecast_day").cast("double"))
    out = days.select("forecast_day", trend.alias("trend"), F.dayofweek("forecast_day").alias("_dow"))
    effect = F.coalesce(F.col("weekday_effect"), F.lit(0.0))
    return out.join(weekday_effect, "_dow", "left").select(
        "forecast_day", "trend", effect.alias("weekday_effect"), (F.col("trend") + effect).alias("forecast")
    )
