"""Approximate figures for dashboards at scale: mergeable sketches, combined map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 5% relative error is several deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return facts.agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def approx_daily_unique_customers(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return facts.groupBy(F.to_date("sale_date").alias("sale_day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_order_value_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p90 and p99 of total_amount per category from a mergeable quantile sketch."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("product_category").agg(q.alias("_q")).select(
        "product_category",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
