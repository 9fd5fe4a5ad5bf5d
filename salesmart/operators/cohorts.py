"""Customers who come back in the months after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers who bought, their share and revenue.

    Sales are summed per customer and month first, so the window over a customer sees one row per
    month however many sales an account has.
    """
    month = F.trunc(F.to_date("sale_date"), "month").alias("month")
    monthly = facts.groupBy("customer_id", month).agg(F.sum("total_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    # Every customer of a cohort is active in its own month.
    own = F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))
    sized = cohorts.withColumn("cohort_size", F.max(own).over(Window.partitionBy("cohort_month")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return sized.select(
        "cohort_month",
        since.cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )
