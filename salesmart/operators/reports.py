"""The report's fixed queries and checks over the stored facts and summary.

Top-k results use `orderBy(...).limit(k)`, planned as a per-partition top-k merged in one
small step; ranks are numbered afterwards over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.summary import quantity_by_category, revenue_by_gender

DAILY_METRIC = "daily_total_revenue"


def _ranked(rows: DataFrame, *order) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_categories_by_units(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with most units; ties by category ascending."""
    order = (F.col("total_quantity").desc(), F.col("category").asc())
    top = quantity_by_category(facts).withColumnRenamed("product_category", "category").orderBy(*order).limit(k)
    return _ranked(top, *order).select("category", "total_quantity", "rank")


def gender_revenue_ranked(facts: DataFrame) -> DataFrame:
    """Revenue per gender rounded to cents (halves away from zero), highest first.

    The ranking window sees one row per gender value.
    """
    rounded = revenue_by_gender(facts).select("gender", F.round("revenue", 2).alias("total_revenue"))
    return _ranked(rounded, F.col("total_revenue").desc(), F.col("gender").asc()).select(
        "gender", "total_revenue", "rank"
    )


def latest_daily_revenue(summary: DataFrame, k: int = 5) -> DataFrame:
    """Daily revenue of the k latest days, read from the stored summary."""
    order = (F.col("summary_date").desc(),)
    top = (
        summary.where(F.col("metric") == DAILY_METRIC)
        .select("summary_date", F.round("value", 2).alias("daily_revenue"))
        .orderBy(*order)
        .limit(k)
    )
    return _ranked(top, *order).select("summary_date", "daily_revenue", "rank")


def revenue_reconciliation(facts: DataFrame) -> DataFrame:
    """Daily, gender and category revenue totals against the fact total, from one scan."""
    per_group = (
        facts.select(F.to_date("sale_date").alias("_day"), "gender", "product_category", "total_amount")
        .groupingSets([["_day"], ["gender"], ["product_category"], []], "_day", "gender", "product_category")
        .agg(F.grouping_id().alias("_set"), F.sum("total_amount").alias("_revenue"))
    )
    totals = per_group.agg(
        F.sum(F.when(F.col("_set") == 3, F.col("_revenue"))).alias("daily_total"),
        F.sum(F.when(F.col("_set") == 5, F.col("_revenue"))).alias("gender_total"),
        F.sum(F.when(F.col("_set") == 6, F.col("_revenue"))).alias("category_total"),
        F.sum(F.when(F.col("_set") == 7, F.col("_revenue"))).alias("fact_total"),
    ).select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("daily_total", "gender_total", "category_total", "fact_total")])
    names = ("daily_total", "gender_total", "category_total", "fact_total")
    tol = F.lit(1e-9) * F.abs(F.col("fact_total")) + F.lit(0.01)
    agree = F.lit(True)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            agree = agree & (F.abs(F.col(a) - F.col(b)) <= tol)
    return totals.withColumn("agree", agree)


def top_customers_by_revenue(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with most revenue, with transaction counts; ties by customer_id.

    The walk-in account may hold a large share of rows; the grouping is combined map-side.
    """
    order = (F.col("revenue").desc(), F.col("customer_id").asc())
    top = (
        facts.groupBy("customer_id")
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
        .orderBy(*order)
        .limit(k)
    )
    return _ranked(top, *order).select("rank", "customer_id", "revenue", "transactions")
