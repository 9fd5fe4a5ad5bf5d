"""The dashboard's slice and the figures drawn from it.

A slice keeps one category, one gender and a month range of any year; 'All' switches a filter
off. The filters are plain column predicates, so they reach the Parquet scan, and on a fact table
partitioned by year and month the month range prunes partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import MONTH_NAMES
from salesmart.functions import band_order, month_name
from salesmart.operators.summary import daily_revenue

ALL = "All"


@dataclass(frozen=True)
class Slice:
    category: str = ALL
    gender: str = ALL
    first_month: int = 1
    last_month: int = 12


WHOLE_TABLE = Slice()


def slice_sales(facts: DataFrame, cut: Slice = WHOLE_TABLE) -> DataFrame:
    rows = facts
    if cut.category != ALL:
        rows = rows.where(F.col("product_category") == cut.category)
    if cut.gender != ALL:
        rows = rows.where(F.col("gender") == cut.gender)
    if (cut.first_month, cut.last_month) != (1, 12):
        rows = rows.where(F.col("month").between(cut.first_month, cut.last_month))
    return rows


def slice_facts(facts: DataFrame, cut: Slice) -> DataFrame:
    return slice_sales(facts, cut).select("transaction_id", "sale_date", "total_amount")


def slice_kpis(facts: DataFrame, cut: Slice = WHOLE_TABLE) -> DataFrame:
    """Revenue, transactions, average order value, exact unique customers and top category.

    Two aggregates of the slice (overall, and per category for the top one) each give one row;
    they are combined by a union and a final aggregate rather than a join.
    """
    rows = slice_sales(facts, cut)
    overall = rows.agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    per_category = rows.groupBy("product_category").agg(F.sum("total_amount").alias("_revenue"))
    top = per_category.agg(
        F.min_by("product_category", F.struct(-F.col("_revenue"), F.col("product_category"))).alias("top_category")
    )
    both = overall.unionByName(top, allowMissingColumns=True).agg(
        F.max("total_revenue").alias("total_revenue"),
        F.max("transactions").alias("transactions"),
        F.max("unique_customers").alias("unique_customers"),
        F.max("top_category").alias("top_category"),
    )
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    count = F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint")
    return both.select(
        revenue.alias("total_revenue"),
        count.alias("transactions"),
        F.when(count > 0, revenue / count).otherwise(F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce(F.col("top_category"), F.lit("N/A")).alias("top_category"),
    )


def monthly_revenue(facts: DataFrame, cut: Slice = WHOLE_TABLE) -> DataFrame:
    return (
        slice_sales(facts, cut)
        .groupBy("year", "month")
        .agg(F.sum("total_amount").alias("revenue"))
        .select("year", "month", month_name("month").alias("month_name"), "revenue")
    )


def monthly_revenue_grid(facts: DataFrame, cut: Slice = WHOLE_TABLE) -> DataFrame:
    """One row per year, twelve month columns jan..dec; the pivot values are fixed, so no
    extra pass is needed to discover them."""
    grid = slice_sales(facts, cut).groupBy("year").pivot("month", list(range(1, 13))).agg(F.sum("total_amount"))
    return grid.select(
        "year", *[F.col(str(i + 1)).cast("double").alias(MONTH_NAMES[i].lower()) for i in range(12)]
    )


def revenue_by_age_group(facts: DataFrame, cut: Slice = WHOLE_TABLE) -> DataFrame:
    return (
        slice_sales(facts, cut)
        .groupBy("age_group")
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("band_order", band_order("age_group"))
    )


def units_by_month_category(facts: DataFrame, cut: Slice = WHOLE_TABLE) -> DataFrame:
    """Units per month number and category; the same month of different years merges."""
    return (
        slice_sales(facts, cut)
        .groupBy("month", "product_category")
        .agg(F.sum("quantity").alias("units"))
        .select("month", month_name("month").alias("month_name"), "product_category", "units")
    )


def revenue_by_category_gender(facts: DataFrame, cut: Slice = WHOLE_TABLE) -> DataFrame:
    return slice_sales(facts, cut).groupBy("product_category", "gender").agg(F.sum("total_amount").alias("revenue"))


def equal_width_histogram(rows: DataFrame, value: str, group: str, bins: int, count_name: str) -> DataFrame:
    """Counts per group and bin, `bins` equal bins over the slice's minimum and maximum.

    The two bounds are one aggregate row read back as literals; the binning itself is a
    projection and a grouped count. A value x falls in bin floor((x - lo) / w) + 1, capped at
    `bins`; every value is in bin 1 when lo = hi.
    """
    bounds = rows.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    schema_rows = rows.select(F.col(group), F.lit(None).cast("int").alias("bin"))
    if lo is None:
        empty = schema_rows.where(F.lit(False))
        return empty.select(group, "bin", F.lit(None).cast("double").alias("bin_low"),
                            F.lit(None).cast("double").alias("bin_high"), F.lit(None).cast("bigint").alias(count_name))
    width = (hi - lo) / bins
    if hi == lo:
        bin_col = F.lit(1)
    else:
        bin_col = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    counted = rows.groupBy(F.col(group), bin_col.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    return counted.select(
        group,
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_high"),
        count_name,
    )


def order_value_histogram(facts: DataFrame, cut: Slice = WHOLE_TABLE, bins: int = 30) -> DataFrame:
    return equal_width_histogram(slice_sales(facts, cut), "total_amount", "product_category", bins, "orders")


def age_histogram(facts: DataFrame, cut: Slice = WHOLE_TABLE, bins: int = 25) -> DataFrame:
    """Ages per gender in equal bins; counts transactions, so a customer counts once per sale."""
    return equal_width_histogram(slice_sales(facts, cut), "age", "gender", bins, "transactions")


def revenue_share(facts: DataFrame, cut: Slice = WHOLE_TABLE) -> DataFrame:
    """Percent of slice revenue per category, per gender and per age band, from one scan.

    The share's denominator is a window over the grouped rows of one dimension.
    """
    dims = ("product_category", "gender", "age_group")
    grouped = (
        slice_sales(facts, cut)
        .select(*dims, "total_amount")
        .groupingSets([[d] for d in dims], *dims)
        .agg(F.grouping_id().alias("_set"), F.sum("total_amount").alias("revenue"))
    )
    dimension = F.when(F.col("_set") == 3, F.lit("product_category")).when(F.col("_set") == 5, F.lit("gender")).otherwise(F.lit("age_group"))
    label = F.when(F.col("_set") == 3, F.col("product_category")).when(F.col("_set") == 5, F.col("gender")).otherwise(F.col("age_group"))
    rows = grouped.select(dimension.alias("dimension"), label.alias("label"), "revenue")
    total = F.sum("revenue").over(Window.partitionBy("dimension"))
    return rows.withColumn("share_pct", F.when(total != 0, F.lit(100.0) * F.col("revenue") / total))


def filter_options(facts: DataFrame) -> DataFrame:
    """Distinct categories and genders of the whole table, numbered in binary order per field."""
    values = (
        facts.select("product_category", "gender")
        .groupingSets([["product_category"], ["gender"]], "product_category", "gender")
        .agg(F.grouping_id().alias("_set"))
        .select(
            F.when(F.col("_set") == 1, F.lit("product_category")).otherwise(F.lit("gender")).alias("field"),
            F.when(F.col("_set") == 1, F.col("product_category")).otherwise(F.col("gender")).alias("value"),
        )
    )
    w = Window.partitionBy("field").orderBy("value")
    return values.withColumn("position", F.row_number().over(w).cast("int"))


def with_moving_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of this and up to `rows - 1` earlier rows in day order (rows, not calendar days).

    The window runs over the daily series, one row per day with sales.
    """
    w = Window.orderBy("sale_day").rowsBetween(-(rows - 1), 0)
    return daily.withColumn("ma7", F.avg("revenue").over(w))


def revenue_moving_average(facts: DataFrame) -> DataFrame:
    return with_moving_average(daily_revenue(facts))


def slice_daily_trend(facts: DataFrame, cut: Slice) -> DataFrame:
    return with_moving_average(daily_revenue(slice_sales(facts, cut)))


def month_over_month_revenue_growth(facts: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and the percent change."""
    monthly = facts.groupBy("year", "month").agg(F.sum("total_amount").alias("revenue"))
    index = F.col("year") * 12 + F.col("month") - 1
    w = Window.orderBy("_index")
    prior = monthly.withColumn("_index", index).select(
        "year",
        "month",
        "revenue",
        F.when(F.lag("_index").over(w) == F.col("_index") - 1, F.lag("revenue").over(w)).alias("prev_revenue"),
    )
    return prior.withColumn(
        "growth_pct",
        F.when(
            F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
            F.lit(100.0) * (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
        ),
    )
