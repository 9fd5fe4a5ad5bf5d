"""The dashboard's headline figures for every setting of its filters, from one small table.

A setting is a category, a gender (each possibly 'All') and a range of months. Revenue and transactions
add up over months. Distinct customers do not, but whether a customer bought within a range depends only
on the set of months they bought in, twelve bits: counting customers by that set, at most 4,095 for each
category and gender, gives exact distinct counts for every range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dashboard import ALL


def _all_or_own(rows: DataFrame) -> DataFrame:
    """Each row four times: for its category or 'All', and for its gender or 'All'."""
    both = [F.array_distinct(F.array(F.lit(ALL), F.col(c))) for c in ("product_category", "gender")]
    own = rows.withColumn("category", F.explode(both[0])).withColumn("sex", F.explode(both[1]))
    return own.drop("gender").withColumnRenamed("sex", "gender")


def month_sets(facts: DataFrame) -> DataFrame:
    """(category, gender, months, customers): customers by the set of months they bought in, as bits."""
    bits = F.bit_or(F.expr("shiftleft(1, month - 1)")).alias("months")
    own = facts.groupBy("product_category", "gender", "customer_id").agg(bits)
    each = _all_or_own(own).groupBy("category", "gender", "customer_id").agg(F.bit_or("months").alias("months"))
    return each.groupBy("category", "gender", "months").agg(F.count("*").alias("customers"))


def kpis_for_every_setting(facts: DataFrame) -> DataFrame:
    """The figures of `slice_kpis` for each category, gender, month_from and month_to.

    A stored label 'All' counts under the switched-off filter only.
    """
    labels = [facts.select(F.col(c).alias(name)).distinct().where(F.col(name) != ALL).union(facts.sparkSession.createDataFrame([(ALL,)], f"{name} string")) for c, name in (("product_category", "category"), ("gender", "gender"))]
    months = facts.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month_from")).withColumn("month_to", F.explode(F.sequence("month_from", F.lit(12))))
    # A few labels and 78 ranges, whatever the number of facts.
    settings = labels[0].crossJoin(labels[1]).crossJoin(months)
    monthly = facts.groupBy("product_category", "gender", "month").agg(F.sum("total_amount").alias("revenue"), F.count("*").alias("n"))
    inside = [settings["category"] == F.col("own.category"), settings["gender"] == F.col("own.gender")]
    ranged = [F.col("own.month") >= settings["month_from"], F.col("own.month") <= settings["month_to"]]
    keys = ["category", "gender", "month_from", "month_to"]
    per_category = settings.join(_all_or_own(monthly).alias("own"), [*inside, *ranged]).groupBy(*[settings[k] for k in keys], "own.product_category").agg(F.sum("own.revenue").alias("revenue"), F.sum("own.n").alias("n"))
    figures = per_category.groupBy(*keys).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("n").alias("transactions"),
        F.min_by("product_category", F.struct(-F.col("revenue"), F.col("product_category"))).alias("top_category"),
    )
    range_bits = F.expr("shiftleft(1, month_to) - shiftleft(1, month_from - 1)")
    bought = settings.withColumn("range", range_bits).join(month_sets(facts).alias("own"), [*inside, F.col("own.months").bitwiseAND(F.col("range")) != 0])
    customers = bought.groupBy(*[settings[k] for k in keys]).agg(F.sum("own.customers").alias("unique_customers"))
    found = settings.join(figures, keys, "left").join(customers, keys, "left")
    count = F.coalesce("transactions", F.lit(0)).cast("bigint")
    revenue = F.coalesce("total_revenue", F.lit(0.0))
    return found.select(
        *keys,
        revenue.alias("total_revenue"),
        count.alias("transactions"),
        F.when(count > 0, revenue / count).otherwise(0.0).alias("avg_order_value"),
        F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce("top_category", F.lit("N/A")).alias("top_category"),
    )
