"""One row per customer for demographics and targeting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ordering import smallest_at

FIFTHS = 5


def customer_profiles(facts: DataFrame) -> DataFrame:
    """Who each customer is, what they spend, and their recency, frequency and revenue in fifths.

    Gender and age group are those of the latest sale. A score is 1 plus the number of fifths of all
    customers that are strictly below, so equal values score alike; revenues are compared to a
    thousandth. A customer's sales are combined before they are shuffled.
    """
    latest = F.max(F.struct("sale_date", "transaction_id", "gender", "age_group")).alias("latest")
    profiles = facts.groupBy("customer_id").agg(
        latest,
        F.min("sale_date").alias("first_sale"),
        F.count("*").alias("transactions"),
        F.sum("total_amount").alias("revenue"),
    )
    profiles = profiles.select(
        "customer_id",
        "latest.gender",
        "latest.age_group",
        F.to_date("first_sale").alias("first_sale"),
        F.to_date("latest.sale_date").alias("last_sale"),
        "transactions",
        "revenue",
    ).checkpoint()
    n = profiles.count()
    # The value that k fifths of the customers do not exceed: above it, at least that many are below.
    places = [max(1, -(-k * n // FIFTHS)) for k in range(1, FIFTHS)] if n else []

    def score(value: Column) -> Column:
        bounds = smallest_at(profiles.select(value.alias("value")), "value", places)
        return sum(((value > F.lit(b)).cast("int") for b in bounds), F.lit(1))

    return profiles.select(
        "*",
        score(F.col("last_sale")).alias("recency_score"),
        score(F.col("transactions")).alias("frequency_score"),
        score(F.round("revenue", 3)).alias("revenue_score"),
    )
