"""Audits of delivered and stored data: stated totals, label spellings, fact-table rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_RULES, FACT_COLUMNS, Rules
from salesmart.functions import age_band, normalize_label
from salesmart.operators.cleaning import clean_rows, rules_hold, tagged_groups
from salesmart.sources.raw import scan_raw


def stated_total_mismatch(raw: DataFrame, tolerance: float = 0.005, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean rows whose delivered total differs from quantity x unit price by more than `tolerance`."""
    clean = clean_rows(tagged_groups(raw, rules), keep=(F.col("total_amount").alias("stated_total"),))
    return clean.where(F.abs(F.col("stated_total") - F.col("total_amount")) > tolerance).select(
        "arrival_seq",
        "transaction_id",
        "stated_total",
        F.col("total_amount").alias("recomputed_total"),
        (F.col("stated_total") - F.col("total_amount")).alias("difference"),
    )


def label_spelling_variants(raw: DataFrame) -> DataFrame:
    """Per field and normalised label: distinct raw spellings and raw rows giving it.

    Raw values are counted first, so the normalisation runs once per distinct spelling.
    """
    scanned = scan_raw(raw)
    pairs = F.array(
        F.struct(F.lit("gender").alias("field"), F.col("gender").alias("raw")),
        F.struct(F.lit("product_category").alias("field"), F.col("product_category").alias("raw")),
    )
    spellings = (
        scanned.select(F.inline(pairs))
        .where(F.col("raw").isNotNull())
        .groupBy("field", "raw")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        spellings.withColumn("label", normalize_label("raw"))
        .groupBy("field", "label")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").cast("bigint").alias("row_count"))
    )


def age_band_assignment(facts: DataFrame) -> DataFrame:
    """Each distinct stored age with the job's band label."""
    return facts.select("age").distinct().select("age", age_band("age").alias("band"))


def stored_facts_audit(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per fact and broken rule: null_field, out_of_range, total, age_group, calendar, label."""
    qp = F.col("quantity") * F.col("price_per_unit")
    checks = [
        ("null_field", F.greatest(*[F.col(c).isNull() for c in FACT_COLUMNS])),
        ("out_of_range", ~rules_hold(rules)),
        ("total", F.abs(F.col("total_amount") - qp) > F.lit(1e-9) * F.greatest(F.abs(qp), F.abs(F.col("total_amount")))),
        ("age_group", F.col("age_group") != age_band("age")),
        ("calendar", (F.col("month") != F.month("sale_date")) | (F.col("year") != F.year("sale_date"))),
        (
            "label",
            (F.col("gender") != normalize_label("gender"))
            | (F.col("product_category") != normalize_label("product_category")),
        ),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull(),
    )
    return facts.select("transaction_id", F.explode(problems).alias("problem"))
