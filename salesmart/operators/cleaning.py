"""Validation and standardisation of delivered rows, with drop accounting.

Cleaning runs in three stages, and every dropped row is counted once, under the first stage
it fails:

1. exact copies: rows equal in all nine fields after parsing (text exactly, numbers and dates by
   value, missing equal to missing) collapse to the one that arrived first;
2. missing fields: a row with any of the nine fields missing, including text that did not parse;
3. range rules: age, quantity and unit price inside inclusive bounds.

Stage 1 is a `groupBy` over the nine parsed fields with `min(arrival_seq)` and a count, so a
group of copies of any size is combined map-side before the shuffle. The grouped frame (one
row per group, tagged with its stage) feeds the clean rows, the counters and the quarantine,
so the expensive part runs once per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import (
    DEFAULT_RULES,
    DROP_DUPLICATE,
    DROP_NULL,
    DROP_RULE,
    DROP_TYPE,
    QUALITY_COUNTERS,
    REQUIRED_COLUMNS,
    Rules,
)
from salesmart.functions import (
    age_band,
    normalize_label,
    parse_sale_date,
    parse_transaction_id,
    strip_space,
)
from salesmart.functions.parsing import number_from_stripped
from salesmart.operators.keys import arrival_bitmaps, by_arrival, labelled_by_arrival
from salesmart.sources.raw import scan_raw

CLEAN_COLUMNS = (
    "arrival_seq",
    "transaction_id",
    "sale_date",
    "customer_id",
    "gender",
    "age",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
    "age_group",
    "month",
    "year",
)


def rules_hold(rules: Rules = DEFAULT_RULES) -> Column:
    """True when age, quantity and unit price lie inside the inclusive bounds."""
    return (
        F.col("age").between(rules.min_age, rules.max_age)
        & F.col("quantity").between(rules.min_quantity, rules.max_quantity)
        & F.col("price_per_unit").between(rules.min_price, rules.max_price)
    )


def any_missing(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in columns])


def parse_fields(scanned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scanned rows with sale_date and the four numbers parsed; a failure is NULL.

    The numbers are stripped in a projection of their own, so each stripped text is computed
    once and the parse expressions refer to it. With `rules.split_type_errors`, `_text_missing`
    tells whether any of the nine fields was missing before parsing.
    """
    numbers = ("age", "quantity", "price_per_unit", "total_amount")
    stripped = scanned.select(
        "arrival_seq",
        "source_file",
        "transaction_id",
        "sale_date",
        "customer_id",
        "gender",
        "product_category",
        *[strip_space(c).alias(c) for c in numbers],
        *([any_missing().alias("_text_missing")] if rules.split_type_errors else []),
    )
    return stripped.select(
        "arrival_seq",
        "source_file",
        "transaction_id",
        parse_sale_date("sale_date", rules.date_formats).alias("sale_date"),
        "customer_id",
        "gender",
        number_from_stripped(F.col("age")).alias("age"),
        "product_category",
        number_from_stripped(F.col("quantity")).alias("quantity"),
        number_from_stripped(F.col("price_per_unit")).alias("price_per_unit"),
        number_from_stripped(F.col("total_amount")).alias("total_amount"),
        *(["_text_missing"] if rules.split_type_errors else []),
    )


def stage_code(rules: Rules = DEFAULT_RULES) -> Column:
    """0 for a clean row, 1 for a missing field (stage 2), 2 for a broken range rule (stage 3)."""
    return F.when(any_missing(), F.lit(1)).when(~rules_hold(rules), F.lit(2)).otherwise(F.lit(0))


def copy_groups(typed: DataFrame, within: Sequence[str] = (), rules: Rules = DEFAULT_RULES, last: bool = False) -> DataFrame:
    """One row per group of exact copies: the nine fields, the first arrival_seq, the size and
    the group's stage code.

    `within` adds grouping columns (such as source_file) so copies are looked for only inside
    each of their values. The stage code is the same for every copy; taking it as an aggregate
    keeps later filters on it after the shuffle, where the parsed fields already exist, instead
    of letting them be pushed into the scan with every parse expression inlined. `last` adds
    `last_seq`, the arrival_seq of the last copy.
    """
    # Copies can differ in the text behind a missing value; the first one decides.
    first_text = [F.min_by("_text_missing", "arrival_seq").alias("_text_missing")] if "_text_missing" in typed.columns else []
    return typed.groupBy(*within, *REQUIRED_COLUMNS).agg(
        F.min("arrival_seq").alias("arrival_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.max(stage_code(rules)).alias("_stage"),
        *first_text,
        *([F.max("arrival_seq").alias("last_seq")] if last else []),
    )


def tag_stages(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add drop_reason for the first copy of each group: stage 2 or 3 failure, NULL if clean."""
    code = F.col("_stage") if "_stage" in groups.columns else stage_code(rules)
    missing = F.when(F.col("_text_missing"), DROP_NULL).otherwise(DROP_TYPE) if "_text_missing" in groups.columns else F.lit(DROP_NULL)
    reason = F.when(code == 1, missing).when(code == 2, F.lit(DROP_RULE))
    return groups.withColumn("drop_reason", reason).drop("_stage", "_text_missing")


def tagged_groups(raw: DataFrame, rules: Rules = DEFAULT_RULES, within: Sequence[str] = ()) -> DataFrame:
    """Delivered rows -> tagged copy groups; the shared input of every cleaning output."""
    return tag_stages(copy_groups(parse_fields(scan_raw(raw), rules), within, rules), rules)


def standardise(rows: DataFrame, keep: Sequence[str] = (), clean: Column | None = None) -> DataFrame:
    """Typed clean fields -> fact columns: integer id, recomputed total, labels, age band, calendar.

    `clean` is the condition that selected the rows; a non-integer id fails the job only on a
    row where it holds.
    """
    return rows.select(
        *keep,
        "arrival_seq",
        parse_transaction_id("transaction_id", clean).alias("transaction_id"),
        "sale_date",
        "customer_id",
        normalize_label("gender").alias("gender"),
        "age",
        normalize_label("product_category").alias("product_category"),
        "quantity",
        "price_per_unit",
        (F.col("quantity") * F.col("price_per_unit")).alias("total_amount"),
        age_band("age").alias("age_group"),
        F.month("sale_date").alias("month"),
        F.year("sale_date").alias("year"),
    )


def clean_rows(tagged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean rows of tagged copy groups; `keep` carries extra columns such as the stated total."""
    clean = F.col("drop_reason").isNull()
    return standardise(tagged.where(clean), keep, clean)


def clean_transactions(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One standardised row per delivered row that survives all three stages."""
    return clean_rows(tagged_groups(raw, rules))


def stage_counts() -> list[Column]:
    """Aggregates over tagged copy groups giving the counters but total_rows_dropped."""
    reason = F.col("drop_reason")
    return [
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows_input"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows_dropped"),
        F.count_if(reason == DROP_NULL).cast("bigint").alias("rows_dropped_null_required"),
        F.count_if(reason == DROP_TYPE).cast("bigint").alias("rows_dropped_type_conversion"),
        F.count_if(reason == DROP_RULE).cast("bigint").alias("rows_dropped_business_rules"),
        F.count_if(reason.isNull()).cast("bigint").alias("rows_output_clean"),
    ]


def dropped_total() -> Column:
    return (F.col("total_rows_input") - F.col("rows_output_clean")).cast("bigint").alias("total_rows_dropped")


def count_stages(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The seven quality counters from tagged copy groups, in one aggregation."""
    grouped = tagged.groupBy(*by) if by else tagged
    return grouped.agg(*stage_counts()).select(*by, *QUALITY_COUNTERS[:-1], dropped_total())


def quality_counters(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: rows read, dropped per stage (type conversion is 0 unless split off) and kept."""
    return count_stages(tagged_groups(raw, rules))


def quality_counters_by_file(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counters per source_file, each file cleaned alone: copies are looked for inside the file."""
    return count_stages(tagged_groups(raw, rules, within=("source_file",)), by=("source_file",))


def without_clean_firsts(raw: DataFrame, tagged: DataFrame) -> DataFrame:
    """Delivered rows that are not the first copy of a clean group, found without shuffling the delivered text."""
    clean = tagged.where(F.col("drop_reason").isNull() & F.col("arrival_seq").isNotNull())
    return by_arrival(raw, arrival_bitmaps(clean), found=False)


def rejected_rows(raw: DataFrame, tagged: DataFrame) -> DataFrame:
    """Every delivered row that cleaning rejects, fields exactly as delivered, with drop_reason.

    A row whose arrival_seq is not the first of its copy group is a 'duplicate'; a first copy takes the reason
    of its group. The delivered text is not shuffled.
    """
    failed = tagged.where(F.col("drop_reason").isNotNull())
    rest = without_clean_firsts(raw.select("arrival_seq", "source_file", *REQUIRED_COLUMNS), tagged)
    return labelled_by_arrival(rest, failed, "drop_reason", (DROP_NULL, DROP_TYPE, DROP_RULE)).select(
        F.col("arrival_seq").cast("bigint").alias("arrival_seq"),
        F.col("source_file").cast("string").alias("source_file"),
        *[F.col(c).cast("string").alias(c) for c in REQUIRED_COLUMNS],
        F.coalesce("drop_reason", F.lit(DROP_DUPLICATE)).alias("drop_reason"),
    )


def quarantine_rejected_rows(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return rejected_rows(raw, tagged_groups(raw, rules))


def drop_exact_duplicates(raw: DataFrame) -> DataFrame:
    """One row per group of copies: its first arrival_seq and the group size."""
    return copy_groups(parse_fields(scan_raw(raw))).select("arrival_seq", "copies")


def clean_simple(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The cleaner without counters: copies and missing fields are removed on the raw text,
    before parsing; a total that fails to parse does not drop the row. No month or year."""
    scanned = scan_raw(raw)
    firsts = copy_groups(scanned).where(~any_missing()).drop("copies", "_stage")
    typed = parse_fields(firsts.withColumn("source_file", F.lit(None).cast("string")), replace(rules, split_type_errors=False))
    survives = ~any_missing(("sale_date", "age", "quantity", "price_per_unit")) & rules_hold(rules)
    return standardise(typed.where(survives), clean=survives).drop("month", "year")
