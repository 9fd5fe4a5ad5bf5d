"""What each delivered file holds and what a date checkpoint would do to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_RULES, REQUIRED_COLUMNS, Rules
from salesmart.functions import date_literal, parse_number, parse_sale_date
from salesmart.operators.cleaning import tagged_groups
from salesmart.sources.raw import scan_raw


def delivery_profile(raw: DataFrame, mark: dt.date | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per delivered file its size, arrival range, sale date range and share of rows skipped.

    `mark_before` is the checkpoint the file's run would meet if files were loaded one by one in
    order of arrival: the later of `mark` and the latest clean sale date in earlier files. Clean
    rows are counted per day before they meet the mark, so no file's rows are gathered.
    """
    dates = raw.select("source_file", "arrival_seq", parse_sale_date("sale_date").alias("sale_date"))
    files = dates.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("arrival_seq").alias("first_arrival_seq"),
        F.max("arrival_seq").alias("last_arrival_seq"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    clean = tagged_groups(raw, rules, within=("source_file",)).where(F.col("drop_reason").isNull())
    # A sale at midnight is at or before the mark of its own day; any later one is after it.
    ahead = F.when(F.col("sale_date") == F.to_date("sale_date").cast("timestamp_ntz"), 0).otherwise(1)
    days = clean.groupBy("source_file", F.date_add(F.to_date("sale_date"), ahead).alias("loads_after"), F.to_date("sale_date").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    latest = days.groupBy("source_file").agg(F.max("sale_day").alias("latest_clean"))
    # One row per delivered file.
    earlier = Window.orderBy("first_arrival_seq").rowsBetween(Window.unboundedPreceding, -1)
    marked = files.join(latest, "source_file", "left").withColumn(
        "mark_before", F.greatest(date_literal(mark), F.max("latest_clean").over(earlier))
    )
    skipped = F.sum(F.when(F.col("loads_after") <= F.col("mark_before"), F.col("n")).otherwise(0)) / F.sum("n")
    shares = days.join(marked.select("source_file", "mark_before"), "source_file").groupBy("source_file").agg(skipped.alias("skipped_share"))
    return marked.join(shares, "source_file", "left").select(*files.columns, "mark_before", "skipped_share")


def delivery_defects(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per delivered file, field and defect: the rows that have it, and those with no other defect.

    A field is missing, unreadable (present but not parsed) or out_of_range. Copies count.
    """
    ranges = {
        "age": (rules.min_age, rules.max_age),
        "quantity": (rules.min_quantity, rules.max_quantity),
        "price_per_unit": (rules.min_price, rules.max_price),
    }
    parsed = {"sale_date": parse_sale_date("sale_date", rules.date_formats)}
    parsed |= {c: parse_number(c) for c in (*ranges, "total_amount")}

    def defect(name: str) -> Column:
        found = F.when(F.col(name).isNull(), "missing")
        if name in parsed:
            found = found.when(parsed[name].isNull(), "unreadable")
        if name in ranges:
            found = found.when(~parsed[name].between(*ranges[name]), "out_of_range")
        return F.struct(F.lit(name).alias("field"), found.alias("defect"))

    defects = F.filter(F.array(*[defect(c) for c in REQUIRED_COLUMNS]), lambda d: d["defect"].isNotNull())
    rows = scan_raw(raw).select("source_file", defects.alias("defects"))
    each = rows.select("source_file", (F.size("defects") == 1).alias("only"), F.inline("defects"))
    return each.groupBy("source_file", "field", "defect").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("only").alias("only_defect")
    )
