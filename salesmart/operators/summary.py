"""The long-format sales summary and the aggregates it is made of.

`build_summary` computes daily revenue, units per category, revenue per gender and revenue per
category from one scan with grouping sets; each input row is expanded three ways and combined
map-side, so only a few rows per day and label cross the network, and empty input gives no rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import SUMMARY_METRICS
from salesmart.functions import date_literal, timestamp_literal


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per calendar day of sale_date with facts: sale_day, revenue."""
    return facts.groupBy(F.to_date("sale_date").alias("sale_day")).agg(F.sum("total_amount").alias("revenue"))


def quantity_by_category(facts: DataFrame) -> DataFrame:
    """Units per product_category, every category, unranked."""
    return facts.groupBy("product_category").agg(F.sum("quantity").alias("total_quantity"))


def revenue_by_gender(facts: DataFrame) -> DataFrame:
    return facts.groupBy("gender").agg(F.sum("total_amount").alias("revenue"))


def revenue_by_category(facts: DataFrame) -> DataFrame:
    return facts.groupBy("product_category").agg(F.sum("total_amount").alias("revenue"))


def build_summary(facts: DataFrame, as_of: dt.date | str, run_timestamp: dt.datetime | str, by: Sequence[str] = ()) -> DataFrame:
    """Long summary rows (summary_date, metric, dimension, value, run_timestamp), for each value of `by` if given.

    Daily revenue is dated by the day of sale with dimension 'all'; the three per-label metrics
    carry `as_of`. Labels are grouped exactly as stored.
    """
    grouped = (
        facts.select(*by, F.to_date("sale_date").alias("_day"), "product_category", "gender", "total_amount", "quantity")
        .groupingSets([[*by, c] for c in ("_day", "product_category", "gender")], *by, "_day", "product_category", "gender")
        .agg(
            F.grouping_id().alias("_set"),
            F.sum("total_amount").alias("_revenue"),
            F.sum("quantity").alias("_units"),
        )
    )
    # The last grouping_id bits: _day, product_category, gender (1 = rolled up).
    by_day, by_category, by_gender = 3, 5, 6
    as_of_col = date_literal(as_of)

    def row(date_col, metric, dimension, value):
        return F.struct(
            date_col.alias("summary_date"),
            F.lit(metric).alias("metric"),
            dimension.alias("dimension"),
            value.alias("value"),
        )

    rows = F.when(
        F.col("_set") == by_day,
        F.array(row(F.col("_day"), SUMMARY_METRICS[0], F.lit("all"), F.col("_revenue"))),
    ).when(
        F.col("_set") == by_category,
        F.array(
            row(as_of_col, SUMMARY_METRICS[1], F.col("product_category"), F.col("_units")),
            row(as_of_col, SUMMARY_METRICS[3], F.col("product_category"), F.col("_revenue")),
        ),
    ).when(
        F.col("_set") == by_gender,
        F.array(row(as_of_col, SUMMARY_METRICS[2], F.col("gender"), F.col("_revenue"))),
    )
    return grouped.select(*by, F.inline(rows)).withColumn("run_timestamp", timestamp_literal(run_timestamp))


def refresh_summary(previous: DataFrame, inserted: DataFrame, as_of: dt.date | str,
                    run_timestamp: dt.datetime | str) -> DataFrame:
    """The summary of (facts behind `previous`) plus `inserted`, without reading the old facts.

    Every metric is a sum, so the new value of a (day or label) is its previous value plus the
    inserted rows' contribution; the per-label metrics are re-dated `as_of`. Reads the previous
    summary (one row per day and label) and the inserted rows only.
    """
    daily = F.col("metric") == SUMMARY_METRICS[0]
    carried = previous.select(
        F.when(daily, F.col("summary_date")).otherwise(date_literal(as_of)).alias("summary_date"),
        "metric",
        "dimension",
        "value",
    )
    added = build_summary(inserted, as_of, run_timestamp).drop("run_timestamp")
    return (
        carried.unionByName(added)
        .groupBy("summary_date", "metric", "dimension")
        .agg(F.sum("value").alias("value"))
        .withColumn("run_timestamp", timestamp_literal(run_timestamp))
    )


def summaries_by_run(before: DataFrame, batches: DataFrame, inserted: DataFrame, runs: DataFrame) -> DataFrame:
    """What each of several runs in a row publishes: its batch summary and the cumulative one after it, by `scope`.

    `before` holds the facts stored before the first run; `batches` and `inserted` the rows selected and
    stored by the runs, with their `run_number`. `runs` has one row for each run that publishes: run_number,
    run_id and run_timestamp, the day of which dates the label metrics.

    A figure changes only in runs that insert rows for it, and is carried on to the runs up to its next change.
    """
    nominal = dt.datetime(1970, 1, 1)
    daily = F.col("metric") == SUMMARY_METRICS[0]
    day = F.when(daily, F.col("summary_date")).alias("day")
    first = build_summary(before, nominal, nominal).select(F.lit(0).alias("run_number"), day, "metric", "dimension", "value")
    added = build_summary(inserted, nominal, nominal, by=("run_number",)).select("run_number", day, "metric", "dimension", "value")
    in_order = Window.partitionBy("metric", "dimension", "day").orderBy("run_number")
    last = F.broadcast(runs.agg(F.max("run_number").alias("last_run")))
    carried = first.unionByName(added).select(
        "run_number",
        F.lead("run_number").over(in_order).alias("next_change"),
        "day",
        "metric",
        "dimension",
        F.sum("value").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("value"),
    )
    until = F.coalesce(F.col("next_change") - 1, F.col("last_run"))
    steps = F.when(until >= F.col("run_number"), F.sequence("run_number", until))
    cumulative = carried.join(last).select(F.explode(steps).alias("run_number"), "day", "metric", "dimension", "value", F.lit("cumulative").alias("scope"))
    batch = build_summary(batches, nominal, nominal, by=("run_number",)).select("run_number", day, "metric", "dimension", "value", F.lit("batch").alias("scope"))
    published = cumulative.unionByName(batch).join(F.broadcast(runs), "run_number")
    dated = F.coalesce("day", F.to_date("run_timestamp")).alias("summary_date")
    return published.select(dated, "metric", "dimension", "value", "run_timestamp", "run_id", "scope")


def summary_export_rows(summary: DataFrame) -> DataFrame:
    """Summary rows in file order with export_rank from 1 and run_timestamp as text.

    Order: metric in summary order, then summary_date, then dimension in binary order. The
    summary holds one row per day and label, so the numbering window sees a small table.
    """
    metric_pos = F.array_position(F.array(*[F.lit(m) for m in SUMMARY_METRICS]), F.col("metric"))
    w = Window.orderBy(metric_pos, F.col("summary_date"), F.col("dimension"))
    return summary.select(
        F.row_number().over(w).cast("int").alias("export_rank"),
        "summary_date",
        "metric",
        "dimension",
        "value",
        F.date_format("run_timestamp", "yyyy-MM-dd HH:mm:ss").alias("run_timestamp"),
    )


def summary_changes(history: DataFrame, facts: DataFrame, runs: DataFrame, as_of: dt.date) -> DataFrame:
    """The published figures that each run's inserted facts belong to, before and after the run.

    `history` holds the cumulative summary of every run, `facts` the stored facts with their run_id, and
    `runs` (run_id, run_number, source_file) the runs in order; a run without a file is the state
    before the first one. Label figures carry `as_of`.
    """
    daily = SUMMARY_METRICS[0]
    day = F.when(F.col("metric") == daily, F.col("summary_date"))
    earlier = Window.partitionBy("metric", "dimension", "day").orderBy("run_number")
    published = history.where("scope = 'cumulative'").join(F.broadcast(runs), "run_id")
    published = published.select("run_number", "source_file", "metric", "dimension", day.alias("day"), F.col("value").alias("value_after"))
    published = published.withColumn("value_before", F.lag("value_after").over(earlier))
    labels = [F.struct(F.lit(daily).alias("metric"), F.lit("all").alias("dimension"), F.to_date("sale_date").alias("day"))]
    for metric in SUMMARY_METRICS[1:]:
        label = "gender" if metric == "revenue_by_gender" else "product_category"
        labels.append(F.struct(F.lit(metric).alias("metric"), F.col(label).alias("dimension"), F.lit(None).cast("date").alias("day")))
    touched = facts.join(F.broadcast(runs), "run_id").select("run_number", F.explode(F.array(*labels)).alias("figure")).select("run_number", "figure.*").distinct()
    same = [published["run_number"] == touched["run_number"], published["metric"] == touched["metric"], published["dimension"] == touched["dimension"], published["day"].eqNullSafe(touched["day"])]
    changed = published.join(touched, same, "left_semi").where(F.col("source_file").isNotNull())
    return changed.select("source_file", "run_number", "metric", "dimension", F.coalesce("day", date_literal(as_of)).alias("summary_date"), "value_before", "value_after")
