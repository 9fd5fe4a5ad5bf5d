"""Queries over the quality log, one row per logged run.

"Latest" means the greatest log_line: run times can repeat (retries, two runs in one second).
The log grows by one row per run, so windows that number all of its rows stay small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import QUALITY_COUNTERS, QUALITY_LOG_SCHEMA
from salesmart.functions import timestamp_literal

ISSUE_LABELS = (
    ("Duplicates", "duplicate_rows_dropped"),
    ("Nulls", "rows_dropped_null_required"),
    ("Type Errors", "rows_dropped_type_conversion"),
    ("Business Rules", "rows_dropped_business_rules"),
)


def run_count(log: DataFrame) -> DataFrame:
    return log.agg(F.count(F.lit(1)).alias("runs"))


def latest_run(log: DataFrame) -> DataFrame:
    """All columns of the run with the greatest log_line; zeros and NULL times for an empty log."""
    fields = QUALITY_LOG_SCHEMA.fieldNames()
    latest = log.agg(F.max_by(F.struct(*fields), "log_line").alias("_run"))
    return latest.select(
        F.col("_run.log_line").alias("log_line"),
        *[F.coalesce(F.col(f"_run.{c}"), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_COUNTERS],
        F.col("_run.run_timestamp").alias("run_timestamp"),
    )


def recent_runs(log: DataFrame, k: int = 4) -> DataFrame:
    """The k latest runs, oldest first, with position and a Clean/Issues status."""
    fields = QUALITY_LOG_SCHEMA.fieldNames()
    last = log.select(*fields).orderBy(F.col("log_line").desc()).limit(k)
    return last.select(
        F.row_number().over(Window.orderBy("log_line")).cast("int").alias("position"),
        *fields,
        F.when(F.col("total_rows_dropped") == 0, F.lit("Clean")).otherwise(F.lit("Issues")).alias("status"),
    )


def run_history(log: DataFrame) -> DataFrame:
    """Every run numbered from 1 in log_line order, with input and clean counts."""
    return log.select(
        F.row_number().over(Window.orderBy("log_line")).cast("bigint").alias("run"),
        "total_rows_input",
        "rows_output_clean",
        "run_timestamp",
    )


def issue_breakdown(log: DataFrame) -> DataFrame:
    """The latest run's four drop counters as (issue, dropped) rows, zero counts left out."""
    latest = latest_run(log).where(F.col("log_line").isNotNull())
    pairs = F.array(*[F.struct(F.lit(label).alias("issue"), F.col(c).alias("dropped")) for label, c in ISSUE_LABELS])
    return latest.select(F.inline(pairs)).where(F.col("dropped") > 0)


def quality_daily_trend(log: DataFrame) -> DataFrame:
    """Per calendar day of runs: runs, rows read and dropped, clean runs and the drop rate."""
    daily = log.groupBy(F.to_date("run_timestamp").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("total_rows_input").alias("rows_input"),
        F.sum("total_rows_dropped").alias("rows_dropped"),
        F.count_if(F.col("total_rows_dropped") == 0).alias("clean_runs"),
    )
    return daily.withColumn(
        "drop_rate", F.when(F.col("rows_input") != 0, F.col("rows_dropped") / F.col("rows_input"))
    )


def quality_row(counters: DataFrame, log: DataFrame, run_timestamp: dt.datetime | str) -> DataFrame:
    """The line a run appends: log_line one above the greatest (1 for an empty log), the seven
    counters and the run time. `counters` and the log's maximum are one-row aggregates,
    combined by a union and a final aggregate."""
    next_line = log.agg((F.coalesce(F.max("log_line"), F.lit(0)) + 1).alias("log_line"))
    both = counters.select(*QUALITY_COUNTERS).unionByName(next_line, allowMissingColumns=True)
    merged = both.agg(F.max("log_line").alias("log_line"), *[F.max(c).alias(c) for c in QUALITY_COUNTERS])
    return merged.select(
        F.col("log_line").cast("bigint"),
        *[F.col(c).cast("bigint") for c in QUALITY_COUNTERS],
        timestamp_literal(run_timestamp).alias("run_timestamp"),
    )


def quality_rows(runs: Sequence[tuple[dict, dt.datetime]], log: DataFrame) -> DataFrame:
    """The lines that several runs append, in order, from their counters and times."""
    last = log.agg(F.max("log_line")).first()[0] or 0
    lines = [(i, *[int(counters[c]) for c in QUALITY_COUNTERS], f"{at:%Y-%m-%d %H:%M:%S.%f}") for i, (counters, at) in enumerate(runs, last + 1)]
    schema = ", ".join(f"{c} bigint" for c in ("log_line", *QUALITY_COUNTERS))
    frame = log.sparkSession.createDataFrame(lines, f"{schema}, run_timestamp string")
    return frame.withColumn("run_timestamp", F.col("run_timestamp").cast("timestamp_ntz"))


def quality_log_append(log: DataFrame, counters: DataFrame, run_timestamp: dt.datetime | str) -> DataFrame:
    """The log after appending one run's counters; earlier lines unchanged."""
    fields = QUALITY_LOG_SCHEMA.fieldNames()
    return log.select(*fields).unionByName(quality_row(counters, log, run_timestamp).select(*fields))
