"""The date checkpoint: reading the current mark and selecting the rows after it.

The mark is a calendar date. A run loads clean rows strictly later than midnight starting the
mark day; rows at or before it are skipped (and reported by `late_rows`). After its writes a run
stores the date of the latest sale in its batch as the new mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import date_literal, midnight_of, parse_sale_date, strip_space
from salesmart.operators.ordering import max_before

_MARK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class CorruptCheckpointError(ValueError):
    """The current checkpoint text is neither blank nor a yyyy-MM-dd date."""


def current_checkpoint(checkpoints: DataFrame) -> DataFrame:
    """One row (mark DATE, written_at): the entry with the greatest written_at.

    Blank text means no mark; a yyyy-MM-dd calendar date is the mark; other text fails the job.
    Older entries do not matter. No entries give a row of NULLs.
    """
    latest = checkpoints.agg(
        F.max_by("mark_text", "written_at").alias("mark_text"),
        F.max("written_at").alias("written_at"),
    )
    text = strip_space("mark_text")
    as_date = F.to_date(
        F.try_make_timestamp_ntz(
            F.substring(text, 1, 4).try_cast("int"),
            F.substring(text, 6, 2).try_cast("int"),
            F.substring(text, 9, 2).try_cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        )
    )
    mark = (
        F.when(F.col("written_at").isNull() | (text == ""), date_literal(None))
        .when(text.rlike(_MARK_PATTERN) & as_date.isNotNull(), as_date)
        .otherwise(F.raise_error(F.concat(F.lit("Corrupt checkpoint: "), F.to_json(F.struct("mark_text")))).cast("date"))
    )
    return latest.select(mark.alias("mark"), "written_at")


def read_mark(checkpoints: DataFrame) -> dt.date | None:
    """The current mark as a Python date (None when there is none); a one-row control value."""
    try:
        row = current_checkpoint(checkpoints).first()
    except Exception as exc:
        if "Corrupt checkpoint" in str(exc):
            raise CorruptCheckpointError(str(exc).split("Corrupt checkpoint: ")[-1][:200]) from exc
        raise
    return None if row is None else row["mark"]


def after_mark(rows: DataFrame, mark: dt.date | None) -> DataFrame:
    """Rows strictly later than midnight of the mark day; all rows without a mark."""
    if mark is None:
        return rows
    return rows.where(F.col("sale_date") > midnight_of(mark))


def at_or_before_mark(rows: DataFrame, mark: dt.date | None) -> DataFrame:
    """Rows the checkpoint filter skips, with days_before_mark; empty without a mark."""
    if mark is None:
        return rows.where(F.lit(False)).withColumn("days_before_mark", F.lit(None).cast("int"))
    return rows.where(F.col("sale_date") <= midnight_of(mark)).withColumn(
        "days_before_mark", F.datediff(date_literal(mark), F.to_date("sale_date")).cast("int")
    )


def next_checkpoint(batch: DataFrame, mark: dt.date | None) -> DataFrame:
    """One row: new_mark (date of the batch's latest sale, or the current mark), batch_rows, mark_text."""
    stats = batch.agg(F.max("sale_date").alias("_latest"), F.count(F.lit(1)).alias("batch_rows"))
    new_mark = F.coalesce(F.to_date("_latest"), date_literal(mark))
    return stats.select(
        new_mark.alias("new_mark"),
        F.col("batch_rows").cast("bigint").alias("batch_rows"),
        F.date_format(new_mark, "yyyy-MM-dd").alias("mark_text"),
    )


def late_arrivals(scanned: DataFrame, max_days: int = 7) -> DataFrame:
    """Delivered rows whose sale date is more than `max_days` before the newest sale date
    delivered earlier (smaller arrival_seq), the rows a date checkpoint is liable to lose.

    Input: scanned delivered rows (arrival_seq, source_file, sale_date text). Rows whose date
    does not parse are left out. Output: arrival_seq, source_file, sale_date, newest_before,
    days_late. The running maximum is computed range by range of arrival_seq, so no task holds
    the whole delivery.
    """
    dated = scanned.select("arrival_seq", "source_file", parse_sale_date("sale_date").alias("sale_date")).where(
        F.col("sale_date").isNotNull()
    )
    running = max_before(dated, "arrival_seq", "sale_date", "newest_before")
    late = running.withColumn("days_late", F.datediff(F.to_date("newest_before"), F.to_date("sale_date")).cast("int"))
    return late.where(F.col("days_late") > max_days).select(
        "arrival_seq", "source_file", "sale_date", "newest_before", "days_late"
    )
