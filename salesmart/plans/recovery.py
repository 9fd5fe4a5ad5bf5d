"""Backfill of sales that earlier loads lost."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import FACT_COLUMNS
from salesmart.operators.cleaning import clean_rows, parse_fields, stage_code, tagged_groups
from salesmart.operators.keys import arrival_bitmaps, by_arrival
from salesmart.plans.load import LoadOptions, write_summary
from salesmart.sources.raw import scan_raw
from salesmart.sources.store import SalesStore


def recover_lost_sales(
    spark: SparkSession, raw: DataFrame, store: SalesStore, options: LoadOptions, date_formats: Sequence[str]
) -> DataFrame:
    """Insert delivered sales whose ids are not stored, whatever the checkpoint, and return them.

    `date_formats` are accepted besides those of `options.rules`. `lost_as` is 'rejected' for rows
    that cleaning drops without them, 'late' for rows that only the checkpoint kept out. Stored
    facts and the checkpoint stay as they are; the summary is rebuilt. A repeat finds nothing.
    """
    wider = replace(options.rules, date_formats=(*options.rules.date_formats, *date_formats))
    base = store.facts.version(spark)
    tagged = tagged_groups(raw, wider).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lost = store.facts.first_unstored(clean_rows(tagged), base).checkpoint()
    finally:
        tagged.unpersist()
    # The first of equal rows under the wider rules is so under the usual ones too, if those accept it at all.
    delivered = parse_fields(scan_raw(by_arrival(raw, arrival_bitmaps(lost))), options.rules)
    lost_as = F.when(stage_code(options.rules) == 0, "late").otherwise("rejected").alias("lost_as")
    found = lost.join(delivered.select("arrival_seq", "source_file", lost_as), "arrival_seq")
    found = found.select(*FACT_COLUMNS, "arrival_seq", "source_file", "lost_as").checkpoint()
    origin = found.withColumn("loaded_from", F.col("source_file")).withColumn("run_id", F.lit(options.run_key))
    stored = store.append_facts(origin, base, options.run_key)
    write_summary(spark, store, stored, options)
    return found.join(stored.select("transaction_id"), "transaction_id", "left_semi")
