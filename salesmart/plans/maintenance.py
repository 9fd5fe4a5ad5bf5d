"""Changes to the stored facts beside the scheduled load: corrections, withdrawn deliveries, compaction,
and loading by a ledger of files.

Each one reads a version of the fact table, publishes the changed table as the next version, and brings
the summary in line. The scheduled load's own rules stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_RULES, FACT_COLUMNS, Rules
from salesmart.functions import midnight_of
from salesmart.operators.cleaning import clean_rows, copy_groups, parse_fields, stage_code, standardise, tag_stages, tagged_groups
from salesmart.operators.keys import VERSION_COLUMNS, arrival_bitmaps, by_arrival, content_hashes, earliest_per_key
from salesmart.plans.load import LoadOptions, RunResult, replay_deliveries, write_summary
from salesmart.sources.facts import ORIGIN, rebalanced
from salesmart.sources.raw import scan_raw
from salesmart.sources.store import SalesStore

FILE_BYTES = 128 << 20


def _month_of(rows: DataFrame) -> set[str]:
    """The years and months of some facts, as '2024-01'."""
    return {f"{r['year']:04}-{r['month']:02}" for r in rows.select("year", "month").distinct().collect()}


# ---- corrections -------------------------------------------------------------------------


def latest_versions(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The clean version of each delivered transaction that arrived last, as facts with its `arrival_seq`.

    A copy counts as an arrival of the version it repeats.
    """
    groups = copy_groups(parse_fields(scan_raw(raw), rules), rules=rules, last=True)
    clean = clean_rows(tag_stages(groups, rules), keep=("last_seq",)).drop("arrival_seq")
    return earliest_per_key(clean.withColumn("_latest_first", -F.col("last_seq")), order="_latest_first").select(*FACT_COLUMNS, F.col("last_seq").alias("arrival_seq"))


def _outdated(raw: DataFrame, stored: DataFrame, rules: Rules) -> DataFrame:
    """The `stored` rows (with content) that differ from the latest delivered version, and that one's `arrival_seq`.

    Only ids, numbers and hashes are shuffled. Rows that are not clean are left out by their missing number,
    since a filter would parse every field again.
    """
    typed = parse_fields(scan_raw(raw), rules).withColumn("clean", stage_code(rules) == 0)
    delivered = standardise(typed, keep=("clean",), clean=F.col("clean"))
    number = F.when(F.col("clean"), F.col("arrival_seq"))
    numbered = delivered.select("transaction_id", number.alias("arrival_seq"), *content_hashes(VERSION_COLUMNS))
    latest = numbered.groupBy("transaction_id").agg(
        F.max("arrival_seq").alias("arrival_seq"), *[F.max_by(c, "arrival_seq").alias(f"new_{c}") for c in ("content", "content2")]
    )
    differs = (F.col("content") != F.col("new_content")) | (F.col("content2") != F.col("new_content2"))
    return latest.where("arrival_seq is not null").join(stored, "transaction_id").where(differs)


def correct_facts(spark: SparkSession, raw: DataFrame, store: SalesStore, options: LoadOptions) -> DataFrame:
    """Bring stored facts up to the latest delivered version of their transaction and return the changed ones.

    The result has the twelve fact columns and `arrival_seq`, the delivered row that the values are from; the
    fact table keeps it as `corrected_from`. Delivered ids that are not stored stay out. Only months that held
    a changed fact are written again, each row where it is read: whole rows are not shuffled for it.
    """
    table, rules = store.facts, options.rules
    base = table.version(spark)
    if not base.commits:
        return latest_versions(raw, rules).limit(0)
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    stored = table.read_files(spark, base).select("transaction_id", "year", "month", *place, *content_hashes(VERSION_COLUMNS))
    outdated = _outdated(raw, stored, rules).select("transaction_id", "arrival_seq", "year", "month", "file", "row").checkpoint()
    newer = parse_fields(scan_raw(by_arrival(raw, arrival_bitmaps(outdated))), rules)
    changed = standardise(newer).select(*FACT_COLUMNS, "arrival_seq").checkpoint()
    if changed.count() != outdated.count():
        # Some delivered rows share their number.
        changed = latest_versions(raw, rules).join(outdated.select("transaction_id"), "transaction_id", "left_semi").select(*FACT_COLUMNS, "arrival_seq").checkpoint()
    months = _month_of(outdated)
    if months:
        affected = table.read_files(spark, base, months).select(*FACT_COLUMNS, *ORIGIN.fieldNames(), *place)
        marks = arrival_bitmaps(outdated, "row", within=("file",)).checkpoint()
        kept, old = (by_arrival(affected, marks, found, "row", within=("file",)).drop("file", "row") for found in (False, True))
        origin = old.select("transaction_id", *ORIGIN.fieldNames()).drop("corrected_from")
        corrected = changed.withColumnRenamed("arrival_seq", "corrected_from").join(origin, "transaction_id")
        table.replace_months(spark, base, months, kept.unionByName(rebalanced(corrected, "year", "month")), by=None)
        write_summary(spark, store, None, options)
    return changed


# ---- withdrawal --------------------------------------------------------------------------


def withdraw_delivery(
    spark: SparkSession, raw: DataFrame, store: SalesStore, runs: Sequence[RunResult], name: str, options: LoadOptions
) -> list[RunResult]:
    """Take one delivered file out of the facts as if it had never arrived; return the runs that remain.

    `runs` are those that loaded the files of `raw`, in order, each from one file, with nothing else stored
    since. The fact table goes back to its version before the file's run, and the later files load again:
    the withdrawn file may have kept out their rows, by its ids or by the date mark it left.
    """
    at = next(i for i, run in enumerate(runs) if run.source_file == name)
    first = runs[at]
    before, together = (store.facts.version(spark, n) for n in (first.version_before, first.version_after or first.version_before))
    store.facts.restore(spark, before, together, [r.run_id for r in runs[:at]])
    # One row for each file.
    later = raw.join(F.broadcast(spark.createDataFrame([(r.source_file,) for r in runs[at + 1 :]], "source_file string")), "source_file", "left_semi")
    again = replay_deliveries(spark, later, store, options.run_timestamp, rules=options.rules, mark=first.mark_before) if at + 1 < len(runs) else []
    mark = again[-1].latest_date if again else first.mark_before
    end = again[-1].run_timestamp if again else options.run_timestamp
    if mark is not None:
        store.append_checkpoint(spark, end, mark)
    write_summary(spark, store, None, LoadOptions(run_timestamp=end, as_of=options.as_of))
    return [*runs[:at], *again]


# ---- compaction --------------------------------------------------------------------------


def month_files(facts: DataFrame) -> DataFrame:
    """(year, month, path, bytes, facts, revenue) for each data file of facts read from a fact table."""
    by_file = facts.groupBy("year", "month", F.col("_metadata.file_path").alias("path"))
    return by_file.agg(F.max("_metadata.file_size").alias("bytes"), F.count("*").alias("facts"), F.sum("total_amount").alias("revenue"))


def compact_facts(spark: SparkSession, store: SalesStore, file_bytes: int = FILE_BYTES) -> set[str]:
    """Merge the small files of each month and return the months written again.

    A month is written again if more than one of its files is smaller than `file_bytes`. It gets one file, or
    as many as leave each half as large again as that. Readers keep the version they started with; the
    next one shows the merged files.
    """
    table = store.facts
    base = table.version(spark)
    if not base.commits:
        return set()
    sizes = month_files(table.read_files(spark, base)).groupBy("year", "month").agg(F.count_if(F.col("bytes") < file_bytes).alias("small"), F.sum("bytes").alias("bytes"))
    # One row for each month.
    crowded = {f"{r['year']:04}-{r['month']:02}": max(1, int(r["bytes"] / (1.5 * file_bytes))) for r in sizes.where("small > 1").collect()}
    if crowded:
        rows = table.read(spark, base, set(crowded), origin=True)
        parts = spark.createDataFrame([(int(m[:-3]), int(m[-2:]), n) for m, n in crowded.items()], "year int, month int, parts int")
        share = F.pmod(F.xxhash64("transaction_id"), F.col("parts")).alias("share")
        table.replace_months(spark, base, set(crowded), rows.join(F.broadcast(parts), ["year", "month"]).withColumn("share", share), by=("year", "month", "share"))
    return set(crowded)


# ---- loading by file ---------------------------------------------------------------------


def load_new_files(spark: SparkSession, raw: DataFrame, store: SalesStore, options: LoadOptions, mark: dt.date | None = None) -> DataFrame:
    """Load the delivered files that the ledger of processed files does not name, whatever their dates.

    One row per file: source_file, clean_rows, rows_inserted, late_inserted (facts that a load by `mark`
    would have skipped) and latest_sale. Each file is cleaned on its own. A file enters the ledger after its
    facts are stored, so an interrupted run is repeated without harm.
    """
    base = store.facts.version(spark)
    fresh = raw.join(store.read_processed_files(spark).select("source_file"), "source_file", "left_anti")
    tagged = tagged_groups(fresh, options.rules, within=("source_file",))
    clean = clean_rows(tagged, keep=("source_file",)).withColumnRenamed("source_file", "loaded_from").withColumn("run_id", F.lit(options.run_key)).checkpoint()
    stored = store.append_facts(store.facts.first_unstored(clean, base), base, options.run_key)
    late = F.lit(False) if mark is None else F.col("sale_date") <= midnight_of(mark)
    names = fresh.select("source_file").distinct()
    cleaned = clean.groupBy(F.col("loaded_from").alias("source_file")).agg(F.count("*").alias("clean_rows"), F.max("sale_date").alias("latest_sale"))
    inserted = stored.groupBy(F.col("loaded_from").alias("source_file")).agg(F.count("*").alias("rows_inserted"), F.count_if(late).alias("late_inserted"))
    counts = names.join(cleaned, "source_file", "left").join(inserted, "source_file", "left")
    found = counts.select("source_file", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("clean_rows", "rows_inserted", "late_inserted")], "latest_sale").checkpoint()
    write_summary(spark, store, stored, options)
    store.append_processed_files(found.select("source_file", F.lit(options.run_key).alias("run_id")))
    return found
