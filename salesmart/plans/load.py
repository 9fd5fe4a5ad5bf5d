"""The scheduled incremental load.

One run: check the delivery, clean it once (copy groups tagged by stage), count the drops,
select the clean rows after the date checkpoint, insert unseen transaction ids, rebuild the
summary from all stored facts, append the batch and cumulative summaries to the history, export
the summary CSV, append the quality line, and only then advance the checkpoint.

Failure safety: the rows to insert are compared with one version of the fact table, whose files never
change, and become visible together. A retry after a failure inserts nothing twice (stored ids win),
rewrites its own history partitions, and the mark moves only after every other write.

Loads may overlap. Each reads the facts and the mark when it starts; ids that another load has stored
meanwhile stay as that one stored them, and the summary is rebuilt until it covers the latest facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.config import DEFAULT_RULES, FACT_COLUMNS, QUALITY_COUNTERS, Rules
from salesmart.operators.checkpoint import after_mark, read_mark
from salesmart.operators.cleaning import clean_rows, dropped_total, rejected_rows, stage_counts, tagged_groups
from salesmart.functions import midnight_of
from salesmart.operators.runlog import quality_row, quality_rows
from salesmart.operators.summary import build_summary, refresh_summary, summaries_by_run, summary_export_rows
from salesmart.sources.facts import Version
from salesmart.sources.raw import DeliveryMissingError, EmptyDeliveryError, require_columns
from salesmart.sources.store import SalesStore

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("records_in_batch", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("latest_date", T.DateType()),
        T.StructField("rows_skipped_late", T.LongType()),
    ]
    + [T.StructField(c, T.LongType()) for c in QUALITY_COUNTERS]
    + [T.StructField("run_timestamp", T.TimestampNTZType())]
)

# Write steps, in order; a step callback hears each name after its write succeeded.
STEPS = ("quarantine", "facts", "summary", "history", "export", "quality_log", "checkpoint")

_FROM_STORE = object()


class NoCleanRowsError(ValueError):
    """No delivered row survived cleaning; the run stops before writing anything."""


@dataclass(frozen=True)
class LoadOptions:
    run_timestamp: dt.datetime
    as_of: dt.date | None = None
    rules: Rules = DEFAULT_RULES
    run_id: str | None = None
    write_quarantine: bool = True
    # The name of the one delivered file, where that is known; it saves looking up each row's file.
    source_file: str | None = None
    # "rebuild": summarise all stored facts. "refresh": previous summary plus this run's inserted
    # rows, when the store shows the previous summary covers exactly the facts stored before this
    # run (else a rebuild).
    summary_mode: str = "rebuild"

    @property
    def summary_date(self) -> dt.date:
        return self.as_of or self.run_timestamp.date()

    @property
    def run_key(self) -> str:
        return self.run_id or self.run_timestamp.strftime("%Y%m%dT%H%M%S")


@dataclass(frozen=True)
class RunResult:
    records_in_batch: int
    rows_inserted: int
    latest_date: dt.date | None
    rows_skipped_late: int
    counters: dict
    run_timestamp: dt.datetime
    run_id: str | None = None
    source_file: str | None = None
    # The state that the run started from: the fact table's version and the date mark.
    version_before: int = 0
    mark_before: dt.date | None = None
    # A version that holds the facts of all runs loaded together with this one; 0 where it was loaded alone.
    version_after: int = 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (
            self.records_in_batch,
            self.rows_inserted,
            self.latest_date,
            self.rows_skipped_late,
            *[int(self.counters[c]) for c in QUALITY_COUNTERS],
            self.run_timestamp,
        )
        return spark.createDataFrame([row], RESULT_SCHEMA)


def check_delivery(raw: DataFrame | None, rows: bool = True) -> None:
    """Raise when the delivery is absent, lacks required columns or (with `rows`) has no rows."""
    if raw is None:
        raise DeliveryMissingError("No delivery to load")
    require_columns(raw)
    if rows and raw.isEmpty():
        raise EmptyDeliveryError("The delivery has no rows")


def run_incremental_load(
    spark: SparkSession,
    raw: DataFrame | None,
    store: SalesStore,
    options: LoadOptions,
    mark=_FROM_STORE,
    on_step: Callable[[str], None] | None = None,
) -> RunResult:
    """Run one load of `raw` (delivered rows as text with arrival_seq and source_file).

    `mark` overrides the stored checkpoint (a date, or None for no mark). `on_step` is called
    with each write step's name once that write has succeeded.
    """
    notify = on_step or (lambda _step: None)
    check_delivery(raw, rows=False)
    base = store.facts.version(spark)
    if mark is _FROM_STORE:
        mark = read_mark(store.read_checkpoints(spark))
    started = (options.run_key, options.source_file, base.number, mark)
    tagged = tagged_groups(raw, options.rules).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        figures = run_figures(tagged, mark)
        counters = {c: int(figures[c]) for c in QUALITY_COUNTERS}
        if counters["total_rows_input"] == 0:
            raise EmptyDeliveryError("The delivery has no rows")
        if counters["rows_output_clean"] == 0:
            raise NoCleanRowsError("Every delivered row was rejected")
        records, latest = int(figures["records_in_batch"]), figures["latest_sale"]
        skipped = counters["rows_output_clean"] - records
        batch = after_mark(clean_rows(tagged), mark)

        if options.write_quarantine:
            store.write_quarantine(rejected_rows(raw, tagged), options.run_key)
            notify("quarantine")

        if records == 0:
            _append_quality(spark, store, counters, options)
            notify("quality_log")
            return RunResult(0, 0, mark, skipped, counters, options.run_timestamp, *started)

        new_facts = store.facts.first_unstored(batch, base)
        stored = store.append_facts(with_source_file(new_facts, raw, options), base, options.run_key)
        inserted = stored.count()
        notify("facts")

        cumulative = write_summary(spark, store, stored, options)
        notify("summary")

        batch_summary = build_summary(batch, options.summary_date, options.run_timestamp)
        history = batch_summary.withColumn("scope", F.lit("batch")).unionByName(
            cumulative.withColumn("scope", F.lit("cumulative"))
        ).withColumn("run_id", F.lit(options.run_key))
        store.append_summary_history(history)
        notify("history")

        export = summary_export_rows(cumulative).coalesce(1).sortWithinPartitions("export_rank").drop("export_rank")
        store.export_summary_csv(export)
        notify("export")

        _append_quality(spark, store, counters, options)
        notify("quality_log")

        new_mark = latest.date()
        store.append_checkpoint(spark, options.run_timestamp, new_mark, options.run_key)
        notify("checkpoint")
        return RunResult(records, inserted, new_mark, skipped, counters, options.run_timestamp, *started)
    finally:
        tagged.unpersist()


def with_source_file(facts: DataFrame, raw: DataFrame, options: LoadOptions) -> DataFrame:
    """Facts to insert with where they came from: loaded_from and run_id beside their arrival_seq."""
    facts = facts.withColumn("run_id", F.lit(options.run_key))
    if options.source_file is not None:
        return facts.withColumn("loaded_from", F.lit(options.source_file))
    # One row for each file: the rows of a file arrive one after the other, so its range of numbers tells them.
    number = F.col("arrival_seq").cast("bigint")
    ranges = raw.groupBy(F.col("source_file").alias("loaded_from")).agg(
        F.min(number).alias("_first"), F.max(number).alias("_last"), F.count(F.lit(1)).alias("_rows"), F.count(number).alias("_numbered")
    ).checkpoint()
    known = sorted(ranges.drop("loaded_from").collect(), key=lambda r: (r["_first"] is not None, r["_first"]))
    apart = all(a["_last"] < b["_first"] for a, b in zip(known, known[1:])) if all(r["_rows"] == r["_numbered"] <= r["_last"] - r["_first"] + 1 for r in known) else False
    if not apart:
        return facts.join(raw.select("arrival_seq", F.col("source_file").alias("loaded_from")), "arrival_seq")
    blocks = ranges.select("loaded_from", "_first", "_last", F.explode(F.sequence(F.shiftright("_first", 15), F.shiftright("_last", 15))).alias("_block"))
    within = facts.withColumn("_block", F.shiftright("arrival_seq", 15)).join(F.broadcast(blocks), "_block")
    return within.where(F.col("arrival_seq").between(F.col("_first"), F.col("_last"))).drop("_block", "_first", "_last")


def summary_is_current(spark: SparkSession, store: SalesStore, run_key: str) -> bool:
    """True when the stored summary covers exactly the facts stored before the current run.

    The summary was written by the run that also wrote the latest checkpoint entry, and every
    run that stored facts (other than the current one) completed, i.e. wrote a checkpoint entry.
    An interrupted run leaves facts without a checkpoint entry, which forces a rebuild.
    """
    summary = store.read_summary(spark)
    checkpoints = store.read_checkpoints(spark)
    stamps = summary.agg(F.min("run_timestamp").alias("lo"), F.max("run_timestamp").alias("hi")).first()
    latest_mark = checkpoints.agg(F.max("written_at")).first()[0]
    if stamps["hi"] is None or stamps["lo"] != stamps["hi"] or stamps["hi"] != latest_mark:
        return False
    loads = {c.run_id for c in store.facts.version(spark).commits} - {None, run_key}
    # One id for each run of the job.
    return loads <= {r["run_id"] for r in store.completed_runs(spark).collect()}


def write_summary(spark: SparkSession, store: SalesStore, new_facts: DataFrame | None, options: LoadOptions) -> DataFrame:
    """Bring the stored summary in line with the latest facts, of which `new_facts` are new, and return it.

    It is refreshed from the previous one when that is allowed and current, else rebuilt from all
    stored facts. If another load stored facts meanwhile, it is rebuilt with them.
    """
    version = store.facts.version(spark)
    if new_facts is not None and options.summary_mode == "refresh" and summary_is_current(spark, store, options.run_key):
        previous = store.read_summary(spark).checkpoint()
        cumulative = refresh_summary(previous, new_facts, options.summary_date, options.run_timestamp).checkpoint()
    else:
        cumulative = build_summary(store.read_facts(spark, version), options.summary_date, options.run_timestamp).checkpoint()
    while True:
        store.overwrite_summary(cumulative)
        latest = store.facts.version(spark)
        if latest.number == version.number:
            return cumulative
        version = latest
        cumulative = build_summary(store.read_facts(spark, version), options.summary_date, options.run_timestamp).checkpoint()


def run_figures(tagged: DataFrame, mark: dt.date | None) -> dict:
    """One aggregation over the tagged copy groups: the seven counters, the batch size and its
    latest sale."""
    clean = F.col("drop_reason").isNull()
    in_batch = clean if mark is None else clean & (F.col("sale_date") > midnight_of(mark))
    row = tagged.agg(
        *stage_counts(),
        F.count_if(in_batch).alias("records_in_batch"),
        F.max(F.when(in_batch, F.col("sale_date"))).alias("latest_sale"),
    ).select("*", dropped_total()).first()
    return row.asDict()


def _append_quality(spark: SparkSession, store: SalesStore, counters: dict, options: LoadOptions) -> None:
    row = spark.createDataFrame([tuple(int(counters[c]) for c in QUALITY_COUNTERS)], ", ".join(f"{c} bigint" for c in QUALITY_COUNTERS))
    store.append_quality_row(spark, quality_row(row, store.read_quality_log(spark), options.run_timestamp))


def delivery_order(raw: DataFrame) -> list[str]:
    """Delivered file names in order of their first arrival_seq (one row per file)."""
    firsts = raw.groupBy("source_file").agg(F.min("arrival_seq").alias("_first")).orderBy("_first")
    return [r["source_file"] for r in firsts.collect()]


def replay_deliveries(
    spark: SparkSession,
    raw: DataFrame,
    store: SalesStore,
    first_run: dt.datetime,
    run_interval: dt.timedelta = dt.timedelta(hours=1),
    rules: Rules = DEFAULT_RULES,
    mark=_FROM_STORE,
) -> list[RunResult]:
    """Load each delivered file in a run of its own, in delivery order, carrying state between runs.

    The store ends up as after one `run_incremental_load` per file: cleaning, copies and counters are per
    file, and every run leaves its own facts, quarantine, history, quality line and checkpoint entry. A
    file without clean rows stops the replay with NoCleanRowsError once the files before it are loaded.
    `mark` overrides the stored checkpoint for the first run.

    All files are loaded together, since few figures pass from run to run. A run's mark is the latest clean
    sale date of the files before it, and an id belongs to the first run that selects it. Facts become
    visible together and checkpoint entries come last, so that a replay can be repeated after a failure.
    """
    check_delivery(raw, rows=False)
    base = store.facts.version(spark)
    if mark is _FROM_STORE:
        mark = read_mark(store.read_checkpoints(spark))
    tagged = tagged_groups(raw, rules, within=("source_file",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        latest = F.max(F.when(F.col("drop_reason").isNull(), F.col("sale_date"))).alias("latest_sale")
        # One row for each file.
        figures = tagged.groupBy("source_file").agg(*stage_counts(), F.min("arrival_seq").alias("first"), latest).select("*", dropped_total())
        runs: list[RunResult] = []
        unclean = False
        for i, row in enumerate(sorted(figures.collect(), key=lambda r: r["first"])):
            unclean = row["rows_output_clean"] == 0
            if unclean:
                break
            at, counters = first_run + i * run_interval, {c: int(row[c]) for c in QUALITY_COUNTERS}
            day = row["latest_sale"].date()
            after = day if mark is None else max(mark, day)
            runs.append(RunResult(0, 0, after, 0, counters, at, f"{at:%Y%m%dT%H%M%S}-{i:05d}", row["source_file"], base.number, mark))
            mark = after
        if runs:
            runs = _load_together(spark, raw, tagged, store, base, runs)
        if unclean:
            raise NoCleanRowsError("Every delivered row was rejected")
        return runs
    finally:
        tagged.unpersist()


def _load_together(spark: SparkSession, raw: DataFrame, tagged: DataFrame, store: SalesStore, base: Version, runs: list[RunResult]) -> list[RunResult]:
    """Do the writes of `runs`, whose marks and counters are known, and return them with the rows they loaded."""
    known = [(r.source_file, i, r.run_id, f"{r.run_timestamp:%Y-%m-%d %H:%M:%S.%f}", r.mark_before) for i, r in enumerate(runs, 1)]
    numbered = spark.createDataFrame(known, "source_file string, run_number int, run_id string, run_timestamp string, mark date")
    numbered = numbered.withColumn("run_timestamp", F.col("run_timestamp").cast("timestamp_ntz"))
    of_file = F.broadcast(numbered.select("source_file", "run_number", "run_id", "mark"))
    rejected = rejected_rows(raw, tagged).join(F.broadcast(numbered.select("source_file", "run_id")), "source_file")
    store.write_quarantine(rejected)

    newer = F.col("mark").isNull() | (F.col("sale_date") > F.col("mark").cast("timestamp_ntz"))
    batch = clean_rows(tagged.join(of_file, "source_file").where(newer), keep=("source_file", "run_number", "run_id"))
    batch = batch.withColumnRenamed("source_file", "loaded_from").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = {r["run_number"]: r["count"] for r in batch.groupBy("run_number").count().collect()}
        firsts = store.facts.first_unstored(batch.withColumn("_place", F.struct("run_number", "arrival_seq")), base, order="_place")
        stored = store.append_facts(firsts, base, run_ids=[r.run_id for r in runs])
        after = store.facts.version(spark).number
        inserted = {r["run_id"]: r["count"] for r in stored.groupBy("run_id").count().collect()}
        done = [
            replace(r, records_in_batch=n, rows_inserted=inserted.get(r.run_id, 0), rows_skipped_late=r.counters["rows_output_clean"] - n, version_after=after)
            for r, n in ((r, records.get(i, 0)) for i, r in enumerate(runs, 1))
        ]
        publishing = [r for r in done if r.records_in_batch]
        if publishing:
            cumulative = write_summary(spark, store, None, LoadOptions(run_timestamp=publishing[-1].run_timestamp))
            own = stored.join(F.broadcast(numbered.select("run_id", "run_number")), "run_id")
            published = numbered.where(F.col("run_number").isin([*records])).select("run_number", "run_id", "run_timestamp")
            store.append_summary_history(summaries_by_run(store.read_facts(spark, base), batch, own, published))
            store.export_summary_csv(summary_export_rows(cumulative).coalesce(1).sortWithinPartitions("export_rank").drop("export_rank"))
    finally:
        batch.unpersist()
    store.append_quality_row(spark, quality_rows([(r.counters, r.run_timestamp) for r in done], store.read_quality_log(spark)))
    if publishing:
        store.append_checkpoints(spark, [(r.run_timestamp, r.latest_date, r.run_id) for r in publishing])
    return done


def facts_with_origin(spark: SparkSession, store: SalesStore) -> DataFrame:
    """Stored facts with loaded_from: the delivered file whose run inserted the row (NULL for
    rows that no delivery brought)."""
    return store.facts.read(spark, origin=True).select(*FACT_COLUMNS, "loaded_from")


def fact_load_origin(spark: SparkSession, store: SalesStore, results: list[RunResult]) -> DataFrame:
    """For each stored fact the delivered file and row it came from and the number of its run.

    `results` are the runs of a replay in order. Rows that no run inserted have NULLs.
    """
    runs = spark.createDataFrame([(r.run_id, i) for i, r in enumerate(results, 1)], "run_id string, run_number int")
    # One row for each run of the replay.
    facts = store.facts.read(spark, origin=True).join(F.broadcast(runs), "run_id", "left")
    return facts.select("transaction_id", "loaded_from", "arrival_seq", "run_number")
