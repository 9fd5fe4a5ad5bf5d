"""Streaming ingest of delivered rows with `foreachBatch`.

Delivered rows land as Parquet files in a folder and are read in arrival order, a few files
per micro-batch. Each handler writes what one micro-batch contributes into a partition keyed by
the batch id. Rewriting a partition replaces it, so when Spark replays a micro-batch after a
restart the outputs come out the same; the current results are aggregations over all
partitions, which is what `*_now` functions read.

The keyed fact insert keeps exactly-once behaviour in three idempotent steps per micro-batch:
stage the new rows for the batch (once: a staged batch is never recomputed, because after the
append the same rows would no longer look new), append those staged rows whose ids the fact
table still lacks, then record the batch's daily revenue from the staged rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.config import DEFAULT_RULES, RAW_SCHEMA, REQUIRED_COLUMNS, Rules
from salesmart.functions import parse_sale_date, timestamp_literal
from salesmart.operators.cleaning import (
    clean_rows,
    copy_groups,
    count_stages,
    parse_fields,
    rejected_rows,
    tag_stages,
)
from salesmart.operators.keys import arrival_bitmaps, by_arrival, content_hashes
from salesmart.operators.ordering import max_before
from salesmart.operators.summary import daily_revenue
from salesmart.sources.raw import scan_raw, spread_input
from salesmart.sources import files
from salesmart.sources.facts import rebalanced
from salesmart.sources.store import SalesStore

BASE_BATCH = -1
_SEEN_SCHEMA = "content bigint, content2 bigint, sale_month string"


@dataclass(frozen=True)
class StreamTables:
    """Per-micro-batch tables of the streaming jobs, below the store's root."""

    store: SalesStore

    def _path(self, name: str) -> str:
        return f"{self.store.root}/stream/{name}"

    @property
    def staged_facts(self) -> str:
        return self._path("staged_facts")

    @property
    def quarantine(self) -> str:
        return self._path("quarantine")

    @property
    def daily_deltas(self) -> str:
        return self._path("daily_revenue_deltas")

    @property
    def file_groups(self) -> str:
        return self._path("file_copy_groups")

    @property
    def seen_rows(self) -> str:
        return self._path("seen_row_hashes")

    @property
    def late_rows(self) -> str:
        return self._path("late_rows")

    @property
    def batch_max(self) -> str:
        return self._path("batch_max_sale_date")

    @staticmethod
    def part(table: str, batch_id: int) -> str:
        return f"{table}/batch_id={batch_id}"


def _write_part(rows: DataFrame, table: str, batch_id: int, *by: str) -> None:
    """Replace one batch's partition, itself parted by `by`; `_SUCCESS` marks it complete."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*by).parquet(StreamTables.part(table, batch_id))


def _complete(spark: SparkSession, table: str, batch_id: int) -> bool:
    return files.exists(spark, f"{StreamTables.part(table, batch_id)}/_SUCCESS")


def _read_parts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    if not files.exists(spark, table):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.schema(f"{schema}, batch_id int").parquet(table)


def read_deliveries_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered rows (arrival_seq, source_file and the nine text fields) as a stream."""
    return spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def run_stream(
    rows: DataFrame,
    handlers: Sequence[Callable[[DataFrame, int], None]],
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that passes every micro-batch to each handler in turn.

    Progress is kept in `checkpoint_location`; restarting with the same location resumes
    after the last completed micro-batch.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spread = spread_input(batch)
        # Reading the files again costs less than keeping their text, unless several handlers do it.
        if len(handlers) > 1 or spread is not batch:
            spread.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for handle in handlers:
                handle(spread, batch_id)
        finally:
            spread.unpersist()

    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---- keyed fact insert and daily revenue ----------------------------------------------------------


def _without_earlier_copies(groups: DataFrame, tables: StreamTables, batch_id: int) -> DataFrame:
    """Copy groups that no earlier micro-batch delivered, found by the hashes of their fields.

    Copies share their sale date, so only the months that occur in this micro-batch are read.
    """
    months = [r["sale_month"] for r in groups.select("sale_month").distinct().collect()]
    earlier = _read_parts(groups.sparkSession, tables.seen_rows, _SEEN_SCHEMA)
    earlier = earlier.where((F.col("batch_id") < batch_id) & F.col("sale_month").isin(months))
    repeated = groups.select("arrival_seq", "content", "content2").join(earlier, ["content", "content2"], "left_semi")
    return by_arrival(groups, arrival_bitmaps(repeated).checkpoint(), found=False)


def clean_ingest_handler(store: SalesStore, rules: Rules = DEFAULT_RULES) -> Callable[[DataFrame, int], None]:
    """Clean each micro-batch, insert unseen ids (earliest row wins) and keep daily revenue.

    A row equal to one delivered in an earlier micro-batch is a copy, as in batch cleaning: each batch records
    hashes of its rows, and a batch's rows are compared with those of the earlier batches before they are tagged.
    """
    tables = StreamTables(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not _complete(spark, tables.daily_deltas, BASE_BATCH):
            _write_part(daily_revenue(store.read_facts(spark)), tables.daily_deltas, BASE_BATCH)
        base = store.facts.version(spark)
        cleaned = _complete(spark, tables.staged_facts, batch_id)
        if not cleaned:
            month = F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit("none")).alias("sale_month")
            groups = copy_groups(parse_fields(scan_raw(batch)), rules=rules).select("*", month, *content_hashes(REQUIRED_COLUMNS))
            groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                tagged = tag_stages(_without_earlier_copies(groups, tables, batch_id), rules)
                seen = rebalanced(groups.select("content", "content2", "sale_month"), "sale_month")
                _write_part(seen, tables.seen_rows, batch_id, "sale_month")
                _write_part(rejected_rows(batch, tagged), tables.quarantine, batch_id)
                # Last: the staged facts mark the batch as cleaned, and a replay starts after them.
                _write_part(store.facts.first_unstored(clean_rows(tagged), base), tables.staged_facts, batch_id)
            finally:
                groups.unpersist()
        staged = spark.read.parquet(StreamTables.part(tables.staged_facts, batch_id))
        # A replay may have stored them already.
        store.append_facts(store.facts.unstored(staged, base) if cleaned else staged, base)
        _write_part(daily_revenue(staged), tables.daily_deltas, batch_id)

    return handle


def daily_revenue_now(spark: SparkSession, store: SalesStore) -> DataFrame:
    """Daily revenue of the fact table as the stream has kept it: sum of the per-batch deltas."""
    deltas = _read_parts(spark, StreamTables(store).daily_deltas, "sale_day date, revenue double")
    return deltas.groupBy("sale_day").agg(F.sum("revenue").alias("revenue"))


def stream_quarantine_now(spark: SparkSession, store: SalesStore) -> DataFrame:
    fields = ", ".join(f"{c} string" for c in ("source_file", *REQUIRED_COLUMNS, "drop_reason"))
    return _read_parts(spark, StreamTables(store).quarantine, f"arrival_seq bigint, {fields}")


# ---- per-file quality counters -------------------------------------------------------------------------


def file_counters_handler(store: SalesStore) -> Callable[[DataFrame, int], None]:
    """Record each micro-batch's copy groups per delivered file."""
    tables = StreamTables(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        groups = copy_groups(parse_fields(scan_raw(batch)), within=("source_file",))
        _write_part(groups.drop("_stage"), tables.file_groups, batch_id)

    return handle


def file_counters_now(spark: SparkSession, store: SalesStore, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each file's seven counters over everything streamed so far: copy groups of all batches
    are merged (a file's copies may arrive in different micro-batches), then tagged and counted."""
    parts = spark.read.option("basePath", StreamTables(store).file_groups).parquet(
        f"{StreamTables(store).file_groups}/batch_id=*"
    )
    merged = parts.groupBy("source_file", *REQUIRED_COLUMNS).agg(
        F.min("arrival_seq").alias("arrival_seq"), F.sum("copies").alias("copies")
    )
    return count_stages(tag_stages(merged, rules), by=("source_file",))


# ---- late-row monitor ------------------------------------------------------------------------------------


def late_rows_handler(store: SalesStore, max_days: int = 7) -> Callable[[DataFrame, int], None]:
    """Flag rows whose sale date is more than `max_days` before the newest date seen earlier.

    The newest date of earlier micro-batches is one value per batch; inside a batch the running
    maximum comes from `max_before`, which splits the batch into ranges of arrival_seq.
    """
    tables = StreamTables(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = scan_raw(batch).select(
            "arrival_seq", "source_file", parse_sale_date("sale_date").alias("sale_date")
        ).where(F.col("sale_date").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            earlier = _read_parts(spark, tables.batch_max, "newest timestamp_ntz").where(F.col("batch_id") < batch_id)
            seen = earlier.agg(F.max("newest")).first()[0]
            running = max_before(dated, "arrival_seq", "sale_date", "_newest_inside")
            newest = F.greatest(F.col("_newest_inside"), timestamp_literal(seen)) if seen else F.col("_newest_inside")
            flagged = running.withColumn("newest_before", newest).withColumn(
                "days_late", F.datediff(F.to_date("newest_before"), F.to_date("sale_date")).cast("int")
            )
            _write_part(
                flagged.where(F.col("days_late") > max_days).select(
                    "arrival_seq", "source_file", "sale_date", "newest_before", "days_late"
                ),
                tables.late_rows,
                batch_id,
            )
            _write_part(dated.agg(F.max("sale_date").alias("newest")), tables.batch_max, batch_id)
        finally:
            dated.unpersist()

    return handle


def late_rows_now(spark: SparkSession, store: SalesStore) -> DataFrame:
    schema = "arrival_seq bigint, source_file string, sale_date timestamp_ntz, newest_before timestamp_ntz, days_late int"
    return _read_parts(spark, StreamTables(store).late_rows, schema).drop("batch_id")
