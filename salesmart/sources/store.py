"""The job's persistent tables under one root folder.

| table | layout | write mode |
|---|---|---|
| facts | Parquet in versions (see `facts`), partitioned by year and month | append only new transaction ids |
| summary | Parquet | overwrite |
| summary_history | Parquet, partitioned by run_id and scope | dynamic partition overwrite, so a repeated run replaces its rows |
| summary_export | one CSV file with header | replaced as a whole |
| quality_log | CSV, header only in the first part | append one line per run |
| checkpoint | Parquet (written_at, mark_text) | append; the latest written_at is the mark |
| quarantine | Parquet, partitioned by run_id | dynamic partition overwrite |
| processed_files | Parquet (source_file, run_id) | append |

The root must be a folder every executor can reach (a shared file system or object store).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.config import (
    CHECKPOINT_SCHEMA,
    QUALITY_LOG_SCHEMA,
    SUMMARY_SCHEMA,
)
from salesmart.sources import files
from salesmart.sources.facts import FactTable, Version, rebalanced


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# Fields as other tools write them: quotes doubled, spaces kept, an empty label (quoted) apart from
# a missing one (nothing). The reader needs a name for the latter that no label can have.
_EXPORT_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_EXPORT_READ = {**_EXPORT_FORMAT, "multiLine": True, "nullValue": "\u0000", "emptyValue": ""}


@dataclass(frozen=True)
class SalesStore:
    """The job's tables below `root`; `id_buckets` is explained at `FactTable`."""

    root: str
    id_buckets: int = 16

    @property
    def facts(self) -> FactTable:
        return FactTable(f"{self.root}/sales_clean", self.id_buckets)

    @property
    def summary(self) -> str:
        return f"{self.root}/sales_summary"

    @property
    def summary_history(self) -> str:
        return f"{self.root}/sales_summary_history"

    @property
    def summary_export(self) -> str:
        return f"{self.root}/export/sales_summary_csv/sales_summary.csv"

    @property
    def quality_log(self) -> str:
        return f"{self.root}/data_quality_report"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint_state"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    # ---- facts -------------------------------------------------------------------------

    def read_facts(self, spark: SparkSession, version: Version | None = None) -> DataFrame:
        """Stored facts with the twelve fact columns; empty when nothing is stored yet."""
        return self.facts.read(spark, version)

    def append_facts(self, rows: DataFrame, base: Version | None = None, run_id: str | None = None, run_ids: Iterable[str] = ()) -> DataFrame:
        """Store facts with new ids; see `FactTable.append`."""
        return self.facts.append(rows, base, run_id, run_ids)

    # ---- summary -----------------------------------------------------------------------

    def read_summary(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.summary):
            return _empty(spark, SUMMARY_SCHEMA)
        return spark.read.schema(SUMMARY_SCHEMA).parquet(self.summary)

    def overwrite_summary(self, summary: DataFrame) -> None:
        summary.select(*SUMMARY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(self.summary)

    def read_summary_history(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            SUMMARY_SCHEMA.fields
            + [T.StructField("run_id", T.StringType()), T.StructField("scope", T.StringType())]
        )
        if not files.exists(spark, self.summary_history):
            return _empty(spark, schema)
        return spark.read.schema(schema).parquet(self.summary_history)

    def append_summary_history(self, rows: DataFrame) -> None:
        """Write rows carrying run_id and scope; the run's earlier rows for a scope are replaced."""
        (
            rebalanced(rows, "run_id", "scope")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id", "scope")
            .parquet(self.summary_history)
        )

    def export_summary_csv(self, rows: DataFrame) -> None:
        """Replace the one CSV file, with a header line; the summary is small (one row per day and label)."""
        files.write_single_csv(rows, self.summary_export, **_EXPORT_FORMAT)

    def read_summary_export(self, spark: SparkSession) -> DataFrame:
        """The exported summary with its types; empty when none has been exported."""
        if not files.exists(spark, self.summary_export):
            return _empty(spark, SUMMARY_SCHEMA)
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in SUMMARY_SCHEMA.fields])
        rows = spark.read.schema(text).options(**_EXPORT_READ).csv(self.summary_export)
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA.fields])

    # ---- quality log -------------------------------------------------------------------

    def read_quality_log(self, spark: SparkSession) -> DataFrame:
        """The quality log with its declared types; empty when no run has been logged."""
        if not files.exists(spark, self.quality_log):
            return _empty(spark, QUALITY_LOG_SCHEMA)
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in QUALITY_LOG_SCHEMA.fields])
        lines = spark.read.schema(text).option("header", False).csv(self.quality_log)
        return lines.where(F.col("log_line") != "log_line").select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in QUALITY_LOG_SCHEMA.fields]
        )

    def append_quality_row(self, spark: SparkSession, row: DataFrame) -> None:
        """Append a run's line, or those of several runs; the header is written only when the log is new."""
        new_log = not files.exists(spark, self.quality_log)
        out = row.select(
            *[
                F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss").alias(f.name)
                if f.name == "run_timestamp"
                else F.col(f.name)
                for f in QUALITY_LOG_SCHEMA.fields
            ]
        )
        out.coalesce(1).write.mode("append").option("header", new_log).csv(self.quality_log)

    # ---- checkpoint --------------------------------------------------------------------

    def read_checkpoints(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.checkpoint):
            return _empty(spark, CHECKPOINT_SCHEMA)
        return spark.read.schema(CHECKPOINT_SCHEMA).parquet(self.checkpoint).select(*CHECKPOINT_SCHEMA.fieldNames())

    def append_checkpoint(self, spark: SparkSession, written_at: dt.datetime, mark: dt.date, run_id: str | None = None) -> None:
        """Append a new mark, with the id of the run that completed; see `append_checkpoints`."""
        self.append_checkpoints(spark, [(written_at, mark, run_id)])

    def append_checkpoints(self, spark: SparkSession, entries: Sequence[tuple[dt.datetime, dt.date, str | None]]) -> None:
        """Append the marks of completed runs, in order; earlier marks stay, so a failed write cannot lose the state.

        The latest entry is the current mark, so an entry is stamped later than all before it
        even where the run's own time is earlier.
        """
        latest = self.read_checkpoints(spark).agg(F.max("written_at")).first()[0]
        rows = []
        for written_at, mark, run_id in entries:
            if latest is not None and written_at <= latest:
                written_at = latest + dt.timedelta(seconds=1)
            latest = written_at
            rows.append((written_at.strftime("%Y-%m-%d %H:%M:%S.%f"), mark.isoformat(), run_id))
        frame = spark.createDataFrame(rows, "written_at string, mark_text string, run_id string")
        frame = frame.select(F.col("written_at").cast("timestamp_ntz"), "mark_text", "run_id")
        frame.coalesce(1).write.mode("append").parquet(self.checkpoint)

    def completed_runs(self, spark: SparkSession) -> DataFrame:
        """Ids of the runs that wrote a checkpoint entry (entries from elsewhere carry none)."""
        if not files.exists(spark, self.checkpoint):
            return spark.createDataFrame([], "run_id string")
        schema = T.StructType(CHECKPOINT_SCHEMA.fields + [T.StructField("run_id", T.StringType())])
        rows = spark.read.schema(schema).parquet(self.checkpoint).where(F.col("run_id").isNotNull())
        return rows.select("run_id").distinct()

    # ---- quarantine ---------------------------------------------------------------

    def write_quarantine(self, rows: DataFrame, run_id: str | None = None) -> None:
        """Write a run's rejected rows in the place of its earlier ones; without `run_id`, the rows carry it."""
        (
            (rebalanced(rows, "run_id") if run_id is None else rows.withColumn("run_id", F.lit(run_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.quarantine)
        )

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine)

    # ---- processed files ---------------------------------------------------------------

    @property
    def processed_files(self) -> str:
        return f"{self.root}/processed_files"

    def read_processed_files(self, spark: SparkSession) -> DataFrame:
        """(source_file, run_id) for each file loaded by the ledger of files."""
        schema = "source_file string, run_id string"
        if not files.exists(spark, self.processed_files):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.processed_files)

    def append_processed_files(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.processed_files)
