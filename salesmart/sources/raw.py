"""Delivered sales rows: CSV files read as text, bound by header name.

A delivered row keeps every field as text. `scan_raw` turns the missing-value tokens into
NULL and selects the nine required fields by name, so extra or reordered columns do no harm.
Each row carries `arrival_seq`, its position over all delivered files, and `source_file`.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.config import REQUIRED_COLUMNS
from salesmart.functions import missing_to_null
from salesmart.sources.quoted import read_quoted_csv


class MissingColumnsError(ValueError):
    """A delivery lacks required columns; the message names every absent one."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"Missing required columns: {', '.join(self.missing)}")


class DeliveryMissingError(FileNotFoundError):
    """The delivered input does not exist."""


class EmptyDeliveryError(ValueError):
    """The delivered input has no data rows."""


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from the frame, compared exactly (case matters), in given order."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)


# Most partitions a small input is spread over; inputs with at least this many splits (about
# 8 GB of 128 MB splits) keep their own partitioning.
SPREAD_PARTITIONS = 64


def spread_input(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread an input whose splits would leave more than half of the session's task slots idle.

    A small delivery can sit in one file split (one Parquet row group), which would run all
    parsing and map-side aggregation in a single task. It is spread over as many partitions as
    there are task slots, at most SPREAD_PARTITIONS; larger inputs already have enough splits
    and are returned as they are. Spark sorts rows before a round-robin repartition, so a
    retried task gets the same rows.

    The splits are counted in `scan`, the plain scan that `df` reads, or in `df` where it is one
    itself: counting behind a join would run it.
    """
    target = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    if 2 * (df if scan is None else scan).rdd.getNumPartitions() <= target:
        return df.repartition(target)
    return df


def scan_raw(df: DataFrame) -> DataFrame:
    """Delivered rows with missing-value tokens as NULL: arrival_seq, source_file, nine fields.

    Other text, including other case and surrounding spaces, is kept byte for byte.
    """
    require_columns(df)
    for name in ("arrival_seq", "source_file"):
        if name not in df.columns:
            raise MissingColumnsError([name])
    return df.select(
        F.col("arrival_seq").cast("bigint").alias("arrival_seq"),
        F.col("source_file").cast("string").alias("source_file"),
        *[missing_to_null(F.col(c).cast("string")).alias(c) for c in REQUIRED_COLUMNS],
    )


# Files whose header is read at the same time.
HEADER_READERS = 32


def _header_line(spark: SparkSession, path: str) -> str:
    """First line of a file, read through Hadoop's file system so any cluster store works."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def read_delivery_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Read delivered CSV files with a header line, every field as text, bound by header name.

    Spark's CSV reader applies the first file's header to every file by position, so files are
    grouped by their header line (one short read per file) and each group is read on its own;
    the groups are combined by column name.

    `arrival_seq` numbers the lines over all files from 1: files in path order, lines in file
    order. Splits of large files are read in parallel; the position of a line is its offset
    inside its split plus the line counts of all earlier splits (a table with one row per
    split), so no step gathers the data in one task. `multi_line` allows quoted line breaks;
    large files are still read in parallel, see `quoted`.
    """
    groups = _files_by_header(spark, [paths] if isinstance(paths, str) else list(paths))
    if multi_line:
        return _numbered_over_files(read_quoted_csv(spark, groups))
    return _read_plain_csv(spark, groups)


def _files_by_header(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """All files below the paths, grouped by their header line."""
    try:
        files = sorted(spark.read.text(paths).inputFiles())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise DeliveryMissingError(f"No such delivery: {', '.join(paths)}") from exc
        raise
    if not files:
        raise DeliveryMissingError(f"No such delivery: {', '.join(paths)}")
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        for f, header in zip(files, readers.map(lambda f: _header_line(spark, f), files), strict=True):
            groups.setdefault(header, []).append(f)
    return groups


def _numbered_over_files(rows: DataFrame) -> DataFrame:
    """Records numbered per file, with `arrival_seq` over all files in path order in that number's place."""
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    sizes = rows.groupBy("source_file").agg(F.max("record_number").alias("_last"))
    sizes = sizes.select("source_file", F.coalesce(F.sum("_last").over(before), F.lit(0)).alias("_before"))
    fields = [F.col(f"`{c}`") for c in rows.columns if c not in ("source_file", "record_number")]
    return rows.join(F.broadcast(sizes), "source_file").select((F.col("record_number") + F.col("_before")).alias("arrival_seq"), "source_file", *fields)


def read_quoted_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Delivered CSV files with quoted line breaks: source_file, record_number and the nine fields.

    Missing-value tokens are NULL, all other text is kept character for character.
    """
    rows = read_quoted_csv(spark, _files_by_header(spark, [paths] if isinstance(paths, str) else list(paths)))
    require_columns(rows)
    return rows.select("source_file", "record_number", *[missing_to_null(F.col(c)).alias(c) for c in REQUIRED_COLUMNS])


def _read_plain_csv(spark: SparkSession, groups: dict[str, list[str]]) -> DataFrame:
    reader = spark.read.options(header=True, escape='"', inferSchema=False, mode="PERMISSIVE")
    located = None
    for group_files in groups.values():
        rows = reader.csv(group_files)
        part = rows.select(
            *[F.col(f"`{c}`") for c in rows.columns],
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
        )
        located = part if located is None else located.unionByName(part, allowMissingColumns=True)
    fields = [c for c in located.columns if c not in ("source_file", "_split", "_row")]
    # One row per split: its first row id and size. Splits hold 128 MB or a whole file, so even
    # 100 TB in one delivery give about a million short rows, which are sent to every executor;
    # the delivered text itself is not shuffled.
    splits = located.groupBy("source_file", "_split").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.orderBy("source_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    offsets = splits.select(F.xxhash64("source_file", "_split").alias("_place"), (F.col("_offset") - F.col("_first_row") + 1).alias("_shift"))
    numbered = located.withColumn("_place", F.xxhash64("source_file", "_split")).join(F.broadcast(offsets), "_place")
    numbered = numbered.select(
        (F.col("_row") + F.col("_shift")).alias("arrival_seq"),
        "source_file",
        *[F.col(f"`{c}`") for c in fields],
    )
    return spread_input(numbered, scan=located)
