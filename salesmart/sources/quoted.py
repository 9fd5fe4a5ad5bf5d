"""CSV files whose quoted fields hold line breaks, read in parallel.

A line break ends a record only outside quotes, and whether a place is inside quotes depends on how many
quotes stand before it in the file. So the file is read as plain lines, in as many pieces as Spark
likes; each piece counts its quotes and, for either state it may begin in, the records that begin in it.
Running totals over that small table tell every piece where it stands. Then each piece puts the lines of its
records together; only records that reach over the edge of a piece are shuffled. A doubled quote inside a
field counts twice and changes nothing.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.workers import map_batches

_PIECE = ["source_file", "piece"]


def _piece_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, dict, pa.Array, np.ndarray, int]]:
    """Consecutive lines of one piece each: whether the piece is new, its other columns, the lines, the quotes
    of the piece before each line, and those up to the end. Spark reads the lines of a piece in order, in one task."""
    known, quotes = None, 0
    for batch in batches:
        files, pieces = (batch.column(c) for c in _PIECE)
        n = batch.num_rows
        if not n:
            continue
        changed = pc.or_(pc.not_equal(files.slice(1), files.slice(0, n - 1)), pc.not_equal(pieces.slice(1), pieces.slice(0, n - 1)))
        edges = [0, *(np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1).tolist(), n]
        for start, end in zip(edges, edges[1:]):
            about = {c: batch.column(c)[start].as_py() for c in batch.schema.names if c != "value"}
            new = (about["source_file"], about["piece"]) != known
            known, quotes = (about["source_file"], about["piece"]), 0 if new else quotes
            lines = batch.column("value").slice(start, end - start)
            up_to = quotes + np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False), dtype=np.int64)
            before = np.concatenate(([quotes], up_to[:-1]))
            quotes = int(up_to[-1])
            yield new, about, lines, before, quotes


def _piece_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For some lines of a piece: their quotes, and how many follow an even and an odd number of the piece's quotes."""
    for _, about, _, before, quotes in _piece_lines(batches):
        even = int(np.count_nonzero(before % 2 == 0))
        yield pa.RecordBatch.from_pylist([{**about, "own": quotes - int(before[0]), "from_outside": even, "from_inside": len(before) - even}])


_RECORDS = pa.schema([("source_file", pa.string()), ("record_number", pa.int64()), ("piece", pa.int64()), ("whole", pa.bool_()), ("record", pa.string())])


def _piece_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each piece; `whole` is false for the part of one that began before the piece or goes on after it."""
    place, number, begun, open_lines, inside = {}, 0, False, [], False

    def records(numbers: Sequence[int], whole: bool, texts: Sequence[str] | pa.Array) -> pa.RecordBatch:
        n = len(numbers)
        columns = [[place["source_file"]] * n, numbers, [place["piece"]] * n, [whole] * n, texts]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RECORDS)], schema=_RECORDS)

    for new, about, lines, before, quotes in _piece_lines(batches):
        if new:
            if open_lines:
                yield records([number], begun and not inside, ["\n".join(open_lines)])
            place, number, begun, open_lines = about, about["records"] - 1, False, []
        starts = np.flatnonzero((before + about["inside"]) % 2 == 0)
        inside = (quotes + about["inside"]) % 2 == 1
        if not len(starts):
            open_lines += lines.to_pylist()
            continue
        open_lines += lines.slice(0, int(starts[0])).to_pylist()
        if open_lines:
            yield records([number], begun, ["\n".join(open_lines)])
        if len(starts) > 1:
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), lines.cast(pa.string())), "\n")
            yield records(np.arange(number + 1, number + len(starts)), True, texts)
        number, begun, open_lines = number + len(starts), True, lines.slice(int(starts[-1])).to_pylist()
    if open_lines:
        yield records([number], begun and not inside, ["\n".join(open_lines)])


def csv_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(source_file, record_number, record): each record's text; the header line is record 0."""
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = text.select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("piece"), "value")
    # One row for each piece: whether its quotes are odd in number, and its records for either state before it.
    counts = map_batches(lines, _piece_counts, "source_file string, piece bigint, own bigint, from_outside bigint, from_inside bigint")
    pieces = counts.groupBy(*_PIECE).agg((F.sum("own") % 2).alias("odd"), F.sum("from_outside").alias("from_outside"), F.sum("from_inside").alias("from_inside"))
    earlier = Window.partitionBy("source_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("from_outside")).otherwise(F.col("from_inside"))
    pieces = pieces.withColumn("records", F.coalesce(F.sum(begun).over(earlier), F.lit(0)))
    pieces = pieces.select(*_PIECE, "inside", "records", ((F.col("inside") + F.col("odd")) % 2).alias("ends_inside"))

    def read(pieces: DataFrame) -> DataFrame:
        placed = lines.join(F.broadcast(pieces.drop("ends_inside")), _PIECE)
        return map_batches(placed, _piece_records, "source_file string, record_number bigint, piece bigint, whole boolean, record string")

    whole = read(pieces).where("whole").select("source_file", "record_number", "record")
    parts = read(pieces.where("inside = 1 or ends_inside = 1")).where("not whole").groupBy("source_file", "record_number")
    together = F.transform(F.sort_array(F.collect_list(F.struct("piece", "record"))), lambda part: part["record"])
    return whole.union(parts.agg(F.array_join(together, "\n").alias("record")))


def read_quoted_csv(spark: SparkSession, groups: dict[str, list[str]]) -> DataFrame:
    """(source_file, record_number, one text column for each header name) of files grouped by header line.

    Records are numbered from 1 in each file. Empty fields are null; everything else stays as written.
    """
    rows = None
    for header, paths in groups.items():
        schema = ", ".join(f"`{name}` string" for name in next(csv.reader([header])))
        # A carriage return before the line break belongs to neither.
        records = csv_records(spark, paths).withColumn("record", F.regexp_replace("record", r"\r$", ""))
        fields = F.from_csv("record", F.lit(schema), {"escape": '"', "multiLine": "true"})
        part = records.where("record_number > 0 and record != ''").select("source_file", "record_number", fields.alias("f"))
        part = part.select("source_file", "record_number", "f.*")
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows
