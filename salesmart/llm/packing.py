"""Packing of token sequences: shortest-pack-first over the histogram of lengths.

Documents are cut into pieces of at most `capacity` ids: full pieces and one remainder. Only the
histogram of piece lengths, at most `capacity` numbers, comes to the driver. Lengths are placed from
the longest to the shortest, each time into the emptiest kind of pack that has room; a kind of pack
is a pattern of lengths and the number of sequences that follow it. The patterns are then joined
back to the pieces by each piece's rank among the pieces of its length.

A null or empty text is one end id. Repeated rows are packed once each. Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.encoding import piece_encoder
from salesmart.llm.scratch import Scratch
from salesmart.llm.workers import map_batches

CAPACITY = 2048
END_ID = 1


def encoded_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): each text's ids and the end id, cut at `capacity`.

    `ids` holds little-endian unsigned 32-bit integers; `start` counts the document's ids before it.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        encoder = piece_encoder(tokenizer_file, spaces_matter=False)
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch = whole.slice(low, 500)
                row, start, total, ids = [], [], [], []
                for i, text in enumerate(encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                    text += end
                    for at in range(0, len(text), 4 * capacity):
                        row.append(i)
                        start.append(at // 4)
                        total.append(len(text) // 4)
                        ids.append(text[at : at + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), encode, "doc_id long, start long, length long, doc_tokens long, ids binary")


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(number of sequences, lengths in each) for all pieces of a histogram of lengths."""
    by_room: dict[int, Counter] = {}
    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        while left:
            room = max((r for r in by_room if r >= length), default=None)
            if room is None:
                fit = capacity // length
                if left >= fit:
                    placed.append((left // fit, (length,) * fit))
                if left % fit:
                    placed.append((1, (length,) * (left % fit)))
                break
            pattern, count = by_room[room].popitem()
            fit = min(room // length, -(-left // count))
            used = min(count, left // fit)
            placed.append((used, pattern + (length,) * fit))
            left -= used * fit
            if count > used:
                by_room[room][pattern] = count - used
            elif not by_room[room]:
                del by_room[room]
        for count, pattern in placed:
            by_room.setdefault(capacity - sum(pattern), Counter())[pattern] += count
    return [(count, pattern) for room in sorted(by_room) for pattern, count in by_room[room].items()]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, sequence of the first rank, offset) for every place in a pattern."""
    rank, sequence, slots = Counter(), 0, []
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, rank[length], rank[length] + count, sequence, offset))
            rank[length] += count
            offset += length
        sequence += count
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to every row of `pieces` (doc_id, start, length, more columns).

    `pieces` is read several times and must give the same rows each time, as a written table does.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(_slots(packing_patterns(histogram, capacity)), "_of long, _first long, _end long, _sequence long, offset long")
    # Ranks within a length come from shares of bounded size, so that no task gets a whole length.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
    sizes = shared.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_share").orderBy("doc_id", "start")
    ranked = shared.withColumn("_rank", F.row_number().over(within) - 1).join(sizes, ["length", "_share"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The slots are bounded by the patterns of one capacity, whatever the number of pieces.
    fits = (F.col("length") == F.col("_of")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    placed = ranked.join(F.broadcast(slots), fits)
    return placed.select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer_file: str, keep_ids: bool = True) -> DataFrame:
    """The packed pieces of all `docs` (doc_id, text), with `ids_crc32` and, if wanted, `ids`."""
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = encoded_pieces(docs, tokenizer_file)
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"]
    return pack(scratch.keep(pieces.select(*columns, *(["ids"] if keep_ids else [])), "pieces"))


def sequences(packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """(sequence_id, ids): one padded array of `capacity` ids for each sequence of `packed`.

    A sequence whose ids number a power of two stays as it is.
    """

    def join(group: pa.Table) -> pa.Table:
        parts = sorted(zip(group.column("offset").to_pylist(), group.column("ids").to_pylist(), strict=True))
        ids = np.frombuffer(b"".join(part for _, part in parts), np.uint32).astype(np.int64)
        if len(ids) & (len(ids) - 1):
            ids = np.pad(ids, (0, capacity - len(ids)), constant_values=pad_id)
        return pa.table({"sequence_id": group.column("sequence_id").slice(0, 1), "ids": pa.array([ids], pa.list_(pa.int64()))})

    return packed.select("sequence_id", "offset", "ids").groupBy("sequence_id").applyInArrow(join, "sequence_id long, ids array<long>")
