"""Token ids on disk: patched frame-of-reference blocks.

The ids of all documents form one stream in ascending doc_id order. It is stored in segments, each a
self-contained binary value: a header, an index of block starts, and blocks of 512 ids. A block keeps
its smallest id, subtracts it, and packs the differences at the width that fits 90 % of them; the high
bits of the others stand in an exception list behind the packed bits. Segments lie in a Parquet table,
so that any store Spark can write to holds them and a lost task is written again as a whole.

Segment layout (little-endian): `n_ids`, `n_blocks` (uint32); `n_blocks` block starts (uint32, from the
end of this index); per block `minimum` (uint32), `width` (uint8), `n_exceptions` (uint16), packed bits,
exception positions (uint16), exception high bits (uint32).

A null or empty text is one end id; rows with equal doc_id stand in the order of their texts.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.encoding import piece_encoder
from salesmart.llm.workers import map_batches

BLOCK_IDS = 512
SEGMENT_IDS = 1 << 18
FITTING_SHARE = 0.9
END_ID = 2
_SEGMENT = "shard int, start_in_shard long, doc_ids array<long>, lengths array<long>, payload binary"
_HEAD = struct.Struct("<IBH")


def pack_segment(ids: np.ndarray) -> bytes:
    """The binary value of one segment."""
    ids = ids.astype(np.uint32)
    n_blocks = -(-len(ids) // BLOCK_IDS)
    blocks = np.concatenate([ids, np.full(n_blocks * BLOCK_IDS - len(ids), ids[-1] if len(ids) else 0, np.uint32)]).reshape(n_blocks, BLOCK_IDS)
    low = blocks.min(axis=1) if n_blocks else np.zeros(0, np.uint32)
    rest = blocks - low[:, None]
    typical = np.partition(rest, int(FITTING_SHARE * BLOCK_IDS), axis=1)[:, int(FITTING_SHARE * BLOCK_IDS)] if n_blocks else low
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    bodies: list[bytes] = [b""] * n_blocks
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        word = "<u2" if width <= 16 else "<u4"
        bits = np.unpackbits(rest[chosen].astype(word).view(np.uint8), axis=1, bitorder="little").reshape(len(chosen), BLOCK_IDS, -1)
        packed = np.packbits(bits[:, :, :width].reshape(len(chosen), -1), axis=1, bitorder="little")
        high = rest[chosen] >> np.uint32(width)
        for i, block in enumerate(chosen.tolist()):
            at = np.flatnonzero(high[i])
            bodies[block] = b"".join([_HEAD.pack(int(low[block]), width, len(at)), packed[i].tobytes(), at.astype("<u2").tobytes(), high[i][at].astype("<u4").tobytes()])
    starts = np.cumsum([0, *map(len, bodies)])[:-1] if n_blocks else np.zeros(0)
    return b"".join([struct.pack("<II", len(ids), n_blocks), starts.astype("<u4").tobytes(), *bodies])


def unpack_segment(payload: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from `first` to `end` of a segment, reading only the blocks that hold them."""
    n_ids, n_blocks = struct.unpack_from("<II", payload)
    end = n_ids if end is None else min(end, n_ids)
    base = 8 + 4 * n_blocks
    starts = np.frombuffer(payload, "<u4", n_blocks, 8)
    low, high = first // BLOCK_IDS, -(-end // BLOCK_IDS)
    out = np.zeros((max(0, high - low), BLOCK_IDS), np.uint32)
    same_width: dict[int, list[tuple[int, int]]] = {}
    patches = []
    for i, start in enumerate(starts[low:high].tolist()):
        minimum, width, n = _HEAD.unpack_from(payload, base + start)
        out[i] = minimum
        at = base + start + _HEAD.size
        same_width.setdefault(width, []).append((i, at))
        if n:
            at += BLOCK_IDS * width // 8
            patches.append((i, np.frombuffer(payload, "<u2", n, at), np.frombuffer(payload, "<u4", n, at + 2 * n) << np.uint32(width)))
    for width, found in same_width.items():
        if width:
            packed = np.stack([np.frombuffer(payload, np.uint8, BLOCK_IDS * width // 8, at) for _, at in found])
            bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(found), BLOCK_IDS, width)
            word, size = ("<u2", 16) if width <= 16 else ("<u4", 32)
            whole = np.zeros((len(found), BLOCK_IDS, size), np.uint8)
            whole[:, :, :width] = bits
            out[[i for i, _ in found]] += np.packbits(whole.reshape(len(found), -1), axis=1, bitorder="little").view(word)
    for i, at, value in patches:
        out[i][at] += value
    return out.reshape(-1)[first - low * BLOCK_IDS : end - low * BLOCK_IDS]


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of every text of `docs` (doc_id, text), each followed by `end_id`, to `path`."""
    end = end_id.to_bytes(4, "little")

    def write(batches):
        encoder = piece_encoder(tokenizer_file, spaces_matter=True)
        shard, position, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment():
            ids = np.frombuffer(b"".join(texts), np.uint32)
            columns = [[shard], [position], [doc_ids], [[len(t) // 4 for t in texts]], [pack_segment(ids)]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)

        for whole in batches:
            for low in range(0, len(whole), 500):
                batch = whole.slice(low, 500)
                encoded = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        position, doc_ids, texts, size = position + size, [], [], 0
        if texts:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, write, _SEGMENT).write.option("compression", "none").parquet(path)


_NAMES = ["shard", "start_in_shard", "doc_ids", "lengths", "payload"]
_TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) for every document; `start` counts all ids before it.

    `ids` holds little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                raw = memoryview(unpack_segment(row["payload"]).astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                texts = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(texts), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start_in_shard"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                        pa.array([bytes(t) for t in texts], pa.binary()),
                    ],
                    ["shard", "doc_id", "start_in_shard", "n_tokens", "ids_crc32", "ids"],
                )

    stored = spark.read.schema(_SEGMENT).parquet(path)
    sizes = stored.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("n"))
    # One row for each written partition.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    documents = map_batches(stored, read, "shard int, doc_id long, start_in_shard long, n_tokens long, ids_crc32 long, ids binary")
    return documents.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32", "ids")
