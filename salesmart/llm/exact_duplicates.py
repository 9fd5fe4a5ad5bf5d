"""Exact deduplication by Grace hashing.

Texts are equal when they are identical after lower-casing A to Z. Each task first reduces the rows it
reads, so that a text with very many copies leaves one row per task; rows are then dealt out by the
hash of their text and reduced again. A task that holds more than MEMORY_BYTES of text partitions its
rows to spill files by further bits of the hash, again and again, until a part fits an open-addressing
table, which compares complete texts. Spill files lie in the task's own folder and go with the task.

Null counts as empty. Of equal texts, the row with the largest doc_id stays.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesmart.llm.textbytes import WORD_VALUES, prefix_sums, slices, span_hashes
from salesmart.llm.workers import map_batches

MEMORY_BYTES = 64 << 20
SPILL_PARTS = 16
_HASH, _SIZE, _KEY = "_text_hash", "group_size", "_text_key"


def _hashes(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text, the same for texts that differ only in the case of A to Z."""
    parts = [span_hashes(prefix_sums(data, WORD_VALUES), offsets[:-1], offsets[1:]) for _, data, offsets in slices(column)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _normalised(column: pa.Array) -> list[bytes]:
    return [b"" if t is None else t.lower() for t in column.cast(pa.binary()).to_pylist()]


def _reduce_table(rows: pa.Table) -> pa.Table:
    """One row for each distinct text, by an open-addressing table over complete texts."""
    texts = _normalised(rows.column("text"))
    ids = rows.column("doc_id").to_pylist()
    sizes = rows.column(_SIZE).to_pylist()
    mask = (1 << (2 * len(texts)).bit_length()) - 1
    slots, kept, total = [-1] * (mask + 1), [], []
    for i, (text, place) in enumerate(zip(texts, (rows.column(_HASH).to_numpy() & mask).tolist(), strict=True)):
        while (entry := slots[place]) >= 0 and texts[kept[entry]] != text:
            place = (place + 1) & mask
        if entry < 0:
            slots[place] = len(kept)
            kept.append(i)
            total.append(sizes[i])
        else:
            total[entry] += sizes[i]
            best = ids[kept[entry]]
            if ids[i] is not None and (best is None or ids[i] > best):
                kept[entry] = i
    return rows.take(pa.array(kept, pa.int64())).set_column(rows.schema.get_field_index(_SIZE), _SIZE, pa.array(total, pa.int64()))


def _reduce(batches, depth: int = 0):
    """One row for each distinct text among all rows of `batches`, with bounded memory."""
    held, size = [], 0
    with tempfile.TemporaryDirectory(prefix="spill-") as folder:
        files: list = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size > MEMORY_BYTES:
                if not files:
                    held = _reduce_table(pa.Table.from_batches(held)).to_batches()
                    size = sum(b.nbytes for b in held)
                if size > MEMORY_BYTES // 2:
                    files = files or [pa.ipc.new_stream(os.path.join(folder, str(k)), batch.schema) for k in range(SPILL_PARTS)]
                    _spill(held, files, depth)
                    held, size = [], 0
        if not files:
            if held:
                yield from _reduce_table(pa.Table.from_batches(held)).to_batches(max_chunksize=2000)
            return
        _spill(held, files, depth)
        for file in files:
            file.close()
        for k in range(SPILL_PARTS):
            with pa.memory_map(os.path.join(folder, str(k))) as source:
                part = pa.ipc.open_stream(source)
                yield from _reduce(part, depth + 1) if depth < 12 else _reduce_table(part.read_all()).to_batches()
            os.remove(os.path.join(folder, str(k)))


def _spill(batches, files, depth: int) -> None:
    for batch in batches:
        part = (batch.column(_HASH).to_numpy() >> (60 - 4 * depth)) & (SPILL_PARTS - 1)
        for k in np.unique(part).tolist():
            files[k].write_batch(batch.take(pa.array(np.flatnonzero(part == k))))


def _first_pass(batches):
    def prepared():
        for batch in batches:
            hashes = (_hashes(batch.column("text")) >> np.uint64(1)).astype(np.int64)
            columns = [*batch.columns, pa.array(hashes), pa.array(np.ones(len(batch), np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, _HASH, _SIZE])

    yield from _reduce(prepared())


def distinct_texts(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text, more columns) that stay, with `group_size`, their number of copies.

    Columns of `docs` named `group_size` or `_text_hash` are replaced.
    """
    docs = docs.drop(_HASH, _SIZE)
    schema = StructType([*docs.schema.fields, StructField(_HASH, LongType()), StructField(_SIZE, LongType())])
    reduced = map_batches(docs, _first_pass, schema)
    return map_batches(reduced.repartition(F.col(_HASH)), _reduce, schema).drop(_HASH)


def _digests(batches):
    for batch in batches:
        digest = [hashlib.sha256(t).hexdigest() for t in _normalised(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, pa.array(digest, pa.string())], [*[n for n in batch.schema.names if n != "text"], "text_sha256"])


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of `docs` (doc_id, text).

    Where rows repeat with the doc_id that stays, one of them is kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = StructType([StructField("doc_id", LongType()), StructField("text_sha256", StringType())])
    stay = map_batches(distinct_texts(rows), _digests, StructType([StructField("doc_id", LongType()), StructField(_SIZE, LongType()), StructField("text_sha256", StringType())]))
    repeat = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id"))
    every = map_batches(rows, _digests, schema).withColumn("_repeat", repeat)
    joined = every.join(stay.withColumnRenamed("doc_id", "keep_id"), "text_sha256")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_repeat") == 1)
    return joined.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
