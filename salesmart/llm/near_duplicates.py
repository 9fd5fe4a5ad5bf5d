"""Near-duplicate documents by weighted MinHash signatures and exact verification.

A document is the multiset of its five-word shingles (a shorter text has one shingle of all its
words). Two documents are linked when the multisets' Jaccard similarity is at least 0.8; linked
documents form one class.

1. Signature: each shingle with count w owns a Poisson process of random points over the weight
   range (0, w]. The range is cut into blocks (0,1], (1,2], (2,4], (4,8], ... that are processed
   only as far as w reaches and only until no later point can matter. The earliest point in each
   of the signature's positions is equal for two documents with a probability equal to their
   weighted Jaccard similarity.
2. Bands: positions are cut into bands; documents that agree in a band share a bucket.
3. Verification: in each bucket one document is the pivot and every other one is compared with it,
   which settles most buckets with work in proportion to their size. The Jaccard distance obeys the
   triangle inequality, so a document x can only be linked to an unlinked y if
   d(pivot, x) >= d(pivot, y) - 0.2. Buckets where such documents of different classes are left
   are compared in full, in blocks of bounded size. No pair within a bucket is given up.

Null and empty texts have no words; they count as one another's copies. Rows may repeat; further
columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salesmart.llm.components import connected_components
from salesmart.llm.scratch import Scratch, unused_name
from salesmart.llm.textbytes import mix, shingles, slices, words
from salesmart.llm.workers import map_batches

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 4
BLOCK_TEXTS = 500
_SKETCH = "doc_id bigint, content binary, text_hash bigint, bands array<bigint>"


def weighted_shingles(word: np.ndarray, row: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles with their counts: (48-bit shingle, row, count), ordered by row."""
    shingle, owner = shingles(word, row, n_rows, SHINGLE_WORDS)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (shingle >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(keys)))
    return keys[first] & np.uint64((1 << 48) - 1), (keys[first] >> np.uint64(48)).astype(np.int64), count


def signatures(shingle: np.ndarray, row: np.ndarray, count: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The earliest point's time in each of `size` positions, for every row."""
    times = np.full((n_rows, size), np.inf)
    flat = times.reshape(-1)
    blocks = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 2))).astype(np.int64) + 1, 1)
    owner = np.repeat(np.arange(len(shingle)), blocks)
    block = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    length = np.where(block > 1, 1 << np.maximum(block - 1, 0), 1)
    low = np.where(block > 0, 1 << np.maximum(block - 1, 0), 0)
    seed = mix(shingle[owner] + (block.astype(np.uint64) << np.uint64(50)))
    limit, at = count[owner], row[owner]
    now, step, done = np.zeros(len(owner)), 1, 0
    while len(owner):
        turn = np.arange(done + 1, done + step + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(seed[:, None] + turn)
        wait = -np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52)
        point = now[:, None] + np.cumsum(wait / length[:, None], axis=1)
        pick = mix(random ^ np.uint64(0xD1B54A32D192ED03))
        position = (pick >> np.uint64(32)) % np.uint64(size)
        level = low[:, None] + 1 + ((pick & np.uint64(0xFFFFFFFF)) % length[:, None].astype(np.uint64)).astype(np.int64)
        kept = level <= limit[:, None]
        np.minimum.at(flat, (at[:, None] * size + position.astype(np.int64))[kept], point[kept])
        going = point[:, -1] < times.max(axis=1)[at]
        owner, seed, limit, at, length, low, now = owner[going], seed[going], limit[going], at[going], length[going], low[going], point[going, -1]
        done, step = done + step, min(2 * step, 64)
    return times


def _sketches(batches):
    for batch in batches:
        for first, data, offsets in slices(batch.column("text")):
            n = len(offsets) - 1
            word, row = words(data, offsets)
            times = signatures(*weighted_shingles(word, row, n), n, BANDS * BAND_ROWS).view(np.uint64).reshape(n, BANDS, BAND_ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
            for k in range(BAND_ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + times[:, :, k])
            ends = np.cumsum(np.bincount(row, minlength=n))
            raw = memoryview(word.tobytes())
            content = [hashlib.blake2b(raw[8 * a : 8 * b], digest_size=16).digest() for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, n).cast(pa.int64()),
                    pa.array(content, pa.binary()),
                    batch.column("text_hash").slice(first, n),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS), pa.int32()), pa.array(band.reshape(-1).view(np.int64))),
                ],
                ["doc_id", "content", "text_hash", "bands"],
            )


def _bags(batches):
    """Each text's shingles as a sorted array in which the k-th repeat is an element of its own."""
    for batch in batches:
        for first, data, offsets in slices(batch.column("text")):
            n = len(offsets) - 1
            shingle, row, count = weighted_shingles(*words(data, offsets), n)
            repeat = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            element, owner = mix(np.repeat(shingle, count) + (repeat.astype(np.uint64) << np.uint64(48))), np.repeat(row, count)
            element = element[np.lexsort((element, owner))]
            ends = np.cumsum(np.bincount(owner, minlength=n))
            raw = element.tobytes()
            bags = [raw[8 * a : 8 * b] for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("content").slice(first, n), pa.array(bags, pa.binary())], ["content", "bag"])


@F.pandas_udf(DoubleType())
def _distance(left: pd.Series, right: pd.Series) -> pd.Series:
    """One minus the multiset Jaccard similarity."""
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        out.append(1 - shared / max(1, len(a) + len(b) - shared))
    return pd.Series(out, dtype="float64")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, class_size) for each row of `docs` (doc_id, text).

    `class_id` is the smallest doc_id in the class, `class_size` its number of rows.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    source = source.withColumn("text_hash", F.xxhash64("text"))
    sketches = scratch.keep(map_batches(source, _sketches, _SKETCH), "sketches")
    labels = _linked_labels(source, sketches, scratch)
    texts = sketches.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    labelled = texts.join(labels, "content", "left").withColumn("label", F.coalesce("label", "content"))
    classes = labelled.groupBy("label").agg(F.min("first_id").alias("class_id"), F.sum("n").alias("class_size"))
    named = labelled.select("content", "label").join(classes, "label").select("content", "class_id", "class_size")
    return sketches.select("doc_id", "content").join(named, "content").select("doc_id", "class_id", "class_size")


def _linked_labels(source: DataFrame, sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """(content, label): equal labels for contents that verified links connect."""
    contents = sketches.groupBy("content").agg(F.min_by(F.struct("doc_id", "text_hash"), F.struct("doc_id", "text_hash")).alias("row"), F.first("bands").alias("bands"))
    entries = contents.select("content", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    open_ = scratch.keep(entries.join(shared, "bucket").select("bucket", "content"), "open")
    wanted = open_.select("content").distinct().join(contents.select("content", "row.*"), "content").withColumnRenamed("doc_id", "own_id")
    texts = source.join(wanted, ["text_hash"]).where(F.col("doc_id").eqNullSafe(F.col("own_id"))).select("content", "text")
    bags = scratch.keep(map_batches(texts, _bags, "content binary, bag binary").dropDuplicates(["content"]), "bags")
    pivots = open_.groupBy("bucket").agg(F.min("content").alias("pivot"))
    members = scratch.keep(open_.join(pivots, "bucket").where("content != pivot"), "members")
    pairs = members.select("content", "pivot").distinct()
    pairs = pairs.join(bags, "content").join(bags.select(F.col("content").alias("pivot"), F.col("bag").alias("pivot_bag")), "pivot")
    measured = scratch.keep(pairs.select("content", "pivot", _distance("bag", "pivot_bag").alias("distance")), "measured")
    links = measured.where(F.col("distance") <= 1 - SIMILARITY + 1e-9).select(F.col("content").alias("a"), F.col("pivot").alias("b"))
    labels = connected_components(links, scratch).select(F.col("node").alias("content"), F.col("component").alias("label"))
    rest = scratch.keep(_undecided(members.join(measured, ["content", "pivot"]), labels), "undecided")
    links = links.union(_links_by_blocks(rest, bags))
    return connected_components(links, scratch).select(F.col("node").alias("content"), F.col("component").alias("label"))


def _links_by_blocks(entries: DataFrame, bags: DataFrame) -> DataFrame:
    """Links (a, b) that connect what is similar within each bucket of `entries`.

    A bucket is dealt into blocks of about BLOCK_TEXTS texts and each two blocks are compared in
    a task of their own, which returns one link per text at most instead of its pairs.
    """
    blocks = entries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    dealt = entries.join(blocks, "bucket").withColumn("own", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("content", "bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    return dealt.join(bags, "content").groupBy("bucket", "one", "two").applyInArrow(_similar_texts, "a binary, b binary")


def _similar_texts(group: pa.Table) -> pa.Table:
    """One link from each text to the first text of its class within the group."""
    bags = [np.frombuffer(b, np.uint64) for b in group.column("bag").to_pylist()]
    sizes = np.array([len(b) for b in bags])
    owner = np.repeat(np.arange(len(bags)), sizes)
    _, column, count = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(bags), len(bags)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        present = np.zeros((len(bags), 4096), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        overlap += present @ present.T
    alike = overlap >= (SIMILARITY - 1e-9) * np.maximum(1, sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(alike, True)
    label, before = np.arange(len(bags)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(alike, label[None, :], len(bags)).min(axis=1)
    moved = np.flatnonzero(label != np.arange(len(bags)))
    content = group.column("content").combine_chunks()
    return pa.table({"a": content.take(pa.array(moved)), "b": content.take(pa.array(label[moved]))})


def _undecided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The bucket entries that may still hold a link between two classes, without the pivots."""
    of_pivot = labels.select(F.col("content").alias("pivot"), F.col("label").alias("pivot_label"))
    known = members.join(labels, "content", "left").join(of_pivot, "pivot", "left")
    known = known.withColumn("label", F.coalesce("label", "content")).withColumn("joined", F.col("label") == F.coalesce("pivot_label", "pivot"))
    apart = known.groupBy("bucket").agg(F.min(F.when(~F.col("joined"), F.col("distance"))).alias("nearest"))
    apart = apart.where("nearest is not null")
    left = known.join(apart, "bucket").where(~F.col("joined") | (F.col("distance") >= F.col("nearest") - (1 - SIMILARITY) - 1e-9))
    several = left.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("bucket")
    return left.join(several, "bucket").select("bucket", "content")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, with one row left of each class: one with the smallest doc_id.

    Each row counts for itself; its doc_id may be null, which comes last, or repeat.
    """
    number = unused_name(docs, "_row")
    rows = Scratch(docs.sparkSession, "near-duplicates").keep_numbered(docs, number)
    classes = near_duplicate_classes(rows.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias(number), "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", number)
    stay = classes.join(rows.select(number, "doc_id"), number).groupBy("class_id").agg(F.min(order).alias("first"))
    return rows.join(stay.select(f"first.{number}"), number, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
