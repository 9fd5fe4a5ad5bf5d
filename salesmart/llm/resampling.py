r"""Importance resampling of documents towards the word distribution of a target corpus.

A text's features are its runs of one to `run_words` consecutive words, dealt into buckets by a checksum.
A bucket's gain compares its share of the target corpus with its share of the documents; a document's
weight is the mean gain of its features. Adding Gumbel noise to the weights and taking the highest scores
draws documents without replacement, in proportion to their importance.

Each batch of texts is joined into one string with a separator that is part of no word. One pass of a
regular expression finds the words of all texts, and the texts' places in the string tell which runs of
words would cross from one text into the next. Buckets are counted per task before anything is shuffled.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. Null and empty texts
have no features and weight 0. Each row counts for itself: ids may be null or repeat.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch, unused_name
from salesmart.llm.textbytes import slices
from salesmart.llm.workers import map_batches

BUCKETS = 10_000
RUN_WORDS = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
_SEPARATOR = b"\x00"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Words whose match objects are held at a time.
_MOST_WORDS = 200_000


def _features(data: np.ndarray, offsets: np.ndarray, run_words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(bucket, text) for every feature of the texts, in parts, with the run length."""
    raw = data.tobytes().lower()
    joined = _SEPARATOR.join([raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
    begin = offsets[:-1] + np.arange(len(offsets) - 1)
    found, tail = _WORD.finditer(joined), []
    while fresh := [*islice(found, _MOST_WORDS)]:
        part = tail + fresh
        word = [*map(re.Match.group, part)]
        text = np.searchsorted(begin, np.fromiter(map(re.Match.start, part), np.int64, len(part)), "right") - 1
        codes = [*map(crc32, word)]
        for length in range(1, run_words + 1):
            if length > 1:
                codes = [*map(crc32, word[length - 1 :], map(crc32, repeat(b" "), codes))]
            last = np.arange(length - 1, len(part))
            whole = (last >= len(tail)) & (text[last] == text[last - length + 1])
            yield np.array(codes[: len(last)], np.int64)[whole] % buckets, text[last[whole]], length
        tail = part[len(part) - run_words + 1 :] if run_words > 1 else []


def feature_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """The number of features in each bucket over all rows of `texts` (text)."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                for bucket, _, _ in _features(data, offsets, run_words, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    # One row per bucket, whatever the number of texts.
    for row in map_batches(texts.select(F.col("text").cast("string").alias("text")), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket 1000 times the logarithm of its smoothed share in the target over that in the source."""
    source, target = [int(n) for n in source], [int(n) for n in target]
    all_source, all_target, buckets = sum(source), sum(target), len(source)
    ratios = (((t + 1) * (all_source + buckets)) / ((s + 1) * (all_target + buckets)) for s, t in zip(source, target, strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weighed(rows: DataFrame, gains: np.ndarray, run_words: int) -> DataFrame:
    """`rows` with n_words, n_features and weight in place of their text."""

    def weigh(batches):
        for batch in batches:
            for first, data, offsets in slices(batch.column("text")):
                n = len(offsets) - 1
                total, features, words = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
                for bucket, text, length in _features(data, offsets, run_words, len(gains)):
                    total += np.bincount(text, gains[bucket], n).astype(np.int64)
                    count = np.bincount(text, minlength=n)
                    features += count
                    words += count * (length == 1)
                weight = total // np.maximum(features, 1)
                kept = batch.slice(first, n).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, (words, features, weight))], [*kept.schema.names, "n_words", "n_features", "weight"])

    names = [c for c in rows.columns if c != "text"]
    schema = ", ".join(f"`{c}` long" for c in [*names, "n_words", "n_features", "weight"])
    return map_batches(rows, weigh, schema)


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    seed: int = SEED,
    least_words: int = LEAST_WORDS,
    run_words: int = RUN_WORDS,
    buckets: int = BUCKETS,
    row_number: str | None = None,
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of `docs` (doc_id, text).

    `rank` numbers the drawn rows from 1, highest score first and ties by doc_id; it is null for the
    others. Of the rows with at least `least_words` words, `percent` in a hundred are drawn, rounded down.
    `row_number` names an integer column of `docs` to carry along.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    gains = bucket_gains(feature_counts(docs, run_words, buckets), feature_counts(target, run_words, buckets))
    carried = [F.col(row_number).alias("row_number")] if row_number else []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carried, F.col("text").cast("string").alias("text"))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    scored = scratch.keep(_weighed(rows, gains, run_words).withColumn("score", F.col("weight") + noise), "scored")
    enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(enough).count() // 100
    # Sorted by range over all tasks; a row's place is its place in its part and the sizes of the parts before.
    order = [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), *([F.col("row_number")] if row_number else [])]
    placed = scratch.keep(scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    parts = parts.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    ranked = placed.withColumn("part", part).join(F.broadcast(parts), "part").withColumn("rank", F.col("place") + F.col("shift"))
    columns = ["doc_id", *(["row_number"] if row_number else []), "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn rows of `docs`, all columns; `options` are those of `importance_ranks`."""
    number = unused_name(docs, "row")
    rows = Scratch(docs.sparkSession, "resampling").keep_numbered(docs, number)
    drawn = importance_ranks(rows, target, row_number=number, **options).where(F.col("rank").isNotNull())
    return rows.join(drawn.select(F.col("row_number").alias(number)), number, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
