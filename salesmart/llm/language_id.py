"""Language identification with bit-sliced Bloom filters over n-grams.

Letters count, four bytes at a time. From labelled texts, Spark counts in which languages each n-gram is
at home. A table of bit masks then holds a Bloom filter for each of up to 63 languages, a bit slice of its
own: a look-up ANDs the masks in the n-gram's places and so returns all its languages at once. More
languages take more tables. A text's n-grams
are counted for each language, the count is corrected for the filter's false positives, and the language
with the largest share wins.

Texts without a letter, null and empty ones are `und` with score 0. With equal shares, the language
first in alphabetical order wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.textbytes import mix, slices
from salesmart.llm.workers import map_batches

UNKNOWN = "und"
TRAINING_TEXTS = 4000
SLOTS_POWER, PLACES = 21, 3
LEAST_COUNT, LEAST_SHARE = 3, 0.1
MASK_LANGUAGES = 63

_bytes = np.arange(256)
_LETTER = ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
_FOLDED = np.where(_LETTER, _bytes, 32).astype(np.uint8)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's n-grams of four bytes: at least two letters in the middle, no other text between."""
    if len(data) < 2:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    folded = np.full(len(data) + 2, 32, np.uint8)
    folded[1:-1] = _FOLDED[data]
    letter = folded != 32
    whole = letter[1:-2] & letter[2:-1]
    inner = offsets[1:-1]
    whole[inner[(inner > 0) & (inner < len(data))] - 1] = False
    at = np.flatnonzero(whole)
    wide = folded.astype(np.uint32)
    gram = wide[at] | wide[at + 1] << np.uint32(8) | wide[at + 2] << np.uint32(16) | wide[at + 3] << np.uint32(24)
    return gram, np.searchsorted(offsets, at, "right") - 1


def _places(gram: np.ndarray) -> list[np.ndarray]:
    scrambled = mix(gram.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return [(scrambled >> np.uint64(SLOTS_POWER * k)) & np.uint64((1 << SLOTS_POWER) - 1) for k in range(PLACES)]


def _count_ngrams(batches):
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            for _, data, offsets in slices(pc.utf8_lower(texts)):
                gram, count = np.unique(_ngrams(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(count)], ["lang", "gram", "n"])


@dataclass
class LanguageModel:
    """The languages in alphabetical order and a table of masks for each MASK_LANGUAGES of them, bit k for the k-th."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
        """Learn from `labelled` (text, lang), from about `texts_per_language` texts of each language.

        That bound is enough for the n-grams of a language; the texts are chosen by a hash.
        """
        labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
        sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
        languages = sorted(sizes)
        masks = np.zeros((-(-len(languages) // MASK_LANGUAGES), 1 << SLOTS_POWER), np.uint64)
        if not languages:
            return cls([], masks)
        spark = labelled.sparkSession
        shares = spark.createDataFrame([(k // MASK_LANGUAGES, 1 << k % MASK_LANGUAGES, x, min(1.0, texts_per_language / sizes[x])) for k, x in enumerate(languages)], "part int, mask long, lang string, share double")
        chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003)
        counts = map_batches(chosen.select("text", "lang"), _count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        total = Window.partitionBy("lang")
        rates = counts.withColumn("rate", F.col("n") / F.sum("n").over(total)).withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
        home = rates.where((F.col("n") >= LEAST_COUNT) & (F.col("rate") >= LEAST_SHARE * F.col("most"))).join(F.broadcast(shares), "lang")
        by_gram = home.groupBy("part", "gram").agg(F.bit_or("mask").alias("mask"))
        # At most one row for each slot of each table.
        placed = map_batches(by_gram, _place_masks, "part int, slot int, mask long").groupBy("part", "slot").agg(F.bit_or("mask").alias("mask")).toArrow()
        masks[placed.column("part").to_numpy(), placed.column("slot").to_numpy()] = placed.column("mask").to_numpy().view(np.uint64)
        return cls(languages, masks)

    def predict(self, docs: DataFrame) -> DataFrame:
        """`docs` with `lang_pred` and `score`, the share of the text's n-grams at home in that language.

        Columns of these names, and one named `_text`, are replaced.
        """
        docs = docs.drop("lang_pred", "score", "_text")
        languages, masks = self.languages, self.masks
        places = [divmod(k, MASK_LANGUAGES) for k in range(len(languages))]
        false_rate = np.array([float(np.mean((masks[part] >> np.uint64(bit)) & np.uint64(1))) ** PLACES for part, bit in places])

        def predict(batches):
            for batch in batches:
                best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
                texts = pc.utf8_lower(batch.column("_text"))
                for _, data, offsets in slices(texts):
                    n = len(offsets) - 1
                    gram, row = _ngrams(data, offsets)
                    one, two, three = _places(gram)
                    mask = [part[one] & part[two] & part[three] for part in masks]
                    total = np.bincount(row, minlength=n)
                    found = np.stack([np.bincount(row[(mask[part] >> np.uint64(bit)) & np.uint64(1) == 1], minlength=n) for part, bit in places] or [np.zeros(n)], axis=1)
                    rate = false_rate if languages else np.zeros(1)
                    share = np.clip((found / np.maximum(total, 1)[:, None] - rate) / (1 - rate), 0, 1)
                    best.append(share.argmax(axis=1))
                    score.append(share.max(axis=1))
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                letters &= bool(languages)
                names = np.array([*languages, UNKNOWN], dtype=object)[np.where(letters, np.concatenate(best), len(languages))]
                columns = [*batch.drop_columns(["_text"]).columns, pa.array(names.tolist(), pa.string()), pa.array(np.where(letters, np.concatenate(score), 0.0))]
                yield pa.RecordBatch.from_arrays(columns, [*[c for c in batch.schema.names if c != "_text"], "lang_pred", "score"])

        schema = docs.limit(0).select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
        return map_batches(docs.withColumn("_text", F.col("text").cast("string")), predict, schema)


def _place_masks(batches):
    for batch in batches:
        part, mask = batch.column("part"), batch.column("mask")
        for place in _places(batch.column("gram").to_numpy()):
            yield pa.RecordBatch.from_arrays([part, pa.array(place.astype(np.int32)), mask], ["part", "slot", "mask"])
