"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what the one before it wrote, so a stage can be run again on its own. All stages but
the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, exact_duplicates, near_duplicates, packing
from salesmart.llm.jobs import table, tokenizer
from salesmart.llm.language_id import UNKNOWN, LanguageModel
from salesmart.llm.scratch import Scratch, bundled, unbundled

LEAST_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus's languages; `lang` itself stays as it is.

    A text goes if less than LEAST_LANGUAGE_SCORE of its n-grams are at home in its likeliest language, or
    if it has no letter. Where no document has a `lang` to learn from, all texts with letters stay.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = model.predict(bundled(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return unbundled(known, docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return unbundled(exact_duplicates.distinct_texts(bundled(docs)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, with their place in sequences of 2048."""
    return packing.packed_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table in `sf_dir`."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
