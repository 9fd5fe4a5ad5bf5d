"""The operators applied to a folder of tables, one function of (spark, folder) for each result.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import near_duplicates, packing, personal_data, quality_rules, repeated_passages, resampling, token_store, web_archive
from salesmart.llm.decontamination import benchmark_hits
from salesmart.llm.exact_duplicates import duplicate_groups
from salesmart.llm.language_id import LanguageModel
from salesmart.llm.scratch import Scratch
from salesmart.llm.whitening import Whitening, identity_error


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), keep_ids=False)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size and checksum of each document's token ids, as read back from a token store."""
    path = Scratch(spark, "token-store").path("ids")
    token_store.write_token_store(table(spark, folder, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, path).drop("ids")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that repeat in the corpus."""
    kept = repeated_passages.remove_repeats(table(spark, folder, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page's record, as read back from WARC archives."""
    path = Scratch(spark, "web-archive").path("warc")
    web_archive.write_archives(table(spark, folder, "pages"), path, dt.datetime.now(dt.UTC))
    return web_archive.read_archives(spark, path)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    return duplicate_groups(table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the documents that are not held out."""
    number = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    docs = table(spark, folder, "documents").withColumn("held_out", F.coalesce(F.pmod(number, F.lit(4)) == 2, F.lit(False)))
    model = LanguageModel.fit(docs.where(~F.col("held_out")))
    return model.predict(docs.select("doc_id", "held_out", "text")).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and the items concerned."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts of each kind and all positions."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["kind"] != "id")
    return found.select("doc_id", *[count(k) for k in personal_data.KINDS[:-1]], F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's importance for the benchmark's word distribution, and the quarter that is drawn."""
    ranked = resampling.importance_ranks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first principal components of all embeddings, scaled to unit variance; one row per component."""
    vectors = table(spark, folder, "embeddings")
    fitted = Whitening.fit(vectors)
    whitened = Scratch(spark, "whitening").keep(fitted.transform(vectors), "whitened")
    error = identity_error(whitened)
    explained = F.array(*[F.lit(float(e) / fitted.trace) for e in fitted.eigenvalues]).cast("array<double>")
    each = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, whether it fails outright, and whether the rules' votes keep it."""
    judged = quality_rules.quality_verdicts(table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
