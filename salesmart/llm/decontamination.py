r"""Benchmark passages inside documents, by a prefix-filtered set join on built-in functions alone.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. A window is ten
consecutive words of a benchmark item, or all words of a shorter item. A document contains a window only
if it contains the window's rarest word, so that word is the one prefix token to join on: words are
ordered by their number of occurrences in all documents, windows with a word that never occurs are out,
and each document word is looked up among the prefix tokens. Where one matches, its position in the window
bounds where the window can lie in the document, and the words there are compared with the window.

The prefix tokens are broadcast in blocks of at most BLOCK_WINDOWS windows; a larger benchmark takes
several passes over the documents. Null and empty texts have no words and are clean. Items without an
item_id count as hits but not as named items; repeated items count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch, unused_name

WINDOW_WORDS = 10
BLOCK_WINDOWS = 200_000
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BREAKS), "")


def _windows(benchmark: DataFrame) -> DataFrame:
    """(window, size, items): each distinct window with the item_ids that have it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_words(F.col("text").cast("string")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)))
    each = items.select("item_id", "words", F.explode(starts).alias("start"))
    return each.select("item_id", F.slice("words", F.col("start"), WINDOW_WORDS).alias("window")).groupBy("window").agg(F.collect_set("item_id").alias("items")).withColumn("size", F.size("window"))


def _with_prefix(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """The windows that can occur in `docs`, with their rarest word `token` and its position `at`."""
    tokens = windows.select("window", F.posexplode("window").alias("at", "token"))
    vocabulary = F.broadcast(tokens.select("token").distinct())
    counts = docs.select(F.explode("words").alias("token")).join(vocabulary, "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = tokens.join(counts, "token", "left").groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "at")).alias("rarest"))
    return windows.join(rarest.where("rarest.n > 0"), "window").select("window", "size", "items", "rarest.token", "rarest.at")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of `docs` (doc_id, text).

    `n_hit` counts the words inside any occurrence of a window of `benchmark` (item_id, text), `items`
    holds the item_ids with such windows as sorted strings.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    windows = scratch.keep(_windows(benchmark), "windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    tokenised = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), text_words(F.col("text").cast("string")).alias("words")
    )
    found = []
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        probes = scratch.keep(_with_prefix(own, tokenised), "probes")
        if block == 0:
            # No word is empty: each document's last element, an empty one, finds this row and so
            # brings the document itself into the result.
            own_row = [([], 0, [], "", 0)]
            probes = probes.union(docs.sparkSession.createDataFrame(own_row, probes.schema))
        words = tokenised.select("row", "doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("position", "word"))
        start = F.col("position") - F.col("at")
        inside = (start >= 0) & (start + F.col("size") <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")) == F.col("window")
        joined = words.join(F.broadcast(probes), (F.col("word") == F.col("token")) & ((F.col("token") == "") | (inside & same)))
        found.append(joined.select("row", "doc_id", F.when(F.col("size") == 0, F.size("words")).alias("n_words"), F.when(F.col("size") > 0, F.struct(start.alias("start"), (start + F.col("size")).alias("end"))).alias("span"), "items"))
    rows = reduce(DataFrame.union, found).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct((done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("n"), F.greatest(done["end"], span["end"]).alias("end")),
        lambda done: done["n"].cast("long"),
    )
    return rows.select("doc_id", "n_words", covered.alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, that have no word in an occurrence of a window.

    Each row counts for itself; its doc_id may be null or repeat.
    """
    number = unused_name(docs, "_row")
    rows = Scratch(docs.sparkSession, "decontamination").keep_numbered(docs, number)
    hits = benchmark_hits(rows.select(F.col(number).alias("doc_id"), "text"), benchmark).where("n_hit > 0")
    return rows.join(hits.select(F.col("doc_id").alias(number)), number, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
