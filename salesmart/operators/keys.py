"""Keyed insert of transactions: first delivered row wins, stored rows are never updated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import FACT_COLUMNS

VERSION_COLUMNS = tuple(c for c in FACT_COLUMNS if c != "transaction_id")


def earliest_per_key(rows: DataFrame, key: str = "transaction_id", order: str = "arrival_seq") -> DataFrame:
    """The row with the lowest `order` for each `key`.

    `row_number() == 1` is planned with a partial WindowGroupLimit before the shuffle, so a key
    repeated in many rows sends at most one row per map task across the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def content_hashes(columns: Sequence[str]) -> list[Column]:
    """Two hashes, 128 bits in all, of what the columns hold; equal for rows that are equal in them, missing values included."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*values).alias("content"), F.xxhash64(F.lit(1), *values).alias("content2")]


def arrival_bitmaps(rows: DataFrame, number: str = "arrival_seq", within: Sequence[str] = ()) -> DataFrame:
    """Which `number` some rows have: a bitmap for each 2^15 numbers, and how many rows are behind it.

    `arrival_seq` numbers delivered rows without gaps, so a billion rows take 125 MB. `within` names columns
    that have numbers of their own for each value, such as the file of a row.
    """
    at = F.col(number).cast("bigint")
    place = F.pmod(at, F.lit(1 << 15))
    return rows.groupBy(*within, F.shiftright(at, 15).alias("_block")).agg(F.bitmap_construct_agg(place).alias("_marks"), F.count(F.lit(1)).alias("_rows"))


def _words(bitmap: str) -> Column:
    """A bitmap as an array of 64-bit words, the first of its eight bytes being the highest; null where no bit is set."""
    words = F.transform(F.sequence(F.lit(0), F.lit((1 << 9) - 1)), lambda i: F.conv(F.hex(F.substring(F.col(bitmap), 8 * i + 1, F.lit(8))), 16, -10).cast("bigint"))
    return F.when(F.bitmap_count(bitmap) > 0, words)


def _marked(words: str, at: Column) -> Column:
    """Whether the bit of a number is set in the words of its block."""
    place = F.pmod(at, F.lit(1 << 15)).cast("int")
    # Bit 0 of a bitmap is the lowest of its first byte.
    bit = place.bitwiseAND(63).bitwiseXOR(56)
    return F.coalesce(F.getbit(F.get(words, F.shiftright(place, 6)), bit), F.lit(0)) == 1


def by_arrival(rows: DataFrame, bitmaps: DataFrame, found: bool = True, number: str = "arrival_seq", within: Sequence[str] = ()) -> DataFrame:
    """The rows whose `number` is in the bitmaps (or is not, without `found`). The rows are not shuffled."""
    at = F.col(number).cast("bigint")
    marked = _marked("_words", at)
    blocks = F.broadcast(bitmaps.select(*within, "_block", _words("_marks").alias("_words")))
    joined = rows.withColumn("_block", F.shiftright(at, 15)).join(blocks, [*within, "_block"], "inner" if found else "left")
    return joined.where(marked if found else ~marked).drop("_block", "_words")


def labelled_by_arrival(rows: DataFrame, labelled: DataFrame, label: str, values: Sequence[str]) -> DataFrame:
    """`rows` with the `label` that `labelled` has for their arrival_seq; null where it has none.

    The rows are not shuffled: each of the possible `values` has bitmaps of its own. Where a number has several
    labels, the first of `values` counts.
    """
    at = F.col("arrival_seq").cast("bigint")
    place = F.pmod(at, F.lit(1 << 15))
    marks = {f"_marks{i}": F.when(F.col(label) == v, place) for i, v in enumerate(values)}
    bitmaps = labelled.groupBy(F.shiftright(at, 15).alias("_block")).agg(*[F.bitmap_construct_agg(p).alias(m) for m, p in marks.items()])
    blocks = F.broadcast(bitmaps.select("_block", *[_words(m).alias(m) for m in marks]))
    found = F.coalesce(*[F.when(_marked(m, at), F.lit(v)) for m, v in zip(marks, values)])
    return rows.withColumn("_block", F.shiftright(at, 15)).join(blocks, "_block", "left").withColumn(label, found).drop("_block", *marks)


def new_keys_not_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose transaction id is not yet stored; repeats within the batch all listed.

    Only the id column of the stored rows takes part. Neither side is forced to be broadcast:
    adaptive execution picks the join by the bytes it measures.
    """
    return batch.join(stored.select("transaction_id"), "transaction_id", "left_anti")


def select_new_facts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows to append: for each unseen id, its batch row with the lowest arrival_seq.

    The earliest row per id is taken first (whether an id is stored depends on the id alone),
    so an id repeated in many rows is cut down map-side before the join.
    """
    return new_keys_not_stored(earliest_per_key(batch), stored)


def facts_after_insert(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The fact table after the insert, without writing it: stored rows plus the new ones."""
    added = select_new_facts(batch, stored).select(*FACT_COLUMNS)
    return stored.select(*FACT_COLUMNS).unionByName(added)


def first_row_per_transaction(clean: DataFrame) -> DataFrame:
    """Per id: the arrival_seq a load keeps, the clean row count and the distinct versions."""
    return clean.groupBy("transaction_id").agg(
        F.min("arrival_seq").alias("arrival_seq"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct(*VERSION_COLUMNS).alias("versions"),
    )


def key_conflict_report(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids delivered with several versions, or delivered and already stored.

    The clean rows are grouped once by (id, version) and joined with the stored rows on the id;
    one aggregate per id gives the counts, whether the id is stored, whether a delivered version
    differs from the stored row, and the arrival_seq a load would keep.
    """
    per_version = clean.groupBy("transaction_id", *VERSION_COLUMNS).agg(
        F.min("arrival_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    stored_rows = stored.select("transaction_id", F.struct(*VERSION_COLUMNS).alias("_stored"))
    joined = per_version.select(
        "transaction_id", "_first", "_rows", F.struct(*VERSION_COLUMNS).alias("_version")
    ).join(stored_rows, "transaction_id", "left")
    per_id = joined.groupBy("transaction_id").agg(
        F.sum("_rows").alias("clean_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("_first"),
        F.max(F.col("_stored").isNotNull()).alias("stored"),
        F.max(F.coalesce(F.col("_version") != F.col("_stored"), F.lit(False))).alias("differs_from_stored"),
    )
    return per_id.where((F.col("versions") >= 2) | F.col("stored")).select(
        "transaction_id",
        F.col("clean_rows").cast("bigint"),
        F.col("versions").cast("bigint"),
        "stored",
        "differs_from_stored",
        F.when(~F.col("stored"), F.col("_first")).alias("kept_arrival_seq"),
    )
