"""Order-dependent running values computed without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(rows: DataFrame, order: str, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add `out`: the greatest `value` among rows with a smaller `order` (NULL for none).

    Rows are split into `ranges` equal ranges of the integer `order`; a window
    inside each range gives the running maximum there, and the maxima of earlier ranges (one
    row per range) complete it. No task holds more than one range.
    """
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    low, high = rows.agg(F.min(order), F.max(order)).first()
    width = 1 if low is None else (high - low) // ranges + 1
    with_range = rows.withColumn("_range", F.floor((F.col(order) - F.lit(low or 0)) / F.lit(width)))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    per_range = with_range.groupBy("_range").agg(F.max(value).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_range.select("_range", F.max("_range_max").over(earlier).alias("_prior_max"))
    return (
        with_range.withColumn("_inside_max", F.max(value).over(inside))
        .join(F.broadcast(prior), "_range", "left")
        .withColumn(out, F.greatest("_inside_max", "_prior_max"))
        .drop("_range", "_inside_max", "_prior_max")
    )


def smallest_at(rows: DataFrame, column: str, places: list[int]) -> list:
    """The exact values at the given places (from 1) of all rows' `column` in ascending order.

    Distinct values are counted and sorted by range over all tasks. The sizes of the ranges tell in which
    one a place lies, and only that range is looked at further.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("_n")).orderBy(column)
    placed = counts.withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = sorted((r["_part"], r["n"]) for r in placed.groupBy("_part").agg(F.sum("_n").alias("n")).collect())
    found = []
    for place in places:
        before = 0
        for part, n in parts:
            if before + n >= place:
                break
            before += n
        running = F.sum("_n").over(Window.partitionBy("_part").orderBy(column)) + before
        inside = placed.where(F.col("_part") == part).withColumn("_up_to", running)
        found.append(inside.where(F.col("_up_to") >= place).agg(F.min(column)).first()[0])
    return found
