"""Intermediate tables in the shared folder that the session names in `spark.checkpoint.dir`.

A table that is written and read again cuts the lineage and survives the loss of executors.
Tables that a returned DataFrame still reads stay until the owner of the folder clears it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def unused_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores before it where the frame has such a column, in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def bundled(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and all other columns in one, so that none of their names can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(None).alias("_"), *others).alias("others"))


def unbundled(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the frame that `bundled` took, in their order."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`").alias(c) for c in columns])


class Scratch:
    """A folder of intermediate tables, made for one call of an operator."""

    def __init__(self, spark: SparkSession, label: str):
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not base:
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        self._spark = spark
        self._folder = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._made: set[str] = set()
        self._count = 0

    def path(self, name: str) -> str:
        """A path for a table or a set of files below this folder."""
        return f"{self._folder}/{name}"

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write the frame once and return it as read from the shared folder."""
        self._count += 1
        path = self.path(f"{name}-{self._count}")
        frame.write.option("compression", "zstd").parquet(path)
        self._made.add(path)
        kept = self._spark.read.schema(frame.schema).parquet(path)
        kept.scratch_path = path
        return kept

    def keep_numbered(self, frame: DataFrame, number: str) -> DataFrame:
        """Write the frame once with a column `number` that tells its rows apart."""
        return self.keep(frame.withColumn(number, F.monotonically_increasing_id()), "numbered")

    def drop(self, *frames: DataFrame) -> None:
        """Remove tables that this object wrote and that nothing reads any more."""
        for frame in frames:
            path = getattr(frame, "scratch_path", None)
            if path in self._made:
                target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)
                self._made.discard(path)
