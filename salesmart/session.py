"""Session settings the jobs are designed for.

The jobs read the session's `spark.checkpoint.dir` for lineage cuts; on a cluster it must name a
folder every executor can reach (HDFS, an object store, a shared volume).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins and partition counts at run time
# and splits skewed shuffle partitions; 128 MB input splits keep tasks short.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "salesmart", master: str | None = None, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the scale settings; `checkpoint_dir` is used only where none is configured."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and checkpoint_dir:
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        configured = checkpoint_dir
    if configured and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return spark
