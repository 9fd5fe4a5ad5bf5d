"""Single files on whatever file system Spark reads, through Hadoop's own interface."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The file system that holds `path`, and the full path in it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(target)


def exists(spark: SparkSession, path: str) -> bool:
    system, target = _located(spark, path)
    return bool(system.exists(target))


def delete(spark: SparkSession, path: str) -> None:
    system, target = _located(spark, path)
    system.delete(target, True)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that a glob pattern finds, in order."""
    system, target = _located(spark, pattern)
    return sorted(found.getPath().toString() for found in system.globStatus(target) or [])


def read_text(spark: SparkSession, path: str) -> str:
    system, target = _located(spark, path)
    stream = system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _rename(spark: SparkSession, source: str, target: str, how: str) -> None:
    """Move a file in one step; `how` is NONE (fail if the target exists) or OVERWRITE."""
    fs = spark._jvm.org.apache.hadoop.fs
    option = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.valueOf(how)
    (_, old), (_, new) = _located(spark, source), _located(spark, target)
    fs.FileContext.getFileContext(new.toUri(), spark._jsc.hadoopConfiguration()).rename(old, new, options)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a place that no other job uses, in one step."""
    (system, place), (_, old) = _located(spark, target), _located(spark, source)
    system.mkdirs(place.getParent())
    if system.exists(place) or not system.rename(old, place):
        raise FileExistsError(f"Could not move {source} to {target}")


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file that appears whole or not at all; False where the path is taken already."""
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    system, target = _located(spark, draft)
    stream = system.create(target, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    try:
        _rename(spark, draft, path, "NONE")
    except Py4JJavaError as error:
        system.delete(target, False)
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def write_single_csv(rows: DataFrame, path: str, **options) -> None:
    """Write a small frame as the one CSV file `path`, in the frame's order.

    The file is written beside its place and moved there when it is complete, so that a reader finds
    the old file or the new one, also after a write that stopped halfway.
    """
    spark = rows.sparkSession
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    try:
        rows.coalesce(1).write.options(**options).csv(draft)
        (part,) = matching(spark, f"{draft}/part-*")
        _rename(spark, part, path, "OVERWRITE")
    finally:
        delete(spark, draft)
