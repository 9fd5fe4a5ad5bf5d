"""Running Arrow batch functions in Spark's Python workers."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame

_LIBRARY_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def map_batches(frame: DataFrame, function, schema: str) -> DataFrame:
    """`mapInArrow` whose workers can import this library where they see the folder it lies in.

    On a cluster without such a folder, install the library or pass it with `--py-files`.
    """
    environment = frame.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([p for p in paths if p] + [_LIBRARY_ROOT])

    def run(batches):
        yield from function(batches)
        # Workers outlive their tasks; what this one needed is free for the others.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, schema)
