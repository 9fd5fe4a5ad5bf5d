"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.config import FACT_SCHEMA, RAW_SCHEMA

RAW_FIELDS = RAW_SCHEMA.fieldNames()


def raw_frame(spark: SparkSession, rows, source_file: str = "delivery_0001.csv") -> DataFrame:
    """Delivered rows from tuples of the nine text fields; arrival_seq numbers them from 1."""
    data = [(i + 1, source_file, *[None if v is None else str(v) for v in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


def fact_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FACT_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
