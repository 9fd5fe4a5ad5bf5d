"""Each ready-made query against its reference SQL, run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from salesmart.plans import jobs
from salesmart.plans.reference_sql import REFERENCE_SQL
from tests.rowcompare import assert_same_rows

TABLES = ("raw_transactions", "sales_clean", "quality_report_log", "sales_summary", "checkpoint_state")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_reference_sql(spark, tables_root, name, scale):
    folder = os.path.join(tables_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, folder)
    expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name}@{scale}")
