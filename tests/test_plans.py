"""The physical plans keep to the built-in engine and push work down to the scan."""

import re

from salesmart.operators import cleaning, dashboard, keys, summary
from salesmart.operators.dashboard import Slice
from salesmart.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, as `DataFrame.explain("formatted")` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_runs_without_python(spark, sf001):
    text = plan(jobs.clean_transactions(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_copy_groups_aggregate_map_side(spark, sf001):
    df = cleaning.drop_exact_duplicates(jobs.read_table(spark, sf001, "raw_transactions"))
    assert plan(df).count("HashAggregate") >= 2


def test_slice_filters_reach_the_scan(spark, sf001):
    facts = jobs.read_table(spark, sf001, "sales_clean")
    text = plan(dashboard.slice_facts(facts, Slice("Electronics", "Female", 3, 8)))
    assert "EqualTo(product_category,Electronics), EqualTo(gender,Female), GreaterThanOrEqual(month,3)" in text


def test_daily_revenue_reads_two_columns(spark, sf001):
    text = plan(summary.daily_revenue(jobs.read_table(spark, sf001, "sales_clean")))
    assert "ReadSchema: struct<sale_date:timestamp_ntz,total_amount:double>" in text


def test_summary_scans_facts_once(spark, sf001):
    facts = jobs.read_table(spark, sf001, "sales_clean")
    text = plan(summary.build_summary(facts, "2025-01-01", "2025-01-01 06:00:00"))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1 and "Expand" in text


def test_no_join_with_the_facts_or_the_delivery_is_forced_to_broadcast(spark, sf001):
    facts = jobs.read_table(spark, sf001, "sales_clean")
    batch = cleaning.clean_transactions(jobs.read_table(spark, sf001, "raw_transactions"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (keys.new_keys_not_stored(batch, facts), keys.key_conflict_report(batch, facts)):
            assert "BroadcastExchange" not in plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_first_row_per_key_limits_before_the_shuffle(spark, sf001):
    clean = jobs.clean_transactions(spark, sf001)
    df = keys.earliest_per_key(clean)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text
