"""The versioned fact table: overlapping writes, lookups by id, and the files it leaves."""
# Every stored row in this module is made up for the test.

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.plans import maintenance
from salesmart.sources.facts import ConcurrentChangeError
from salesmart.sources.store import SalesStore
from tests.helpers import fact_frame, ts


def facts(spark, ids, month=6, customer="C0"):
    return fact_frame(spark, [(i, ts(f"2023-{month:02}-01 00:00:00"), customer, "Male", 30.0, "Toys", 1.0, 3.0, 3.0, "26-35", month, 2023) for i in ids])


def stored(spark, table, version=None):
    return {r.transaction_id: r.customer_id for r in table.read(spark, version).collect()}


def test_overlapping_writes_store_no_id_twice(spark, store_root):
    table = SalesStore(store_root).facts
    table.append(facts(spark, [1]))
    base = table.version(spark)
    table.append(facts(spark, [2, 3], customer="first"), base)
    late = table.append(facts(spark, [3, 4], customer="second"), base)
    assert [r.transaction_id for r in late.collect()] == [4]
    assert stored(spark, table) == {1: "C0", 2: "first", 3: "first", 4: "second"}
    assert stored(spark, table, base) == {1: "C0"}  # a reader keeps the version it began with
    assert table.append(facts(spark, [4], customer="third"), base).isEmpty()
    assert table.append(facts(spark, [])).isEmpty() and len(stored(spark, table)) == 4


def test_a_version_is_published_once(spark, store_root):
    table = SalesStore(store_root).facts
    base = table.version(spark)
    commit = table.write_commit(facts(spark, [1]))
    assert table._publish(spark, type(base)(1, 16, (commit,))) and not table._publish(spark, type(base)(1, 16, ()))
    assert stored(spark, table) == {1: "C0"}


def test_stored_ids_are_looked_up_without_shuffling_them(spark, store_root):
    table = SalesStore(store_root).facts
    table.append(facts(spark, range(0, 100)))
    table.append(facts(spark, range(100, 120), month=7))
    new = table.unstored(spark.range(90, 130).withColumnRenamed("id", "transaction_id"), table.version(spark))
    assert sorted(r.transaction_id for r in new.collect()) == list(range(120, 130))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = table.unstored(spark.range(90, 130).withColumnRenamed("id", "transaction_id"), table.version(spark))
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_new_facts_are_chosen_without_shuffling_whole_rows(spark, store_root):
    table = SalesStore(store_root).facts
    table.append(facts(spark, range(0, 10)))
    version = table.version(spark)
    # Ids 5 to 14 arrive twice, the second time under another customer.
    twice = facts(spark, range(5, 15)).withColumn("arrival_seq", F.col("transaction_id") + 100)
    rows = twice.unionByName(twice.withColumn("arrival_seq", F.col("arrival_seq") + 40_000).withColumn("customer_id", F.lit("later"))).localCheckpoint()
    new = table.first_unstored(rows, version)
    assert sorted((r.transaction_id, r.customer_id) for r in new.collect()) == [(i, "C0") for i in range(10, 15)]
    assert "Exchange hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()
    # Numbers that come twice or are missing do not tell rows apart.
    for number in (F.lit(7), F.lit(None).cast("bigint")):
        new = table.first_unstored(rows.withColumn("arrival_seq", number), version)
        assert sorted(r.transaction_id for r in new.collect()) == [*range(10, 15)]


def test_a_large_month_is_written_by_many_tasks_and_a_small_one_by_few(spark, store_root):
    table = SalesStore(store_root).facts
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        alike = facts(spark, [0]).first().asDict() | {"transaction_id": F.col("id"), "customer_id": F.sha1(F.col("id").cast("string"))}
        large = spark.range(0, 60_000, 1, 16).select(*[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in alike.items()])
        table.append(large.unionByName(facts(spark, range(60_000, 60_100), month=7)))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    files = {r.month: r.n for r in maintenance.month_files(table.read_files(spark, table.version(spark))).groupBy("month").agg(F.count("*").alias("n")).collect()}
    assert files[6] > 8 and files[7] == 1


def test_compaction_keeps_all_rows_and_is_done_once(spark, store_root):
    store = SalesStore(store_root)
    for i in range(3):
        store.append_facts(facts(spark, [10 * i, 10 * i + 1]).union(facts(spark, [100 + i], month=7)))
    before = stored(spark, store.facts)
    assert maintenance.compact_facts(spark, store) == {"2023-06", "2023-07"}
    assert stored(spark, store.facts) == before and maintenance.compact_facts(spark, store) == set()
    base = store.facts.version(spark)
    store.append_facts(facts(spark, [1, 500]).where("transaction_id = 500"))
    store.facts.replace_months(spark, base, {"2023-07"}, facts(spark, [100, 101, 102], month=7, customer="new"))
    assert stored(spark, store.facts) == before | {500: "C0", 100: "new", 101: "new", 102: "new"}
    with pytest.raises(ConcurrentChangeError):
        store.facts.replace_months(spark, base, {"2023-07"}, facts(spark, [100], month=7))
    assert stored(spark, store.facts)[101] == "new"
