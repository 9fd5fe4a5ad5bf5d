"""Successive runs of the incremental load against one store."""
# Every delivered or stored row in this module is made up for the test, including the
# deliberately broken values (bad dates, `oops` totals, missing-value tokens).

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.config import SUMMARY_SCHEMA
from salesmart.operators.checkpoint import CorruptCheckpointError, read_mark
from salesmart.operators.deliveries import delivery_profile
from salesmart.plans.load import (
    LoadOptions,
    NoCleanRowsError,
    fact_load_origin,
    replay_deliveries,
    run_incremental_load,
    summary_is_current,
)
from salesmart.plans.maintenance import correct_facts
from salesmart.sources.raw import EmptyDeliveryError
from salesmart.sources.store import SalesStore
from tests.helpers import raw_frame


def row(tid, date, customer="C1"):
    return (str(tid), date, customer, "male", "30", "toys", "1", "10", "10")


def opts(hour):
    return LoadOptions(run_timestamp=dt.datetime(2025, 1, 1, hour, 0, 0), as_of=dt.date(2025, 1, 1))


def stored(spark, store):
    return {r.transaction_id: r.sale_date for r in store.read_facts(spark).collect()}


def test_successive_runs(spark, store_root):
    store = SalesStore(store_root)
    first = [row(1, "2024-01-01"), row(2, "2024-01-02"), row(2, "2024-01-03")]
    r1 = run_incremental_load(spark, raw_frame(spark, first), store, opts(1))
    assert (r1.records_in_batch, r1.rows_inserted, r1.latest_date) == (3, 2, dt.date(2024, 1, 3))
    assert stored(spark, store) == {1: dt.datetime(2024, 1, 1), 2: dt.datetime(2024, 1, 2)}
    history = store.read_summary_history(spark)
    assert {r.scope for r in history.select("scope").distinct().collect()} == {"batch", "cumulative"}

    r2 = run_incremental_load(spark, raw_frame(spark, first), store, opts(2))
    assert (r2.records_in_batch, r2.rows_inserted, r2.latest_date, r2.rows_skipped_late) == (0, 0, dt.date(2024, 1, 3), 3)
    assert store.read_quality_log(spark).count() == 2
    assert store.read_summary_history(spark).select("run_id").distinct().count() == 1

    third = first + [row(3, "2024-01-03"), row(4, "2024-01-04"), row(1, "2024-01-05", customer="C9")]
    r3 = run_incremental_load(spark, raw_frame(spark, third), store, opts(3))
    assert (r3.records_in_batch, r3.rows_inserted, r3.latest_date) == (2, 1, dt.date(2024, 1, 5))
    facts = stored(spark, store)
    assert sorted(facts) == [1, 2, 4] and facts[1] == dt.datetime(2024, 1, 1)

    fourth = third + [row(5, "2024-01-06 10:00:00")]
    r4 = run_incremental_load(spark, raw_frame(spark, fourth), store, opts(4))
    assert (r4.rows_inserted, r4.latest_date) == (1, dt.date(2024, 1, 6))
    r5 = run_incremental_load(spark, raw_frame(spark, fourth), store, opts(5))
    assert (r5.records_in_batch, r5.rows_inserted, r5.latest_date) == (1, 0, dt.date(2024, 1, 6))
    assert sorted(stored(spark, store)) == [1, 2, 4, 5]
    assert store.read_quality_log(spark).count() == 5
    assert [r.log_line for r in store.read_quality_log(spark).orderBy("log_line").collect()] == [1, 2, 3, 4, 5]

    summary = store.read_summary(spark)
    daily = summary.where("metric = 'daily_total_revenue'").agg(F.sum("value")).first()[0]
    assert daily == 40.0

    spark.createDataFrame([("2025-01-02 00:00:00", "2024-13-45")], "written_at string, mark_text string").select(
        F.col("written_at").cast("timestamp_ntz"), "mark_text"
    ).write.mode("append").parquet(store.checkpoint)
    with pytest.raises(CorruptCheckpointError):
        run_incremental_load(spark, raw_frame(spark, fourth), store, opts(6))
    assert sorted(stored(spark, store)) == [1, 2, 4, 5]


def test_each_fact_knows_its_file_whatever_the_order_of_arrival(spark, store_root):
    rows = raw_frame(spark, [row(i, "2024-01-02") for i in range(1, 7)])
    blocks = F.when(F.col("arrival_seq") <= 3, "a.csv").otherwise("b.csv")
    mixed = F.when(F.col("arrival_seq") % 2 == 1, "a.csv").otherwise("b.csv")
    for name, file in (("blocks", blocks), ("mixed", mixed)):
        store, raw = SalesStore(f"{store_root}/{name}"), rows.withColumn("source_file", file)
        run_incremental_load(spark, raw, store, opts(1))
        found = {r.arrival_seq: r.loaded_from for r in store.facts.read(spark, origin=True).collect()}
        assert found == {r.arrival_seq: r.source_file for r in raw.collect()} and len(found) == 6


def test_corrections_say_which_delivered_row_they_are_from(spark, store_root):
    first = [row(1, "2024-01-02"), row(2, "2024-01-03"), row(3, "2024-02-01")]
    # The last row of id 1 is a copy of its first one; the one of id 3 is not clean.
    later = [row(1, "2024-01-02", "C2"), row(1, "2024-01-02"), row(2, "2024-03-03", "C2"), row(3, "nope", "C2")]
    store, raw = SalesStore(store_root), raw_frame(spark, first + later)
    run_incremental_load(spark, raw, store, opts(1))
    changed = correct_facts(spark, raw, store, opts(2)).collect()
    assert [(r.transaction_id, r.customer_id, r.arrival_seq) for r in changed] == [(2, "C2", 6)]
    # The same when every row comes twice, with its number.
    more = raw_frame(spark, [*first, *later, row(3, "2024-02-01", "C3")])
    changed = correct_facts(spark, more.union(more), store, opts(3)).collect()
    assert [(r.transaction_id, r.customer_id, r.arrival_seq) for r in changed] == [(3, "C3", 8)]
    found = {r.transaction_id: (r.customer_id, r.month, r.arrival_seq, r.corrected_from) for r in store.facts.read(spark, origin=True).collect()}
    assert found == {1: ("C1", 1, 1, None), 2: ("C2", 3, 2, 6), 3: ("C3", 2, 3, 8)}


def test_failed_guards_write_nothing(spark, store_root):
    store = SalesStore(store_root)
    with pytest.raises(EmptyDeliveryError):
        run_incremental_load(spark, raw_frame(spark, []), store, opts(1))
    bad = [("1", "nope", "C1", "male", "30", "toys", "1", "10", "10")]
    with pytest.raises(NoCleanRowsError):
        run_incremental_load(spark, raw_frame(spark, bad), store, opts(1))
    assert store.read_quality_log(spark).count() == 0
    assert store.read_facts(spark).count() == 0
    assert store.read_checkpoints(spark).count() == 0


def test_retry_after_interruption_inserts_nothing_twice(spark, store_root):
    store = SalesStore(store_root)
    raw = raw_frame(spark, [row(1, "2024-01-01"), row(2, "2024-01-02"), row(1, "2024-01-04")])

    class Stop(RuntimeError):
        pass

    def stop(step):
        if step == "facts":
            raise Stop()

    with pytest.raises(Stop):
        run_incremental_load(spark, raw, store, opts(1), on_step=stop)
    assert store.read_checkpoints(spark).count() == 0
    result = run_incremental_load(spark, raw, store, opts(1))
    assert result.rows_inserted == 0
    assert sorted(stored(spark, store)) == [1, 2]
    assert store.read_checkpoints(spark).count() == 1
    assert store.read_quality_log(spark).count() == 1
    assert store.read_summary(spark).where("metric = 'daily_total_revenue'").count() == 2


def test_summary_refresh_equals_rebuild(spark, tmp_path):
    """Refreshing the summary from the previous one gives the rebuild's values; after an
    interrupted run the store no longer proves the summary current, so the load rebuilds."""
    files = [[row(1, "2024-01-01"), row(2, "2024-01-02")]]
    files.append(files[-1] + [row(3, "2024-01-03", customer="C3"), row(4, "2024-01-04")])
    files.append(files[-1] + [row(5, "2024-01-05"), row(2, "2024-01-06")])
    results = {}
    for mode in ("rebuild", "refresh"):
        store = SalesStore(str(tmp_path / mode))
        for hour, rows in enumerate(files, start=1):
            options = LoadOptions(run_timestamp=dt.datetime(2025, 1, 1, hour), as_of=dt.date(2025, 1, 1), summary_mode=mode)
            if hour > 1:
                assert summary_is_current(spark, store, options.run_key)
            run_incremental_load(spark, raw_frame(spark, rows), store, options)
        results[mode] = sorted((r.summary_date, r.metric, r.dimension, r.value) for r in store.read_summary(spark).collect())
    assert results["rebuild"] == results["refresh"]
    assert sum(v for d, m, _, v in results["refresh"] if m == "daily_total_revenue") == 50.0

    store = SalesStore(str(tmp_path / "interrupted"))
    first = LoadOptions(run_timestamp=dt.datetime(2025, 1, 1, 1), summary_mode="refresh")
    run_incremental_load(spark, raw_frame(spark, files[0]), store, first)

    class Stop(RuntimeError):
        pass

    def stop(step):
        if step == "facts":
            raise Stop()

    second = LoadOptions(run_timestamp=dt.datetime(2025, 1, 1, 2), summary_mode="refresh")
    with pytest.raises(Stop):
        run_incremental_load(spark, raw_frame(spark, files[1]), store, second, on_step=stop)
    third = LoadOptions(run_timestamp=dt.datetime(2025, 1, 1, 3), summary_mode="refresh")
    assert not summary_is_current(spark, store, third.run_key)
    run_incremental_load(spark, raw_frame(spark, files[2]), store, third)
    daily = store.read_summary(spark).where("metric = 'daily_total_revenue'").agg(F.sum("value")).first()[0]
    assert daily == 50.0


def test_loads_split_by_date_equal_one_load(spark, tmp_path):
    rows = [row(i, f"2024-01-{i:02d}", customer=f"C{i % 3}") for i in range(1, 13)]
    whole = SalesStore(str(tmp_path / "whole"))
    run_incremental_load(spark, raw_frame(spark, rows), whole, opts(1))
    parts = SalesStore(str(tmp_path / "parts"))
    run_incremental_load(spark, raw_frame(spark, rows[:5]), parts, opts(1))
    run_incremental_load(spark, raw_frame(spark, rows[5:]), parts, opts(2))

    def facts(store):
        return sorted(tuple(r) for r in store.read_facts(spark).collect())

    def summary(store):
        return sorted((r.summary_date, r.metric, r.dimension, r.value) for r in store.read_summary(spark).collect())

    assert facts(whole) == facts(parts)
    assert summary(whole) == summary(parts)


def test_an_earlier_run_time_still_advances_the_mark(spark, store_root):
    store = SalesStore(store_root)
    run_incremental_load(spark, raw_frame(spark, [row(1, "2024-01-01")]), store, opts(9))
    for hour, day in ((3, 2), (9, 3)):
        result = run_incremental_load(spark, raw_frame(spark, [row(day, f"2024-01-0{day}")]), store, opts(hour))
        assert read_mark(store.read_checkpoints(spark)) == result.latest_date == dt.date(2024, 1, day)


def test_summary_export_keeps_empty_labels_quotes_and_commas(spark, store_root):
    store = SalesStore(store_root)
    assert store.read_summary_export(spark).schema == SUMMARY_SCHEMA and store.read_summary_export(spark).isEmpty()
    labels = ["", 'Men"S, 3"', "a,b", "\\", "Toys"]
    stamp = dt.datetime(2025, 1, 1)
    rows = [(dt.date(2025, 1, 1), "revenue_by_category", label, 1.5, stamp) for label in labels]
    store.export_summary_csv(spark.createDataFrame(rows, SUMMARY_SCHEMA))
    assert sorted(tuple(r) for r in store.read_summary_export(spark).collect()) == sorted(rows)
    assert 'Men""S' in "".join(r.value for r in spark.read.text(store.summary_export).collect())


def test_replay_by_file_traces_facts_and_loses_rows_behind_the_mark(spark, store_root):
    store = SalesStore(store_root)
    files = {
        "a.csv": [row(1, "2024-01-01"), row(2, "2024-01-05")],
        "b.csv": [row(3, "2024-01-04"), row(2, "2024-01-06"), row(4, "2024-01-07 08:00:00")],
        "c.csv": [row(4, "2024-01-08"), row(5, "2024-01-07"), row(6, "2024-01-09")],
    }
    parts, at = [], 0
    for name, rows in files.items():
        parts.append(raw_frame(spark, rows, name).withColumn("arrival_seq", F.col("arrival_seq") + at))
        at += len(rows)
    raw = parts[0].union(parts[1]).union(parts[2])
    results = replay_deliveries(spark, raw, store, dt.datetime(2025, 1, 1))
    assert [(r.records_in_batch, r.rows_inserted, r.rows_skipped_late) for r in results] == [(2, 2, 0), (2, 1, 1), (2, 1, 1)]
    origin = {tuple(r) for r in fact_load_origin(spark, store, results).collect()}
    assert origin == {(1, "a.csv", 1, 1), (2, "a.csv", 2, 1), (4, "b.csv", 5, 2), (6, "c.csv", 8, 3)}
    profile = {r.source_file: (r.row_count, r.first_arrival_seq, r.mark_before, r.skipped_share) for r in delivery_profile(raw, None).collect()}
    assert profile == {"a.csv": (2, 1, None, 0.0), "b.csv": (3, 3, dt.date(2024, 1, 5), 1 / 3), "c.csv": (3, 6, dt.date(2024, 1, 7), 1 / 3)}


def deliveries(spark, files):
    """Delivered files in order, by name."""
    parts, at = [], 0
    for name, rows in files.items():
        parts.append(raw_frame(spark, rows, name).withColumn("arrival_seq", F.col("arrival_seq") + at))
        at += len(rows)
    return parts


def test_replay_leaves_what_one_load_per_file_leaves(spark, tmp_path):
    files = {
        "a.csv": [row(1, "2024-01-01"), row(2, "2024-01-05"), row(2, "2024-01-05"), row(9, "oops")],
        "b.csv": [row(3, "2024-01-04"), row(1, "2024-01-02")],
        "c.csv": [row(2, "2024-01-06"), row(4, "2024-02-07 08:00:00"), row(4, "2024-01-09"), row(7, "2024-01-05")],
        "d.csv": [row(2, "2024-02-08")],
        "e.csv": [row(5, "2024-02-08 09:00:00"), row(8, "")],
    }
    parts = deliveries(spark, files)
    stores = {name: SalesStore(str(tmp_path / name)) for name in ("together", "single")}
    seed = [row(0, "2023-12-30"), row(7, "2023-12-31")]
    for store in stores.values():
        run_incremental_load(spark, raw_frame(spark, seed, "seed.csv"), store, LoadOptions(run_timestamp=dt.datetime(2024, 12, 31), run_id="seed"))
    raw = parts[0]
    for part in parts[1:]:
        raw = raw.union(part)
    results = replay_deliveries(spark, raw, stores["together"], dt.datetime(2025, 1, 1))
    for part, result in zip(parts, results, strict=True):
        options = LoadOptions(run_timestamp=result.run_timestamp, run_id=result.run_id)
        alone = run_incremental_load(spark, part, stores["single"], options)
        assert alone.to_frame(spark).collect() == result.to_frame(spark).collect()

    def left(store):
        tables = [
            store.facts.read(spark, origin=True),
            store.read_summary(spark),
            store.read_summary_history(spark),
            store.read_summary_export(spark),
            store.read_quality_log(spark),
            store.read_checkpoints(spark),
            store.completed_runs(spark),
            store.read_quarantine(spark),
        ]
        runs = [(c.run_id, c.months) for c in store.facts.version(spark).commits]
        return [sorted(map(str, t.select(*sorted(t.columns)).collect())) for t in tables] + [runs]

    assert left(stores["together"]) == left(stores["single"])


def test_a_replay_of_more_files_takes_no_more_jobs(spark, tmp_path):
    jobs = {}
    for n in (2, 12):
        raw = deliveries(spark, {"all": [row(i, f"2024-01-{i + 1:02}") for i in range(24)]})[0]
        raw = raw.withColumn("source_file", F.concat(F.floor((F.col("arrival_seq") - 1) / (24 // n)).cast("string"), F.lit(".csv")))
        spark.sparkContext.setJobGroup(f"replay-{n}", "")
        assert len(replay_deliveries(spark, raw, SalesStore(str(tmp_path / str(n))), dt.datetime(2025, 1, 1))) == n
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"replay-{n}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[12] <= jobs[2] + 5


def test_a_file_without_clean_rows_stops_the_replay_after_the_files_before_it(spark, store_root):
    store = SalesStore(store_root)
    a, b, c = deliveries(spark, {"a": [row(1, "2024-01-01")], "b": [row(2, "oops")], "c": [row(3, "2024-01-03")]})
    with pytest.raises(NoCleanRowsError):
        replay_deliveries(spark, a.union(b).union(c), store, dt.datetime(2025, 1, 1))
    assert list(stored(spark, store)) == [1] and store.read_quality_log(spark).count() == 1
