# Every delivered or stored row in this module is made up for the test, including the
# deliberately broken values (bad dates, `oops` totals, missing-value tokens).
import random

from pyspark.sql import functions as F

from salesmart.operators import cleaning, keys
from salesmart.operators.ordering import max_before
from salesmart.sources.store import SalesStore
from salesmart.streaming import ingest
from tests.helpers import fact_frame, raw_frame, ts


def test_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    seqs = rng.sample(range(1, 10_000), 400)
    rows = [(s, float(rng.randint(0, 1000))) for s in seqs]
    df = spark.createDataFrame(rows, "seq bigint, v double")
    got = {r.seq: r.m for r in max_before(df, "seq", "v", "m", ranges=7).collect()}
    for s, _ in rows:
        earlier = [v for t, v in rows if t < s]
        assert got[s] == (max(earlier) if earlier else None)


ROWS = [
    ("1", "2024-01-01", "C1", "male", "30", "toys", "1", "10", "10"),
    ("2", "2024-01-02", "C2", "female", "40", "books", "2", "5", "10"),
    ("2", "2024-01-03", "C2", "female", "40", "books", "9", "5", "45"),
    ("3", "2024-01-02", "NA", "female", "40", "books", "2", "5", "10"),
    ("1", "2024-01-01", "C1", "male", "30", "toys", "1", "10", "10"),
    ("4", "2023-12-01", "C4", "male", "30", "toys", "1", "10", "10"),
    ("5", "2024-01-05", "C5", "male", "30", "toys", "1", "10", "10"),
]


def test_micro_batches_give_the_batch_result_and_replays_change_nothing(spark, store_root):
    store = SalesStore(store_root)
    store.append_facts(fact_frame(spark, [(5, ts("2023-06-01 00:00:00"), "C0", "Male", 30.0, "Toys", 1.0, 3.0, 3.0, "26-35", 6, 2023)]))
    raw = raw_frame(spark, ROWS)
    handle = ingest.clean_ingest_handler(store)
    counters = ingest.file_counters_handler(store)
    late = ingest.late_rows_handler(store, max_days=7)
    for batch_id, (lo, hi) in enumerate([(1, 2), (3, 5), (6, 7)]):
        part = raw.where(F.col("arrival_seq").between(lo, hi))
        for _ in range(2):
            handle(part, batch_id)
            counters(part, batch_id)
            late(part, batch_id)
    facts = {r.transaction_id: (r.sale_date, r.quantity) for r in store.read_facts(spark).collect()}
    assert facts == {
        1: (ts("2024-01-01 00:00:00"), 1.0),
        2: (ts("2024-01-02 00:00:00"), 2.0),
        4: (ts("2023-12-01 00:00:00"), 1.0),
        5: (ts("2023-06-01 00:00:00"), 1.0),
    }
    daily = {r.sale_day.isoformat(): r.revenue for r in ingest.daily_revenue_now(spark, store).collect()}
    assert daily == {"2023-06-01": 3.0, "2024-01-01": 10.0, "2024-01-02": 10.0, "2023-12-01": 10.0}
    assert ingest.file_counters_now(spark, store).collect() == cleaning.quality_counters_by_file(raw).collect()
    assert [(r.arrival_seq, r.days_late) for r in ingest.late_rows_now(spark, store).collect()] == [(6, 33)]
    reasons = sorted((r.arrival_seq, r.drop_reason) for r in ingest.stream_quarantine_now(spark, store).collect())
    assert reasons == [(4, "null_required"), (5, "duplicate")]
    assert reasons == sorted((r.arrival_seq, r.drop_reason) for r in cleaning.quarantine_rejected_rows(raw).collect())
    expected = keys.facts_after_insert(cleaning.clean_transactions(raw), fact_frame(spark, []))
    assert {r.transaction_id for r in expected.collect()} == {1, 2, 4, 5}
