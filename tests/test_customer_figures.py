"""Figures for every dashboard setting and customer profiles against plain versions."""
# Every stored row in this module is made up for the test.

import math
import random

from salesmart.operators.customers import customer_profiles
from salesmart.operators.dashboard import Slice, slice_kpis
from salesmart.operators.ordering import smallest_at
from salesmart.operators.settings import kpis_for_every_setting
from tests.helpers import fact_frame, ts


def facts(spark, n=300):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        month, price = rng.randint(1, 12), rng.randint(100, 999) / 100
        customer = "C9" if rng.random() < 0.3 else f"C{rng.randint(0, 40)}"
        rows.append((i, ts(f"2023-{month:02}-{rng.randint(1, 28):02} 00:00:00"), customer, rng.choice(["Male", "Female", "All"]), 30.0, rng.choice(["Toys", "Books", "All"]), 1.0, price, price, rng.choice(["26-35", "60+"]), month, 2023))
    return fact_frame(spark, rows), rows


def test_every_setting_equals_its_slice(spark):
    frame, _ = facts(spark)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in kpis_for_every_setting(frame).collect()}
    assert len(found) == 3 * 3 * 78
    for setting in [("All", "All", 1, 12), ("Toys", "Male", 2, 5), ("All", "Female", 7, 7), ("Books", "All", 1, 11)]:
        revenue, count, average, customers, top = slice_kpis(frame, Slice(*setting)).first()
        assert math.isclose(found[setting][0], revenue) and math.isclose(found[setting][2], average)
        assert (found[setting][1], found[setting][3], found[setting][4]) == (count, customers, top)
    assert kpis_for_every_setting(frame.limit(0)).where("transactions = 0 and top_category = 'N/A'").count() == 78


def test_profiles_and_scores(spark):
    frame, rows = facts(spark)
    own = {}
    for r in rows:
        own.setdefault(r[2], []).append(r)
    measures = {c: (max(r[1] for r in rs), len(rs), round(sum(r[8] for r in rs), 3)) for c, rs in own.items()}

    def score(customer, k):
        below = sum(m[k] < measures[customer][k] for m in measures.values())
        return 1 + 5 * below // len(measures)

    found = {r.customer_id: r for r in customer_profiles(frame).collect()}
    assert found.keys() == own.keys()
    for c, r in found.items():
        last = max(own[c], key=lambda x: (x[1], x[0]))
        assert (r.gender, r.age_group, r.last_sale, r.transactions) == (last[3], last[9], last[1].date(), len(own[c]))
        assert (r.recency_score, r.frequency_score, r.revenue_score) == tuple(score(c, k) for k in range(3))
    assert customer_profiles(frame.limit(0)).isEmpty()


def test_values_at_given_places(spark):
    values = [random.Random(1).randint(0, 50) for _ in range(200)]
    frame = spark.createDataFrame([(v,) for v in values], "v int")
    assert smallest_at(frame, "v", [1, 40, 100, 200]) == [sorted(values)[k - 1] for k in (1, 40, 100, 200)]
