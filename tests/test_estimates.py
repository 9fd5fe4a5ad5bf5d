"""Approximate queries against exact answers computed from the same tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


def test_unique_customers_within_five_percent(spark, folder):
    estimate = jobs.approx_unique_customers(spark, folder).first().customers_estimate
    exact = jobs.read_table(spark, folder, "sales_clean").select("customer_id").distinct().count()
    assert estimate > 0 and abs(estimate - exact) <= 0.05 * exact


def test_daily_unique_customers(spark, folder):
    facts = jobs.read_table(spark, folder, "sales_clean")
    exact = {
        r.sale_day: r.n
        for r in facts.groupBy(F.to_date("sale_date").alias("sale_day")).agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    estimates = {r.sale_day: r.customers_estimate for r in jobs.approx_daily_unique_customers(spark, folder).collect()}
    assert set(estimates) == set(exact)
    for day, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(estimates[day] - n) <= allowed, (day, n, estimates[day])


def test_order_value_quantiles_are_close_in_rank(spark, folder):
    facts = jobs.read_table(spark, folder, "sales_clean")
    values = {}
    for r in facts.select("product_category", "total_amount").collect():
        values.setdefault(r.product_category, []).append(r.total_amount)
    result = {r.product_category: r for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    assert set(result) == set(values)
    for category, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, got in ((0.5, result[category].p50), (0.9, result[category].p90), (0.99, result[category].p99)):
            exact_pos = max(1, math.ceil(q * n))
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions, (category, q, got)
            assert min(abs(p - exact_pos) for p in positions) <= 0.01 * n + 1, (category, q)


def test_forecast_follows_the_series(spark, folder):
    forecast = jobs.daily_revenue_forecast(spark, folder).orderBy("forecast_day").collect()
    daily = jobs.daily_revenue(spark, folder).agg(F.max("sale_day"), F.avg("revenue"), F.stddev("revenue")).first()
    assert len(forecast) == 28
    assert (forecast[0].forecast_day - daily[0]).days == 1
    assert all(abs(f.forecast - daily[1]) < 5 * daily[2] + abs(f.trend - daily[1]) for f in forecast)
