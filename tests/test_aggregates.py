# Every delivered or stored row in this module is made up for the test, including the
# deliberately broken values (bad dates, `oops` totals, missing-value tokens).
import datetime as dt

from salesmart.config import QUALITY_LOG_SCHEMA
from salesmart.operators import dashboard, reports, runlog, summary, trend
from salesmart.operators.dashboard import Slice
from tests.helpers import fact_frame

AS_OF = dt.date(2025, 1, 1)
RUN = dt.datetime(2025, 1, 1, 6, 0, 0)


def fact(tid, when, category="Toys", gender="Male", total=10.0, quantity=1.0, age=30.0, customer="C1"):
    return (tid, when, customer, gender, age, category, quantity, total / quantity if quantity else 0.0, total,
            "26-35", when.month, when.year)


def test_summary_of_two_rows(spark):
    day = dt.datetime(2024, 1, 1)
    facts = fact_frame(spark, [fact(1, day, "Electronics", "Male", 200.0, 2.0), fact(2, day, "Beauty", "Female", 50.0, 1.0)])
    rows = {(r.summary_date, r.metric, r.dimension): r.value for r in summary.build_summary(facts, AS_OF, RUN).collect()}
    assert rows == {
        (dt.date(2024, 1, 1), "daily_total_revenue", "all"): 250.0,
        (AS_OF, "top_selling_category_quantity", "Beauty"): 1.0,
        (AS_OF, "top_selling_category_quantity", "Electronics"): 2.0,
        (AS_OF, "revenue_by_gender", "Female"): 50.0,
        (AS_OF, "revenue_by_gender", "Male"): 200.0,
        (AS_OF, "revenue_by_category", "Beauty"): 50.0,
        (AS_OF, "revenue_by_category", "Electronics"): 200.0,
    }


def test_empty_input_gives_empty_summary(spark):
    facts = fact_frame(spark, [])
    out = summary.build_summary(facts, AS_OF, RUN)
    assert out.columns == ["summary_date", "metric", "dimension", "value", "run_timestamp"]
    assert out.count() == 0


def test_moving_average_counts_rows_not_days(spark):
    facts = fact_frame(spark, [fact(1, dt.datetime(2024, 1, 1), total=10.0), fact(2, dt.datetime(2024, 1, 20), total=30.0)])
    rows = dashboard.revenue_moving_average(facts).orderBy("sale_day").collect()
    assert [r.ma7 for r in rows] == [10.0, 20.0]


def test_top_category_ties_and_empty_slice(spark):
    facts = fact_frame(spark, [fact(1, dt.datetime(2024, 1, 1), "Toys", total=5.0), fact(2, dt.datetime(2024, 1, 1), "Books", total=5.0)])
    k = dashboard.slice_kpis(facts).first()
    assert (k.total_revenue, k.transactions, k.avg_order_value, k.unique_customers, k.top_category) == (10.0, 2, 5.0, 1, "Books")
    empty = dashboard.slice_kpis(facts, Slice(category="Garden")).first()
    assert (empty.total_revenue, empty.transactions, empty.avg_order_value, empty.unique_customers, empty.top_category) == (
        0.0, 0, 0.0, 0, "N/A")


def test_month_filter_merges_years(spark):
    facts = fact_frame(spark, [fact(1, dt.datetime(2023, 1, 5)), fact(2, dt.datetime(2024, 1, 9)), fact(3, dt.datetime(2024, 3, 9))])
    assert dashboard.monthly_revenue(facts).count() == 3
    units = dashboard.units_by_month_category(facts).orderBy("month").collect()
    assert [(r.month, r.month_name, r.units) for r in units] == [(1, "Jan", 2.0), (3, "Mar", 1.0)]
    assert sorted(r.transaction_id for r in dashboard.slice_facts(facts, Slice(first_month=1, last_month=2)).collect()) == [1, 2]


def test_histogram_edges(spark):
    same = fact_frame(spark, [fact(1, dt.datetime(2024, 1, 1), total=7.0), fact(2, dt.datetime(2024, 1, 2), total=7.0)])
    assert [(r.bin, r.orders) for r in dashboard.order_value_histogram(same).collect()] == [(1, 2)]
    spread = fact_frame(spark, [fact(i, dt.datetime(2024, 1, 1), total=float(i)) for i in range(1, 31)] + [fact(99, dt.datetime(2024, 1, 1), total=100.0)])
    bins = {r.bin: r.orders for r in dashboard.order_value_histogram(spread).collect()}
    assert max(bins) == 30 and bins[30] == 1 and sum(bins.values()) == 31


def test_month_over_month_skips_gaps(spark):
    facts = fact_frame(spark, [fact(1, dt.datetime(2023, 12, 5), total=10.0), fact(2, dt.datetime(2024, 1, 5), total=15.0),
                               fact(3, dt.datetime(2024, 3, 5), total=20.0)])
    rows = {(r.year, r.month): (r.prev_revenue, r.growth_pct) for r in dashboard.month_over_month_revenue_growth(facts).collect()}
    assert rows == {(2023, 12): (None, None), (2024, 1): (10.0, 50.0), (2024, 3): (None, None)}


def test_trend_fit_on_one_point_and_a_line(spark):
    one = fact_frame(spark, [fact(1, dt.datetime(2024, 1, 1), total=42.0)])
    r = trend.daily_revenue_trend_fit(one).first()
    assert (r.slope, r.intercept, r.r2, r.points) == (0.0, 42.0, None, 1)
    line = fact_frame(spark, [fact(i, dt.datetime(2024, 1, 1) + dt.timedelta(days=2 * i), total=5.0 + 4.0 * i) for i in range(5)])
    r = trend.daily_revenue_trend_fit(line).first()
    assert abs(r.slope - 2.0) < 1e-9 and abs(r.intercept - 5.0) < 1e-9 and abs(r.r2 - 1.0) < 1e-9
    forecast = trend.daily_revenue_forecast(line, horizon_days=3).orderBy("forecast_day").collect()
    assert [f.forecast_day for f in forecast] == [dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 12)]
    assert abs(forecast[0].trend - (5.0 + 2.0 * 9)) < 1e-9


def test_top_k_reports_break_ties_by_label(spark):
    facts = fact_frame(spark, [fact(i, dt.datetime(2024, 1, 1), f"C{i % 7}", quantity=1.0) for i in range(14)])
    top = reports.top_categories_by_units(facts).collect()
    assert [(r.category, r.rank) for r in top] == [("C0", 1), ("C1", 2), ("C2", 3), ("C3", 4), ("C4", 5)]


def _log(spark, rows):
    return spark.createDataFrame(rows, QUALITY_LOG_SCHEMA)


def test_run_log_queries_on_empty_and_tied_logs(spark):
    empty = _log(spark, [])
    latest = runlog.latest_run(empty).first()
    assert latest.log_line is None and latest.total_rows_input == 0 and latest.run_timestamp is None
    assert runlog.issue_breakdown(empty).count() == 0
    assert runlog.run_count(empty).first().runs == 0
    t = dt.datetime(2024, 5, 1, 10, 0, 0)
    log = _log(spark, [(1, 10, 1, 2, 0, 3, 4, 6, t), (2, 10, 0, 0, 0, 0, 10, 0, t), (3, 5, 0, 5, 0, 0, 0, 5, t)])
    assert runlog.latest_run(log).first().log_line == 3
    assert [(r.issue, r.dropped) for r in runlog.issue_breakdown(log).collect()] == [("Nulls", 5)]
    recent = runlog.recent_runs(log).orderBy("position").collect()
    assert [(r.position, r.log_line, r.status) for r in recent] == [(1, 1, "Issues"), (2, 2, "Clean"), (3, 3, "Issues")]
    appended = runlog.quality_log_append(log, spark.createDataFrame([(1, 0, 0, 0, 0, 1, 0)], "total_rows_input bigint, duplicate_rows_dropped bigint, rows_dropped_null_required bigint, rows_dropped_type_conversion bigint, rows_dropped_business_rules bigint, rows_output_clean bigint, total_rows_dropped bigint"), RUN)
    assert sorted(r.log_line for r in appended.collect()) == [1, 2, 3, 4]
