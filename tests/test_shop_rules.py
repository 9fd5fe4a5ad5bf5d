"""A shop's own date form, bounds and counters; defects per file; cohorts; the exported summary."""

from __future__ import annotations

import datetime as dt

from salesmart.config import RAW_SCHEMA, SUMMARY_SCHEMA, Rules
from salesmart.operators.cleaning import clean_transactions, quality_counters
from salesmart.operators.cohorts import customer_cohort_retention
from salesmart.operators.deliveries import delivery_defects
from salesmart.operators.summary import summary_export_rows
from salesmart.plans.load import LoadOptions
from salesmart.plans.recovery import recover_lost_sales
from salesmart.sources.store import SalesStore


def delivered(spark, *changes):
    """Rows made up for these tests: a clean sale each, but for the given changes."""
    base = {"sale_date": "2024-03-05", "customer_id": "c", "gender": "F", "age": "30", "product_category": "Toys", "quantity": "2", "price_per_unit": "5", "total_amount": "10"}
    rows = [{"arrival_seq": i, "source_file": "a.csv", "transaction_id": str(i), **base, **change} for i, change in enumerate(changes, 1)]
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def test_day_first_dates_only_on_request(spark):
    raw = delivered(spark, {"sale_date": "05/03/2024"}, {"sale_date": "30/02/2024"}, {"sale_date": "5/3/2024"}, {})
    assert [r.arrival_seq for r in clean_transactions(raw).collect()] == [4]
    found = {r.arrival_seq: r.sale_date for r in clean_transactions(raw, Rules(date_formats=("dd/MM/yyyy",))).collect()}
    assert found == {1: dt.datetime(2024, 3, 5), 4: dt.datetime(2024, 3, 5)}


def test_type_errors_counted_apart_by_the_first_copy(spark):
    same = {"transaction_id": "9"}
    raw = delivered(spark, {**same, "age": "old"}, {**same, "age": None}, {"age": "NA"}, {"age": " "}, {"age": "x", "gender": None}, {})
    split = quality_counters(raw, Rules(split_type_errors=True)).first()
    assert (split.duplicate_rows_dropped, split.rows_dropped_null_required, split.rows_dropped_type_conversion) == (1, 2, 2)
    default = quality_counters(raw).first()
    assert (default.rows_dropped_null_required, default.rows_dropped_type_conversion) == (4, 0)


def test_delivery_defects(spark):
    raw = delivered(spark, {"age": "inf"}, {"age": "130", "gender": "NA"}, {"total_amount": "ten"}, {"quantity": None}, {})
    found = {(r.field, r.defect): (r.row_count, r.only_defect) for r in delivery_defects(raw).collect()}
    assert found == {
        ("age", "out_of_range"): (2, 1),
        ("gender", "missing"): (1, 0),
        ("total_amount", "unreadable"): (1, 1),
        ("quantity", "missing"): (1, 1),
    }


def test_cohorts(spark):
    sales = [("a", "2023-11-30", 1.0), ("a", "2023-11-01", 2.0), ("a", "2024-01-02", 4.0), ("b", "2023-11-09", 8.0), ("c", "2024-01-31", 0.0)]
    facts = spark.createDataFrame(sales, "customer_id string, day string, total_amount double").selectExpr("customer_id", "cast(day as timestamp_ntz) sale_date", "total_amount")
    november, january = dt.date(2023, 11, 1), dt.date(2024, 1, 1)
    assert sorted(map(tuple, customer_cohort_retention(facts).collect())) == [(november, 0, 2, 2, 1.0, 11.0), (november, 2, 2, 1, 0.5, 4.0), (january, 0, 1, 1, 1.0, 0.0)]


def test_exported_labels_come_back_as_they_were(spark, tmp_path):
    labels = ["", " both ", 'a "quoted", label', "back\\slash", "\\N", "two\nlines", "cr\rhere", "crlf\r\nhere", "NA", "None", "null", '"', "\\\"", "#x", ",", "\\"]
    stamp = dt.datetime(2025, 1, 1, 6)
    rows = [(dt.date(2025, 1, 1), "revenue_by_gender", label, 0.1 + i, stamp) for i, label in enumerate(labels)]
    store = SalesStore(str(tmp_path))
    assert store.read_summary_export(spark).schema == SUMMARY_SCHEMA
    store.export_summary_csv(summary_export_rows(spark.createDataFrame(rows, SUMMARY_SCHEMA)).drop("export_rank"))
    assert sorted(map(tuple, store.read_summary_export(spark).collect())) == sorted(rows)
    assert '"a ""quoted"", label"' in next((tmp_path / "export" / "sales_summary_csv").glob("*.csv")).read_text()


def test_recovery_inserts_lost_sales_once(spark, tmp_path):
    raw = delivered(spark, {"sale_date": "05/03/2024"}, {}, {})
    store = SalesStore(str(tmp_path))
    store.append_facts(clean_transactions(raw).where("transaction_id = 3"))
    options = LoadOptions(run_timestamp=dt.datetime(2025, 1, 1, 7))
    found = recover_lost_sales(spark, raw, store, options, ["dd/MM/yyyy"])
    assert {r.transaction_id: r.lost_as for r in found.collect()} == {1: "rejected", 2: "late"}
    assert store.read_facts(spark).count() == 3
    assert store.read_summary(spark).where("metric = 'revenue_by_gender'").first()["value"] == 30.0
    assert recover_lost_sales(spark, raw, store, options, ["dd/MM/yyyy"]).isEmpty()
