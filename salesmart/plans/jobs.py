"""Ready-to-run queries over a folder of the job's tables.

Each function takes a SparkSession and the folder holding the tables as Parquet
(`raw_transactions`, `sales_clean`, `quality_report_log`, `sales_summary`, `checkpoint_state`)
and returns a DataFrame; nothing is collected. Parameters have the report's usual defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import CHECKPOINT_SCHEMA, FACT_COLUMNS, QUALITY_LOG_SCHEMA, REQUIRED_COLUMNS
from salesmart.functions import parse_number, parse_sale_date
from salesmart.operators import audit, cleaning, cohorts, customers, dashboard, deliveries, estimates, keys, reports, runlog, settings, summary, trend
from salesmart.operators import checkpoint as marks
from salesmart.operators.dashboard import Slice
from salesmart.plans.report import report_bundle
from salesmart.sources.raw import missing_columns, scan_raw, spread_input

RUN_TIMESTAMP = dt.datetime(2025, 1, 1, 6, 0, 0)
AS_OF = dt.date(2025, 1, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    rows = spark.read.parquet(f"{folder}/{name}.parquet")
    return spread_input(rows) if name == "raw_transactions" else rows


def _raw(spark, folder):
    return read_table(spark, folder, "raw_transactions")


def _facts(spark, folder):
    return read_table(spark, folder, "sales_clean").select(*FACT_COLUMNS)


def _log(spark, folder):
    return read_table(spark, folder, "quality_report_log").select(*QUALITY_LOG_SCHEMA.fieldNames())


def _mark(spark, folder):
    return marks.read_mark(read_table(spark, folder, "checkpoint_state").select(*CHECKPOINT_SCHEMA.fieldNames()))


def _clean(spark, folder):
    return cleaning.clean_transactions(_raw(spark, folder))


def _batch(spark, folder):
    return marks.after_mark(_clean(spark, folder), _mark(spark, folder))


# ---- delivery and cleaning -------------------------------------------------------------


def raw_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_raw(_raw(spark, folder))


def delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's size, ranges and the share of rows a date checkpoint would skip."""
    return deliveries.delivery_profile(_raw(spark, folder), _mark(spark, folder))


def delivery_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, unreadable and out-of-range fields of each delivered file."""
    return deliveries.delivery_defects(_raw(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each month come back later, and what they spend."""
    return cohorts.customer_cohort_retention(_facts(spark, folder))


def input_guard_status(spark: SparkSession, folder: str) -> DataFrame:
    """The four pre-load checks as rows (check_name, passed, missing)."""
    try:
        raw = _raw(spark, folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        raw = None
    present = raw is not None
    absent = missing_columns(raw) if present else list(REQUIRED_COLUMNS)
    has_rows = present and not raw.isEmpty()
    has_clean = present and not absent and has_rows and not cleaning.clean_transactions(raw).isEmpty()
    rows = [
        ("file_present", present, None),
        ("has_rows", bool(has_rows), None),
        ("required_columns", not absent, ", ".join(absent) if absent else None),
        ("has_clean_rows", bool(has_clean), None),
    ]
    return spark.createDataFrame(rows, "check_name string, passed boolean, missing string")


def parse_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    scanned = scan_raw(_raw(spark, folder))
    return scanned.select("arrival_seq", F.col("sale_date").alias("sale_date_text"), parse_sale_date("sale_date").alias("sale_date"))


def parse_numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    scanned = scan_raw(_raw(spark, folder))
    return scanned.select("arrival_seq", *[parse_number(c).alias(c) for c in ("age", "quantity", "price_per_unit", "total_amount")])


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quality_counters(_raw(spark, folder))


def quality_counters_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quality_counters_by_file(_raw(spark, folder))


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quarantine_rejected_rows(_raw(spark, folder))


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_exact_duplicates(_raw(spark, folder))


def clean_simple_no_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_simple(_raw(spark, folder))


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audit.label_spelling_variants(_raw(spark, folder))


def stated_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audit.stated_total_mismatch(_raw(spark, folder))


# ---- keys and checkpoint -----------------------------------------------------------------


def first_row_per_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return keys.first_row_per_transaction(_clean(spark, folder))


def new_keys_not_stored(spark: SparkSession, folder: str) -> DataFrame:
    return keys.new_keys_not_stored(_batch(spark, folder), _facts(spark, folder)).select("arrival_seq", "transaction_id")


def key_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    return keys.key_conflict_report(_clean(spark, folder), _facts(spark, folder))


def current_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    return marks.current_checkpoint(read_table(spark, folder, "checkpoint_state"))


def batch_after_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder).select("arrival_seq", "transaction_id", "sale_date")


def late_rows_skipped(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    late = marks.at_or_before_mark(cleaning.clean_transactions(raw), _mark(spark, folder))
    return late.join(raw.select("arrival_seq", "source_file"), "arrival_seq").select(
        "arrival_seq", "source_file", "transaction_id", "sale_date", "days_before_mark"
    )


def late_row_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows dated more than a week before the newest date delivered before them."""
    return marks.late_arrivals(scan_raw(_raw(spark, folder)))


def next_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    return marks.next_checkpoint(_batch(spark, folder), _mark(spark, folder))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.build_summary(_batch(spark, folder), AS_OF, RUN_TIMESTAMP)


# ---- stored facts --------------------------------------------------------------------------


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return summary.daily_revenue(_facts(spark, folder))


def quantity_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return summary.quantity_by_category(_facts(spark, folder))


def revenue_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return summary.revenue_by_gender(_facts(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return summary.revenue_by_category(_facts(spark, folder))


def top_categories_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories_by_units(_facts(spark, folder))


def gender_revenue_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gender_revenue_ranked(_facts(spark, folder))


def latest_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_daily_revenue(read_table(spark, folder, "sales_summary"))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_reconciliation(_facts(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_revenue(_facts(spark, folder))


def stored_facts_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.stored_facts_audit(_facts(spark, folder))


def age_band_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return audit.age_band_assignment(_facts(spark, folder))


# ---- dashboard --------------------------------------------------------------------------------


def slice_facts(spark: SparkSession, folder: str, category: str = "Electronics", gender: str = "Female",
                first_month: int = 3, last_month: int = 8) -> DataFrame:
    return dashboard.slice_facts(_facts(spark, folder), Slice(category, gender, first_month, last_month))


def slice_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.slice_kpis(_facts(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.monthly_revenue(_facts(spark, folder))


def monthly_revenue_grid(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.monthly_revenue_grid(_facts(spark, folder))


def revenue_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.revenue_by_age_group(_facts(spark, folder))


def units_by_month_category(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.units_by_month_category(_facts(spark, folder))


def revenue_by_category_gender(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.revenue_by_category_gender(_facts(spark, folder))


def order_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.order_value_histogram(_facts(spark, folder))


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.age_histogram(_facts(spark, folder))


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.revenue_share(_facts(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.filter_options(_facts(spark, folder))


def revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.revenue_moving_average(_facts(spark, folder))


def slice_daily_trend(spark: SparkSession, folder: str, category: str = "Electronics") -> DataFrame:
    return dashboard.slice_daily_trend(_facts(spark, folder), Slice(category=category))


def month_over_month_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.month_over_month_revenue_growth(_facts(spark, folder))


# ---- run log -----------------------------------------------------------------------------------


def run_count(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.run_count(_log(spark, folder))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.latest_run(_log(spark, folder))


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.recent_runs(_log(spark, folder))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.run_history(_log(spark, folder))


def issue_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.issue_breakdown(_log(spark, folder))


def quality_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.quality_daily_trend(_log(spark, folder))


def quality_log_after_append(spark: SparkSession, folder: str) -> DataFrame:
    """The log with this delivery's counters appended (computed, not written)."""
    return runlog.quality_log_append(_log(spark, folder), cleaning.quality_counters(_raw(spark, folder)), RUN_TIMESTAMP)


# ---- estimates and trend -------------------------------------------------------------------------


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_unique_customers(_facts(spark, folder))


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_daily_unique_customers(_facts(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_order_value_quantiles(_facts(spark, folder))


def revenue_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return trend.revenue_anomaly_days(_facts(spark, folder))


def daily_revenue_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return trend.daily_revenue_trend_fit(_facts(spark, folder))


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return trend.daily_revenue_forecast(_facts(spark, folder))


# ---- report bundle ---------------------------------------------------------------------------------


def html_report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    return report_bundle(_facts(spark, folder), read_table(spark, folder, "sales_summary"), _log(spark, folder))


def kpis_for_every_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline figures for every category, gender and range of months."""
    return settings.kpis_for_every_setting(_facts(spark, folder))


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer with their latest demographics, spending and scores in fifths."""
    return customers.customer_profiles(_facts(spark, folder))
