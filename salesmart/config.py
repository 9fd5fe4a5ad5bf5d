"""Column names, schemas, validation rules and fixed labels of the sales job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The nine fields every delivered sales file must carry, in the order the job lists them.
REQUIRED_COLUMNS = (
    "transaction_id",
    "sale_date",
    "customer_id",
    "gender",
    "age",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
)

# Fields parsed from text; a failure to parse makes the field missing.
NUMERIC_COLUMNS = ("age", "quantity", "price_per_unit", "total_amount")

# Cell texts read as missing values: the usual missing-value markers of CSV exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Age band labels in age order; ages in the gaps between bands (25.5, 35.5, 45.5) are "60+".
AGE_BANDS = ("<18", "18-25", "26-35", "36-45", "46-60", "60+")
UNKNOWN_AGE_BAND = "Unknown"

# Short month names, January first.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Summary metrics in the order the export file lists them.
SUMMARY_METRICS = (
    "daily_total_revenue",
    "top_selling_category_quantity",
    "revenue_by_gender",
    "revenue_by_category",
)

# Quality counters in the order of the quality log.
QUALITY_COUNTERS = (
    "total_rows_input",
    "duplicate_rows_dropped",
    "rows_dropped_null_required",
    "rows_dropped_type_conversion",
    "rows_dropped_business_rules",
    "rows_output_clean",
    "total_rows_dropped",
)

# Drop reasons, in the order cleaning applies its stages.
DROP_DUPLICATE = "duplicate"
DROP_NULL = "null_required"
DROP_TYPE = "type_conversion"
DROP_RULE = "business_rule"


@dataclass(frozen=True)
class Rules:
    """How a shop's rows are read and judged: inclusive ranges, date formats, the drop counters.

    `date_formats` are further forms of a sale date, of fixed-width numbers such as `dd/MM/yyyy`.
    `split_type_errors` counts rows whose fields are all present but do not all parse under
    type conversion instead of missing fields.
    """

    min_age: float = 0
    max_age: float = 120
    min_quantity: float = 0
    max_quantity: float = 1000
    min_price: float = 0
    max_price: float = 100000
    date_formats: tuple[str, ...] = ()
    split_type_errors: bool = False


DEFAULT_RULES = Rules()

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("price_per_unit", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

RAW_SCHEMA = T.StructType(
    [T.StructField("arrival_seq", T.LongType()), T.StructField("source_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("summary_date", T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("run_timestamp", T.TimestampNTZType()),
    ]
)

QUALITY_LOG_SCHEMA = T.StructType(
    [T.StructField("log_line", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in QUALITY_COUNTERS]
    + [T.StructField("run_timestamp", T.TimestampNTZType())]
)

CHECKPOINT_SCHEMA = T.StructType(
    [T.StructField("written_at", T.TimestampNTZType()), T.StructField("mark_text", T.StringType())]
)
