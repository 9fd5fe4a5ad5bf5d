"""Column expressions used across the job; every one stays inside Spark's JVM engine."""

from salesmart.functions.labels import age_band, band_order, month_name, normalize_label, strip_space
from salesmart.functions.literals import date_literal, midnight_of, timestamp_literal
from salesmart.functions.parsing import (
    missing_to_null,
    parse_number,
    parse_sale_date,
    parse_transaction_id,
)

__all__ = [
    "age_band",
    "band_order",
    "date_literal",
    "midnight_of",
    "timestamp_literal",
    "missing_to_null",
    "month_name",
    "normalize_label",
    "parse_number",
    "parse_sale_date",
    "parse_transaction_id",
    "strip_space",
]
