"""Time-zone-free literals for dates and local timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: dt.datetime | str) -> Column:
    """TIMESTAMP_NTZ literal; built from text so the session time zone plays no part."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: dt.date | str | None) -> Column:
    """DATE literal, or a NULL date for None."""
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def midnight_of(value: dt.date | str) -> Column:
    """TIMESTAMP_NTZ at midnight starting the given day."""
    return date_literal(value).cast("timestamp_ntz")
