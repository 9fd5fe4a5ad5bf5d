"""Readers and writers: delivered sales files and the job's own tables."""

from salesmart.sources.raw import (
    DeliveryMissingError,
    EmptyDeliveryError,
    MissingColumnsError,
    read_delivery_csv,
    require_columns,
    scan_raw,
)
from salesmart.sources.store import SalesStore

__all__ = [
    "DeliveryMissingError",
    "EmptyDeliveryError",
    "MissingColumnsError",
    "SalesStore",
    "read_delivery_csv",
    "require_columns",
    "scan_raw",
]
