"""Running Arrow batch functions in Spark's Python workers, as the whole library does it."""

from salesmart.workers import map_batches

__all__ = ["map_batches"]
