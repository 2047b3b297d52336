"""Deterministic train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out(key: str) -> Column:
    """Flag a deterministic 20% of keys as the holdout set. Holdout rows are still scored like all others."""
    return col(key) % HOLDOUT_MODULUS == 0
