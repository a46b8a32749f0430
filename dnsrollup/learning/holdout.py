"""Deterministic train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(column_name: str) -> Column:
    """Flag about 25% of values as holdout by hash, stable across runs and datasets."""
    return F.md5(column_name) < "4"
