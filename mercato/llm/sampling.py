"""A bounded sample of labelled rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1_000_003


def bounded_sample(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of their keys; all rows if there are fewer."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)) < round(share * BUCKETS))
