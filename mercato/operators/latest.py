"""Latest row per key without collecting groups.

``max_by`` keeps one candidate per group and merges partial results map-side,
so a key with millions of rows costs no more memory than a key with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def review_rank(
    creation_date: str = "creation_date",
    answer_ts: str = "answer_ts",
    review_id: str = "review_id",
    score: str = "score",
) -> Column:
    """Ordering of reviews of one order: the latest creation date wins.

    A struct compares field by field with NULL below every value, so a review
    without a creation date ranks below every dated one.  Ties go to the
    greatest answer time, then review id, then score, so the result does not
    depend on row order.
    """
    return F.struct(
        F.col(creation_date), F.col(answer_ts), F.col(review_id), F.col(score)
    )


def latest_value(df: DataFrame, key: str | list[str], value: str, rank: Column) -> DataFrame:
    """One row per key with the value of its highest-ranked row."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.max_by(F.col(value), rank).alias(value))
