"""Joins against lookup tables.

Only tables whose size is bounded by definition, not by data volume, get a
broadcast hint: the 27 federative units, the category translations, the
calendar and the rate document.  Dimensions that grow with the data
(customers, sellers, products) are joined without a hint so that adaptive
query execution measures the real size at run time and either broadcasts it
or keeps a sort-merge join, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Mark a table as bounded by definition so joins broadcast it."""
    return F.broadcast(df)


def join_bounded(
    left: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join a fact to a bounded lookup table with a broadcast hash join."""
    return left.join(bounded(lookup), on, how)
