"""Distinct counts, exact or from mergeable sketches.

A theta sketch keeps every hashed value until it holds ``2**lg_nom_entries``
of them, so counts below that (4,096 by default) are exact; above it the
relative standard error is about ``1 / sqrt(2**lg_nom_entries)`` (1.6%).
Sketches merge map-side, so a group of any size costs a bounded amount of
memory and no shuffle of its distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_NOM_ENTRIES = 12


def exact_distinct(col: str) -> Column:
    return F.count_distinct(F.col(col))


def sketched_distinct(col: str, lg_nom_entries: int = DEFAULT_LG_NOM_ENTRIES) -> Column:
    """Theta-sketch estimate of the distinct non-null values of ``col``."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_nom_entries)).cast("long")
