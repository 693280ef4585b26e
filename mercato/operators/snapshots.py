"""Cumulative monthly snapshots per key.

A snapshot on the first day of a month covers every event dated on or before
that day.  Joining each event to every later snapshot grows as
events x months.  This operator instead grows as events + output rows:

1. each event is assigned its first visible snapshot (its own date if that is
   the 1st of a month, else the 1st of the next month);
2. events are aggregated per (key, snapshot), with map-side partial
   aggregation, so a key holding a third of all events still becomes at most
   one row per month;
3. running totals over one window per key give the state after each
   increment, and ``lead`` gives the next increment's snapshot;
4. each increment row is exploded to the snapshots it covers, and the first
   increment also emits the empty snapshots from the key's first month.

The window partitions hold one row per (key, month with events), so no
partition grows with the number of events.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ONE_MONTH = "INTERVAL 1 MONTH"


def first_visible_snapshot(d: Column) -> Column:
    """The first month start on or after a date."""
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "MM"), 1))


def _month_range(start: Column, stop: Column) -> Column:
    """Month starts from ``start`` to ``stop`` inclusive; empty when ``start > stop``."""
    return F.when(
        start <= stop, F.sequence(start, stop, F.expr(ONE_MONTH))
    ).otherwise(F.array().cast("array<date>"))


def cumulative_snapshots(
    events: DataFrame,
    *,
    key: str,
    event_date: str,
    increments: Sequence[Column],
    running: Mapping[str, Callable[[WindowSpec], Column]],
    last_snapshot: Column,
) -> DataFrame:
    """Rows ``snapshot_date, key, *running`` for every month from the key's first month.

    ``increments`` are aggregates evaluated per (key, first visible snapshot).
    ``running`` maps output names to functions of the running window that
    combine those increments.  On snapshots before the key's first visible
    event, every running column is NULL; callers turn counts into 0.
    ``last_snapshot`` is a scalar column with the last snapshot date.
    """
    states = running_states(events, key=key, event_date=event_date, increments=increments, running=running)
    return snapshots_of_states(states, key, last_snapshot)


def running_states(
    events: DataFrame,
    *,
    key: str,
    event_date: str,
    increments: Sequence[Column],
    running: Mapping[str, Callable[[WindowSpec], Column]],
) -> DataFrame:
    """One row per key and snapshot at which its running totals change.

    ``valid_from`` is the first snapshot a state holds at, ``valid_until`` the
    first one of the next state (NULL for the last state); ``first_month``
    and ``is_first`` mark a key's first state.  The rows don't depend on how far the
    snapshots reach, so they stay valid when new months open.
    """
    snap = first_visible_snapshot(F.col(event_date)).alias("valid_from")
    inc = events.groupBy(F.col(key), snap).agg(
        F.min(event_date).alias("_first_date"), *increments
    )

    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy("valid_from")
    running_frame = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_month = F.trunc(F.min("_first_date").over(by_key), "MM")
    return inc.select(
        key,
        "valid_from",
        F.lead("valid_from").over(ordered).alias("valid_until"),
        F.when(F.row_number().over(ordered) == 1, first_month).alias("first_month"),
        (F.row_number().over(ordered) == 1).alias("is_first"),
        *[build(running_frame).alias(name) for name, build in running.items()],
    )


STATE_SPAN = ("valid_from", "valid_until", "first_month", "is_first")


def snapshots_of_states(states: DataFrame, key: str, last_snapshot: Column) -> DataFrame:
    """The snapshots up to the last one that each state covers, row by row without a shuffle."""
    names = [c for c in states.columns if c not in (key, *STATE_SPAN)]
    ranged = states.withColumn("_last", last_snapshot)
    snap, last = F.col("valid_from"), F.col("_last")
    start = F.when(F.col("is_first"), F.col("first_month")).otherwise(snap)
    cover_end = F.least(F.coalesce(F.add_months(F.col("valid_until"), -1), last), last)
    # An increment without a date covers nothing; its key still has its empty snapshots.
    stop = F.when(snap.isNull(), last).otherwise(cover_end)
    exploded = ranged.select(key, "valid_from", *names, F.explode(_month_range(start, stop)).alias("snapshot_date"))
    reached = F.col("snapshot_date") >= snap
    return exploded.select("snapshot_date", key, *[F.when(reached, F.col(n)).alias(n) for n in names])


def running_sum(column: str) -> Callable[[WindowSpec], Column]:
    return lambda w: F.sum(column).over(w)


def running_max(column: str) -> Callable[[WindowSpec], Column]:
    return lambda w: F.max(column).over(w)
