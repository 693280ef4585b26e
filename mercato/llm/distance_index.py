"""Exact search for the largest inner products through an index of pivot distances.

Every vector gets one more coordinate that brings all of them to one length;
then the largest inner product belongs to the nearest vector.  The index keys
a vector by its nearest pivot and its distance from it.  A query first
searches the region of its own nearest pivot.  The score it must beat is then
known, and by the triangle inequality most other regions, or all but a few
rings of them, cannot hold a better vector.  Within a region the search goes
outward from the ring at the query's own distance and stops at the first ring
that is too far off.

Pivots are a bounded sample; every vector is indexed and every bound is safe,
so the result is exact.  A region with many vectors is dealt to several
tasks, and so are many queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.stored import stored
from mercato.llm.vectors import matrix, whole_vectors

SCALE = 256
PIVOTS = 32
REGION_ROWS = 16_384
QUERY_ROWS = 4_096
RING_ROWS = 512

_FOUND = "query_id long, vec_id long, score long"
_KEYED = "vec_id long, vector array<long>, pivot int, distance double"


@dataclass(frozen=True)
class Pivots:
    """Sampled vectors of the index, brought to the length of the longest one."""

    width: int
    length_squared: float
    points: np.ndarray

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.length_squared - np.einsum("ij,ij->i", vectors, vectors), 0))
        return np.column_stack([vectors, missing])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Distance of every point (lifted vectors or flat queries) from every pivot."""
        squares = np.einsum("ij,ij->i", points, points)[:, None] + self.length_squared - 2 * points @ self.points.T
        return np.sqrt(np.maximum(squares, 0))

    def most(self, queries: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """The largest inner product with a vector at least ``gap`` away, rounded up past all errors."""
        squares = np.einsum("ij,ij->i", queries, queries) + self.length_squared
        return (squares[:, None] - gap**2) / 2 + 1e-6 * squares[:, None] + 1


def flat(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([queries, np.zeros(len(queries))])


def _keyed(batches: Iterable[pa.RecordBatch], pivots: Pivots) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = matrix(batch.column(1), pivots.width)
        away = pivots.distances(pivots.lifted(vectors.astype(float)))
        near = away.argmin(axis=1)
        columns = [
            batch.column(0), pa.array(list(vectors), pa.list_(pa.int64())), pa.array(near, pa.int32()),
            pa.array(away[np.arange(len(near)), near]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "pivot", "distance"])


def _best(found: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` highest scores of each query, equal ones by smaller id."""
    found = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("query").cumcount() < most]


def _search(queries: pd.DataFrame, rows: pd.DataFrame, pivots: Pivots, most: int) -> pd.DataFrame:
    """Search one part of a region for a block of queries, ring by ring outward from each query's own distance."""
    nothing = pd.DataFrame({name: pd.Series(dtype="int64") for name in ("query_id", "vec_id", "score")})
    if queries.empty or rows.empty:
        return nothing
    rows = rows.sort_values(["distance", "vec_id"])
    ids, away = rows["vec_id"].to_numpy(), rows["distance"].to_numpy()
    vectors, asked = np.stack(rows["vector"]), np.stack(queries["vector"])
    if pivots.length_squared < 2**53:  # doubles hold every product and sum exactly, and multiply faster
        vectors, asked = vectors.astype(float), asked.astype(float)
    names, floor = queries["vec_id"].to_numpy(), queries["floor"].to_numpy().astype(float)
    starts = np.arange(0, len(ids), RING_ROWS)
    ends = np.minimum(starts + RING_ROWS, len(ids))
    own = pivots.distances(flat(asked.astype(float)))[:, rows["pivot"].iloc[0]][:, None]
    gap = np.maximum(0, np.maximum(away[starts] - own, own - away[ends - 1]))
    outward = np.argsort(gap, axis=1, kind="stable")
    reach = pivots.most(asked.astype(float), np.take_along_axis(gap, outward, axis=1))

    best = pd.DataFrame({"query": [], "vec_id": [], "score": []}, dtype="int64")
    for step in range(len(starts)):
        open_queries = np.flatnonzero(reach[:, step] >= floor)
        if not len(open_queries):
            break
        found = [best]
        for ring in np.unique(outward[open_queries, step]):
            here = open_queries[outward[open_queries, step] == ring]
            part = slice(starts[ring], ends[ring])
            scores = asked[here] @ vectors[part].T
            hit, at = np.nonzero((scores >= floor[here, None]) & (ids[part] != names[here, None]))
            found.append(pd.DataFrame({"query": here[hit], "vec_id": ids[part][at], "score": scores[hit, at].astype("int64")}))
        best = _best(pd.concat(found), most)
        last = best[best.groupby("query").cumcount() == most - 1]
        floor[last["query"]] = np.maximum(floor[last["query"]], last["score"])
    return pd.DataFrame({"query_id": names[best["query"]], "vec_id": best["vec_id"].to_numpy(), "score": best["score"].to_numpy()})


def _other_regions(batches: Iterable[pa.RecordBatch], pivots: Pivots, regions: dict[int, tuple[float, float]]) -> Iterator[pa.RecordBatch]:
    """For each query, the regions besides its own that may hold a score above its floor."""
    names = np.array(sorted(regions), dtype=np.int64)
    low, high = (np.array([regions[p][i] for p in names.tolist()]) for i in (0, 1))
    for batch in batches:
        queries = matrix(batch.column(1), pivots.width).astype(float)
        own = pivots.distances(flat(queries))[:, names]
        gap = np.maximum(0, np.maximum(low - own, own - high))
        floor = batch.column(3).to_numpy(zero_copy_only=False)
        wanted = (pivots.most(queries, gap) >= floor[:, None]) & (names != batch.column(2).to_numpy()[:, None])
        chosen = pa.array([names[row].tolist() for row in wanted], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], chosen, batch.column(3)], ["vec_id", "vector", "pivots", "floor"])


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def largest_products(
    vectors: DataFrame, is_query: Column, most: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``most`` rows with the largest inner product with each query row, all counted in whole steps of 1/256.

    ``is_query`` is a condition on column vec_id.  Returns query_id, rank,
    vec_id and score, the exact inner product of ``floor(256 * x)``.  Equal
    scores are ordered by id.  Rows with the query's own id are left out.

    Vectors that are null or hold null or non-finite entries, and rows without
    an id, take no part; a shorter vector counts as filled up with zeros.
    Rows that repeat an id are returned as often as they occur, but such an id
    is asked once, with the smallest of its vectors.  An empty table gives an
    empty result.
    """
    steps = F.transform("vector", lambda x: F.floor(SCALE * x).cast("long"))
    whole = whole_vectors(vectors, id_col, vector_col).where("vec_id IS NOT NULL").select("vec_id", steps.alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = whole.agg(F.max(F.size("vector")), F.max(square)).first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = [row["vector"] for row in whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    points = matrix(pa.array(sample, pa.list_(pa.int64())), width).astype(float)
    pivots = Pivots(width, longest, np.zeros((0, width + 1)))
    pivots = Pivots(width, longest, np.unique(pivots.lifted(points), axis=0))

    index = stored(whole.mapInArrow(partial(_keyed, pivots=pivots), _KEYED), "pivot-distances")
    extent = index.groupBy("pivot").agg(F.min("distance"), F.max("distance"), F.count("*")).collect()  # one row per pivot
    regions = {row[0]: (row[1], row[2]) for row in extent}
    parts = F.create_map(*[F.lit(x) for row in extent for x in (row[0], -(-row[3] // REGION_ROWS))])
    asked = index.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = stored(asked.mapInArrow(partial(_keyed, pivots=pivots), _KEYED).drop("distance"), "queries")
    blocks = -(-asked.count() // QUERY_ROWS) or 1

    def found(queries: DataFrame) -> DataFrame:
        """Search the regions that each query names, in parts of bounded size."""
        every_part = F.explode(F.sequence(F.lit(0), parts[F.col("pivot")] - 1))
        sent = queries.withColumn("part", every_part).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        held = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("pivot")]).cast("int")).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        )
        keys = ("pivot", "part", "block")
        return sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(partial(_search, pivots=pivots, most=most), _FOUND)

    lowest = F.lit(float("-inf"))
    near = stored(_ranked(found(asked.withColumn("floor", lowest)), most), "nearest-regions")
    floors = near.where(F.col("rank") == most).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    told = asked.join(floors, "vec_id", "left").select("vec_id", "vector", "pivot", F.coalesce("floor", lowest).alias("floor"))
    others = told.mapInArrow(
        partial(_other_regions, pivots=pivots, regions=regions), "vec_id long, vector array<long>, pivots array<int>, floor double"
    )
    far = found(others.select("vec_id", "vector", "floor", F.explode("pivots").alias("pivot")))
    both = near.select("query_id", "vec_id", "score").unionByName(far)
    return _ranked(both, most).select("query_id", "rank", "vec_id", "score")
