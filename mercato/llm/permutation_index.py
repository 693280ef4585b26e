"""Nearest neighbours by inner product through an index of pivot permutations.

Each vector is represented by its nearest pivots in order.  A block of the
index posts its vectors under each of these pivots together with the pivot's
place in the order.  A query walks the lists of its own pivots and adds up
how well the places agree, which ranks the block's vectors by the footrule
distance of their permutations.  The best three tenths are ranked again
by exact inner product.  Every vector is indexed; only the pivots are a sample.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 128
PLACES = 64
RERANKED = 0.3
INDEX_BLOCK = 16_384
QUERY_BLOCK = 4_096


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class PermutationIndex:
    """Posting lists of one block of vectors, which are sorted by id."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.pivots = vectors, pivots
        self.places = min(PLACES, len(pivots))
        order = self.nearest_pivots(vectors)
        row, place = np.divmod(np.arange(order.size), self.places)
        by_pivot = np.argsort(order.ravel(), kind="stable")
        cuts = np.searchsorted(order.ravel()[by_pivot], np.arange(1, len(pivots)))
        self.rows = np.split(row[by_pivot], cuts)
        self.credit = np.split((self.places - place[by_pivot]).astype(np.int32), cuts)

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(_unit(vectors) @ self.pivots.T), axis=1, kind="stable")[:, : self.places]

    def candidates(self, order: np.ndarray, most: int) -> np.ndarray:
        """Rows of least footrule distance to a permutation; equal ones by row.

        For orders cut after the same number of places, the distance falls by
        twice the smaller credit of every pivot that both hold.
        """
        agreed = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(order.tolist()):
            agreed[self.rows[pivot]] += np.minimum(self.credit[pivot], self.places - place)
        return np.argsort(-agreed, kind="stable")[:most]


def _search(queries: pd.DataFrame, rows: pd.DataFrame, pivots: np.ndarray, most: int) -> pd.DataFrame:
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or rows.empty:
        return pd.DataFrame({c: pd.Series(dtype="float64" if c == "score" else "int64") for c in columns})
    rows = rows.sort_values("vec_id")
    ids, index = rows["vec_id"].to_numpy(), PermutationIndex(np.stack(rows["vector"]), pivots)
    asked = np.stack(queries["vector"])
    reranked = max(10 * most, round(RERANKED * len(ids)))
    found = []
    for query, vector, order in zip(queries["vec_id"], asked, index.nearest_pivots(asked), strict=True):
        near = index.candidates(order, reranked + 1)
        near = near[ids[near] != query]
        scores = index.vectors[near] @ vector
        best = np.lexsort((ids[near], -scores))[:most]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(found)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and double-precision vectors, without those that are null, zero or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = F.col("vector")
    return vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("vec_id").isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))


def nearest(
    vectors: DataFrame, is_query: Column, most: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``most`` nearest rows of each query row, best first, without the query itself.

    ``is_query`` is a condition on column vec_id.  Returns query_id, rank,
    vec_id and score.  Vectors that are null, zero or hold null or non-finite
    components take no part; all others have one length.  Equal scores are
    ordered by id.  Repeated rows of an id are returned as often as they
    occur.  An empty table gives an empty result.
    """
    rows = usable(vectors, id_col, vector_col)
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * PIVOTS).collect()]
    pivots = _unit(np.unique(np.array(sample), axis=0)) if sample else np.zeros((0, 1))
    pivots = np.random.default_rng(0).permutation(pivots)[:PIVOTS]
    total = rows.count()
    index_blocks, query_blocks = -(-total // INDEX_BLOCK) or 1, -(-total // (20 * QUERY_BLOCK)) or 1

    def dealt(part: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Give a row its own block and a copy for every block of the other side."""
        return part.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    index = dealt(rows, "i", index_blocks, "q", query_blocks).groupBy("i", "q")
    queries = dealt(rows.where(is_query), "q", query_blocks, "i", index_blocks).groupBy("i", "q")
    found = queries.cogroup(index).applyInPandas(
        partial(_search, pivots=pivots, most=most), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score"
    )
