"""Exact deduplication that takes very large groups of copies out before the shuffle.

Texts are equal when they are identical without white space.  Their SHA-256
digests stand for them.  A frequent-items sketch (the mergeable form of the
Misra-Gries counters) names every digest that may hold more than a
thousandth of all rows; these few groups are counted exactly, and their
winners are broadcast, so that their rows never leave the task that read
them.  All other groups are small against a partition and go through an
ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.stored import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FREQUENT_GROUPS = 1_000
SKETCH_COUNTERS = 8_192


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One small row per document: id, digest of its normalised text and length in code points."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
    )


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: the id of the longest original, then the smallest id, and the group's size."""
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    return rows.groupBy("text_sha256").agg(
        F.min(best)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say of every document which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row.  Null and white-space texts form one group of empty texts.
    A row without an id stays only if its whole group has none.  Rows that
    repeat the id of the row that stays are all marked kept; keep_one()
    drops them.  Other columns of the input are neither read nor returned.
    """
    rows = stored(digests(docs, id_col, text_col), "text-digests")
    sketch = rows.agg(
        F.expr(f"approx_top_k(text_sha256, {FREQUENT_GROUPS}, {SKETCH_COUNTERS})").alias("top")
    )
    frequent = sketch.select(F.explode("top.item").alias("text_sha256"))
    heavy = stored(_winners(rows.join(F.broadcast(frequent), "text_sha256", "left_semi")), "frequent-texts")
    settled = rows.join(F.broadcast(heavy), "text_sha256", "left")
    rest = (
        settled.where(F.col("keep_id").isNull() & F.col("group_size").isNull())
        .select(rows.columns)
        .repartition("text_sha256")
    )
    found = settled.where(F.col("group_size").isNotNull()).unionByName(
        rest.join(_winners(rest), "text_sha256")
    )
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns as they are, with one row of each group of equal texts.

    Which rows stay is decided on ids and digests alone; texts are moved at
    most once.  Of rows that repeat both the id and the text, one stays.
    """
    kept = copies(docs, id_col, text_col).where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("rows"))
    kept = stored(kept, "kept-texts")

    def staying(rows: DataFrame, winners: DataFrame) -> DataFrame:
        digest = F.sha2(normalised(rows[text_col]), 256)
        return rows.join(winners, rows[id_col].eqNullSafe(winners["doc_id"]) & (digest == winners["text_sha256"]), "left_semi")

    single = staying(docs, kept.where("rows = 1"))
    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return single
    free = next(name for name in (f"digest_{i}" for i in range(len(docs.columns) + 1)) if name not in docs.columns)
    return single.unionByName(staying(docs, repeated).withColumn(free, F.sha2(normalised(F.col(text_col)), 256)).dropDuplicates([free]).drop(free))
