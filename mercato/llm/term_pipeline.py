"""Ranked lexical search by a pipeline of term owners.

The terms of the searched items are dealt to a few owners, rare and heavy
terms to the first, common and light ones to the last.  Items travel in
bundles from owner to owner and carry sparse accumulators: the documents met
so far with their score.  Each stage is a co-grouping of the bundles with the
owner's postings; it adds whole-number contributions, and then lets go of the
documents that can no longer reach the best ones, because everything that
later owners could add is bounded by the terms' largest contributions.  The
ranking is therefore exact.

Documents are dealt to blocks of bounded size, and every bundle visits all
blocks side by side.  The postings of a very common term are thereby spread
over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.arrow import small_slices
from mercato.llm.stored import stored

MOST = 10
BLOCK_ROWS = 16_384
BUNDLE_ITEMS = 256
# Owners by the share of documents that hold a term: below 1/64, 1/16, 1/4, and the rest.
OWNER_SHARES = (1 / 64, 1 / 16, 1 / 4)
ALL_TERMS = ""  # stands for all terms of a document together

# Upper-case ASCII letters become lower case; other ASCII but digits and letters separates terms.
_TERM_BYTES = bytes(
    ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x80)
) + bytes(range(0x80, 0x100))


def terms_of(text: str | None) -> list[str]:
    return (text or "").encode().translate(_TERM_BYTES).decode().split(" ")


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each text with their occurrences, and how many there are in all."""
    for part in small_slices(batches):
        rows = []
        for text in part.column(1).to_pylist():
            counts = Counter(terms_of(text))
            del counts[""]
            total = counts.total()
            if total:
                counts[ALL_TERMS] = total
            rows.append((list(counts), list(counts.values()), total))
        terms, times, totals = zip(*rows, strict=True)
        columns = [pa.array(terms, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int64())), pa.array(totals, pa.int64())]
        yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "terms", "times", "length"])


def counted_terms(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per text and distinct term: id, row (a number of the text), length (its terms in all), term, times."""
    texts = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    counted = texts.mapInArrow(_counted, "id long, terms array<string>, times array<long>, length long")
    numbered = counted.withColumn("row", F.monotonically_increasing_id())
    return numbered.select("id", "row", "length", F.inline(F.arrays_zip("terms", "times")).alias("term", "times"))


_BUNDLE = (
    "block int, bundle int, item_id long, terms array<long>, owners array<int>, limits array<long>, "
    "rows array<long>, docs array<long>, scores array<long>"
)


def _stage(items: pd.DataFrame, postings: pd.DataFrame, owner: int, most: int) -> pd.DataFrame:
    """Add one owner's contributions to the accumulators of a bundle within a block of documents."""
    postings = postings.sort_values("term", kind="stable")
    term, row, doc, gain = (postings[c].to_numpy() for c in ("term", "row", "doc_id", "gain"))
    carried = []
    for item in items.itertuples(index=False):
        own = item.terms[item.owners == owner]
        later = int(item.limits[item.owners > owner].sum())
        lists = [slice(*ends) for ends in zip(np.searchsorted(term, own), np.searchsorted(term, own, "right"), strict=True)]
        rows, first, place = np.unique(np.concatenate([item.rows, *[row[x] for x in lists]]), return_index=True, return_inverse=True)
        docs = np.concatenate([item.docs, *[doc[x] for x in lists]])[first]
        scores = np.zeros(len(rows), np.int64)
        np.add.at(scores, place, np.concatenate([item.scores, *[gain[x] for x in lists]]))
        if len(rows) > most:
            kept = np.flatnonzero(scores + later >= np.partition(scores, -most)[-most])
            if not later:  # nothing more comes: of equal scores the smaller ids stay
                kept = kept[np.lexsort((docs[kept], -scores[kept]))[:most]]
            rows, docs, scores = rows[kept], docs[kept], scores[kept]
        carried.append(item._replace(rows=rows, docs=docs, scores=scores))
    return pd.DataFrame(carried, columns=items.columns)


def weighed_terms(postings: DataFrame, documents: int) -> DataFrame:
    """Per term: its weight, the most it adds to any document, and its owner."""
    held = postings.where(F.col("term") != -1).groupBy("term").agg(F.count("*").alias("df"), F.max("part").alias("top"))
    weight = F.floor(1000 * F.ln((2.0 * documents + 2) / (2.0 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") >= share * documents).cast("int") for share in OWNER_SHARES)
    return held.select("term", weight.alias("weight"), (weight * F.col("top")).alias("most"), owner.alias("owner"))


def best_documents(
    docs: DataFrame, items: DataFrame, most: int = MOST,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``most`` documents with the highest score for each item: item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and adds more the more
    often it occurs in a document, up to a limit that long documents reach
    later.  All scores are whole numbers.  Equal scores are ordered by id;
    documents that score nothing are left out.

    Null texts and texts without terms match nothing and do not count as
    documents.  Rows without an id take no part.  Documents that repeat an id
    are ranked as documents of their own; items that repeat an id are one item
    with the terms of all.  Other columns are not read.  Empty tables give an
    empty result.
    """
    spark = docs.sparkSession
    asked = counted_terms(items, item_col, item_text_col).where(F.col("term") != ALL_TERMS)
    asked = stored(asked.select(F.col("id").alias("item_id"), "term").distinct(), "item-terms")
    names = asked.select("term").distinct().withColumn("number", F.monotonically_increasing_id())
    names = stored(names.unionByName(spark.createDataFrame([(ALL_TERMS, -1)], names.schema)), "terms")

    counted = counted_terms(docs, id_col, text_col).join(names, "term")
    counted = stored(counted.select(F.col("id").alias("doc_id"), "row", "length", F.col("number").alias("term"), "times"), "term-counts")
    documents, length = counted.where(F.col("term") == -1).agg(F.count("*"), F.sum("times")).first()
    if not documents or asked.isEmpty():
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    long = lambda number: F.lit(number).cast("long")
    slack = F.expr(f"10 + (90L * length * {documents}L) div {length}L")
    postings = counted.withColumn("slack", slack).withColumn("part", F.expr("(1000000000L * times) div (1000 * times + 8 * slack)"))
    weights = stored(weighed_terms(postings, documents), "term-weights")

    bundles = -(-asked.select("item_id").distinct().count() // BUNDLE_ITEMS)
    blocks = -(-documents // BLOCK_ROWS)
    asked = asked.join(names, "term").select("item_id", F.col("number").alias("term")).join(weights, "term").withColumn(
        "bundle", F.pmod(F.xxhash64("item_id"), long(bundles)).cast("int")
    )
    described = F.collect_list(F.struct("term", "owner", "most")).alias("known")
    nothing = F.array().cast("array<long>")
    carried = asked.groupBy("item_id", "bundle").agg(described).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.col("bundle").alias("bundle"), "item_id", F.col("known.term").alias("terms"),
        F.col("known.owner").alias("owners"), F.col("known.most").alias("limits"),
        nothing.alias("rows"), nothing.alias("docs"), nothing.alias("scores"),
    )
    wanted = asked.select("term", "bundle", "owner", "weight").distinct()
    for owner in range(len(OWNER_SHARES) + 1):
        own = postings.join(wanted.where(F.col("owner") == owner), "term").select(
            F.pmod(F.xxhash64("row"), long(blocks)).cast("int").alias("block"), "bundle", "term", "row", "doc_id",
            (F.col("weight") * F.col("part")).alias("gain"),
        )
        stage = partial(_stage, owner=owner, most=most)
        carried = carried.groupBy("block", "bundle").cogroup(own.groupBy("block", "bundle")).applyInPandas(stage, _BUNDLE)

    found = carried.select("item_id", F.inline(F.arrays_zip("docs", "scores")).alias("doc_id", "score")).where("score > 0")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
