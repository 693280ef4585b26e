"""Remove passages that already occur in an earlier document.

Word sequences are named in rounds, pair by pair: two words, then two pairs,
and so on, with equal names for equal sequences everywhere.  A passage of 13
words counts as repeated.  Of the five-word names inside each such window
the least one is its anchor; neighbouring windows mostly share theirs, so
there is about one anchor for every five words.  Only windows whose anchor
also occurs in another document can repeat, and only these are compared in
full by their 13-word names.  Documents whose whole text an earlier document
holds repeat in every window, so their windows are not compared at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import small_slices
from mercato.llm.word_names import runs, word_names

WINDOW = 13
ANCHOR = 5


def _window_anchors(names: np.ndarray) -> np.ndarray:
    """The least inner name of each window.

    Anchors only choose what is compared, so 48 bits do; they shuffle in less space.
    """
    inner = runs(names, ANCHOR) >> np.uint64(16)
    width = WINDOW - ANCHOR + 1
    least, size = inner, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return least


def _by_text(names: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    end = 0
    for row, count in enumerate(counts.tolist()):
        end += count
        if count >= WINDOW:
            yield row, names[end - count : end]


def _rows(ids: list, rows: list[int], values: list[np.ndarray], name: str) -> pa.RecordBatch:
    owner = np.repeat(np.array(rows, np.int64), [len(v) for v in values])
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()).take(pa.array(owner)), pa.array(flat)], ["doc_id", name])


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        names, counts = word_names(part.column(1).to_pylist())
        rows, values = [], []
        for row, own in _by_text(names, counts):
            rows.append(row)
            values.append(np.unique(_window_anchors(own)))
        yield _rows(part.column(0).to_pylist(), rows, values, "anchor")


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        names, counts = word_names(part.column(1).to_pylist())
        rows, values = [], []
        for row, own in _by_text(names, counts):
            shared = np.asarray(part.column(2)[row].values).view(np.uint64)
            rows.append(row)
            values.append(np.unique(runs(own, WINDOW)[np.isin(_window_anchors(own), shared)]))
        yield _rows(part.column(0).to_pylist(), rows, values, "name")


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        texts = part.column(1).to_pylist()
        words = [(text or "").encode().split() for text in texts]
        removed = [0] * len(texts)
        for row in np.flatnonzero(part.column(2).is_valid()).tolist():
            names, _ = word_names([texts[row]])
            if len(names) < WINDOW:
                continue
            known = np.asarray(part.column(2)[row].values).view(np.uint64)
            # An empty list marks a text that repeats as a whole.
            repeated = np.isin(runs(names, WINDOW), known) if len(known) else np.ones(len(names) - WINDOW + 1, bool)
            change = np.zeros(len(names) + 1, np.int64)
            change[: len(repeated)] += repeated
            change[WINDOW : WINDOW + len(repeated)] -= repeated
            stays = np.cumsum(change[:-1]) == 0
            removed[row] = int((~stays).sum())
            words[row] = list(compress(words[row], stays.tolist()))
        yield pa.RecordBatch.from_arrays(
            [
                part.column(0),
                pa.array([len(w) + r for w, r in zip(words, removed, strict=True)], pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array([b" ".join(w).decode() for w in words], pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _on_several_rows(rows: DataFrame, name: str, *kept: Column) -> DataFrame:
    """Names that more than one row holds, with further aggregates."""
    return rows.groupBy(name).agg(F.count("*").alias("rows"), *kept).where("rows > 1").drop("rows")


def _whole_copies(texts: DataFrame) -> DataFrame:
    """Ids all of whose texts a document of smaller id holds unchanged."""
    digests = texts.where("text IS NOT NULL").select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return (
        digests.join(first, "digest").groupBy("doc_id").agg(F.bool_and(F.col("doc_id") > F.col("first")).alias("copy"))
        .where("copy").select("doc_id")
    )


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words of 13-word windows that start in a document of smaller id.

    Returns doc_id, n_words, n_removed and kept_text (kept words joined by one
    blank), one row per input row.  Null texts have no words.  Rows without
    an id keep all words and make no others repeat; rows that share an id
    don't make each other repeat.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    # Both joins read one shuffle of these, and lists grouped by id need no second one.
    numbered = texts.where("doc_id IS NOT NULL")

    anchors = numbered.mapInArrow(_anchors, "doc_id long, anchor long")
    shared = anchors.join(_on_several_rows(anchors, "anchor"), "anchor", "left_semi")
    copies = _whole_copies(numbered)
    chosen = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")).join(copies, "doc_id", "left_anti")
    windows = numbered.join(chosen, "doc_id").mapInArrow(_windows, "doc_id long, name long")
    first = _on_several_rows(windows, "name", F.min("doc_id").alias("first"))
    repeated = windows.join(first, "name").where("doc_id > first").select("doc_id", "name")
    # Whole copies get an empty list, because sets leave out nulls.
    whole = copies.withColumn("name", F.lit(None).cast("long"))
    lists = repeated.unionByName(whole).groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    unnumbered = texts.where("doc_id IS NULL").withColumn("names", F.lit(None).cast("array<long>"))
    kept = "doc_id long, n_words long, n_removed long, kept_text string"
    return numbered.join(lists, "doc_id", "left").mapInArrow(_kept, kept).unionByName(unnumbered.mapInArrow(_kept, kept))
