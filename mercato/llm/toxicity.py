"""Score texts for toxicity by their nearest labelled examples.

Examples and texts are TF-IDF vectors over all words of the examples, toxic
or not.  A word's weight also grows with what it tells about the label (the
root of its information gain), so that texts on one subject but of different
tone lie apart.  Cosines with all examples are computed, so the neighbours
are exact: frequent words by a matrix product, the others by an inverted
index.  The neighbours vote, closer ones with more weight; an equal text
nearly decides alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrow import lists, small_slices
from mercato.llm.sampling import bounded_sample

EXAMPLES = 20_000
NEIGHBOURS = 32
PRIOR_VOTES = 1.0
LEAST_DISTANCE = 0.01
FREQUENT_SHARE = 1 / 12
BATCH = 128
CACHED_WORDS = 200_000
LETTERS = re.compile(r"[^\W\d_]+").findall


class WordIds(dict):
    """64-bit ids of words, remembered."""

    def __missing__(self, word: str) -> int:
        found = self[word] = int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little", signed=True)
        return found

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of each text's distinct words, how often each occurs, and the number of ids per text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        held = [Counter(LETTERS((text or "").lower())) for text in texts]
        lengths = np.array([len(words) for words in held], np.int64)
        total = int(lengths.sum())
        ids = np.fromiter((self[word] for words in held for word in words), np.int64, total)
        return ids, np.fromiter((n for words in held for n in words.values()), np.int32, total), lengths


def _entropy(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-12, 1 - 1e-12)
    return -share * np.log(share) - (1 - share) * np.log(1 - share)


class Examples:
    """Labelled texts as unit vectors, searched for the nearest ones by cosine."""

    def __init__(self, example_ids: np.ndarray, shares: np.ndarray, ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray):
        # Ordered by id, whatever order the examples come in.  Long arrays are kept narrow for the driver's memory.
        order = np.argsort(example_ids, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        row = np.repeat(place, lengths)
        self.example_ids, self.shares = example_ids[order], shares[order]
        size, toxic = len(shares), shares.sum()
        self.rate = toxic / (size + 1)  # without examples nothing counts as toxic
        self.terms = np.unique(ids)
        term = np.searchsorted(self.terms, ids).astype(np.int32)
        held = np.bincount(term, minlength=len(self.terms))
        held_toxic = np.bincount(term, self.shares[row], len(self.terms))
        with_term, without = _entropy(held_toxic / held), _entropy((toxic - held_toxic) / np.maximum(size - held, 1))
        gain = _entropy(toxic / max(size, 1)) - (held * with_term + (size - held) * without) / max(size, 1)
        weights = (np.log((1 + size) / (1 + held)) + 1) * np.sqrt(np.maximum(gain, 0))
        self.weights = weights.astype(np.float32)
        values = self.unit(term, counts, row, size)
        frequent = held > FREQUENT_SHARE * size
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.matrix = np.zeros((int(frequent.sum()), size), np.float32)
        often = frequent[term]
        self.matrix[self.column[term[often]], row[often]] = values[often]
        term, row, values = term[~often], row[~often], values[~often]
        by_term = np.argsort(term, kind="stable")
        self.where, self.values = row[by_term], values[by_term]
        self.held = np.where(frequent, 0, held)
        self.begins = np.cumsum(self.held) - self.held

    def unit(self, term: np.ndarray, counts: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Weights of the terms of each row, scaled to length 1."""
        values = np.log(counts, dtype=np.float32)
        values += 1
        values *= self.weights[term]
        norms = np.sqrt(np.bincount(row, values * values, rows)).astype(np.float32)
        values /= np.where(norms > 0, norms, np.float32(1))[row]
        return values

    def cosines(self, ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Cosines of at most ``BATCH`` texts, one row each, with all examples."""
        row = np.repeat(np.arange(len(lengths)), lengths)
        term = np.minimum(np.searchsorted(self.terms, ids), len(self.terms) - 1)
        known = self.terms[term] == ids
        term, row = term[known], row[known]
        values = self.unit(term, counts[known], row, len(lengths))
        column = self.column[term]
        often = column >= 0
        # Always the same shape, so that a text's cosines don't depend on the texts beside it.
        texts = np.zeros((BATCH, len(self.matrix)), np.float32)
        texts[row[often], column[often]] = values[often]
        found = texts @ self.matrix
        term, row, values = term[~often], row[~often], values[~often]
        ends = np.searchsorted(row, np.arange(len(lengths) + 1))
        for text, (begin, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
            held = self.held[term[begin:end]]
            at = np.repeat(self.begins[term[begin:end]] - np.cumsum(held) + held, held) + np.arange(held.sum())
            found[text] += np.bincount(self.where[at], np.repeat(values[begin:end], held) * self.values[at], len(self.shares))
        return found[: len(lengths)]

    def score(self, ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> tuple[list[float], list[list[int]]]:
        """Share of toxic votes, smoothed by the overall rate, and the ids of the three nearest examples."""
        if not len(self.terms):
            return [self.rate] * len(lengths), [[] for _ in lengths]
        scores, nearest = [], []
        most = min(NEIGHBOURS, len(self.shares))
        for cosines in self.cosines(ids, counts, lengths):
            last = np.partition(cosines, -most)[-most]
            near = np.flatnonzero(cosines >= max(last, 1e-6))
            near = near[np.argsort(-cosines[near], kind="stable")][:most]
            close = np.minimum(cosines[near], 1).astype(float)
            votes = close / (1 + LEAST_DISTANCE - close)
            scores.append(float((votes @ self.shares[near] + PRIOR_VOTES * self.rate) / (votes.sum() + PRIOR_VOTES)))
            nearest.append(self.example_ids[near[:3]].tolist())
        return scores, nearest


def _example_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordIds()
    for part in small_slices(batches):
        ids, counts, lengths = words.counts(part.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(2), lists(pa.array(ids), lengths), lists(pa.array(counts), lengths)],
            ["doc_id", "share", "ids", "counts"],
        )


def _columns(held: pa.Table) -> Iterator[np.ndarray]:
    """The table as plain arrays: ids, shares, all word ids, their counts, and the number of words per row."""
    yield held["doc_id"].to_numpy()
    yield held["share"].to_numpy()
    for name, kind in (("ids", np.int64), ("counts", np.int32)):
        yield np.concatenate([np.zeros(0, kind), *(part.flatten().to_numpy() for part in held[name].chunks)])
    yield pa.compute.list_value_length(held["ids"]).to_numpy()


def train(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Examples:
    """Index at most about ``examples`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic.  Rows without a
    label or text teach nothing.  Equal texts are one example with the share
    of toxic labels among them, so a text with many copies weighs no more
    than others.
    """
    chosen = bounded_sample(labels.select("doc_id", "toxic").where("toxic IS NOT NULL"), examples, "doc_id")
    held = (
        docs.select("doc_id", "text").where("text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id")  # a bounded number of ids and labels
        .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.avg((F.col("toxic") == 1).cast("double")).alias("share"))
        .select("doc_id", "text", "share")
        .mapInArrow(_example_words, "doc_id long, share double, ids array<long>, counts array<int>")
    )
    return Examples(*_columns(held.toArrow()))


def _scored(texts: list[str | None], words: WordIds, model: Examples) -> tuple[list[float], list[list[int]]]:
    scores, nearest = [], []
    for begin in range(0, len(texts), BATCH):
        more = model.score(*words.counts(texts[begin : begin + BATCH]))
        scores += more[0]
        nearest += more[1]
    return scores, nearest


def _score(batches: Iterable[pa.RecordBatch], model: Broadcast[Examples]) -> Iterator[pa.RecordBatch]:
    words = WordIds()
    for part in small_slices(batches):
        scores, nearest = _scored(part.column(1).to_pylist(), words, model.value)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(scores, pa.float64()), pa.array(nearest, pa.list_(pa.int64()))],
            ["doc_id", "score", "nearest"],
        )


def score_toxicity(docs: DataFrame, model: Examples, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity score of each whole text, 0 to 1, and the ids of its nearest examples.

    Returns doc_id, score and nearest, one row per input row.  Texts without
    any word of the examples, null and empty ones too, get the toxic share of
    all examples, and without examples every text gets 0.  Equally near
    examples vote alike; of those beyond the last place the smaller ids vote.
    An empty table gives an empty result.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(id_col, text_col).mapInArrow(
        partial(_score, model=shared), "doc_id long, score double, nearest array<long>"
    )


def _civil(batches: Iterable[pa.RecordBatch], model: Broadcast[Examples], text_at: int, limit: float) -> Iterator[pa.RecordBatch]:
    words = WordIds()
    for part in small_slices(batches, text_at):
        scores, _ = _scored(part.column(text_at).to_pylist(), words, model.value)
        yield part.filter(pa.array([score < limit for score in scores], pa.bool_()))


def drop_toxic(docs: DataFrame, model: Examples, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents, all columns as they are, whose score is below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_civil, model=shared, text_at=docs.columns.index(text_col), limit=limit), docs.schema)
