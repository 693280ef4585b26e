"""Whitening, exact vector search and ranked lexical search against direct computation on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from mercato.llm import distance_index, term_pipeline, whitening

VECTORS = "vec_id long, embedding array<float>, vector string, label int"


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with copies, ties and rows that can't take part."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    made = (centres[draw.integers(0, 6, 500)] + draw.normal(size=(500, 8)) / 8).astype(np.float32)
    made[100:180] = made[50]
    made[200] = 0
    rows = [(i, v.tolist(), None, 1) for i, v in enumerate(made)]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.5] * 7]
    return rows + [(1000 + i, v, "clash", None) for i, v in enumerate(odd)]


def usable(rows):
    whole = [(i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    return np.array([i for i, _ in whole]), np.array([[*v, *[0.0] * (8 - len(v))] for _, v in whole])


def test_largest_products_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(distance_index, "REGION_ROWS", 40)  # several parts per region
    monkeypatch.setattr(distance_index, "QUERY_ROWS", 10)
    ids, values = usable(vectors)
    steps = np.floor(256 * values).astype(np.int64)
    rows = distance_index.largest_products(spark.createDataFrame(vectors, VECTORS).repartition(3), "vec_id % 25 = 0").collect()
    got = sorted(tuple(r) for r in rows)
    want = []
    for query in np.flatnonzero(ids % 25 == 0):
        scores = steps @ steps[query]
        near = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        want += [(ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(near, 1)]
    assert got == sorted(want)


def test_few_vectors_and_repeated_ids(spark):
    rows = [(0, [1.0, 0.0], None, 0), (0, [0.0, 1.0], None, 0), (1, [1.0, 2.0], None, 0), (1, [1.0, 2.0], None, 0), (None, [9.0, 9.0], None, 0)]
    got = distance_index.largest_products(spark.createDataFrame(rows, VECTORS), "vec_id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2 * 256 * 256), (0, 2, 1, 2 * 256 * 256)]


def test_whitened_vectors_have_unit_covariance(spark, vectors):
    ids, values = usable(vectors)
    x = np.floor(64 * values).astype(np.int64) + 1_000_000
    rows = whitening.whiten(spark.createDataFrame(vectors, VECTORS).repartition(4), components=5).collect()
    assert len(rows) == 5 * len(ids)
    away = len(ids) * x - x.sum(axis=0)
    covariance = (away / len(ids)).T @ (away / len(ids)) / len(ids)
    eigenvalues, axes = np.linalg.eigh(covariance)
    place = {i: n for n, i in enumerate(ids.tolist())}
    got = np.zeros((len(ids), 5))
    for r in rows:
        got[place[r["vec_id"]], r["component"] - 1] = r["whitened"]
        assert r["n"] == len(ids) and r["deviation"] == int((away[place[r["vec_id"]]] ** 2).sum())
        assert r["explained"] == pytest.approx(eigenvalues[-r["component"]] / eigenvalues.sum())
        assert r["identity_error"] < 1e-9
    want = away / len(ids) @ axes[:, ::-1][:, :5] / np.sqrt(eigenvalues[::-1][:5])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-8
    assert np.abs(got.T @ got / len(ids) - np.eye(5)).max() < 1e-9


@pytest.mark.parametrize("spectrum", ["apart", "near", "equal", "singular"])
def test_axes_of_clustered_eigenvalues(spectrum):
    values = {
        "apart": np.linspace(1, 50, 40),
        "near": np.r_[5 + np.arange(20) * 1e-6, 30 + np.arange(20) * 1e-3],
        "equal": np.r_[np.full(25, 3.0), np.linspace(4, 9, 15)],
        "singular": np.r_[np.zeros(15), np.linspace(1, 9, 25)],
    }[spectrum]
    turned = np.linalg.qr(np.random.default_rng(2).normal(size=(40, 40)))[0]
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.principal_axes(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-11
    assert np.abs(axes.T @ axes - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() < 1e-11


def test_equal_or_missing_vectors_have_no_components(spark):
    for rows in ([], [(1, None, None, 0)], [(1, [1.0, 2.0], None, 0)] * 3):
        table = spark.createDataFrame(rows, VECTORS)
        assert whitening.whiten(table).collect() == []
    assert distance_index.largest_products(spark.createDataFrame([], VECTORS), "true").collect() == []


def lexical_scores(docs, items, most=10):
    """Every document scored for every item, term by term."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(doc, Counter(terms(text))) for doc, text, *_ in docs if terms(text)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text, *_ in items:
        scored = []
        for doc, counts in counted:
            slack, score = 10 + 90 * counts.total() * n_docs // n_terms, 0
            for t in set(terms(text)) & set(counts):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * slack))
            scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0])[:most], 1)]
    return sorted(out)


def test_ranked_documents_equal_a_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(term_pipeline, "BLOCK_ROWS", 50)
    monkeypatch.setattr(term_pipeline, "BUNDLE_ITEMS", 4)
    draw = random.Random(11)
    words = ["The", "of", "Été", "naïve", "x1", "日本", "I.B.M", "river"] + [f"w{i}" for i in range(200)]
    weights = [50, 30, 5, 5, 5, 2, 2, 2] + [200 / (i + 5) for i in range(200)]
    text = lambda most: " ".join(draw.choices(words, weights, k=draw.randint(1, most)))
    docs = [(i, text(80), "x", 1) for i in range(300)]
    docs += [(400 + i, docs[7][1], None, None) for i in range(20)]  # ties
    docs += [(500, None, None, 0), (501, "", None, 0), (502, "-- ?", None, 0), (503, "river " * 5000, None, 0)]
    items = [(i, text(12), "x", 0) for i in range(15)] + [(20, docs[7][1], None, 0), (21, None, None, 0), (22, "unseen", None, 0)]
    schema = "{} long, text string, term string, row int"
    got = term_pipeline.best_documents(
        spark.createDataFrame(docs, schema.format("doc_id")).repartition(3), spark.createDataFrame(items, schema.format("item_id"))
    )
    assert sorted(tuple(r) for r in got.collect()) == lexical_scores(docs, items)


def test_lexical_search_of_empty_tables(spark):
    schema = "{} long, text string"
    none, some = [], [(1, "a river")]
    for docs, items in ((none, some), (some, none), ([(1, None)], some)):
        tables = spark.createDataFrame(docs, schema.format("doc_id")), spark.createDataFrame(items, schema.format("item_id"))
        assert term_pipeline.best_documents(*tables).collect() == []
