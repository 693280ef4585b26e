"""The corpus pipeline from raw documents to packed pieces, on texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_clean_text(spark, tmp_path):
    draw = random.Random(3)
    plain = [f"plain{i}" for i in range(400)]
    clean = [" ".join(draw.choices(plain, k=80)) for _ in range(60)]
    toxic = [" ".join(draw.choices(plain, k=30) + draw.choices(["vileword", "scumword", "hateword"], k=30)) for _ in range(30)]
    copies = [clean[4], clean[5].replace(" ", "\n"), clean[6] + " changed", "first " + clean[7]]
    private = clean[8][::-1] + " write to ann@example.com"
    texts = clean + toxic + copies + [private]
    rows = [(i, text, "en", "made-up", len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, 1, int(i >= len(clean))) for i in range(len(clean) + len(toxic)) if i % 3]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    masked = {r["doc_id"]: r["text"] for r in docs.collect()}
    longest = set(range(len(clean))) | {len(texts) - 1}
    assert set(masked) == longest
    assert "ann@example.com" not in masked[len(texts) - 1]
    assert all(masked[i] == clean[i] for i in range(len(clean)))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == longest
    assert all(r["offset"] + r["length"] <= 1024 for r in pieces)


def test_documents_go_to_python_in_small_batches(spark, tmp_path):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    docs = spark.range(3_000, numPartitions=1).selectExpr("id AS doc_id", "concat('plain text ', id) AS text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "0 AS toxic").limit(5).write.parquet(f"{tmp_path}/labels.parquet")
    try:
        spark.conf.set(key, 10_000)
        kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
        assert kept.count() == 3_000
        sizes = docs.mapInArrow(lambda batches: (b.slice(0, 1) for b in batches), docs.schema)
        assert sizes.count() == 3  # one row per batch
    finally:
        spark.conf.set(key, before)
