"""Each operator over the tables of a folder: what ``documents`` and ``embeddings`` hold, digested per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    credentials,
    distance_index,
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    permutation_index,
    personal_data,
    piece_bpe,
    repeats,
    term_pipeline,
    toxicity,
    whitening,
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(id_col: str, of: int) -> Column:
    """Split key of a row: the CRC-32 of its id as text, modulo ``of``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % of


def span_text(spans: str | Column, named: str = "kind") -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s[named], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is held out from learning."""
    docs = table(spark, sf_dir, "documents")
    model = language_id.train(docs.where(remainder("doc_id", 4) != 2))
    return language_id.identify(docs, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by id, is held out from learning."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels.where(remainder("doc_id", 5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest",
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest of every document's piece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    rows = piece_bpe.decode(piece_bpe.encode(table(spark, sf_dir, "documents"), model), model)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    rows = packing.pack(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return rows.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which row stays of each group of documents with equal texts."""
    return exact_dedup.copies(table(spark, sf_dir, "documents"))


def document_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of credentials in every document, certain and linked ones."""
    certain = F.filter("spans", lambda s: s["certain"])
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return credentials.find_credentials(table(spark, sf_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_text(certain), 256).alias("base_sha256"),
        span_text("spans").alias("spans"),
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, words removed as repeats, and a digest of what is left."""
    return repeats.drop_repeats(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document by links of nine tenths of common three-word shingles."""
    return jaccard_join.linked_groups(table(spark, sf_dir, "documents"), words=3, percent=90)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data.find_personal_data(table(spark, sf_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in personal_data.BASE],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all rows."""
    return permutation_index.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 32 leading axes of variance, scaled to variance 1."""
    return whitening.whiten(table(spark, sf_dir, "embeddings"))


def largest_embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, exactly."""
    return distance_index.largest_products(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return term_pipeline.best_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
