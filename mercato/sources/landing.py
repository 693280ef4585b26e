"""Landed raw CSV files: read by header, as text, then cast to the raw contract."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.contracts import BIGINT, DOUBLE, Contract
from mercato.sources.sinks import read_csv
from mercato.sources.validation import convert, require_columns


def headers_of(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The column orders found in a folder of headed CSV files, with the files that have each."""
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    found = first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    return {tuple(next(csv.reader([row["header"].rstrip("\r")]))): row["files"] for row in found}


def read_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a folder as text columns, each file bound by its own header."""
    parts = []
    for names, files in sorted(headers_of(spark, folder).items()):
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        part = read_csv(spark, folder, schema, check_header=False)
        parts.append(part.where(F.col("_metadata.file_path").isin(files)))
    if not parts:
        return read_csv(spark, folder)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def scan_landed_csv(spark: SparkSession, folder: str, contract: Contract) -> DataFrame:
    """Read a folder of headed CSV files of one raw source.

    Columns are bound by each file's own header, so their order may differ
    from file to file.  Quoted fields may hold line breaks, CR and doubled quotes; a
    row that does not parse fails the job (a multi-line file is read whole by
    one task, which is the price of keeping such fields intact).  Numeric
    contract columns are cast with a check; everything else stays text, as
    landed.
    """
    text = read_by_header(spark, folder)
    require_columns(text, contract)
    cols = []
    for col in contract.columns:
        raw = F.col(col.raw)
        if col.dtype in (BIGINT, DOUBLE):
            conv = convert(raw, T.StringType(), col.dtype)
            cols.append(
                F.when(
                    conv.cast_failed,
                    F.raise_error(
                        F.concat(F.lit(f"{col.raw}: not a {col.dtype}: "), raw.cast("string"))
                    ),
                )
                .otherwise(conv.value)
                .alias(col.raw)
            )
        else:
            cols.append(raw.alias(col.raw))
    return text.select(*cols)


# Reference SQL (DuckDB): the landed reviews read back are exactly the raw rows.
LANDED_REVIEWS_SQL = """
SELECT review_id, order_id, CAST(review_score AS BIGINT) AS review_score, review_comment_title,
       review_comment_message, review_creation_date, review_answer_timestamp
FROM order_reviews
"""
