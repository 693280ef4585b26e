"""Ingest from delivered files: a folder of CSV files per source and the rate document as JSON."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import use_utc
from mercato.sources import cleaning
from mercato.sources.buckets import BucketedTables
from mercato.sources.contracts import CONTRACTS, RATE_DOCUMENTS
from mercato.sources.landing import read_by_header
from mercato.sources.rates import read_rate_json
from mercato.sources.validation import check_sources

COLUMN_REPORT = "table_name string, column_name string, row_count bigint, null_count bigint, control_total double"


def landed_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw sources under ``folder``: ``<source>/*.csv`` as text bound by each file's header, and the rates."""
    raw = {c.raw_table: read_by_header(spark, f"{folder.rstrip('/')}/{c.raw_table}") for c in CONTRACTS}
    raw[RATE_DOCUMENTS] = read_rate_json(spark, f"{folder.rstrip('/')}/{RATE_DOCUMENTS}")
    return raw


def ingest_landed_files(spark: SparkSession, landing_dir: str, staged: BucketedTables) -> DataFrame:
    """Check all delivered files, then replace the nine staged tables in one step.

    A breach of any contract, a missing file or a missing rate fails the job
    before anything changes; a job that stops while it writes changes nothing
    either.  Returns one row per staged column (see ``column_totals``).
    """
    use_utc(spark)
    raw = landed_sources(spark, landing_dir)
    check_sources(raw)
    tables = cleaning.stage_sources(raw)
    staged.reload()
    for contract in CONTRACTS:
        staged.replace(contract.staged_table, tables.table(contract.staged_table))
    staged.commit(None)
    return column_totals({c.staged_table: staged.read(c.staged_table) for c in CONTRACTS})


def column_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls and a control total of every column, to compare a load with its delivery.

    The total is the sum of numbers, of the characters of texts, and of the
    seconds of timestamps since 1970; null for a column without values.
    """
    reports = []
    for name, table in tables.items():
        measures = []
        for column in table.schema.fields:
            value = F.char_length(column.name) if column.dataType.simpleString() == "string" else F.col(column.name)
            measures.append(F.struct(
                F.lit(column.name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(column.name).isNull()).alias("null_count"),
                F.sum(value.cast("double")).alias("control_total"),
            ))
        reports.append(table.agg(F.array(*measures).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)
