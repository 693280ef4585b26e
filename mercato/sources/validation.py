"""Contract checks for the raw sources.

A source passes when every contract column is present, every non-null value
converts exactly to the contract type, and required columns hold no null.

Two forms are offered:

* ``typed_columns`` casts lazily and guards each value with ``raise_error``,
  so a bad row fails the job that reads it without an extra pass.
* ``violation_report`` counts every breach in one aggregate per source, so a
  job can check all sources before writing anything and name table, column
  and count in its error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources import rates as rate_docs
from mercato.sources.contracts import (
    BIGINT,
    BOOLEAN,
    CONTRACTS,
    DOUBLE,
    RATE_DOCUMENTS,
    STRING,
    TIMESTAMP,
    TIMESTAMP_PATTERN,
    Contract,
)

CHECK_MISSING = "missing"
CHECK_CAST = "cast"
CHECK_NULL = "null"

REPORT_SCHEMA = "table_name string, column_name string, check string, violations bigint"


class ContractViolation(ValueError):
    """Raised when a source breaks its contract."""


@dataclass(frozen=True)
class Converted:
    value: Column
    cast_failed: Column
    is_null: Column


def convert(raw: Column, source_type: T.DataType, target: str) -> Converted:
    """Cast one raw column to a contract type and flag values that do not convert exactly."""
    is_null = raw.isNull()
    if isinstance(source_type, (T.DoubleType, T.FloatType)):
        is_null = is_null | F.isnan(raw)

    if target == STRING:
        value = raw if isinstance(source_type, T.StringType) else raw.cast("string")
        return Converted(value, F.lit(False), is_null)

    if target == TIMESTAMP:
        if isinstance(source_type, T.StringType):
            value = F.try_to_timestamp(raw, F.lit(TIMESTAMP_PATTERN))
        else:
            value = raw.cast("timestamp")
        return Converted(value, raw.isNotNull() & value.isNull(), is_null)

    if target == BIGINT:
        if isinstance(source_type, T.IntegralType):
            value = raw.cast("long")
            return Converted(value, F.lit(False), is_null)
        if isinstance(source_type, (T.DoubleType, T.FloatType)):
            finite = ~F.isnan(raw) & (F.abs(raw) < F.lit(9.2e18))
            whole = finite & (raw == F.floor(raw))
            value = F.when(whole, raw.cast("long"))
        else:
            # Text and decimals go through a wide decimal so that '40.0' is
            # accepted and '1.5' is not, without the rounding of a double.
            as_dec = raw.try_cast(T.DecimalType(38, 10))
            whole = as_dec.isNotNull() & (as_dec == F.floor(as_dec))
            value = F.when(whole, as_dec.try_cast("long"))
        return Converted(value, raw.isNotNull() & ~is_null & value.isNull(), is_null)

    if target == DOUBLE:
        if isinstance(source_type, T.NumericType):
            value = raw.cast("double")
        else:
            value = raw.try_cast("double")
        return Converted(value, raw.isNotNull() & value.isNull(), is_null)

    if target == BOOLEAN:
        value = raw if isinstance(source_type, T.BooleanType) else raw.try_cast("boolean")
        return Converted(value, raw.isNotNull() & value.isNull(), is_null)

    raise ContractViolation(f"contract type {target!r} is not supported")


def missing_columns(df: DataFrame, contract: Contract) -> list[str]:
    present = set(df.columns)
    return [c for c in contract.raw_names if c not in present]


def require_columns(df: DataFrame, contract: Contract) -> None:
    missing = missing_columns(df, contract)
    if missing:
        raise ContractViolation(
            f"{contract.raw_table}: missing column(s) {', '.join(missing)}"
        )


def typed_columns(df: DataFrame, contract: Contract) -> list[Column]:
    """Contract columns, cast and renamed to their staged names.

    Each value is guarded: a value that does not convert, or a null in a
    required column, raises when the row is read.
    """
    require_columns(df, contract)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for col in contract.columns:
        conv = convert(F.col(col.raw), types[col.raw], col.dtype)
        guarded = F.when(
            conv.cast_failed,
            F.raise_error(
                F.concat(
                    F.lit(f"{contract.raw_table}.{col.raw}: value does not convert to {col.dtype}: "),
                    F.col(col.raw).cast("string"),
                )
            ),
        )
        if not col.nullable:
            guarded = guarded.when(
                conv.is_null,
                F.raise_error(F.lit(f"{contract.raw_table}.{col.raw}: null in a required column")),
            )
        out.append(guarded.otherwise(conv.value).alias(col.staged))
    return out


def violation_report(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per contract column and check with its violation count.

    All counters of a source come from a single aggregate, so the check costs
    one scan of the needed columns.  A missing column is reported with
    ``missing = 1`` and 0 for its other checks.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    counters: list[Column] = []
    static_rows: list[tuple[str, str, str, int]] = []
    for col in contract.columns:
        if col.raw not in types:
            static_rows.append((contract.raw_table, col.raw, CHECK_MISSING, 1))
            static_rows.append((contract.raw_table, col.raw, CHECK_CAST, 0))
            if not col.nullable:
                static_rows.append((contract.raw_table, col.raw, CHECK_NULL, 0))
            continue
        static_rows.append((contract.raw_table, col.raw, CHECK_MISSING, 0))
        conv = convert(F.col(col.raw), types[col.raw], col.dtype)
        counters.append(F.count_if(conv.cast_failed).alias(f"{col.raw}\u0001{CHECK_CAST}"))
        if not col.nullable:
            counters.append(F.count_if(conv.is_null).alias(f"{col.raw}\u0001{CHECK_NULL}"))

    report = spark.createDataFrame(static_rows, REPORT_SCHEMA)
    if counters:
        counts = df.agg(*counters)
        pairs = ", ".join(
            f"'{name.split(chr(1))[0]}', '{name.split(chr(1))[1]}', `{name}`"
            for name in counts.columns
        )
        measured = counts.selectExpr(
            f"stack({len(counts.columns)}, {pairs}) as (column_name, check, violations)"
        ).select(
            F.lit(contract.raw_table).alias("table_name"),
            "column_name",
            "check",
            F.col("violations").cast("long").alias("violations"),
        )
        report = report.unionByName(measured)
    return report


def rate_document_report(documents: DataFrame, currency: str = rate_docs.USD) -> DataFrame:
    """Checks of the rate document: ``rates`` exists and has a rate for ``currency``."""
    spark = documents.sparkSession
    table = "rate_documents"
    if "rates" not in documents.columns:
        return spark.createDataFrame(
            [(table, "rates", CHECK_MISSING, 1), (table, "rates", CHECK_CAST, 0)], REPORT_SCHEMA
        )
    doc = rate_docs.latest_document(documents)
    has_code = F.exists("rates", lambda e: (e["code"] == currency) & e["rate"].isNotNull())
    cast_row = doc.select(
        F.lit(table).alias("table_name"),
        F.lit("rates").alias("column_name"),
        F.lit(CHECK_CAST).alias("check"),
        F.when(F.coalesce(has_code, F.lit(False)), 0).otherwise(1).cast("long").alias("violations"),
    )
    missing_row = spark.createDataFrame([(table, "rates", CHECK_MISSING, 0)], REPORT_SCHEMA)
    return missing_row.unionByName(cast_row)


def raise_on_violations(report_rows: list) -> None:
    """Raise naming every breached table, column, check and count."""
    breaches = [r for r in report_rows if r["violations"]]
    if breaches:
        detail = "; ".join(
            f"{r['table_name']}.{r['column_name']} {r['check']}: {r['violations']}" for r in breaches
        )
        raise ContractViolation(f"source contract breached: {detail}")


def check_sources(raw: Mapping[str, DataFrame], contracts: Sequence[Contract] | None = None) -> None:
    """Fail on any breach of a source contract (of all sources by default), a missing rate or a currency that is listed twice."""
    raise_on_violations(source_report(raw, contracts).collect())
    codes = rate_docs.latest_document(raw[RATE_DOCUMENTS]).select(F.explode("rates.code").alias("code")).where("code IS NOT NULL")
    twice = codes.groupBy("code").count().where("count > 1").count()
    if twice:
        raise ContractViolation(f"source contract breached: {RATE_DOCUMENTS}.rates currencies listed more than once: {twice}")


def source_report(raw: Mapping[str, DataFrame], contracts: Sequence[Contract] | None = None) -> DataFrame:
    """Violation report of every raw source and the rate document, as one DataFrame."""
    reports = [violation_report(raw[c.raw_table], c) for c in (contracts or CONTRACTS)]
    reports.append(rate_document_report(raw[RATE_DOCUMENTS]))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _duck_cast_failure(column: str, dtype: str) -> str:
    """DuckDB predicate: a non-null raw value that does not convert exactly."""
    if dtype == TIMESTAMP:
        return f"{column} IS NOT NULL AND try_strptime(CAST({column} AS VARCHAR), '%Y-%m-%d %H:%M:%S') IS NULL"
    if dtype == BIGINT:
        return (
            f"{column} IS NOT NULL AND NOT isnan(TRY_CAST({column} AS DOUBLE)) AND "
            f"(TRY_CAST({column} AS DECIMAL(38, 10)) IS NULL OR "
            f"TRY_CAST({column} AS DECIMAL(38, 10)) <> floor(TRY_CAST({column} AS DECIMAL(38, 10))))"
        )
    if dtype == DOUBLE:
        return f"{column} IS NOT NULL AND TRY_CAST({column} AS DOUBLE) IS NULL"
    if dtype == BOOLEAN:
        return f"{column} IS NOT NULL AND TRY_CAST({column} AS BOOLEAN) IS NULL"
    return "false"


def _duck_null(column: str, dtype: str) -> str:
    if dtype in (DOUBLE,):
        return f"{column} IS NULL OR isnan({column})"
    return f"{column} IS NULL"


def _validation_sql() -> str:
    """Reference SQL (DuckDB) for the violation report, generated from the contracts."""
    parts = []
    for contract in CONTRACTS:
        for col in contract.columns:
            t, c = contract.raw_table, col.raw
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'missing' AS check, CAST(0 AS BIGINT) AS violations")
            parts.append(
                f"SELECT '{t}', '{c}', 'cast', CAST(count(*) FILTER (WHERE {_duck_cast_failure(c, col.dtype)}) AS BIGINT) FROM {t}"
            )
            if not col.nullable:
                parts.append(
                    f"SELECT '{t}', '{c}', 'null', CAST(count(*) FILTER (WHERE {_duck_null(c, col.dtype)}) AS BIGINT) FROM {t}"
                )
    parts.append("SELECT 'rate_documents', 'rates', 'missing', CAST(0 AS BIGINT)")
    parts.append(
        "SELECT 'rate_documents', 'rates', 'cast', CAST(CASE WHEN list_contains(list_transform(rates, lambda e: e.code), 'USD') "
        "THEN 0 ELSE 1 END AS BIGINT) FROM (SELECT rates FROM rate_documents ORDER BY time_last_update_unix DESC LIMIT 1)"
    )
    return "\nUNION ALL\n".join(parts)


VALIDATION_SQL = _validation_sql()
