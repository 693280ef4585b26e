"""The saved exchange-rate document.

The document is one row with a ``rates`` list of ``(code, rate)`` entries, in
units of currency per one unit of ``base_code``.  Several documents may be
kept; the jobs use the one updated last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

USD = "USD"


def read_rate_json(spark: SparkSession, path: str) -> DataFrame:
    """Rate documents saved as JSON, whose ``rates`` is an object from currency code to rate."""
    schema = "base_code string, time_last_update_unix long, rates map<string,double>"
    documents = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
    entries = F.transform(F.map_entries("rates"), lambda e: F.struct(e["key"].alias("code"), e["value"].alias("rate")))
    return documents.withColumn("rates", entries)


def latest_document(documents: DataFrame) -> DataFrame:
    """The document with the greatest ``time_last_update_unix``, as one row."""
    latest = F.max_by(F.struct("base_code", "rates"), "time_last_update_unix")
    return documents.agg(latest.alias("doc")).select("doc.base_code", "doc.rates")


def exchange_rates(documents: DataFrame) -> DataFrame:
    """One row per currency of the latest document: ``base_code, currency, rate``.

    Entries without a code are dropped.  A code listed twice fails the job,
    because a later conversion could not know which rate to use.
    """
    doc = latest_document(documents)
    codes = F.filter(F.transform("rates", lambda e: e["code"]), lambda c: c.isNotNull())
    checked = doc.withColumn(
        "rates",
        F.when(
            F.size(F.array_distinct(codes)) != F.size(codes),
            F.raise_error(F.lit("rate document lists a currency code more than once")),
        ).otherwise(F.col("rates")),
    )
    return (
        checked.select("base_code", F.explode("rates").alias("entry"))
        .where(F.col("entry.code").isNotNull())
        .select(
            "base_code",
            F.col("entry.code").alias("currency"),
            F.col("entry.rate").cast("double").alias("rate"),
        )
    )


def rate_of(documents: DataFrame, currency: str = USD) -> Column:
    """The rate of ``currency`` as a scalar-subquery column.

    Spark evaluates the subquery once and inlines the value, so no join is
    needed.  A missing currency fails the job instead of turning every
    converted value into NULL.
    """
    rates = exchange_rates(documents).where(F.col("currency") == currency)
    one = rates.agg(F.max("rate").alias("rate"))
    guarded = one.select(
        F.coalesce(
            F.col("rate"),
            F.raise_error(F.lit(f"rate document has no {currency} entry")).cast("double"),
        ).alias("rate")
    )
    return guarded.scalar()


# Reference SQL (DuckDB): one row per currency of the latest document.
EXCHANGE_RATES_SQL = """
WITH doc AS (
    SELECT base_code, rates FROM rate_documents ORDER BY time_last_update_unix DESC LIMIT 1
)
SELECT base_code, e.code AS currency, CAST(e.rate AS DOUBLE) AS rate
FROM (SELECT base_code, unnest(rates) AS e FROM doc)
WHERE e.code IS NOT NULL
"""
