"""Sources that a caller adds: own contracts, own transform, the same checks as the built-in ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources import contracts as C
from mercato.sources.buckets import BucketedTables
from mercato.sources.rates import rate_of
from mercato.sources.validation import raise_on_violations, typed_columns, violation_report


@dataclass(frozen=True)
class Source:
    """A table to ingest.

    ``transform`` gets the raw rows, cast to the types of the ``raw``
    contract, and returns the columns of the ``staged`` one.  ``rates`` names
    further arguments of the transform and the currency whose rate each one is.
    """

    name: str
    raw: C.Contract
    transform: Callable[..., DataFrame]
    staged: C.Contract
    rates: Mapping[str, str] = field(default_factory=dict)


def _unnamed(contract: C.Contract) -> C.Contract:
    """The contract without its renaming."""
    return replace(contract, columns=tuple(replace(c, staged=c.raw) for c in contract.columns))


def ingest_source(source: Source, raw: DataFrame, rate_documents: DataFrame, tables: BucketedTables) -> DataFrame:
    """Check, transform, check again and store one source; returns the stored table.

    A breach of either contract fails the job with the source, the columns and
    the number of rows, and so does a missing rate.  The stored table of an
    earlier run then stays as it was.
    """
    raise_on_violations(violation_report(raw, source.raw).collect())
    one = rate_documents.sparkSession.range(1)
    rates = {name: F.lit(one.select(rate_of(rate_documents, currency)).first()[0]) for name, currency in source.rates.items()}
    result = source.transform(raw.select(*typed_columns(raw, _unnamed(source.raw))), **rates)
    staged = replace(_unnamed(source.staged), raw_table=source.name)
    raise_on_violations(violation_report(result, staged).collect())
    tables.reload()
    tables.replace(source.name, result.select(*typed_columns(result, staged)))
    tables.commit(None)
    return tables.read(source.name)


def _in_dollars(payments: DataFrame, usd: float) -> DataFrame:
    return payments.select(
        "order_id",
        F.col("payment_sequential").alias("sequential"),
        F.col("payment_type").alias("type"),
        F.col("payment_installments").alias("installments"),
        (F.col("payment_value") * usd).alias("value_usd"),
    )


# Payments in US dollars, one row per payment.
PAYMENTS_USD = Source(
    name="payments_usd",
    raw=C.PAYMENTS,
    transform=_in_dollars,
    staged=C.Contract(
        "payments_usd",
        "payments_usd",
        tuple(
            C.Column(name, name, dtype)
            for name, dtype in (
                ("order_id", C.STRING), ("sequential", C.BIGINT), ("type", C.STRING), ("installments", C.BIGINT), ("value_usd", C.DOUBLE),
            )
        ),
    ),
    rates={"usd": "USD"},
)


def ingest_payments_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments converted to US dollars, stored in a new folder under the session's checkpoint root."""
    from mercato.session import fresh_dir
    from mercato.sources.raw import RawFolder

    raw = RawFolder(spark, source_dir)
    tables = BucketedTables(spark, fresh_dir(spark, "custom-sources"), buckets=1)
    return ingest_source(PAYMENTS_USD, raw[PAYMENTS_USD.raw.raw_table], raw[C.RATE_DOCUMENTS], tables)
