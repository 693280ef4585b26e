"""Structured Streaming jobs over a landing folder of raw Parquet files.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where the committed output ends.  Sinks are written with ``foreachBatch``
in an idempotent way: each micro-batch writes only its own folder
(``batch=<id>``) with overwrite, so a batch replayed after a failure
replaces its earlier attempt instead of adding to it.

Running seller totals use update mode: each micro-batch emits the full
running totals of the sellers it changed, and the current value of a seller is
its row from the latest batch.  State holds one row per seller, never per
event.  Daily sums need no state: each batch stores its own sums per day, and
the current value of a day is their total.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import utc_date, whole_days
from mercato.plans import core
from mercato.plans.kpis import daily_kpis
from mercato.session import fresh_dir
from mercato.sources import contracts as C
from mercato.sources.cleaning import clean_order_items, stage
from mercato.sources.validation import ContractViolation, violation_report

BATCH_COLUMN = "batch"


def _run(query_builder, checkpoint_dir: str, *, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """All committed batch folders of a sink, without the batch column."""
    return spark.read.parquet(table_dir).drop(BATCH_COLUMN)


def _landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int) -> DataFrame:
    schema = spark.read.parquet(landing_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


# Orders ingest ---------------------------------------------------------------


def stream_orders_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    once: bool = True,
):
    """Validate, clean and append each arriving batch of raw order headers.

    A batch that breaks the contract stops the stream with the column and
    count, before anything of it is written; the batch stays uncommitted, so
    a restart after the source is fixed picks it up again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        breaches = [r for r in violation_report(batch, C.ORDERS).collect() if r["violations"]]
        if breaches:
            detail = "; ".join(f"{r['column_name']} {r['check']}: {r['violations']}" for r in breaches)
            raise ContractViolation(f"order_headers batch {batch_id}: {detail}")
        stage(batch, C.ORDERS).write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))

    stream = _landing_stream(spark, landing_dir, files_per_batch)
    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint_dir, once=once)


# Running totals ----------------------------------------------------------------


def _append_updates(table_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))

    return write_batch


def latest_per_key(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """The current value of every key: its row from the latest committed batch."""
    updates = spark.read.parquet(table_dir)
    values = [c for c in updates.columns if c not in (key, BATCH_COLUMN)]
    latest = updates.groupBy(key).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
    )
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in values])


def stream_seller_item_totals(
    spark: SparkSession,
    landing_dir: str,
    rate_documents: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    once: bool = True,
):
    """Running units and item revenue (USD price plus BRL freight) per seller.

    Partial aggregation inside each micro-batch folds the rows of a seller
    that holds a tenth of all items before the shuffle.
    """
    items = clean_order_items(_landing_stream(spark, landing_dir, files_per_batch), rate_documents)
    priced = items.select(
        "seller_id", (F.col("price") + F.col("freight_value")).alias("item_total_value")
    )
    totals = priced.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("item_total_value").alias("revenue")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_append_updates(table_dir))
    return _run(writer, checkpoint_dir, once=once)


def seller_item_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current per-seller totals of ``stream_seller_item_totals``."""
    return latest_per_key(spark, table_dir, "seller_id").select("seller_id", "items", "revenue")


def stored_by_key(df: DataFrame, key: str) -> str:
    """Store a table in buckets of its join key; returns its name in the session catalog.

    Spark joins such a table without shuffling it, so a micro-batch moves only
    its own rows, however many batches there are.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"by_{key}_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", fresh_dir(spark, name))
    dealt.saveAsTable(name)
    return name


def stream_daily_order_sums(
    spark: SparkSession,
    landing_dir: str,
    customers: DataFrame,
    order_items: DataFrame,
    fact_reviews: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    once: bool = True,
):
    """Additive sums per purchase day for each batch of raw order headers that arrives.

    Each arriving order is joined to the static customers (orders of
    unknown customers widen the calendar but count nowhere), its basket and
    its latest review, then
    added to the sums of its own purchase day, however late it arrives.  The sums also track each day's earliest and latest activity
    date, so the calendar can be rebuilt from them.  Customers, baskets and
    reviews are worked out once, before the first batch.
    """
    values = core.basket(order_items).select("order_id", "total_order_value")
    people = stored_by_key(customers.select("customer_id", F.col("customer_uid").isNotNull().alias("known")), "customer_id")
    details = stored_by_key(values.join(fact_reviews, "order_id", "full"), "order_id")
    delivered = (F.col("order_status") == core.DELIVERED) & F.col("delivery_customer_ts").isNotNull()
    activity = ["purchase_ts", "approval_ts", "delivery_carrier_ts", "delivery_customer_ts"]
    known = F.col("known")

    def of_known(c: str):
        return F.when(known, F.col(c))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = batch.sparkSession.table
        # Every order widens the calendar; only orders of known customers count.
        facts = (
            stage(batch, C.ORDERS)
            .join(stored(people), "customer_id", "left")
            .join(stored(details), "order_id", "left")
            .select(
                utc_date("purchase_ts").alias("date"),
                F.coalesce("known", F.lit(False)).alias("known"),
                F.least(*[utc_date(c) for c in activity]).alias("first_activity"),
                F.greatest(*[utc_date(c) for c in activity]).alias("last_activity"),
                "total_order_value",
                F.when(delivered, whole_days("purchase_ts", "delivery_customer_ts")).alias("delivery_time"),
                F.when(delivered, whole_days("estimated_delivery_ts", "delivery_customer_ts")).alias("delay"),
                "score",
            )
        )
        sums = facts.groupBy("date").agg(
            F.count_if(known).alias("orders"),
            F.sum(of_known("total_order_value")).alias("revenue"),
            F.count(of_known("total_order_value")).alias("valued"),
            F.sum(of_known("delivery_time")).alias("delivery_days"),
            F.count_if(known & (F.col("delivery_time") > 0)).alias("delivered"),
            F.count_if(known & (F.col("delay") > 0)).alias("late"),
            F.sum(of_known("score")).alias("score_sum"),
            F.count(of_known("score")).alias("scored"),
            F.min("first_activity").alias("first_activity"),
            F.max("last_activity").alias("last_activity"),
        )
        sums.write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))

    stream = _landing_stream(spark, landing_dir, files_per_batch)
    query = _run(stream.writeStream.foreachBatch(write_batch), checkpoint_dir, once=once)
    if once:
        for name in (people, details):
            spark.sql(f"DROP TABLE {name}")
    return query


def daily_kpis_from_sums(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily KPIs, gap days included, from the batches of ``stream_daily_order_sums``."""
    batches = read_batches(spark, table_dir)
    bounds_of = {"first_activity": F.min, "last_activity": F.max}
    sums = batches.groupBy("date").agg(*[bounds_of.get(c, F.sum)(c).alias(c) for c in batches.columns if c != "date"])
    bounds = sums.agg(F.min("first_activity").alias("lo"), F.max("last_activity").alias("hi"))
    return daily_kpis(core.calendar(bounds), sums)


# Reference SQL (DuckDB): per-seller units and item revenue over all items.
SELLER_ITEM_TOTALS_SQL = """
WITH doc AS (SELECT rates FROM rate_documents ORDER BY time_last_update_unix DESC LIMIT 1),
usd AS (SELECT max(e.rate) AS rate FROM (SELECT unnest(rates) AS e FROM doc) WHERE e.code = 'USD')
SELECT seller_id, CAST(count(*) AS BIGINT) AS items,
       sum(price * (SELECT rate FROM usd) + freight_value) AS revenue
FROM order_items GROUP BY seller_id
"""
