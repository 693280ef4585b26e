"""Incremental maintenance of order facts and latest review scores.

Batches of raw rows arrive over time.  Keyed tables are upserted, event
tables appended, and only the keys a batch touches are recomputed.  A batch
writes its own rows and the keys that they replace to new folders under a
work directory; rows that it leaves alone are not written again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.latest import review_rank
from mercato.plans import core
from mercato.sources import cleaning
from mercato.sources import contracts as C


def one_version(rows: DataFrame, key: str) -> DataFrame:
    """One row per key: of several versions, the one whose events reach furthest."""
    times = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.TimestampType)]
    rank = times[::-1] + [c for c in rows.columns if c not in times]
    return rows.groupBy(key).agg(F.max(F.struct(*rank)).alias("row")).select(*[F.col(f"row.{c}") for c in rows.columns])


# After a table's name in a commit record: its rows were added to the earlier ones,
# and some of the earlier ones were replaced.
ADDED = "+"
REPLACED = "-"
# A table of this many parts is written as one by the next batch.
MOST_PARTS = 16


class StoredState:
    """Tables kept as numbered versions under a folder, with a record of each committed batch.

    A version is either the whole table or a part that adds to the versions before it.

    A batch writes its tables under the next number and then its commit
    record.  Only committed versions are ever read, so a batch that stopped
    halfway leaves no trace and its retry overwrites what it left.
    """

    COMMITS = "batch_id string, version long, tables array<string>"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = self._committed()

    def _committed(self) -> list:
        try:
            return self.spark.read.schema(self.COMMITS).parquet(f"{self.root}/commits/*").orderBy("version").collect()
        except AnalysisException:  # nothing committed yet
            return []

    @property
    def next_version(self) -> int:
        return self.commits[-1]["version"] + 1 if self.commits else 0

    def applied(self, batch_id: str | None) -> bool:
        return batch_id is not None and any(c["batch_id"] == batch_id for c in self.commits)

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Store a table for the batch under way and read it back."""
        path = self.path(table, self.next_version)
        df.write.mode("overwrite").parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def versions(self, table: str) -> list[str]:
        return [self.path(table, c["version"]) for c in self.commits if table in c["tables"]]

    def _parts(self, table: str) -> list:
        """The commits that make up a table: the last one that wrote it whole and those that added to it."""
        parts = []
        for c in self.commits:
            if table in c["tables"]:
                parts = [c]
            elif table + ADDED in c["tables"]:
                parts.append(c)
        return parts

    def latest(self, table: str) -> DataFrame | None:
        rows = None
        for c in self._parts(table):
            part = self.spark.read.parquet(self.path(table, c["version"]))
            replaced = self.path(table + REPLACED, c["version"]) if table + REPLACED in c["tables"] else None
            rows = part if rows is None else self._changed(rows, part, replaced)
        return rows

    def _changed(self, rows: DataFrame, part: DataFrame, replaced: str | None) -> DataFrame:
        if replaced:
            keys = self.spark.read.parquet(replaced)
            rows = rows.join(keys, keys.columns, "left_anti")
        return rows.unionByName(part)

    def put(self, table: str, rows: DataFrame, key: str, outdated: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
        """Store rows in place of the earlier ones with outdated keys, by default their own.

        Returns the whole table and what the commit record has to list.
        """
        current = self.latest(table)
        if current is None:
            return self.write(table, rows), [table]
        if len(self._parts(table)) >= MOST_PARTS:
            keys = rows.select(key) if outdated is None else outdated
            return self.write(table, current.join(keys, key, "left_anti").unionByName(rows)), [table]
        part = self.write(table, rows)
        keys = part.select(key) if outdated is None else outdated
        replaced = self.write(table + REPLACED, current.select(key).join(keys, key, "left_semi"))
        if replaced.isEmpty():
            return self._changed(current, part, None), [table + ADDED]
        return self._changed(current, part, self.path(table + REPLACED, self.next_version)), [table + ADDED, table + REPLACED]

    def commit(self, batch_id: str | None, tables: list[str]) -> None:
        version = self.next_version
        record = self.spark.createDataFrame([(batch_id, version, tables)], self.COMMITS)
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/{version}")
        self.commits = self._committed()


class IncrementalOrderFacts:
    """``fact_orders`` kept current as batches of orders, customers and items arrive.

    Orders and customers are upserted by key; items, payments and reviews
    are appended.  After each batch, the facts of the touched orders are
    rebuilt from the staged state and swapped in: orders in the batch, orders
    with new items, and orders of customers whose row changed.  An order
    whose items or customer arrive in a later batch is fixed by that batch.
    The state lives in ``work_dir``; a new object over it goes on from there.
    """

    def __init__(self, spark: SparkSession, work_dir: str, rate_documents: DataFrame):
        self.spark = spark
        self.rate_documents = rate_documents
        self.state = StoredState(spark, work_dir)

    def facts(self) -> DataFrame:
        current = self.state.latest("fact_orders")
        return current if current is not None else self._empty_facts()

    def apply(self, raw_batch: Mapping[str, DataFrame], batch_id: str | None = None) -> DataFrame:
        """Apply one batch of raw rows keyed by raw table name; returns the current facts.

        A batch whose ``batch_id`` was applied before changes nothing.
        """
        state = self.state
        if state.applied(batch_id):
            return self.facts()
        staged = cleaning.stage_sources({**raw_batch, C.RATE_DOCUMENTS: self.rate_documents})
        arrived = {name for name, df in raw_batch.items() if df is not None}
        written, touched = [], []

        orders, customers = state.latest("orders"), state.latest("customers")
        if "order_headers" in arrived:
            orders, names = state.put("orders", one_version(staged.orders, "order_id"), "order_id")
            written += names
            touched.append(staged.orders.select("order_id"))
        if "customers" in arrived:
            customers, names = state.put("customers", one_version(staged.customers, "customer_id"), "customer_id")
            written += names
            if orders is not None:
                changed = staged.customers.select("customer_id")
                touched.append(orders.join(changed, "customer_id", "left_semi").select("order_id"))
        item_paths = state.versions("order_items")
        if "order_items" in arrived:
            new_items = state.write("order_items", staged.order_items)
            item_paths = [*item_paths, state.path("order_items", state.next_version)]
            written.append("order_items")
            touched.append(new_items.select("order_id"))
        for raw_name, name in (("order_payments", "payments"), ("order_reviews", "reviews")):
            if raw_name in arrived:
                state.write(name, staged.table(name))
                written.append(name)

        if orders is not None and customers is not None and touched:
            items = (
                self.spark.read.parquet(*item_paths)
                if item_paths
                else self.spark.createDataFrame([], C.ORDER_ITEMS.staged_schema())
            )
            keys = state.write("touched_orders", reduce(DataFrame.unionByName, touched).distinct())
            facts = core.fact_orders(
                orders.join(keys, "order_id", "left_semi"), customers, items.join(keys, "order_id", "left_semi")
            )
            written += state.put("fact_orders", facts, "order_id", outdated=keys)[1]
        state.commit(batch_id, written)
        return self.facts()

    def _empty_facts(self) -> DataFrame:
        schema = (
            "order_id string, customer_id string, customer_unique_id string, purchase_ts timestamp, "
            "delivery_time bigint, delay bigint, n_products bigint, basket_size bigint, product string, "
            "price double, freight_value double, total_order_value double, order_status string"
        )
        return self.spark.createDataFrame([], schema)


class LatestReviewScores:
    """The latest review score per order, merged batch by batch.

    Each batch is first reduced to its best review per order; then only the
    orders it touches are compared with the stored best, and the winner is
    kept.  The ranking is total (creation date, answer time, review id,
    score), so the result never depends on batch boundaries or row order.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.state = StoredState(spark, work_dir)

    @staticmethod
    def _best(reviews: DataFrame) -> DataFrame:
        best = reviews.groupBy("order_id").agg(F.max(review_rank()).alias("best"))
        return best.select(
            "order_id",
            F.col("best.creation_date").alias("creation_date"),
            F.col("best.answer_ts").alias("answer_ts"),
            F.col("best.review_id").alias("review_id"),
            F.col("best.score").alias("score"),
        )

    def merge(self, staged_reviews: DataFrame) -> DataFrame:
        arriving = self._best(staged_reviews.where(F.col("score").isNotNull()))
        current = self.state.latest("latest_reviews")
        if current is None:
            return self._replace(arriving)
        contenders = current.join(arriving.select("order_id"), "order_id", "left_semi").unionByName(arriving)
        winners = self._best(contenders)
        untouched = current.join(arriving.select("order_id"), "order_id", "left_anti")
        return self._replace(untouched.unionByName(winners))

    def _replace(self, best: DataFrame) -> DataFrame:
        stored = self.state.write("latest_reviews", best)
        self.state.commit(None, ["latest_reviews"])
        return stored

    def scores(self) -> DataFrame:
        current = self.state.latest("latest_reviews")
        if current is None:
            return self.spark.createDataFrame([], "order_id string, score bigint")
        return current.select("order_id", "score")
