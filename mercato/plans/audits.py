"""Checks between sources: broken links, and payments against what orders cost."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources import contracts as C
from mercato.sources.cleaning import stage

# Child table and column, parent table and column, by raw names.
LINKS = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def reference_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per link between two sources: rows with a key, rows and keys without a parent, and parents without a child.

    Both sides are counted per key before they meet in one full outer join,
    so a key on a third of all rows is one row there.  Null keys link nothing.
    """
    rows = []
    for child, column, parent, parent_column in LINKS:
        uses = raw[child].groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("rows")).where("key IS NOT NULL")
        known = raw[parent].select(F.col(parent_column).alias("key"), F.lit(True).alias("known")).where("key IS NOT NULL").distinct()
        orphan = F.col("known").isNull()
        rows.append(uses.join(known, "key", "full").select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            "rows",
            orphan.alias("orphan"),
        ).groupBy("child_table", "child_column", "parent_table").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("linked_rows"),
            F.coalesce(F.sum(F.when(F.col("orphan"), F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            F.count_if("orphan").alias("orphan_keys"),
            F.count_if(F.col("rows").isNull()).alias("unused_keys"),
        ))
    counted = reduce(DataFrame.unionByName, rows)
    # A link between two empty tables still has its row.
    links = counted.sparkSession.createDataFrame([link[:3] for link in LINKS], "child_table string, child_column string, parent_table string")
    return F.broadcast(links).join(counted, links.columns, "left").na.fill(0)


REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       (SELECT count({column}) FROM {child}) AS linked_rows,
       (SELECT count({column}) FROM {child} WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_rows,
       (SELECT count(DISTINCT {column}) FROM {child}
        WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT {key}) FROM {parent}
        WHERE {key} NOT IN (SELECT {column} FROM {child} WHERE {column} IS NOT NULL)) AS unused_keys"""
    for child, column, parent, key in LINKS
)

MONEY = T.DecimalType(28, 6)


def payment_reconciliation(raw: Mapping[str, DataFrame]) -> DataFrame:
    """What was paid for each order against its items and freight, in the currency of the sources.

    One row per order that orders, items or payments name.  Amounts are added
    up as decimals, so the difference is exact to the cent.
    """
    items = stage(raw["order_items"], C.ORDER_ITEMS).groupBy("order_id").agg(
        F.sum(F.col("price").cast(MONEY) + F.col("freight_value").cast(MONEY)).alias("items")
    )
    paid = stage(raw["order_payments"], C.PAYMENTS).groupBy("order_id").agg(F.sum(F.col("value").cast(MONEY)).alias("paid"))
    orders = raw["order_headers"].select("order_id", "order_status")
    zero = F.lit(0).cast(MONEY)
    difference = F.coalesce("paid", zero) - F.coalesce("items", zero)
    return orders.join(items, "order_id", "full").join(paid, "order_id", "full").select(
        "order_id",
        "order_status",
        F.col("items").cast("double").alias("items_value"),
        F.col("paid").cast("double").alias("paid_value"),
        F.round(difference * 100).cast("long").alias("difference_cents"),
    )


PAYMENT_RECONCILIATION_SQL = """
WITH items AS (SELECT order_id, sum(price + freight_value) AS items_value FROM order_items GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS paid_value FROM order_payments GROUP BY 1),
ids AS (SELECT order_id FROM order_headers UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments)
SELECT order_id, order_status, items_value, paid_value,
       CAST(round(100 * (coalesce(paid_value, 0) - coalesce(items_value, 0))) AS BIGINT) AS difference_cents
FROM ids LEFT JOIN order_headers USING (order_id) LEFT JOIN items USING (order_id) LEFT JOIN paid USING (order_id)
"""
