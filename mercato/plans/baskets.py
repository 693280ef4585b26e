"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import safe_divide
from mercato.sources.cleaning import STAGED_TABLES_SQL, Staged


def products_bought_together(staged: Staged) -> DataFrame:
    """Each pair of products that share an order, and how much more often than by chance.

    Items are reduced to one row per order and product, laid out by order, and
    joined to themselves there, so the pairs of an order are never held in one
    row.  Orders with a single product take no part in that join.
    """
    known = staged.orders.join(staged.customers.select("customer_id"), "customer_id", "left_semi").select("order_id")
    items = staged.order_items.select("order_id", "product_id").join(known, "order_id", "left_semi")
    lines = items.repartition("order_id").distinct()
    all_orders = lines.agg(F.count_distinct("order_id")).scalar()
    held = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))

    mixed = lines.groupBy("order_id").agg(F.count("product_id").alias("products")).where("products > 1").select("order_id")
    shared = lines.join(mixed, "order_id", "left_semi")
    one, other = (shared.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = (
        one.join(other, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    share_a = safe_divide(F.col("orders_together"), F.col("orders_a"))
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        share_a.alias("share_a"),
        safe_divide(F.col("orders_together"), F.col("orders_b")).alias("share_b"),
        (share_a * safe_divide(all_orders, F.col("orders_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {STAGED_TABLES_SQL},
lines AS (
    SELECT DISTINCT i.order_id, i.product_id FROM stg_order_items i JOIN stg_orders o USING (order_id)
    WHERE o.customer_id IN (SELECT customer_id FROM stg_customers)
),
held AS (SELECT product_id, count(*) AS n FROM lines GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, together AS orders_together, a.n AS orders_a, b.n AS orders_b, together / a.n AS share_a,
       together / b.n AS share_b, together * (SELECT count(DISTINCT order_id) FROM lines) / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
"""
