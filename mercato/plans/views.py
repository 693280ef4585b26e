"""The eight report views as permanent views of the catalog.

A view holds no rows: its text reads the stored tables of one warehouse
folder, so it shows their new data once a lower layer is rebuilt.  Any
session on the same catalog finds it as ``<layer>.<view>``.  Warehouses that
share a catalog take different namespaces, which go before the layer's name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from mercato.plans import segments as seg
from mercato.plans.rollups import GEO_KEYS
from mercato.plans.warehouse import MODELS, VIEW


def _quotient(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def _customer_columns(rules: seg.CustomerRules) -> dict[str, str]:
    return {
        "is_inactive": f"recency_days > {rules.inactivity_days}",
        "monetary_segment": f"""CASE WHEN monetary_value < {rules.low_value_below} THEN '{seg.LOW_VALUE}'
            WHEN monetary_value < {rules.mid_value_below} THEN '{seg.MID_VALUE}' ELSE '{seg.HIGH_VALUE}' END""",
        "behavior_segment": f"""CASE WHEN frequency = 0 THEN '{seg.NEW_OR_INACTIVE}'
            WHEN monetary_value < {rules.low_value_below} AND items_per_order = {rules.impulse_items_per_order} THEN '{seg.IMPULSE_BUYER}'
            WHEN monetary_value > {rules.planner_value_above} AND avg_installments > {rules.planner_installments_above}
                THEN '{seg.HIGH_TICKET_PLANNER}'
            WHEN items_per_order >= {rules.multi_item_at_least} THEN '{seg.MULTI_ITEM_SHOPPER}' ELSE '{seg.STANDARD_BUYER}' END""",
        "freight_segment": f"""CASE WHEN freight_ratio >= {rules.freight_ratio_at_least} THEN '{seg.FREIGHT_SENSITIVE}'
            ELSE '{seg.NOT_FREIGHT_SENSITIVE}' END""",
    }


_SELLER_RATIOS = {
    "avg_delivery_time": _quotient("sum_delivery_time", "cnt_delivery_time"),
    "pct_delayed": _quotient("cnt_delay_time", "total_orders"),
    "avg_review_score": _quotient("sum_review_score", "cnt_review_score"),
}
_PRODUCT_RATIOS = {
    "avg_price": _quotient("sum_price", "total_items_sold"),
    "avg_freight": _quotient("sum_freight", "total_items_sold"),
    "avg_delivery_time": _quotient("sum_delivery_time", "cnt_delivery_time"),
    "pct_delayed": _quotient("delayed_items", "total_items_sold"),
    "avg_review_score": _quotient("sum_review_score", "cnt_reviews"),
}


def _seller_segment(rules: seg.SellerRules) -> str:
    return f"""CASE WHEN total_orders >= {rules.high_volume_orders} THEN '{seg.HIGH_VOLUME_SELLER}'
        WHEN avg_review_score >= {rules.niche_min_score} AND total_orders BETWEEN {rules.niche_min_orders} AND {rules.niche_max_orders}
            THEN '{seg.HIGH_QUALITY_NICHE_SELLER}'
        WHEN pct_delayed >= {rules.risk_min_late_share} AND total_orders >= {rules.risk_min_orders} THEN '{seg.LOGISTIC_RISK_SELLER}'
        WHEN total_orders < {rules.long_tail_below_orders} THEN '{seg.LONG_TAIL_SELLER}' ELSE '{seg.STANDARD_SELLER}' END"""


def _columns(named: dict[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in named.items())


def view_texts(
    root: str, customer_rules: seg.CustomerRules = seg.CustomerRules(), seller_rules: seg.SellerRules = seg.SellerRules()
) -> dict[str, str]:
    """The query of each view over the tables stored under ``root``."""
    stored = lambda layer, name: f"parquet.`{root}/{layer}/{name}`"
    people, sellers = stored("kpi", "kpi_customer"), stored("rollup", "rollup_seller_orders")
    states = stored("core", "dim_state")
    of_customer = _columns(_customer_columns(customer_rules))
    segments = _columns({k: v for k, v in _customer_columns(customer_rules).items() if k != "is_inactive"})
    rated_sellers = f"(SELECT *, {_columns(_SELLER_RATIOS)} FROM {sellers})"
    or_zero = lambda *names: ", ".join(f"coalesce({name}, 0) AS {alias}" for name, alias in names)
    return {
        "sem_customer_status": f"""SELECT snapshot_date, customer_unique_id,
            CAST({customer_rules.inactivity_days} AS BIGINT) AS inactivity_threshold_days,
            recency_days > {customer_rules.inactivity_days} AS is_inactive FROM {people}""",
        "sem_customer_segment": f"SELECT snapshot_date, customer_unique_id, {segments} FROM {people}",
        "sem_seller_segment": f"""SELECT seller_id, {_seller_segment(seller_rules)} AS seller_segment,
            '{seg.SEGMENTATION_VERSION}' AS segmentation_version FROM {rated_sellers}""",
        "bi_customer_kpi": f"""SELECT snapshot_date, customer_unique_id, recency_days, frequency, monetary_value, {of_customer}
            FROM {people}""",
        "bi_geo_kpi": f"""SELECT {", ".join(GEO_KEYS)}, {or_zero(
                ("total_unique_customers", "total_customers"), ("total_sellers", "total_seller"),
                *((c, c) for c in ("total_orders_placed", "total_orders_sold", "total_items_ordered", "total_items_sold",
                                   "total_revenue_demand", "total_revenue_supply")))},
            coalesce(total_revenue_supply, 0) - coalesce(total_revenue_demand, 0) AS revenue_supply_demand_gap,
            coalesce({_quotient("total_orders_delayed", "total_orders_placed")}, 0) AS pct_delayed
            FROM {stored("rollup", "rollup_geo_demand")} FULL JOIN {stored("rollup", "rollup_geo_supply")} USING ({", ".join(GEO_KEYS)})""",
        "bi_product_kpi": f"""SELECT product_id, category, {_columns(_PRODUCT_RATIOS)}, total_orders, total_items_sold, total_revenue,
            cnt_reviews FROM {stored("rollup", "rollup_product_sales")} JOIN {stored("core", "dim_product")} USING (product_id)""",
        "bi_seller_kpi": f"""SELECT seller_id, city, state_code, state_iso, state_full, total_orders, total_items_sold, total_revenue,
            avg_delivery_time, pct_delayed, avg_review_score, {_seller_segment(seller_rules)} AS seller_segment
            FROM {rated_sellers} JOIN {stored("core", "dim_seller")} USING (seller_id)
            LEFT JOIN (SELECT state_code, state_full FROM {states}) USING (state_code)""",
        "bi_order_experience": f"""SELECT order_id, delivery_time AS delivery_days, score AS review_score, product,
            total_order_value AS total_revenue, delay > 0 AS is_delayed, city, state_code, state_iso
            FROM {stored("core", "fact_orders")}
            JOIN (SELECT customer_id, city, state_code, state_iso FROM {stored("core", "dim_customer")}) USING (customer_id)
            LEFT JOIN {stored("core", "fact_reviews")} USING (order_id)""",
    }


def publish_views(spark: SparkSession, root: str, namespace: str = "", layers: Sequence[str] = ("kpi", "bi")) -> list[tuple[str, str]]:
    """Create or replace the views of the named layers; returns layer and name of each."""
    texts = view_texts(root.rstrip("/"))
    published = [(m.layer, m.name) for m in MODELS if m.kind == VIEW and m.layer in layers]
    for layer, name in published:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{layer}")
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}{layer}.{name} AS {texts[name]}")
    return published
