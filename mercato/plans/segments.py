"""Rule-based labels for people and sellers.

The first matching rule gives the label; a comparison with NULL is not met.
Rules are column expressions, so reporting views reuse them in one
``select`` instead of joining a table to views of itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTATION_VERSION = "v1_rule_based_2016_01"

# Segment labels, exactly as reported.
LOW_VALUE = "Low value"
MID_VALUE = "Mid value"
HIGH_VALUE = "High value"
NEW_OR_INACTIVE = "New / inactive"
IMPULSE_BUYER = "Impulse buyer"
HIGH_TICKET_PLANNER = "High-ticket planner"
MULTI_ITEM_SHOPPER = "Multi-item shopper"
STANDARD_BUYER = "Standard buyer"
FREIGHT_SENSITIVE = "Freight-sensitive"
NOT_FREIGHT_SENSITIVE = "Not freight-sensitive"
HIGH_VOLUME_SELLER = "High-volume seller"
HIGH_QUALITY_NICHE_SELLER = "High-quality niche seller"
LOGISTIC_RISK_SELLER = "Logistic-risk seller"
LONG_TAIL_SELLER = "Long-tail seller"
STANDARD_SELLER = "Standard seller"


@dataclass(frozen=True)
class CustomerRules:
    low_value_below: float = 100.0
    mid_value_below: float = 500.0
    impulse_items_per_order: float = 1.0
    planner_value_above: float = 500.0
    planner_installments_above: float = 3.0
    multi_item_at_least: float = 3.0
    freight_ratio_at_least: float = 0.3
    inactivity_days: int = 180


@dataclass(frozen=True)
class SellerRules:
    high_volume_orders: int = 1000
    niche_min_orders: int = 50
    niche_max_orders: int = 999
    niche_min_score: float = 4.5
    risk_min_late_share: float = 0.30
    risk_min_orders: int = 50
    long_tail_below_orders: int = 50


def is_inactive(rules: CustomerRules = CustomerRules()) -> Column:
    return F.col("recency_days") > F.lit(rules.inactivity_days)


def monetary_segment(rules: CustomerRules = CustomerRules()) -> Column:
    value = F.col("monetary_value")
    return (
        F.when(value < rules.low_value_below, LOW_VALUE)
        .when(value < rules.mid_value_below, MID_VALUE)
        .otherwise(HIGH_VALUE)
    )


def behavior_segment(rules: CustomerRules = CustomerRules()) -> Column:
    value, items = F.col("monetary_value"), F.col("items_per_order")
    return (
        F.when(F.col("frequency") == 0, NEW_OR_INACTIVE)
        .when((value < rules.low_value_below) & (items == rules.impulse_items_per_order), IMPULSE_BUYER)
        .when(
            (value > rules.planner_value_above)
            & (F.col("avg_installments") > rules.planner_installments_above),
            HIGH_TICKET_PLANNER,
        )
        .when(items >= rules.multi_item_at_least, MULTI_ITEM_SHOPPER)
        .otherwise(STANDARD_BUYER)
    )


def freight_segment(rules: CustomerRules = CustomerRules()) -> Column:
    return F.when(
        F.col("freight_ratio") >= rules.freight_ratio_at_least, FREIGHT_SENSITIVE
    ).otherwise(NOT_FREIGHT_SENSITIVE)


def seller_segment(rules: SellerRules = SellerRules()) -> Column:
    """Label from ``total_orders``, ``avg_review_score`` and ``pct_delayed``."""
    orders = F.col("total_orders")
    return (
        F.when(orders >= rules.high_volume_orders, HIGH_VOLUME_SELLER)
        .when(
            (F.col("avg_review_score") >= rules.niche_min_score)
            & orders.between(rules.niche_min_orders, rules.niche_max_orders),
            HIGH_QUALITY_NICHE_SELLER,
        )
        .when(
            (F.col("pct_delayed") >= rules.risk_min_late_share) & (orders >= rules.risk_min_orders),
            LOGISTIC_RISK_SELLER,
        )
        .when(orders < rules.long_tail_below_orders, LONG_TAIL_SELLER)
        .otherwise(STANDARD_SELLER)
    )


def sem_customer_status(kpi_customer: DataFrame, threshold_days: int = 180) -> DataFrame:
    rules = CustomerRules(inactivity_days=threshold_days)
    return kpi_customer.select(
        "snapshot_date",
        "customer_unique_id",
        F.lit(threshold_days).cast("long").alias("inactivity_threshold_days"),
        is_inactive(rules).alias("is_inactive"),
    )


def sem_customer_segment(kpi_customer: DataFrame, rules: CustomerRules = CustomerRules()) -> DataFrame:
    return kpi_customer.select(
        "snapshot_date",
        "customer_unique_id",
        monetary_segment(rules).alias("monetary_segment"),
        behavior_segment(rules).alias("behavior_segment"),
        freight_segment(rules).alias("freight_segment"),
    )


def sem_seller_segment(seller_kpis: DataFrame, rules: SellerRules = SellerRules()) -> DataFrame:
    """One row per seller; ``seller_kpis`` carries ``total_orders`` and the seller ratios."""
    return seller_kpis.select(
        "seller_id",
        seller_segment(rules).alias("seller_segment"),
        F.lit(SEGMENTATION_VERSION).alias("segmentation_version"),
    )
