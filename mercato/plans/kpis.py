"""KPI layer: ratios derived from facts and rollups.

Every quotient is a safe divide: NULL when the divisor is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import safe_divide, utc_date
from mercato.operators.lookup import join_bounded
from mercato.operators.snapshots import running_max, running_states, running_sum, snapshots_of_states
from mercato.plans.rollups import last_snapshot


def largest_installments(payments: DataFrame) -> DataFrame:
    """Per order, the largest number of installments of its payments."""
    return payments.groupBy("order_id").agg(F.max("installments").alias("max_installments"))


def kpi_customer(fact_orders: DataFrame, payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Point-in-time recency, frequency, monetary and behaviour metrics per person and snapshot.

    Built with the cumulative snapshot operator: orders are reduced to
    per-(person, month) increments and accumulated over one window, instead of
    joining every order to every later snapshot.  Cancelled orders count.
    """
    states = customer_states(fact_orders.join(largest_installments(payments), "order_id", "left"))
    return customer_kpis(snapshots_of_states(states, "customer_unique_id", last_snapshot(calendar)))


def customer_states(paid_orders: DataFrame) -> DataFrame:
    """Running totals per person, one row per snapshot at which they change.

    ``paid_orders`` are order facts with the order's ``max_installments``.
    """
    orders = paid_orders.select(
        "customer_unique_id",
        utc_date("purchase_ts").alias("purchase_date"),
        "total_order_value",
        "n_products",
        "delay",
        "freight_value",
        # An order without payments counts as one installment; 0 stays 0.
        F.coalesce("max_installments", F.lit(1)).alias("installments"),
    )
    return running_states(
        orders,
        key="customer_unique_id",
        event_date="purchase_date",
        increments=[
            F.count(F.lit(1)).alias("_orders"),
            F.max("purchase_date").alias("_last_purchase"),
            F.sum("total_order_value").alias("_revenue"),
            F.count("total_order_value").alias("_valued"),
            F.sum("n_products").alias("_items"),
            F.count_if(F.col("delay") > 0).alias("_late"),
            F.sum("installments").alias("_installments"),
            F.bool_or(F.col("installments") > 1).alias("_uses"),
            F.sum("freight_value").alias("_freight"),
        ],
        running={
            "frequency": running_sum("_orders"),
            "last_purchase": running_max("_last_purchase"),
            "monetary_value": running_sum("_revenue"),
            "valued": running_sum("_valued"),
            "items": running_sum("_items"),
            "late": running_sum("_late"),
            "installments": running_sum("_installments"),
            "uses": running_max("_uses"),
            "freight": running_sum("_freight"),
        },
    )


def customer_kpis(snaps: DataFrame) -> DataFrame:
    """The customer KPIs from each person's running totals at each snapshot."""
    frequency = F.col("frequency")
    return snaps.select(
        "snapshot_date",
        "customer_unique_id",
        F.datediff("snapshot_date", "last_purchase").cast("long").alias("recency_days"),
        F.coalesce(frequency, F.lit(0)).cast("long").alias("frequency"),
        "monetary_value",
        safe_divide(F.col("monetary_value"), F.col("valued")).alias("avg_order_value"),
        safe_divide(F.col("items"), frequency).alias("items_per_order"),
        safe_divide(F.col("late"), frequency).alias("pct_delayed"),
        safe_divide(F.col("installments"), frequency).alias("avg_installments"),
        F.coalesce(F.col("uses"), F.lit(False)).alias("uses_installments"),
        safe_divide(F.col("freight"), F.col("monetary_value")).alias("freight_ratio"),
    )


def daily_sums(fact_orders: DataFrame, fact_reviews: DataFrame, parts: tuple[str, ...] = ()) -> DataFrame:
    """Additive sums per purchase day, and per ``parts`` if given.

    Partial aggregation absorbs peak days before the shuffle.
    """
    return scored_daily_sums(fact_orders.join(fact_reviews, "order_id", "left"), parts)


def scored_daily_sums(scored_orders: DataFrame, parts: tuple[str, ...] = ()) -> DataFrame:
    """The daily sums of order facts that carry their review score."""
    return scored_orders.groupBy(*parts, utc_date("purchase_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_value").alias("revenue"),
        F.count("total_order_value").alias("valued"),
        F.sum("delivery_time").alias("delivery_days"),
        F.count_if(F.col("delivery_time") > 0).alias("delivered"),
        F.count_if(F.col("delay") > 0).alias("late"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored"),
    )


def kpi_daily(dim_date: DataFrame, fact_orders: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Orders, revenue, order value, delivery time, lateness and review score per purchase day."""
    return daily_kpis(dim_date, daily_sums(fact_orders, fact_reviews))


def daily_kpis(dim_date: DataFrame, sums: DataFrame) -> DataFrame:
    """The daily KPIs from sums per day, joined to the calendar so that days without orders keep a row."""
    days = join_bounded(dim_date.select("date"), sums, "date", "left")
    total = F.coalesce("orders", F.lit(0)).cast("long")
    return days.select(
        "date",
        total.alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        safe_divide(F.col("revenue"), F.col("valued")).alias("avg_order_value"),
        safe_divide(F.col("delivery_days"), F.col("delivered")).alias("avg_delivery_time"),
        safe_divide(F.col("late"), total).alias("pct_delayed"),
        safe_divide(F.col("score_sum"), F.col("scored")).alias("avg_review_score"),
    )


def product_ratios() -> list[Column]:
    """The per-product KPIs as expressions over the product sales rollup."""
    return [
        safe_divide(F.col("sum_price"), F.col("total_items_sold")).alias("avg_price"),
        safe_divide(F.col("sum_freight"), F.col("total_items_sold")).alias("avg_freight"),
        safe_divide(F.col("sum_delivery_time"), F.col("cnt_delivery_time")).alias("avg_delivery_time"),
        safe_divide(F.col("delayed_items"), F.col("total_items_sold")).alias("pct_delayed"),
        safe_divide(F.col("sum_review_score"), F.col("cnt_reviews")).alias("avg_review_score"),
    ]


def seller_ratios() -> list[Column]:
    """The per-seller KPIs as expressions over the seller rollup."""
    return [
        safe_divide(F.col("sum_delivery_time"), F.col("cnt_delivery_time")).alias("avg_delivery_time"),
        safe_divide(F.col("cnt_delay_time"), F.col("total_orders")).alias("pct_delayed"),
        safe_divide(F.col("sum_review_score"), F.col("cnt_review_score")).alias("avg_review_score"),
    ]


def kpi_product(rollup_product_sales: DataFrame) -> DataFrame:
    return rollup_product_sales.select("product_id", *product_ratios())


def kpi_seller(rollup_seller_orders: DataFrame) -> DataFrame:
    return rollup_seller_orders.select("seller_id", *seller_ratios())
