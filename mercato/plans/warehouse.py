"""The 27 warehouse models over one set of staged tables.

``Marketplace`` plans each model once and shares it, so a report that needs
``fact_orders`` three times gets one plan.  Nothing runs until an action.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import bi, core, kpis, rollups
from mercato.plans import segments as seg
from mercato.sources.cleaning import Staged

CORE = "core"
ROLLUP = "rollup"
KPI = "kpi"
BI = "bi"
LAYERS = (CORE, ROLLUP, KPI, BI)

TABLE = "table"
VIEW = "view"


@dataclass(frozen=True)
class ModelSpec:
    layer: str
    name: str
    kind: str


# The models in dependency order, with their layer and how they are published.
MODELS: tuple[ModelSpec, ...] = (
    ModelSpec(CORE, "dim_date", TABLE),
    ModelSpec(CORE, "dim_state", TABLE),
    ModelSpec(CORE, "dim_customer", TABLE),
    ModelSpec(CORE, "dim_seller", TABLE),
    ModelSpec(CORE, "dim_product", TABLE),
    ModelSpec(CORE, "fact_orders", TABLE),
    ModelSpec(CORE, "fact_order_items", TABLE),
    ModelSpec(CORE, "fact_reviews", TABLE),
    ModelSpec(ROLLUP, "snapshot_calendar", TABLE),
    ModelSpec(ROLLUP, "rollup_customer_monthly", TABLE),
    ModelSpec(ROLLUP, "rollup_customer_orders", TABLE),
    ModelSpec(ROLLUP, "rollup_geo_demand", TABLE),
    ModelSpec(ROLLUP, "rollup_geo_supply", TABLE),
    ModelSpec(ROLLUP, "rollup_product_sales", TABLE),
    ModelSpec(ROLLUP, "rollup_seller_orders", TABLE),
    ModelSpec(KPI, "kpi_customer", TABLE),
    ModelSpec(KPI, "kpi_daily", TABLE),
    ModelSpec(KPI, "kpi_product", TABLE),
    ModelSpec(KPI, "kpi_seller", TABLE),
    ModelSpec(KPI, "sem_customer_status", VIEW),
    ModelSpec(KPI, "sem_customer_segment", VIEW),
    ModelSpec(KPI, "sem_seller_segment", VIEW),
    ModelSpec(BI, "bi_customer_kpi", VIEW),
    ModelSpec(BI, "bi_geo_kpi", VIEW),
    ModelSpec(BI, "bi_product_kpi", VIEW),
    ModelSpec(BI, "bi_seller_kpi", VIEW),
    ModelSpec(BI, "bi_order_experience", VIEW),
)

MODEL_BY_NAME = {m.name: m for m in MODELS}


class Marketplace:
    """Lazily planned models over staged tables.

    ``lower`` optionally supplies already stored models by name; they are
    read instead of rebuilt, which is how a refresh of upper layers reuses
    the lower ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        staged: Staged,
        *,
        customer_rules: seg.CustomerRules = seg.CustomerRules(),
        seller_rules: seg.SellerRules = seg.SellerRules(),
        lower: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.staged = staged
        self.customer_rules = customer_rules
        self.seller_rules = seller_rules
        self._lower = dict(lower or {})

    def model(self, name: str) -> DataFrame:
        if name not in MODEL_BY_NAME:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)

    def _stored(self, name: str) -> DataFrame | None:
        return self._lower.get(name)

    def _use(self, name: str, build) -> DataFrame:
        """The stored model if one was supplied, else the planned one."""
        stored = self._lower.get(name)
        return stored if stored is not None else build()

    # Core ---------------------------------------------------------------
    @cached_property
    def dim_state(self) -> DataFrame:
        return self._use("dim_state", lambda: core.dim_state(self.spark))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._use("dim_date", lambda: core.dim_date(self.staged.orders))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._use("dim_customer", lambda: core.dim_customer(self.staged.customers, self.dim_state))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self._use("dim_seller", lambda: core.dim_seller(self.staged.sellers, self.dim_state))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._use("dim_product", lambda: core.dim_product(
            self.staged.products, self.staged.translation
        ))

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return core.orders_enriched(self.staged.orders, self.staged.customers, self.staged.order_items)

    @cached_property
    def located_orders(self) -> DataFrame:
        return core.located_orders(self.orders_enriched, self.dim_state)

    @cached_property
    def fact_orders(self) -> DataFrame:
        stored = self._stored("fact_orders")
        if stored is not None:
            return stored
        return self.orders_enriched.select(*core.FACT_ORDER_COLUMNS)

    @cached_property
    def order_delivery(self) -> DataFrame:
        """Delivery facts of the kept orders, without the basket columns."""
        stored = self._stored("fact_orders")
        if stored is not None:
            return stored.select("order_id", "delivery_time", "delay")
        return core.order_delivery(self.staged.orders, self.staged.customers)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._use("fact_order_items", lambda: core.fact_order_items(self.staged.order_items))

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self._use("fact_reviews", lambda: core.fact_reviews(self.staged.reviews))

    # Rollup -------------------------------------------------------------
    @cached_property
    def snapshot_calendar(self) -> DataFrame:
        return self._use("snapshot_calendar", lambda: rollups.snapshot_calendar(self.dim_date))

    @cached_property
    def rollup_customer_monthly(self) -> DataFrame:
        return self._use("rollup_customer_monthly", lambda: rollups.rollup_customer_monthly(
            self.fact_orders
        ))

    @cached_property
    def rollup_customer_orders(self) -> DataFrame:
        return self._use("rollup_customer_orders", lambda: rollups.rollup_customer_orders(
            self.fact_orders, self.snapshot_calendar
        ))

    @cached_property
    def rollup_geo_demand(self) -> DataFrame:
        stored = self._stored("rollup_geo_demand")
        if stored is not None:
            return stored
        if "fact_orders" in self._lower or "dim_customer" in self._lower:
            located = self._lower_located_orders()
        else:
            located = self.located_orders
        return rollups.rollup_geo_demand(located)

    def _lower_located_orders(self) -> DataFrame:
        """Stored facts joined to the stored customer dimension and the states."""
        from mercato.operators.lookup import join_bounded

        people = self.dim_customer.select("customer_id", "city", "state_code")
        joined = self.fact_orders.join(people, "customer_id", "inner")
        return join_bounded(joined, self.dim_state, "state_code", "left")

    @cached_property
    def rollup_geo_supply(self) -> DataFrame:
        return self._use("rollup_geo_supply", lambda: rollups.rollup_geo_supply(
            self.fact_order_items, self.dim_seller, self.dim_state
        ))

    @cached_property
    def product_sales_with_category(self) -> DataFrame:
        stored = self._stored("rollup_product_sales")
        if stored is not None:
            return stored.join(self.dim_product, "product_id", "inner")
        return rollups.rollup_product_sales(
            self.dim_product, self.fact_order_items, self.order_delivery, self.fact_reviews,
            keep=("category",),
        )

    @cached_property
    def rollup_product_sales(self) -> DataFrame:
        stored = self._stored("rollup_product_sales")
        if stored is not None:
            return stored
        return self.product_sales_with_category.drop("category")

    @cached_property
    def seller_sales_with_location(self) -> DataFrame:
        stored = self._stored("rollup_seller_orders")
        if stored is not None:
            return stored.join(self.dim_seller, "seller_id", "inner")
        return rollups.rollup_seller_orders(
            self.dim_seller, self.fact_order_items, self.order_delivery, self.fact_reviews,
            keep=("city", "state_code", "state_iso"),
        )

    @cached_property
    def rollup_seller_orders(self) -> DataFrame:
        stored = self._stored("rollup_seller_orders")
        if stored is not None:
            return stored
        return self.seller_sales_with_location.drop("city", "state_code", "state_iso")

    # KPI ----------------------------------------------------------------
    @cached_property
    def kpi_customer(self) -> DataFrame:
        return self._use("kpi_customer", lambda: kpis.kpi_customer(
            self.fact_orders, self.staged.payments, self.snapshot_calendar
        ))

    @cached_property
    def kpi_daily(self) -> DataFrame:
        return self._use("kpi_daily", lambda: kpis.kpi_daily(
            self.dim_date, self.fact_orders, self.fact_reviews
        ))

    @cached_property
    def kpi_product(self) -> DataFrame:
        return self._use("kpi_product", lambda: kpis.kpi_product(self.rollup_product_sales))

    @cached_property
    def kpi_seller(self) -> DataFrame:
        return self._use("kpi_seller", lambda: kpis.kpi_seller(self.rollup_seller_orders))

    @cached_property
    def sem_customer_status(self) -> DataFrame:
        return seg.sem_customer_status(self.kpi_customer, self.customer_rules.inactivity_days)

    @cached_property
    def sem_customer_segment(self) -> DataFrame:
        return seg.sem_customer_segment(self.kpi_customer, self.customer_rules)

    @cached_property
    def sem_seller_segment(self) -> DataFrame:
        with_ratios = self.rollup_seller_orders.select("seller_id", "total_orders", *kpis.seller_ratios())
        return seg.sem_seller_segment(with_ratios, self.seller_rules)

    # BI -----------------------------------------------------------------
    @cached_property
    def bi_customer_kpi(self) -> DataFrame:
        return bi.bi_customer_kpi(self.kpi_customer, self.customer_rules)

    @cached_property
    def bi_geo_kpi(self) -> DataFrame:
        return bi.bi_geo_kpi(self.rollup_geo_demand, self.rollup_geo_supply)

    @cached_property
    def bi_product_kpi(self) -> DataFrame:
        return bi.bi_product_kpi(self.product_sales_with_category)

    @cached_property
    def bi_seller_kpi(self) -> DataFrame:
        return bi.bi_seller_kpi(self.seller_sales_with_location, self.dim_state, self.seller_rules)

    @cached_property
    def bi_order_experience(self) -> DataFrame:
        if "fact_orders" in self._lower or "dim_customer" in self._lower:
            located = self._lower_located_orders()
        else:
            located = self.located_orders
        return bi.bi_order_experience(located, self.fact_reviews)
