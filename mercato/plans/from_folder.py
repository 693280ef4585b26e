"""Every query as a function of ``(spark, source_dir)``.

``source_dir`` is a landing folder holding one Parquet dataset per raw table
(``customers.parquet``, ``order_headers.parquet`` and so on).  Each function
stages the sources it needs and returns a lazy DataFrame; jobs that store or
stream data do their work and return a DataFrame describing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import audits, baskets, cohorts, delivery, insights, spellings
from mercato.plans.warehouse import Marketplace
from mercato.session import use_utc
from mercato.sources import cleaning
from mercato.sources.raw import RawFolder


def open_marketplace(spark: SparkSession, source_dir: str) -> Marketplace:
    """All models over the raw sources of a landing folder."""
    use_utc(spark)
    return Marketplace(spark, cleaning.stage_sources(RawFolder(spark, source_dir)))


def _model(name: str):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        return open_marketplace(spark, source_dir).model(name)

    query.__name__ = name
    query.__qualname__ = name
    query.__doc__ = f"The {name} model over the raw sources in ``source_dir``."
    return query


dim_date = _model("dim_date")
dim_state = _model("dim_state")
dim_customer = _model("dim_customer")
dim_seller = _model("dim_seller")
dim_product = _model("dim_product")
fact_orders = _model("fact_orders")
fact_order_items = _model("fact_order_items")
fact_reviews = _model("fact_reviews")
snapshot_calendar = _model("snapshot_calendar")
rollup_customer_monthly = _model("rollup_customer_monthly")
rollup_customer_orders = _model("rollup_customer_orders")
rollup_geo_demand = _model("rollup_geo_demand")
rollup_geo_supply = _model("rollup_geo_supply")
rollup_product_sales = _model("rollup_product_sales")
rollup_seller_orders = _model("rollup_seller_orders")
kpi_customer = _model("kpi_customer")
kpi_daily = _model("kpi_daily")
kpi_product = _model("kpi_product")
kpi_seller = _model("kpi_seller")
sem_customer_status = _model("sem_customer_status")
sem_customer_segment = _model("sem_customer_segment")
sem_seller_segment = _model("sem_seller_segment")
bi_customer_kpi = _model("bi_customer_kpi")
bi_geo_kpi = _model("bi_geo_kpi")
bi_product_kpi = _model("bi_product_kpi")
bi_seller_kpi = _model("bi_seller_kpi")
bi_order_experience = _model("bi_order_experience")


def _staged(name: str):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        use_utc(spark)
        return cleaning.stage_sources(RawFolder(spark, source_dir)).table(name)

    return query


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers: validated and renamed."""
    return _staged("customers")(spark, source_dir)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders: validated, five timestamps parsed and renamed."""
    return _staged("orders")(spark, source_dir)


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order items: shipping limit parsed, price converted to US dollars."""
    return _staged("order_items")(spark, source_dir)


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments without the ``payment_`` prefix."""
    return _staged("payments")(spark, source_dir)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products with whole-number measures as integers."""
    return _staged("products")(spark, source_dir)


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sellers."""
    return _staged("sellers")(spark, source_dir)


def clean_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged geolocation readings, exact repeats kept."""
    return _staged("geolocation")(spark, source_dir)


def clean_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged category translations."""
    return _staged("translation")(spark, source_dir)


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews with multi-line text kept intact."""
    return _staged("reviews")(spark, source_dir)


def demand_spike_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's orders against the mean of the 28 days before."""
    m = open_marketplace(spark, source_dir)
    return insights.demand_spike_days(m.dim_date, m.fact_orders)


def delay_review_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, mean score and low-score share per day of delivery delay."""
    m = open_marketplace(spark, source_dir)
    return insights.delay_review_impact(m.fact_orders, m.fact_reviews)


def review_score_delay_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of review score on delivery delay."""
    m = open_marketplace(spark, source_dir)
    return insights.review_score_delay_fit(m.fact_orders, m.fact_reviews)


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue per English category with share, rank and cumulative share."""
    m = open_marketplace(spark, source_dir)
    return insights.category_revenue_share(m.fact_order_items, m.dim_product)


def geolocation_zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """One point per zip prefix from the raw geolocation readings."""
    m = open_marketplace(spark, source_dir)
    return insights.geolocation_zip_centroids(m.staged.geolocation)


def monthly_demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per purchase month with the month-on-month change."""
    m = open_marketplace(spark, source_dir)
    return insights.monthly_demand_trend(m.fact_orders)


def approx_geo_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city demand rollup with sketched distinct people."""
    m = open_marketplace(spark, source_dir)
    return insights.approx_geo_demand(m.located_orders)


def approx_geo_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city supply rollup with sketched distinct sellers and orders."""
    m = open_marketplace(spark, source_dir)
    return insights.approx_geo_supply(m.fact_order_items, m.dim_seller, m.dim_state)


def read_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One rate per currency of the latest saved exchange-rate document."""
    from mercato.sources.contracts import RATE_DOCUMENTS
    from mercato.sources.rates import exchange_rates

    return exchange_rates(RawFolder(spark, source_dir)[RATE_DOCUMENTS])


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every breach of the raw source contracts, counted per table, column and check."""
    from mercato.sources.validation import source_report

    use_utc(spark)
    return source_report(RawFolder(spark, source_dir))


def reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and keys of each link between the sources that point to nothing."""
    return audits.reference_audit(RawFolder(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was paid for each order against what it cost, to the cent."""
    use_utc(spark)
    return audits.payment_reconciliation(RawFolder(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase-month cohort that orders again N months later."""
    staged = open_marketplace(spark, source_dir).staged
    return cohorts.customer_cohort_retention(staged.orders, staged.customers)


def seller_delivery_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each seller's monthly orders that reach the carrier by the shipping limit."""
    return delivery.seller_delivery_sla(open_marketplace(spark, source_dir).staged)


def shipping_distance_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery time, lateness and freight per 100 km between seller and customer."""
    return delivery.shipping_distance_impact(open_marketplace(spark, source_dir).staged)


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of a late arrival for each order placed since mid-2023, learned from those before."""
    return delivery.late_delivery_risk(open_marketplace(spark, source_dir).staged)


def delivery_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours spent in approval, handover and transit per state, late and punctual orders apart."""
    return delivery.delivery_stage_times(open_marketplace(spark, source_dir).staged)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance."""
    return baskets.products_bought_together(open_marketplace(spark, source_dir).staged)


def standard_city_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """One standard name for all spellings of a city."""
    return spellings.standard_city_names(open_marketplace(spark, source_dir).staged)


def review_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of reviews with how much more often bad reviews hold them."""
    return spellings.review_complaint_words(RawFolder(spark, source_dir)["order_reviews"])
