"""Cleaning transforms: raw source -> staged table.

Every transform keeps every row; it only casts to the contract types, renames
columns and, for order items, converts the price to US dollars.  Casting is
guarded per value (see ``validation.typed_columns``), so an invalid value fails
the job that reads it.  All transforms have the shape
``DataFrame -> DataFrame`` and can be chained with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.sources import contracts as C
from mercato.sources import rates
from mercato.sources.validation import typed_columns


def stage(raw: DataFrame, contract: C.Contract) -> DataFrame:
    """Cast the contract columns of a raw source and rename them to staged names."""
    return raw.select(*typed_columns(raw, contract))


def clean_customers(raw: DataFrame) -> DataFrame:
    return stage(raw, C.CUSTOMERS)


def clean_orders(raw: DataFrame) -> DataFrame:
    return stage(raw, C.ORDERS)


def clean_order_items(
    raw: DataFrame,
    rate_documents: DataFrame,
    *,
    currency: str = rates.USD,
    convert: Sequence[str] = ("price",),
) -> DataFrame:
    """Stage order items and convert ``convert`` columns with the saved rate.

    Only the price is converted by default; freight stays in the source
    currency, so later totals mix currencies as the warehouse always has.
    A missing rate fails the job.
    """
    staged = stage(raw, C.ORDER_ITEMS)
    rate = rates.rate_of(rate_documents, currency)
    return staged.withColumns({c: F.col(c) * rate for c in convert})


def clean_payments(raw: DataFrame) -> DataFrame:
    return stage(raw, C.PAYMENTS)


def clean_products(raw: DataFrame) -> DataFrame:
    """Stage products; whole-number measures become integers, fractions fail."""
    return stage(raw, C.PRODUCTS)


def clean_geolocation(raw: DataFrame) -> DataFrame:
    return stage(raw, C.GEOLOCATION)


def clean_sellers(raw: DataFrame) -> DataFrame:
    return stage(raw, C.SELLERS)


def clean_translation(raw: DataFrame) -> DataFrame:
    return stage(raw, C.TRANSLATION)


def clean_reviews(raw: DataFrame) -> DataFrame:
    return stage(raw, C.REVIEWS)


def _staged_property(name: str) -> property:
    return property(lambda self: self.table(name), doc=f"The staged {name} table.")


class Staged:
    """The nine staged tables, planned lazily on first use.

    Built either from raw tables (``stage_sources``) or from tables that are
    already staged (``staged_from_tables``), such as those a refresh job has
    stored.
    """

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._builders = dict(builders)
        self._planned: dict[str, DataFrame] = {}

    def table(self, staged_name: str) -> DataFrame:
        if staged_name not in self._planned:
            self._planned[staged_name] = self._builders[staged_name]()
        return self._planned[staged_name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {c.staged_table: self.table(c.staged_table) for c in C.CONTRACTS}

    customers = _staged_property("customers")
    orders = _staged_property("orders")
    order_items = _staged_property("order_items")
    payments = _staged_property("payments")
    products = _staged_property("products")
    geolocation = _staged_property("geolocation")
    sellers = _staged_property("sellers")
    translation = _staged_property("translation")
    reviews = _staged_property("reviews")


def stage_sources(raw: Mapping[str, DataFrame], *, currency: str = rates.USD) -> Staged:
    """Staged tables over a mapping from raw table name to raw DataFrame."""

    def builder(contract: C.Contract) -> Callable[[], DataFrame]:
        if contract is C.ORDER_ITEMS:
            return lambda: clean_order_items(
                raw[contract.raw_table], raw[C.RATE_DOCUMENTS], currency=currency
            )
        return lambda: stage(raw[contract.raw_table], contract)

    return Staged({c.staged_table: builder(c) for c in C.CONTRACTS})


def staged_from_tables(tables: Mapping[str, DataFrame]) -> Staged:
    """Wrap tables that are already staged, keyed by staged name."""
    return Staged({name: (lambda df=df: df) for name, df in tables.items()})


# Reference SQL (DuckDB) for the staged tables, as common table expressions
# over the raw tables.  Used by tests to check the Spark cleaning.
STAGED_TABLES_SQL = """
stg_doc AS (
    SELECT base_code, rates FROM rate_documents ORDER BY time_last_update_unix DESC LIMIT 1
),
stg_rate AS (
    SELECT max(e.rate) AS usd FROM (SELECT unnest(rates) AS e FROM stg_doc) WHERE e.code = 'USD'
),
stg_customers AS (
    SELECT customer_id, customer_unique_id AS customer_uid, customer_zip_code_prefix AS zipcode,
           customer_city AS city, customer_state AS state
    FROM customers
),
stg_orders AS (
    SELECT order_id, customer_id, order_status,
           strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchase_ts,
           strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS approval_ts,
           strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS delivery_carrier_ts,
           strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivery_customer_ts,
           strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS estimated_delivery_ts
    FROM order_headers
),
stg_order_items AS (
    SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id,
           strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date,
           CAST(price AS DOUBLE) * (SELECT usd FROM stg_rate) AS price,
           CAST(freight_value AS DOUBLE) AS freight_value
    FROM order_items
),
stg_payments AS (
    SELECT order_id, CAST(payment_sequential AS BIGINT) AS sequential, payment_type AS type,
           CAST(payment_installments AS BIGINT) AS installments, CAST(payment_value AS DOUBLE) AS value
    FROM order_payments
),
stg_products AS (
    SELECT product_id, product_category_name AS name,
           CAST(product_name_lenght AS BIGINT) AS name_length,
           CAST(product_description_lenght AS BIGINT) AS description_length,
           CAST(product_photos_qty AS BIGINT) AS photos_qty,
           CAST(product_weight_g AS BIGINT) AS weight_g,
           CAST(product_length_cm AS BIGINT) AS length_cm,
           CAST(product_height_cm AS BIGINT) AS height_cm,
           CAST(product_width_cm AS BIGINT) AS width_cm
    FROM products
),
stg_geolocation AS (
    SELECT geolocation_zip_code_prefix AS zipcode, CAST(geolocation_lat AS DOUBLE) AS lat,
           CAST(geolocation_lng AS DOUBLE) AS lng, geolocation_city AS city, geolocation_state AS state
    FROM geolocation
),
stg_sellers AS (
    SELECT seller_id, seller_zip_code_prefix AS zipcode, seller_city AS city, seller_state AS state
    FROM sellers
),
stg_translation AS (
    SELECT product_category_name AS name_brz, product_category_name_english AS name_eng
    FROM category_translation
),
stg_reviews AS (
    SELECT review_id, order_id, CAST(review_score AS BIGINT) AS score,
           review_comment_title AS title, review_comment_message AS message,
           strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS creation_date,
           strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS answer_ts
    FROM order_reviews
)
"""


def staged_select_sql(staged_table: str) -> str:
    """Reference SQL returning one staged table."""
    return f"WITH {STAGED_TABLES_SQL} SELECT * FROM stg_{staged_table}"
