"""Column contracts of the nine marketplace sources.

Each source is delivered under a raw name with raw column names and is staged
under a shorter name with renamed columns.  A column keeps its type and
nullability across the rename.  Types are limited to what the warehouse
stores: string, bigint, double, boolean and timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = "string"
BIGINT = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp"

SPARK_TYPES = {
    STRING: T.StringType(),
    BIGINT: T.LongType(),
    DOUBLE: T.DoubleType(),
    BOOLEAN: T.BooleanType(),
    TIMESTAMP: T.TimestampType(),
}

# Text timestamps arrive in this layout and mean UTC wall-clock time.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class Column:
    raw: str
    staged: str
    dtype: str
    nullable: bool = False


@dataclass(frozen=True)
class Contract:
    raw_table: str
    staged_table: str
    columns: tuple[Column, ...]

    @property
    def raw_names(self) -> list[str]:
        return [c.raw for c in self.columns]

    @property
    def staged_names(self) -> list[str]:
        return [c.staged for c in self.columns]

    @property
    def renames(self) -> dict[str, str]:
        return {c.raw: c.staged for c in self.columns if c.raw != c.staged}

    def staged_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.staged, SPARK_TYPES[c.dtype], c.nullable) for c in self.columns]
        )

    def raw_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.raw, SPARK_TYPES[c.dtype], c.nullable) for c in self.columns]
        )


def _c(raw: str, staged: str | None, dtype: str, nullable: bool = False) -> Column:
    return Column(raw, staged or raw, dtype, nullable)


CUSTOMERS = Contract(
    "customers",
    "customers",
    (
        _c("customer_id", None, STRING),
        _c("customer_unique_id", "customer_uid", STRING),
        _c("customer_zip_code_prefix", "zipcode", STRING, True),
        _c("customer_city", "city", STRING),
        _c("customer_state", "state", STRING),
    ),
)

ORDERS = Contract(
    "order_headers",
    "orders",
    (
        _c("order_id", None, STRING),
        _c("customer_id", None, STRING),
        _c("order_status", None, STRING),
        _c("order_purchase_timestamp", "purchase_ts", TIMESTAMP),
        _c("order_approved_at", "approval_ts", TIMESTAMP, True),
        _c("order_delivered_carrier_date", "delivery_carrier_ts", TIMESTAMP, True),
        _c("order_delivered_customer_date", "delivery_customer_ts", TIMESTAMP, True),
        _c("order_estimated_delivery_date", "estimated_delivery_ts", TIMESTAMP),
    ),
)

ORDER_ITEMS = Contract(
    "order_items",
    "order_items",
    (
        _c("order_id", None, STRING),
        _c("order_item_id", None, BIGINT),
        _c("product_id", None, STRING),
        _c("seller_id", None, STRING),
        _c("shipping_limit_date", None, TIMESTAMP),
        _c("price", None, DOUBLE),
        _c("freight_value", None, DOUBLE),
    ),
)

PAYMENTS = Contract(
    "order_payments",
    "payments",
    (
        _c("order_id", None, STRING),
        _c("payment_sequential", "sequential", BIGINT),
        _c("payment_type", "type", STRING),
        _c("payment_installments", "installments", BIGINT),
        _c("payment_value", "value", DOUBLE),
    ),
)

PRODUCTS = Contract(
    "products",
    "products",
    (
        _c("product_id", None, STRING),
        _c("product_category_name", "name", STRING, True),
        _c("product_name_lenght", "name_length", BIGINT, True),
        _c("product_description_lenght", "description_length", BIGINT, True),
        _c("product_photos_qty", "photos_qty", BIGINT, True),
        _c("product_weight_g", "weight_g", BIGINT, True),
        _c("product_length_cm", "length_cm", BIGINT, True),
        _c("product_height_cm", "height_cm", BIGINT, True),
        _c("product_width_cm", "width_cm", BIGINT, True),
    ),
)

GEOLOCATION = Contract(
    "geolocation",
    "geolocation",
    (
        _c("geolocation_zip_code_prefix", "zipcode", STRING),
        _c("geolocation_lat", "lat", DOUBLE, True),
        _c("geolocation_lng", "lng", DOUBLE, True),
        _c("geolocation_city", "city", STRING),
        _c("geolocation_state", "state", STRING),
    ),
)

SELLERS = Contract(
    "sellers",
    "sellers",
    (
        _c("seller_id", None, STRING),
        _c("seller_zip_code_prefix", "zipcode", STRING),
        _c("seller_city", "city", STRING),
        _c("seller_state", "state", STRING),
    ),
)

TRANSLATION = Contract(
    "category_translation",
    "translation",
    (
        _c("product_category_name", "name_brz", STRING),
        _c("product_category_name_english", "name_eng", STRING),
    ),
)

REVIEWS = Contract(
    "order_reviews",
    "reviews",
    (
        _c("review_id", None, STRING),
        _c("order_id", None, STRING),
        _c("review_score", "score", BIGINT),
        _c("review_comment_title", "title", STRING, True),
        _c("review_comment_message", "message", STRING, True),
        _c("review_creation_date", "creation_date", TIMESTAMP, True),
        _c("review_answer_timestamp", "answer_ts", TIMESTAMP, True),
    ),
)

# The nine sources in ingest order.
CONTRACTS: tuple[Contract, ...] = (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCTS,
    GEOLOCATION,
    SELLERS,
    TRANSLATION,
    REVIEWS,
)

BY_RAW = {c.raw_table: c for c in CONTRACTS}
BY_STAGED = {c.staged_table: c for c in CONTRACTS}

# The saved exchange-rate document; only its rates list is read by the jobs.
RATE_DOCUMENTS = "rate_documents"
RAW_TABLES: tuple[str, ...] = tuple(c.raw_table for c in CONTRACTS) + (RATE_DOCUMENTS,)
