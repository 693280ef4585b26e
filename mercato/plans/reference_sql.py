"""Reference SQL (DuckDB) for the cleaned sources and the analyses.

The cleaned sources are stated over the raw tables; the analyses over those
and over the warehouse models, registered as views under their own names.
"""

from __future__ import annotations

from mercato.plans.insights import INSIGHT_TABLES_SQL
from mercato.sources.cleaning import STAGED_TABLES_SQL

INSIGHT_INPUTS = ("dim_date", "dim_product", "fact_orders", "fact_order_items", "fact_reviews")
INSIGHTS = (
    "demand_spike_days",
    "delay_review_impact",
    "review_score_delay_fit",
    "category_revenue_share",
    "geolocation_zip_centroids",
    "monthly_demand_trend",
)
INSIGHT_REFERENCE_SQL: dict[str, str] = {
    name: f"WITH {STAGED_TABLES_SQL.strip()},\n{INSIGHT_TABLES_SQL.strip()}\nSELECT * FROM {name}" for name in INSIGHTS
}

STAGED_REFERENCE_SQL: dict[str, str] = {
    f"clean_{name}": f"WITH {STAGED_TABLES_SQL}\nSELECT * FROM stg_{name}"
    for name in (
        "customers",
        "orders",
        "order_items",
        "payments",
        "products",
        "sellers",
        "geolocation",
        "translation",
        "reviews",
    )
}
