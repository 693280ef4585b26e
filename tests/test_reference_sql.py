"""Every cleaning step and analysis against its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_for
from mercato.plans import from_folder as q
from mercato.plans.reference_sql import (
    INSIGHT_INPUTS,
    INSIGHT_REFERENCE_SQL,
    STAGED_REFERENCE_SQL,
)
from mercato.sources.landing import LANDED_REVIEWS_SQL
from mercato.sources.rates import EXCHANGE_RATES_SQL
from mercato.sources.validation import VALIDATION_SQL

ALL_SQL = {
    **STAGED_REFERENCE_SQL,
    **INSIGHT_REFERENCE_SQL,
    "read_exchange_rates": EXCHANGE_RATES_SQL,
    "validate_sources": VALIDATION_SQL,
}


def duck_with_models(spark, folder, name):
    """DuckDB over the raw tables and, for analyses, over the models they read."""
    con = duck_for(folder)
    if name in INSIGHT_REFERENCE_SQL:
        for model in INSIGHT_INPUTS:
            con.register(model, getattr(q, model)(spark, folder).toArrow())
    return con


@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_query_matches_reference_on_sf0_001(spark, sf001, name):
    assert_same(getattr(q, name)(spark, sf001), duck_with_models(spark, sf001, name), ALL_SQL[name])


ODD_CHECKS = [
    "clean_reviews",
    "geolocation_zip_centroids",
    "category_revenue_share",
    "monthly_demand_trend",
]


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_query_matches_reference_on_odd_rows(spark, odd, name):
    """The odd copy holds nulls, repeated rows and repeated keys."""
    assert_same(getattr(q, name)(spark, odd), duck_with_models(spark, odd, name), ALL_SQL[name])


@pytest.mark.parametrize("name", ["demand_spike_days", "review_score_delay_fit"])
def test_query_matches_reference_on_sf0_01(spark, sf01, name):
    assert_same(getattr(q, name)(spark, sf01), duck_with_models(spark, sf01, name), ALL_SQL[name])


def test_landed_csv_reads_back_every_review_unchanged(spark, sf001, scratch_dir):
    from mercato.sources import contracts as C
    from mercato.sources.landing import scan_landed_csv
    from mercato.sources.raw import read_table

    raw = read_table(spark, sf001, "order_reviews")
    folder = f"{scratch_dir}/landing"
    # Columns in another order than the contract; NULL lands as an empty unquoted field.
    raw.select(*reversed(raw.columns)).write.options(
        header="true", quote='"', escape='"', nullValue="", emptyValue='""',
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(folder)
    assert_same(scan_landed_csv(spark, folder, C.REVIEWS), duck_for(sf001), LANDED_REVIEWS_SQL)
