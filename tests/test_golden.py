"""A five-order marketplace, from raw text through to the reporting views.

The rows are made up for the test: every value is chosen so that one rule
shows (a latest review, a 23-hour-late order, an unknown customer, a
spend of exactly 500, a freight ratio of exactly 0.3 and so on).
"""

from __future__ import annotations

from datetime import date

import pytest

from mercato.plans.warehouse import Marketplace
from mercato.sources import cleaning
from mercato.sources import contracts as C

# Made-up raw rows, in raw contract column order, all as text.
GOLDEN = {
    "customers": [
        ("c1", "u1", "01310", "sao paulo", "sp"),
        ("c2", "u1", "13840", "mogi-guacu", "SP"),
        ("c3", "u2", None, "rio de janeiro", "RJ"),
        ("c4", "u3", "99999", "nowhere", "ZZ"),
    ],
    "order_headers": [
        ("o1", "c1", "delivered", "2017-01-15 23:00:00", "2017-01-15 23:30:00", "2017-01-16 08:00:00", "2017-01-16 22:00:00", "2017-01-20 00:00:00"),
        ("o2", "c2", "delivered", "2017-02-01 10:00:00", "2017-02-01 11:00:00", "2017-02-03 09:00:00", "2017-02-12 12:00:00", "2017-02-10 00:00:00"),
        ("o3", "c3", "delivered", "2017-01-15 08:00:00", None, None, "2017-01-25 23:00:00", "2017-01-25 00:00:00"),
        ("o4", "c4", "canceled", "2017-02-20 09:00:00", None, None, "2017-03-02 09:00:00", "2017-04-10 00:00:00"),
        ("o5", "c9", "shipped", "2017-02-05 09:00:00", None, None, None, "2017-02-25 00:00:00"),
    ],
    "order_items": [
        ("o1", "1", "p1", "s1", "2017-01-18 00:00:00", "200", "10"),
        ("o1", "2", "p1", "s1", "2017-01-18 00:00:00", "200", "10"),
        ("o2", "1", "p1", "s1", "2017-02-04 00:00:00", "400", "20"),
        ("o2", "2", "p2", "s2", "2017-02-04 00:00:00", "920", "30"),
        ("o3", "1", "p2", "s2", "2017-01-18 00:00:00", "140", "15"),
        ("o5", "1", "p1", "s1", "2017-02-08 00:00:00", "40", "5"),
    ],
    "order_payments": [
        ("o1", "1", "credit_card", "4", "400"),
        ("o1", "2", "voucher", "1", "20"),
        ("o2", "1", "credit_card", "6", "1370"),
    ],
    "products": [
        ("p1", "livros", "40.0", "300", "1", "250", "20", "5", "15"),
        ("p2", "sem_traducao", "35", "120", "2", "900", "30", "10", "20"),
        ("p3", None, None, None, None, None, None, None, None),
    ],
    "geolocation": [
        ("01310", "-23.56", "-46.65", "sao paulo", "SP"),
        ("01310", None, None, "sao paulo", "SP"),
    ],
    "sellers": [
        ("s1", "01310", "sao paulo", "SP"),
        ("s2", "80010", "curitiba", "pr"),
        ("s3", "50010", "recife", "PE"),
    ],
    "category_translation": [("livros", "books")],
    "order_reviews": [
        ("r1", "o1", "2", None, None, "2017-01-17 00:00:00", "2017-01-18 00:00:00"),
        ("r2", "o1", "5", None, 'chegou cedo,\nmuito "bom"', "2017-01-19 00:00:00", "2017-01-20 00:00:00"),
        ("r3", "o2", "1", None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def market(spark):
    raw = {}
    for contract in C.CONTRACTS:
        schema = ", ".join(f"{name} string" for name in contract.raw_names)
        raw[contract.raw_table] = spark.createDataFrame(GOLDEN[contract.raw_table], schema)
    raw[C.RATE_DOCUMENTS] = spark.createDataFrame(
        [("BRL", 1, [("BRL", 1.0), ("USD", 0.25)])],
        "base_code string, time_last_update_unix bigint, rates array<struct<code:string,rate:double>>",
    )
    return Marketplace(spark, cleaning.stage_sources(raw))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_calendar_and_snapshots(market):
    days = market.dim_date.collect()
    assert len(days) == 47
    assert min(r["date"] for r in days) == date(2017, 1, 15)
    assert max(r["date"] for r in days) == date(2017, 3, 2)
    assert [r["snapshot_date"] for r in market.snapshot_calendar.orderBy("snapshot_date").collect()] == [
        date(2017, 1, 1), date(2017, 2, 1), date(2017, 3, 1)
    ]


def test_dimensions(market):
    assert rows(market.dim_product, "product_id", "category") == [("p1", "books"), ("p2", None), ("p3", None)]
    cities = dict(rows(market.dim_customer, "customer_id", "city"))
    assert cities["c2"] == "Mogi-Guacu"
    assert cities["c3"] == "Rio De Janeiro"
    assert dict(rows(market.dim_customer, "customer_id", "state_iso"))["c4"] is None


def test_latest_review_wins_and_undated_review_counts(market):
    assert rows(market.fact_reviews, "order_id", "score") == [("o1", 5), ("o2", 1)]


def test_fact_orders(market):
    got = rows(
        market.fact_orders, "order_id", "delivery_time", "delay", "n_products", "basket_size",
        "product", "total_order_value",
    )
    assert got == [
        ("o1", 0, -3, 1, 2, "p1", 120.0),
        ("o2", 11, 2, 2, 2, "multi-items", 380.0),
        ("o3", 10, 0, 1, 1, "p2", 50.0),
        ("o4", None, None, None, None, None, None),
    ]


def test_daily_kpis_skip_same_day_deliveries_in_the_divisor(market):
    day = {r["date"]: r for r in market.kpi_daily.collect()}[date(2017, 1, 15)]
    assert (day["total_orders"], day["total_revenue"], day["avg_order_value"]) == (2, 170.0, 85.0)
    assert (day["avg_delivery_time"], day["pct_delayed"], day["avg_review_score"]) == (10.0, 0.0, 5.0)


def test_customer_report(market):
    got = rows(
        market.bi_customer_kpi, "customer_unique_id", "snapshot_date", "recency_days", "frequency",
        "monetary_value", "monetary_segment", "behavior_segment", "freight_segment",
    )
    assert got == [
        ("u1", date(2017, 1, 1), None, 0, None, "High value", "New / inactive", "Not freight-sensitive"),
        ("u1", date(2017, 2, 1), 0, 2, 500.0, "High value", "Standard buyer", "Not freight-sensitive"),
        ("u1", date(2017, 3, 1), 28, 2, 500.0, "High value", "Standard buyer", "Not freight-sensitive"),
        ("u2", date(2017, 1, 1), None, 0, None, "High value", "New / inactive", "Not freight-sensitive"),
        ("u2", date(2017, 2, 1), 17, 1, 50.0, "Low value", "Impulse buyer", "Freight-sensitive"),
        ("u2", date(2017, 3, 1), 45, 1, 50.0, "Low value", "Impulse buyer", "Freight-sensitive"),
        ("u3", date(2017, 2, 1), None, 0, None, "High value", "New / inactive", "Not freight-sensitive"),
        ("u3", date(2017, 3, 1), 9, 1, None, "High value", "Standard buyer", "Not freight-sensitive"),
    ]


def test_product_and_seller_reports(market):
    products = rows(
        market.bi_product_kpi, "product_id", "total_orders", "total_items_sold", "total_revenue",
        "avg_delivery_time", "pct_delayed", "avg_review_score",
    )
    assert products[0][:5] == ("p1", 2, 3, 240.0, 5.5)
    assert products[0][5] == pytest.approx(1 / 3)
    assert products[0][6] == 3.0
    assert products[1] == ("p2", 2, 2, 310.0, 10.5, 0.5, 1.0)
    assert products[2] == ("p3", 0, 0, 0.0, None, None, None)
    sellers = rows(
        market.bi_seller_kpi, "seller_id", "total_orders", "total_items_sold", "total_revenue",
        "avg_delivery_time", "pct_delayed", "avg_review_score", "seller_segment",
    )
    assert sellers == [
        ("s1", 2, 3, 240.0, 5.5, 0.5, 3.0, "Long-tail seller"),
        ("s2", 2, 2, 310.0, 10.5, 0.5, 1.0, "Long-tail seller"),
        ("s3", 0, 0, 0.0, None, None, None, "Long-tail seller"),
    ]


def test_geo_report_keeps_demand_only_and_supply_only_cities(market):
    got = rows(
        market.bi_geo_kpi, "state_code", "city", "total_revenue_demand", "total_revenue_supply",
        "revenue_supply_demand_gap", "pct_delayed",
    )
    assert got == [
        ("PR", "Curitiba", 0.0, 310.0, 310.0, 0.0),
        ("RJ", "Rio De Janeiro", 50.0, 0.0, -50.0, 0.0),
        ("SP", "Mogi-Guacu", 380.0, 0.0, -380.0, 1.0),
        ("SP", "Sao Paulo", 120.0, 255.0, 135.0, 0.0),
    ]


def test_multiline_review_text_is_kept(market):
    messages = [r["message"] for r in market.staged.reviews.collect() if r["message"]]
    assert messages == ['chegou cedo,\nmuito "bom"']
