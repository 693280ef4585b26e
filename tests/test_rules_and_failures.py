"""Segment thresholds, column helpers and the failures a bad source must cause."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mercato.functions.columns import title_case, whole_days
from mercato.plans import segments as seg
from mercato.sources import cleaning, rates
from mercato.sources import contracts as C
from mercato.sources.validation import ContractViolation, violation_report


def test_title_case_starts_words_after_breaks_but_not_after_apostrophes(spark):
    cases = [
        ("mogi-guacu", "Mogi-Guacu"),
        ("são paulo/sp", "São Paulo/Sp"),
        ("santa barbara d'oeste", "Santa Barbara D'oeste"),
        ("  SÃO  josé ", "  São  José "),
        ("ÁGUA(branca)", "Água(Branca)"),
        ("", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [b for _, b in cases]


def test_whole_days_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [
            (datetime(2017, 1, 1, 12), datetime(2017, 1, 2, 11)),
            (datetime(2017, 1, 3, 0), datetime(2017, 1, 1, 12)),
            (datetime(2017, 1, 1), datetime(2017, 1, 11)),
        ],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [0, -1, 10]


def test_inactivity_threshold(spark):
    df = spark.createDataFrame([(180,), (181,), (None,)], "recency_days bigint")
    assert [r[0] for r in df.select(seg.is_inactive()).collect()] == [False, True, None]


def test_customer_segment_thresholds(spark):
    rows = [
        # frequency, monetary_value, items_per_order, avg_installments, freight_ratio
        (0, None, None, None, None),
        (1, 99.99, 1.0, 1.0, 0.3),
        (1, 100.0, 1.0, 1.0, 0.29),
        (2, 500.0, 3.0, 4.0, None),
        (2, 500.01, 1.5, 3.01, 0.1),
        (2, 500.01, 1.5, 3.0, 0.1),
        (1, None, None, 1.0, None),
    ]
    df = spark.createDataFrame(
        rows, "frequency bigint, monetary_value double, items_per_order double, avg_installments double, freight_ratio double"
    )
    got = df.select(
        seg.monetary_segment().alias("m"), seg.behavior_segment().alias("b"), seg.freight_segment().alias("f")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("High value", "New / inactive", "Not freight-sensitive"),
        ("Low value", "Impulse buyer", "Freight-sensitive"),
        ("Mid value", "Standard buyer", "Not freight-sensitive"),
        ("High value", "Multi-item shopper", "Not freight-sensitive"),
        ("High value", "High-ticket planner", "Not freight-sensitive"),
        ("High value", "Standard buyer", "Not freight-sensitive"),
        ("High value", "Standard buyer", "Not freight-sensitive"),
    ]


def test_seller_segment_thresholds(spark):
    rows = [
        (1000, 1.0, 0.9),
        (999, 4.5, 0.9),
        (50, 4.5, 0.0),
        (49, 4.5, 0.9),
        (50, 4.49, 0.30),
        (50, 4.49, 0.29),
        (0, None, None),
        (60, None, None),
    ]
    df = spark.createDataFrame(rows, "total_orders bigint, avg_review_score double, pct_delayed double")
    assert [r[0] for r in df.select(seg.seller_segment()).collect()] == [
        "High-volume seller",
        "High-quality niche seller",
        "High-quality niche seller",
        "Long-tail seller",
        "Logistic-risk seller",
        "Standard seller",
        "Long-tail seller",
        "Standard seller",
    ]


def _raw(spark, contract, rows):
    schema = ", ".join(f"{n} string" for n in contract.raw_names)
    return spark.createDataFrame(rows, schema)


def test_forbidden_null_fails_the_clean_job(spark):
    raw = _raw(spark, C.SELLERS, [("s1", "01310", None, "SP")])
    with pytest.raises(PySparkException, match="null in a required column"):
        cleaning.clean_sellers(raw).collect()


def test_bad_timestamp_text_fails(spark):
    row = ("o1", "c1", "delivered", "2017-13-45 99:00:00", None, None, None, "2017-01-20 00:00:00")
    with pytest.raises(PySparkException, match="does not convert"):
        cleaning.clean_orders(_raw(spark, C.ORDERS, [row])).collect()


def test_fractional_measure_fails_and_whole_one_narrows(spark):
    ok = _raw(spark, C.PRODUCTS, [("p1", "x", "40.0", None, None, None, None, None, None)])
    assert cleaning.clean_products(ok).first()["name_length"] == 40
    bad = _raw(spark, C.PRODUCTS, [("p1", "x", "1.5", None, None, None, None, None, None)])
    with pytest.raises(PySparkException, match="does not convert"):
        cleaning.clean_products(bad).collect()


def test_missing_column_fails_before_any_job(spark):
    raw = spark.createDataFrame([("c1", "u1")], "customer_id string, customer_unique_id string")
    with pytest.raises(ContractViolation, match="missing column"):
        cleaning.clean_customers(raw)


def test_violation_report_counts_every_breach(spark):
    raw = _raw(
        spark,
        C.ORDERS,
        [
            ("o1", None, "delivered", "bad", None, None, None, "2017-01-20 00:00:00"),
            ("o2", None, "delivered", "2017-01-01 00:00:00", "also bad", None, None, None),
        ],
    )
    report = {(r["column_name"], r["check"]): r["violations"] for r in violation_report(raw, C.ORDERS).collect()}
    assert report[("customer_id", "null")] == 2
    assert report[("order_purchase_timestamp", "cast")] == 1
    assert report[("order_approved_at", "cast")] == 1
    assert report[("order_estimated_delivery_date", "null")] == 1
    assert ("order_approved_at", "null") not in report
    assert report[("order_id", "missing")] == 0


def _docs(spark, entries):
    return spark.createDataFrame(
        [("BRL", 1, entries)],
        "base_code string, time_last_update_unix bigint, rates array<struct<code:string,rate:double>>",
    )


def test_missing_usd_rate_fails_the_conversion(spark):
    items = _raw(spark, C.ORDER_ITEMS, [("o1", "1", "p1", "s1", "2017-01-01 00:00:00", "10", "1")])
    # The rate is a scalar subquery, whose failure surfaces wrapped by the JVM gateway.
    with pytest.raises(Exception, match="no USD entry"):
        cleaning.clean_order_items(items, _docs(spark, [("BRL", 1.0)])).collect()


def test_repeated_currency_fails_and_null_codes_drop(spark):
    assert rates.exchange_rates(_docs(spark, [("BRL", 1.0), (None, 2.0)])).count() == 1
    with pytest.raises(PySparkException, match="more than once"):
        rates.exchange_rates(_docs(spark, [("USD", 0.2), ("USD", 0.3)])).collect()


def test_latest_rate_document_is_used(spark):
    docs = spark.createDataFrame(
        [("BRL", 1, [("USD", 0.1)]), ("BRL", 5, [("USD", 0.2)])],
        "base_code string, time_last_update_unix bigint, rates array<struct<code:string,rate:double>>",
    )
    assert spark.range(1).select(rates.rate_of(docs)).first()[0] == 0.2


def test_empty_sources_give_empty_models(spark):
    from mercato.plans.warehouse import Marketplace

    raw = {c.raw_table: _raw(spark, c, []) for c in C.CONTRACTS}
    raw[C.RATE_DOCUMENTS] = _docs(spark, [("USD", 0.25)])
    market = Marketplace(spark, cleaning.stage_sources(raw))
    assert market.dim_date.count() == 0
    assert market.kpi_customer.count() == 0
    assert market.bi_geo_kpi.count() == 0
    assert market.kpi_daily.where(F.col("total_orders") > 0).count() == 0
