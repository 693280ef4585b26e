"""Delivery analyses, cohorts and audits against reference SQL, hand-worked rows and held-back orders."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same, diff_rows, duck_for, rows_of_spark
from mercato.plans import audits, cohorts, delivery
from mercato.plans import from_folder as q
from mercato.sources import cleaning
from mercato.sources.raw import RawFolder

REFERENCE = {
    "reference_audit": audits.REFERENCE_AUDIT_SQL,
    "payment_reconciliation": audits.PAYMENT_RECONCILIATION_SQL,
    "customer_cohort_retention": cohorts.CUSTOMER_COHORT_RETENTION_SQL,
    "seller_delivery_sla": delivery.SELLER_DELIVERY_SLA_SQL,
}


@pytest.mark.parametrize("name", REFERENCE)
def test_analyses_equal_their_reference_sql(spark, odd, name):
    assert_same(getattr(q, name)(spark, odd), duck_for(odd), REFERENCE[name])


def test_audit_of_hand_made_links(spark):
    # Made-up keys: b and an upper-case A have no parent, c is never used, null links nothing.
    table = lambda name, values: spark.createDataFrame([(v,) for v in values], f"{name} string")
    empty = {table_name: None for link in audits.LINKS for table_name in (link[0], link[2])}
    columns = {t: sorted({c for link in audits.LINKS for t2, c in (link[:2], link[2:]) if t2 == t}) for t in empty}
    raw = {t: spark.createDataFrame([], ", ".join(f"{c} string" for c in columns[t])) for t in empty}
    raw["sellers"] = table("seller_id", ["a", "c"]).withColumn("seller_zip_code_prefix", F.lit(None).cast("string"))
    raw["order_items"] = table("seller_id", ["a", "a", "b", "b", "A", None]).withColumns({c: F.lit(None).cast("string") for c in ("order_id", "product_id")})
    rows = {(r["child_table"], r["child_column"]): tuple(r)[3:] for r in audits.reference_audit(raw).collect()}
    assert len(rows) == 9
    assert rows["order_items", "seller_id"] == (5, 3, 2, 1)
    assert rows["products", "product_category_name"] == (0, 0, 0, 0)


def test_distance_on_the_sphere(spark):
    cases = [((0.0, 0.0, 0.0, 90.0), 6371 * math.pi / 2), ((90.0, 0.0, -90.0, 10.0), 6371 * math.pi), ((-23.5, -46.6, -23.5, -46.6), 0.0)]
    for degrees, km in cases:
        row = spark.range(1).select(delivery.great_circle_km(*map(F.lit, degrees)).alias("km")).first()
        assert row["km"] == pytest.approx(km, abs=1e-6)


def test_shipments_by_distance_add_up(spark, odd):
    raw = dict(RawFolder(spark, odd))
    raw["sellers"] = raw["sellers"].where("seller_id > '8'")  # the others' shipments start nowhere
    staged = cleaning.stage_sources(raw)
    rows = delivery.shipping_distance_impact(staged).collect()
    known = staged.orders.join(staged.customers, "customer_id", "left_semi")
    pairs = staged.order_items.join(known, "order_id", "left_semi").select("order_id", "seller_id").distinct().count()
    assert sum(r["shipments"] for r in rows) == pairs
    assert [r["distance_km"] for r in rows].count(None) == 1
    assert all(r["distance_km"] % 100 == 0 for r in rows if r["distance_km"] is not None)


def test_risk_ranks_late_orders_and_ignores_what_happens_later(spark, data_root):
    raw = dict(RawFolder(spark, f"{data_root}/sf0.1"))
    staged = cleaning.stage_sources(raw)
    scores = delivery.late_delivery_risk(staged).cache()
    outcome = q.open_marketplace(spark, f"{data_root}/sf0.1").order_delivery.where("delay IS NOT NULL")
    rated = scores.join(outcome, "order_id").select("late_probability", (F.col("delay") > 0).alias("late")).toPandas()
    ranks = rated["late_probability"].rank()
    late = rated["late"].sum()
    assert late >= 300
    assert (ranks[rated["late"]].sum() - late * (late + 1) / 2) / (late * (len(rated) - late)) >= 0.75
    assert 0.5 < rated["late_probability"].mean() / rated["late"].mean() < 2
    assert scores.count() == staged.orders.join(staged.customers, "customer_id", "left_semi").where(
        F.col("purchase_ts") >= F.lit(delivery.RISK_CUTOFF).cast("timestamp")
    ).count()

    # Made up: every scored order is canceled and loses its approval and delivery.
    scored = F.col("order_purchase_timestamp") >= delivery.RISK_CUTOFF
    later = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    raw["order_headers"] = raw["order_headers"].withColumns(
        {c: F.when(~scored, F.col(c)) for c in later} | {"order_status": F.when(scored, "canceled").otherwise(F.col("order_status"))}
    )
    changed = delivery.late_delivery_risk(cleaning.stage_sources(raw))
    assert not diff_rows(rows_of_spark(scores)[1], rows_of_spark(changed)[1])


def test_risk_without_late_orders_to_learn_from(spark, sf001):
    rows = delivery.late_delivery_risk(q.open_marketplace(spark, sf001).staged, "2020-01-01 00:00:00").collect()
    assert len(rows) == 400 and {r["late_probability"] for r in rows} == {0.5}
