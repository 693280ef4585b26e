"""Warehouse models against a plain replay of the raw rows, one person, seller or day at a time."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from mercato.plans import from_folder as q
from mercato.sources.raw import read_table


def moment(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


@pytest.fixture(scope="module")
def raw(spark, sf001):
    names = ("order_headers", "order_items", "customers", "order_reviews")
    return {name: [r.asDict() for r in read_table(spark, sf001, name).collect()] for name in names}


@pytest.fixture(scope="module")
def known_orders(raw):
    people = {r["customer_id"]: r["customer_unique_id"] for r in raw["customers"]}
    return {r["order_id"]: r | {"person": people[r["customer_id"]]} for r in raw["order_headers"] if r["customer_id"] in people}


def test_every_seller_sold_what_its_items_say(spark, sf001, raw, known_orders):
    orders, units, freight = defaultdict(set), defaultdict(int), defaultdict(float)
    for item in raw["order_items"]:
        orders[item["seller_id"]].add(item["order_id"])
        units[item["seller_id"]] += 1
        freight[item["seller_id"]] += item["freight_value"]
    rows = {r["seller_id"]: r for r in q.rollup_seller_orders(spark, sf001).collect()}
    assert any(rows[s]["total_items_sold"] for s in units)
    for seller, row in rows.items():
        assert (row["total_orders"] or 0, row["total_items_sold"] or 0) == (len(orders[seller]), units[seller])
        assert (row["sum_freight_value"] or 0) == pytest.approx(freight[seller])


def test_every_order_has_its_own_basket_and_delay(spark, sf001, raw, known_orders):
    items = defaultdict(list)
    for item in raw["order_items"]:
        items[item["order_id"]].append(item)
    rows = {r["order_id"]: r for r in q.fact_orders(spark, sf001).collect()}
    assert rows.keys() == known_orders.keys()
    for order, row in rows.items():
        own, source = items[order], known_orders[order]
        assert row["customer_unique_id"] == source["person"]
        assert (row["basket_size"] or 0) == len(own)
        assert (row["n_products"] or 0) == len({i["product_id"] for i in own})
        arrived = moment(source["order_delivered_customer_date"])
        late = source["order_status"] == "delivered" and arrived
        assert (row["delay"] is None) == (not late)
        if late and arrived >= moment(source["order_estimated_delivery_date"]):
            assert row["delay"] == (arrived - moment(source["order_estimated_delivery_date"])).days


def test_days_count_their_orders(spark, sf001, known_orders):
    days = defaultdict(int)
    for order in known_orders.values():
        days[moment(order["order_purchase_timestamp"]).date()] += 1
    rows = q.kpi_daily(spark, sf001).collect()
    assert sum(r["total_orders"] for r in rows) == len(known_orders)
    assert all(r["total_orders"] == days[r["date"]] for r in rows)
