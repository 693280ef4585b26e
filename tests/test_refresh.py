"""The warehouse kept current batch by batch equals a full build over what has arrived."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, rows_of_spark
from mercato.plans import from_folder as q
from mercato.plans.refresh import ARRIVING, IncrementalWarehouse, summarise
from mercato.plans.warehouse import MODELS, Marketplace
from mercato.sources import cleaning
from mercato.sources.raw import RawFolder


def parts_of(raw, i, n):
    """Every source cut by its own hash, so that items, reviews and customers arrive before or after their orders."""
    return {name: raw[name].where(F.pmod(F.xxhash64(*raw[name].columns), F.lit(n)) == i) for name in ARRIVING}


def assert_equal_models(got: Marketplace, want: Marketplace):
    for spec in MODELS:
        columns, rows = rows_of_spark(got.model(spec.name))
        want_columns, want_rows = rows_of_spark(want.model(spec.name))
        assert columns == want_columns, spec.name
        assert not diff_rows(rows, want_rows), (spec.name, diff_rows(rows, want_rows))


def assert_equal_totals(warehouse: IncrementalWarehouse, want: Marketplace):
    assert not diff_rows(*(rows_of_spark(x)[1] for x in (warehouse.summary(), summarise(want))))


def test_all_models_follow_each_batch(spark, sf001, scratch_dir):
    raw = RawFolder(spark, sf001)
    early = "order_purchase_timestamp < '2022-07-01'"
    batches = [parts_of(raw, i, 2) for i in range(2)]
    batches[0]["order_headers"] = raw["order_headers"].where(early)  # the second batch opens new months
    batches[1]["order_headers"] = raw["order_headers"].where(f"NOT {early}")
    for i, batch in enumerate(batches):
        warehouse = IncrementalWarehouse(spark, scratch_dir, raw, buckets=4)  # a new object goes on from the folder
        warehouse.apply(batch, f"batch-{i}")
        if i == 0:
            assert_equal_totals(warehouse, Marketplace(spark, cleaning.stage_sources({**raw, **batch})))
    assert_equal_models(warehouse.marketplace(), q.open_marketplace(spark, sf001))


def test_a_new_month_leaves_people_without_orders_alone(spark, sf001, scratch_dir):
    raw = RawFolder(spark, sf001)
    warehouse = IncrementalWarehouse(spark, scratch_dir, raw, buckets=8)
    last = raw["order_headers"].orderBy(F.desc("order_purchase_timestamp"), "order_id").limit(1).collect()
    late_order = spark.createDataFrame(last, raw["order_headers"].schema)
    # Made up for the test: the last order of all, placed two years later.
    times = [c for c in late_order.columns if c.startswith("order_") and c not in ("order_id", "order_status")]
    late_order = late_order.withColumns({c: F.regexp_replace(c, "^20[0-9]{2}", "2026") for c in times})
    earlier = raw["order_headers"].join(late_order.select("order_id"), "order_id", "left_anti")
    warehouse.apply({**{name: raw[name] for name in ARRIVING}, "order_headers": earlier}, "all")
    before = {name: warehouse.tables.files(name) for name in warehouse.tables._tables}
    warehouse.apply({"order_headers": late_order}, "late")
    after = {name: warehouse.tables.files(name) for name in warehouse.tables._tables}
    by_person = [name for name in before if "customer_unique_id" in warehouse.tables.read(name).columns and name != "touched_people"]
    assert by_person
    for name in by_person:
        assert len([b for b in after[name] if after[name][b] != before[name].get(b)]) <= 1, name
    orders = earlier.unionByName(late_order)
    assert_equal_totals(warehouse, Marketplace(spark, cleaning.stage_sources({**raw, "order_headers": orders})))


def test_small_batches_leave_other_buckets_and_stops_leave_everything(spark, sf001, scratch_dir, monkeypatch):
    raw = RawFolder(spark, sf001)
    warehouse = IncrementalWarehouse(spark, scratch_dir, raw, buckets=8)
    last = raw["order_reviews"].orderBy(F.desc("review_creation_date"), "review_id").limit(1).collect()
    late_review = spark.createDataFrame(last, raw["order_reviews"].schema)
    warehouse.apply({name: raw[name] for name in ARRIVING}, "all")
    names = ("order_facts", "fact_reviews", "kpi_customer", "customer_states", "product_lines", "rollup_product_sales", "seller_lines")
    before = {name: warehouse.tables.files(name) for name in names}
    whole = rows_of_spark(warehouse.summary())

    with monkeypatch.context() as broken:
        broken.setattr(IncrementalWarehouse, "_sellers", lambda *_: 1 / 0)  # stops halfway
        with pytest.raises(ZeroDivisionError):
            warehouse.apply({"order_reviews": late_review}, "late")
    reopened = IncrementalWarehouse(spark, scratch_dir, raw)
    assert not diff_rows(rows_of_spark(reopened.summary())[1], whole[1])

    for _ in range(2):  # the second delivery changes nothing
        reopened.apply({"order_reviews": late_review}, "late")
        after = {name: reopened.tables.files(name) for name in names}
        assert after["order_facts"] != before["order_facts"]
        for name in names:
            changed = [b for b in before[name] if before[name][b] != after[name][b]]
            assert len(changed) <= 2, name
    all_reviews = raw["order_reviews"].unionByName(late_review)
    assert_equal_totals(reopened, Marketplace(spark, cleaning.stage_sources({**raw, "order_reviews": all_reviews})))
