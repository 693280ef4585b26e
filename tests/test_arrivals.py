"""Incremental merges and streams end where a batch build over all rows ends.

The tests cut the tables into batches themselves, by a hash of each row,
which is as good an arrival order as any: the results must not depend on it.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff_rows, rows_of_spark
from mercato.plans import from_folder as q
from mercato.plans import incremental
from mercato.plans.incremental import IncrementalOrderFacts, LatestReviewScores, StoredState
from mercato.plans.insights import approx_geo_demand, approx_geo_supply
from mercato.sources import cleaning
from mercato.sources.raw import RawFolder
from mercato.streaming import jobs as streams


def _part(df, i, n):
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i)


def _same(left, right):
    problems = diff_rows(rows_of_spark(left)[1], rows_of_spark(right)[1])
    assert not problems, problems


def test_incremental_facts_equal_the_full_build(spark, sf001, scratch_dir):
    raw = RawFolder(spark, sf001)
    facts = IncrementalOrderFacts(spark, scratch_dir, raw["rate_documents"])
    n = 3
    # Items run ahead of their orders, and customers arrive last of all.
    steps = [
        {"order_headers": 0, "order_items": 2},
        {"order_headers": 1, "order_items": 0},
        {"order_headers": 2, "order_items": 1, "customers": None},
    ]
    result = None
    for step in steps:
        batch = {
            name: raw[name] if part is None else _part(raw[name], part, n) for name, part in step.items()
        }
        result = facts.apply(batch)
    _same(result, q.fact_orders(spark, sf001))


def test_incremental_state_survives_reopening_replays_and_repeated_keys(spark, sf001, scratch_dir):
    raw = RawFolder(spark, sf001)
    names = ("order_headers", "customers", "order_items")
    for i in (0, 1, 1):  # the second batch arrives twice
        batch = {name: _part(raw[name], i, 2) for name in names}
        # A made-up earlier version of each order, before it was approved or delivered.
        early = batch["order_headers"].withColumns(
            {c: F.lit(None).cast("string") for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}
        )
        batch["order_headers"] = batch["order_headers"].unionByName(early)
        result = IncrementalOrderFacts(spark, scratch_dir, raw["rate_documents"]).apply(batch, f"part-{i}")
    _same(result, q.fact_orders(spark, sf001))


def test_a_batch_stores_only_its_own_rows(spark, scratch_dir):
    state = StoredState(spark, scratch_dir)
    for rows in ([(1, "a"), (2, "b")], [(3, "c")], [(2, "B"), (4, "d")]):
        _, names = state.put("letters", spark.createDataFrame(rows, "id long, letter string"), "id")
        state.commit(None, names)
    stored = [spark.read.parquet(state.path("letters", version)).count() for version in range(3)]
    assert stored == [2, 1, 2]
    letters = StoredState(spark, scratch_dir).latest("letters")
    assert sorted(map(tuple, letters.collect())) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]


def test_a_table_of_many_parts_is_written_as_one(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_PARTS", 2)
    state = StoredState(spark, scratch_dir)
    for i in range(4):
        table, names = state.put("letters", spark.createDataFrame([(0, f"v{i}"), (i + 1, "x")], "id long, letter string"), "id")
        state.commit(None, names)
        expected = [(0, f"v{i}"), *[(k + 1, "x") for k in range(i + 1)]]
        assert sorted(map(tuple, table.collect())) == sorted(map(tuple, state.latest("letters").collect())) == expected
    assert state.commits[2]["tables"] == ["letters"]


def test_latest_reviews_merge_equals_the_full_build(spark, odd, scratch_dir):
    raw = RawFolder(spark, odd)
    for i in range(4):
        latest = LatestReviewScores(spark, scratch_dir)  # reopened for every batch
        latest.merge(cleaning.clean_reviews(_part(raw["order_reviews"], i, 4)))
    _same(latest.scores(), q.fact_reviews(spark, odd))


def _land(df, folder, n):
    for i in range(n):
        _part(df, i, n).coalesce(1).write.mode("append").parquet(folder)


def test_orders_stream_appends_each_row_once_across_a_restart(spark, sf001, scratch_dir):
    raw = RawFolder(spark, sf001)
    landing, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(_part(raw["order_headers"], 0, 2), landing, 2)
    streams.stream_orders_ingest(spark, landing, table, ckpt)
    _land(_part(raw["order_headers"], 1, 2), landing, 2)
    streams.stream_orders_ingest(spark, landing, table, ckpt)
    _same(streams.read_batches(spark, table), q.clean_orders(spark, sf001))


def test_daily_stream_equals_daily_kpis(spark, sf001, scratch_dir):
    raw = RawFolder(spark, sf001)
    market = q.open_marketplace(spark, sf001)
    landing, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/sums", f"{scratch_dir}/ckpt"
    args = (market.staged.customers, market.staged.order_items, market.fact_reviews, table, ckpt)
    _land(_part(raw["order_headers"], 0, 2), landing, 3)
    streams.stream_daily_order_sums(spark, landing, *args)
    _land(_part(raw["order_headers"], 1, 2), landing, 3)
    streams.stream_daily_order_sums(spark, landing, *args)
    _same(streams.daily_kpis_from_sums(spark, table), market.kpi_daily)


def test_seller_stream_counts_each_item_once(spark, sf001, scratch_dir):
    raw = RawFolder(spark, sf001)
    landing, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/totals", f"{scratch_dir}/ckpt"
    _land(raw["order_items"], landing, 4)
    streams.stream_seller_item_totals(spark, landing, raw["rate_documents"], table, ckpt)
    streams.stream_seller_item_totals(spark, landing, raw["rate_documents"], table, ckpt)
    expected = (
        q.fact_order_items(spark, sf001)
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("item_total_value").alias("revenue"))
    )
    _same(streams.seller_item_totals(spark, table), expected)


def test_sketched_geo_counts_stay_close_to_exact(spark, sf01):
    market = q.open_marketplace(spark, sf01)
    pairs = [
        (approx_geo_demand(market.located_orders), market.rollup_geo_demand, ["total_unique_customers", "total_orders_placed"]),
        (
            approx_geo_supply(market.fact_order_items, market.dim_seller, market.dim_state),
            market.rollup_geo_supply,
            ["total_sellers", "total_orders_sold"],
        ),
    ]
    for approx, exact, cols in pairs:
        keys = ["state_code", "city"]
        a = {tuple(r[k] for k in keys): r for r in approx.collect()}
        e = {tuple(r[k] for k in keys): r for r in exact.collect()}
        assert a.keys() == e.keys()
        for key, er in e.items():
            for c in cols:
                if er[c] <= 100:
                    assert a[key][c] == er[c]
                else:
                    assert abs(a[key][c] - er[c]) <= 0.05 * er[c]
