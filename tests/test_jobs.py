"""Ingest, refresh, resume, export and catalog loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, rows_of_spark
from mercato.plans import jobs
from mercato.plans import from_folder as q
from mercato.plans.warehouse import MODELS
from mercato.sources import cleaning, sinks
from mercato.sources import contracts as C
from mercato.sources.landing import scan_landed_csv
from mercato.sources.raw import RawFolder
from mercato.sources.validation import ContractViolation


def _stored_rows(spark, root):
    wh = jobs.Warehouse(spark, root)
    out = {}
    for m in MODELS:
        if m.kind == "table":
            out[m.name] = rows_of_spark(wh.read(m.layer, m.name))[1]
    for c in C.CONTRACTS:
        out[f"staged.{c.staged_table}"] = rows_of_spark(wh.read("staged", c.staged_table))[1]
    return out


def _same_objects(left, right):
    assert left.keys() == right.keys()
    for name in left:
        assert not diff_rows(left[name], right[name]), name


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    from mercato.session import fresh_dir

    root = fresh_dir(spark, "test-warehouse")
    report = jobs.build_warehouse(spark, RawFolder(spark, sf001), root).collect()
    return root, report


def test_full_refresh_reports_every_model_with_its_own_row_count(spark, sf001, refreshed):
    _, report = refreshed
    assert len(report) == 27
    kinds = {r["object_name"]: r["kind"] for r in report}
    assert sum(1 for k in kinds.values() if k == "view") == 8
    for r in report:
        assert r["row_count"] == getattr(q, r["object_name"])(spark, sf001).count(), r["object_name"]


def test_second_run_changes_nothing(spark, sf001, refreshed):
    root, _ = refreshed
    before = _stored_rows(spark, root)
    jobs.build_warehouse(spark, RawFolder(spark, sf001), root)
    _same_objects(before, _stored_rows(spark, root))


def test_views_are_published_and_tables_registered(spark, refreshed):
    assert spark.table("bi.bi_seller_kpi").count() > 0
    assert spark.table("core.fact_orders").count() > 0


def test_resume_after_a_stop_ends_like_an_uninterrupted_run(spark, sf001, refreshed):
    from mercato.session import fresh_dir

    uninterrupted, _ = refreshed
    raw = RawFolder(spark, sf001)
    root = fresh_dir(spark, "test-resume")
    jobs.ingest_into(spark, raw, root)
    jobs.build_warehouse(spark, raw, root, layers=["core", "rollup"])
    wh = jobs.Warehouse(spark, root)
    scratch = fresh_dir(spark, "test-partial")
    # A stop while rollup_product_sales was being written: some rows only.
    wh.read("rollup", "rollup_product_sales").limit(3).write.parquet(scratch)
    wh.write_manifest("rollup", "rollup_product_sales", jobs.BUILDING, "x", None)
    spark.read.parquet(scratch).write.mode("overwrite").parquet(wh.path("rollup", "rollup_product_sales"))
    # A manifest from an earlier run over other inputs.
    old = wh.manifest("core", "dim_seller")
    wh.write_manifest("core", "dim_seller", jobs.DONE, "other-inputs", old["row_count"])
    report = jobs.build_warehouse(spark, raw, root, resume=True).collect()
    assert len(report) == 27
    _same_objects(_stored_rows(spark, uninterrupted), _stored_rows(spark, root))


def test_refresh_of_upper_layers_needs_stored_lower_layers(spark, sf001):
    from mercato.session import fresh_dir

    root = fresh_dir(spark, "test-missing")
    with pytest.raises(jobs.MissingLayer):
        jobs.build_warehouse(spark, RawFolder(spark, sf001), root, layers=["kpi"])


def test_refresh_of_one_layer_replaces_only_that_layer(spark, sf001, refreshed):
    from mercato.session import fresh_dir

    root = fresh_dir(spark, "test-layers")
    raw = RawFolder(spark, sf001)
    jobs.build_warehouse(spark, raw, root)
    wh = jobs.Warehouse(spark, root)
    others = [("core", "fact_orders")] + [("staged", c.staged_table) for c in C.CONTRACTS]
    before = [wh.manifest(*name)["written_at"] for name in others]
    report = jobs.build_warehouse(spark, raw, root, layers=["bi"]).collect()
    assert {r["layer"] for r in report} == {"bi"}
    assert [wh.manifest(*name)["written_at"] for name in others] == before


def test_resume_replaces_models_built_from_older_lower_layers(spark, sf001, scratch_dir):
    later = RawFolder(spark, sf001)
    earlier = dict(later) | {"order_headers": later["order_headers"].where(F.hash("order_id") % 2 == 0)}
    earlier["order_headers"].write.parquet(f"{scratch_dir}/earlier")
    earlier["order_headers"] = spark.read.parquet(f"{scratch_dir}/earlier")
    root = f"{scratch_dir}/warehouse"
    jobs.ingest_into(spark, earlier, root)
    jobs.build_warehouse(spark, earlier, root, layers=["core"])
    jobs.ingest_into(spark, later, root)
    jobs.build_warehouse(spark, later, root, layers=["rollup"])
    jobs.build_warehouse(spark, later, root, resume=True)
    wh = jobs.Warehouse(spark, root)
    for layer, name in (("core", "fact_orders"), ("rollup", "rollup_customer_monthly"), ("kpi", "kpi_daily")):
        fresh = getattr(q, name)(spark, sf001)
        assert not diff_rows(rows_of_spark(wh.read(layer, name))[1], rows_of_spark(fresh)[1]), name


def test_a_repeated_currency_stops_the_ingest_before_any_write(spark, sf001, scratch_dir):
    raw = dict(RawFolder(spark, sf001))
    # A made-up document that lists every rate twice.
    raw["rate_documents"] = raw["rate_documents"].withColumn("rates", F.concat("rates", "rates"))
    with pytest.raises(ContractViolation, match="rate_documents.rates"):
        jobs.ingest_into(spark, raw, scratch_dir)
    assert jobs.Warehouse(spark, scratch_dir).manifest("staged", "customers") is None


def test_landed_files_bind_columns_by_their_own_header(spark, sf001, scratch_dir):
    table = RawFolder(spark, sf001)["sellers"]
    for names in (table.columns, table.columns[::-1]):
        sinks.write_csv(table.select(*names), f"{scratch_dir}/{names[0]}")
    back = scan_landed_csv(spark, f"{scratch_dir}/*", C.SELLERS)
    assert not diff_rows(rows_of_spark(back)[1], rows_of_spark(table.unionAll(table))[1])


def test_ingest_checks_every_source_before_writing(spark, sf001, scratch_dir):
    raw = dict(RawFolder(spark, sf001))
    # A made-up breach: one seller without a city.
    raw["sellers"] = raw["sellers"].withColumn(
        "seller_city", F.when(F.col("seller_id") == F.lit(raw["sellers"].first()["seller_id"]), None).otherwise(F.col("seller_city"))
    )
    with pytest.raises(ContractViolation, match="sellers.seller_city null: 1"):
        jobs.ingest_into(spark, raw, scratch_dir)
    assert jobs.Warehouse(spark, scratch_dir).manifest("staged", "customers") is None


def test_resumed_ingest_checks_only_the_sources_it_stages(spark, sf001, scratch_dir, monkeypatch):
    raw = RawFolder(spark, sf001)
    jobs.ingest_into(spark, raw, scratch_dir)
    wh = jobs.Warehouse(spark, scratch_dir)
    wh.write_manifest("staged", "reviews", jobs.DONE, "older-inputs", wh.manifest("staged", "reviews")["row_count"])
    checked = []
    check = jobs.check_sources

    def recorded(raw, contracts=None):
        checked.append(contracts)
        check(raw, contracts)

    monkeypatch.setattr(jobs, "check_sources", recorded)
    jobs.ingest_into(spark, raw, scratch_dir, resume=True)
    assert checked == [[C.REVIEWS]]


def test_published_views_are_read_by_the_other_session_only(spark, sf001, monkeypatch):
    built = []

    def publish(spark, root):
        spark.sql("CREATE DATABASE IF NOT EXISTS few")
        spark.sql("CREATE OR REPLACE VIEW few.numbers AS SELECT id, -id AS negative FROM range(3)")
        return [("few", "numbers")]

    monkeypatch.setattr(jobs, "build_warehouse", lambda *args, **options: built.append(options))
    monkeypatch.setattr(jobs, "publish_views", publish)
    rows = jobs.publish_report_views(spark, sf001).collect()
    assert [tuple(r) for r in rows] == [("few", "numbers", 3, "id,negative")]
    assert built == [{"views": False}]


def test_csv_export_round_trips_awkward_text(spark, scratch_dir):
    # Made-up review text with padding, quotes, CR LF, commas, an empty string and emoji.
    rows = [
        ("r1", "o1", 5, "  padded  ", 'says "hi",\r\nthen leaves 🙂', None, None),
        ("r2", "o2", 1, "", None, None, None),
    ]
    df = spark.createDataFrame(rows, C.REVIEWS.staged_schema())
    staged = cleaning.staged_from_tables(
        {c.staged_table: (df if c is C.REVIEWS else spark.createDataFrame([], c.staged_schema())) for c in C.CONTRACTS}
    )
    report = {r["table_name"]: r for r in jobs.export_csv(spark, staged, scratch_dir).collect()}
    assert report["reviews"]["row_count"] == 2
    assert report["reviews"]["header"] == "review_id,order_id,score,title,message,creation_date,answer_ts"
    back = sinks.read_csv(spark, f"{scratch_dir}/reviews", C.REVIEWS.staged_schema())
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_staged_tables_load_with_contract_types(spark, sf001, scratch_dir):
    raw = RawFolder(spark, sf001)
    cols = {
        (r["table_name"], r["column_name"]): (r["data_type"], r["nullable"])
        for r in jobs.load_staged(spark, cleaning.stage_sources(raw), scratch_dir).collect()
    }
    assert cols[("orders", "purchase_ts")] == ("timestamp", False)
    assert cols[("orders", "approval_ts")] == ("timestamp", True)
    assert cols[("products", "weight_g")] == ("bigint", True)
    assert cols[("payments", "installments")] == ("bigint", False)
    assert cols[("customers", "zipcode")] == ("string", True)
    assert spark.table("staged.orders").count() == 400


def test_inferred_load_keeps_zero_padded_codes_as_text(spark, scratch_dir):
    df = spark.createDataFrame(
        [("01310", "-23.5", "7", "2017-01-01 00:00:00", "true"), ("80010", None, "8", None, "false")],
        "zip string, lat string, n string, ts string, flag string",
    )
    table = jobs.load_inferred(spark, df, "staged", "inferred_case", f"{scratch_dir}/t")
    assert [(f.name, f.dataType.simpleString()) for f in table.schema.fields] == [
        ("zip", "string"), ("lat", "double"), ("n", "bigint"), ("ts", "timestamp"), ("flag", "boolean")
    ]


def test_independent_tables_are_stored_side_by_side(spark, sf001, scratch_dir, monkeypatch):
    store, running, most = jobs.Warehouse.replace, [], []

    def watched(self, layer, name, *rest):
        running.append(name)
        most.append(len(running))
        try:
            return store(self, layer, name, *rest)
        finally:
            running.remove(name)

    monkeypatch.setattr(jobs.Warehouse, "replace", watched)
    assert jobs.ingest_into(spark, RawFolder(spark, sf001), scratch_dir).count() == 9
    assert 1 < max(most) <= jobs.SIDE_BY_SIDE
