"""Ingest from delivered files, sources that a caller adds, and views for other sessions."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, rows_of_spark
from mercato.plans import from_folder as q
from mercato.plans import jobs
from mercato.plans.landed import ingest_landed_files
from mercato.plans.views import publish_views
from mercato.session import fresh_dir
from mercato.sources import custom, sinks
from mercato.sources import contracts as C
from mercato.sources.buckets import BucketedTables
from mercato.sources.raw import RawFolder
from mercato.sources.validation import ContractViolation


def land(raw, folder, tables=C.CONTRACTS):
    """Two CSV files per source with different column orders."""
    for contract in tables:
        table = raw[contract.raw_table]
        for i, names in enumerate((table.columns, table.columns[::-1])):
            part = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(2)) == i).select(*names)
            part.coalesce(1).write.mode("append").options(**sinks.CSV_WRITE_OPTIONS).csv(f"{folder}/{contract.raw_table}")


def test_delivered_files_replace_all_staged_tables_or_none(spark, odd, scratch_dir):
    raw = RawFolder(spark, odd)
    folder = f"{scratch_dir}/landing"
    land(raw, folder)
    os.makedirs(f"{folder}/rate_documents")
    with open(f"{folder}/rate_documents/rates.json", "w") as out:
        out.write('{"base_code": "BRL", "time_last_update_unix": 1,\n "rates": {"BRL": 1.0, "USD": 0.1875}}')
    staged = BucketedTables(spark, f"{scratch_dir}/staged", buckets=1)
    report = {(r["table_name"], r["column_name"]): r for r in ingest_landed_files(spark, folder, staged).collect()}
    assert len(report) == sum(len(c.columns) for c in C.CONTRACTS)
    for contract in C.CONTRACTS:
        want = rows_of_spark(getattr(q, f"clean_{contract.staged_table}")(spark, odd))
        got = rows_of_spark(staged.read(contract.staged_table))
        assert got[0] == want[0] and not diff_rows(got[1], want[1]), contract.staged_table
        assert report[contract.staged_table, contract.staged_names[0]]["row_count"] == len(want[1])
    texts = [r["message"] for r in staged.read("reviews").collect()]
    assert report["reviews", "message"]["null_count"] == texts.count(None)
    assert report["reviews", "message"]["control_total"] == sum(len(t) for t in texts if t is not None)

    # A made-up delivery with one seller whose state is missing.
    before = {c.staged_table: staged.files(c.staged_table) for c in C.CONTRACTS}
    stateless = raw["sellers"].limit(1).withColumn("seller_state", F.lit(None).cast("string"))
    land({"sellers": stateless}, folder, [C.SELLERS])
    with pytest.raises(ContractViolation, match="sellers.seller_state null: 1"):
        ingest_landed_files(spark, folder, staged)
    staged.reload()
    assert before == {c.staged_table: staged.files(c.staged_table) for c in C.CONTRACTS}


def test_a_callers_source_is_checked_before_and_after_its_transform(spark, sf001, scratch_dir):
    raw = RawFolder(spark, sf001)
    tables = BucketedTables(spark, scratch_dir, buckets=1)
    ingest = lambda source, payments=raw["order_payments"], rates=raw["rate_documents"]: custom.ingest_source(source, payments, rates, tables)
    want = raw["order_payments"].select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", F.col("payment_value") * 0.1875
    )
    assert not diff_rows(rows_of_spark(ingest(custom.PAYMENTS_USD))[1], rows_of_spark(want)[1])
    before = tables.files("payments_usd")
    broken = replace(custom.PAYMENTS_USD, transform=lambda rows, usd: custom.PAYMENTS_USD.transform(rows, usd).withColumn("type", F.lit(None)))
    with pytest.raises(ContractViolation, match="payments_usd.type null"):
        ingest(broken)
    with pytest.raises(ContractViolation, match="order_payments.payment_type missing: 1"):
        ingest(custom.PAYMENTS_USD, raw["order_payments"].drop("payment_type"))
    with pytest.raises(Exception, match="no USD entry"):
        ingest(custom.PAYMENTS_USD, rates=raw["rate_documents"].withColumn("rates", F.filter("rates", lambda e: e["code"] != "USD")))
    tables.reload()
    assert tables.files("payments_usd") == before


def test_other_sessions_read_the_views_of_two_warehouses(spark, sf001, odd):
    roots = {"": fresh_dir(spark, "warehouse"), "second_": fresh_dir(spark, "warehouse")}
    folders = {"": sf001, "second_": odd}
    for namespace, root in roots.items():
        jobs.build_warehouse(spark, RawFolder(spark, folders[namespace]), root, namespace=namespace)
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    for namespace, folder in folders.items():
        for layer, name in publish_views(spark, roots[namespace], namespace):
            columns, rows = rows_of_spark(other.table(f"{namespace}{layer}.{name}"))
            want_columns, want = rows_of_spark(getattr(q, name)(spark, folder))
            assert columns == want_columns and not diff_rows(rows, want), name
    # A rebuilt lower layer shows through, without publishing again.
    stored = f"{roots['']}/kpi/kpi_customer"
    few = spark.createDataFrame(spark.read.parquet(stored).limit(3).collect(), spark.read.parquet(stored).schema)
    few.write.mode("overwrite").parquet(stored)
    assert spark.newSession().table("bi.bi_customer_kpi").count() == 3
