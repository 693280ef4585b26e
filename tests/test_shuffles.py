"""Steps that must not move the same rows between tasks more than once."""

from __future__ import annotations

import pytest

from mercato.plans import delivery
from mercato.plans import from_folder as q
from mercato.streaming.jobs import stored_by_key


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture()
def items(spark):
    rows = [("o1", "p1", "s1", 1.0, 2.0), ("o1", "p2", "s1", 3.0, 4.0), ("o2", "p1", "s2", 5.0, 6.0)]
    return spark.createDataFrame(rows, "order_id string, product_id string, seller_id string, price double, freight_value double")


def test_a_batch_joins_a_stored_table_without_moving_it(spark, items):
    name = stored_by_key(items, "order_id")
    batch = spark.createDataFrame([("o1",), ("o3",)], "order_id string")
    joined = batch.join(spark.table(name).hint("merge"), "order_id", "left")
    assert _shuffles(joined) == 1  # the batch
    assert sorted((r["order_id"], r["price"]) for r in joined.where("price > 0").collect()) == [("o1", 1.0), ("o1", 3.0)]
    spark.sql(f"DROP TABLE {name}")


def test_late_delivery_scores_read_stored_features(spark, sf001):
    scores = delivery.late_delivery_risk(q.open_marketplace(spark, sf001).staged)
    assert _shuffles(scores) == 0 and scores.count() > 0
