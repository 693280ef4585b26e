"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from mercato.plans import from_folder as q
from mercato.plans.reference_sql import INSIGHTS
from mercato.plans.warehouse import MODELS

NAMES = [m.name for m in MODELS] + list(INSIGHTS) + ["approx_geo_demand", "approx_geo_supply"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = getattr(q, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_scans_read_only_the_columns_a_model_needs(spark, sf001):
    plan = q.kpi_seller(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:,|$|\s)", plan)
    assert schemas
    for schema in schemas:
        # Review texts and product measures are never read for seller KPIs.
        assert "review_comment_message" not in schema
        assert "product_weight_g" not in schema
