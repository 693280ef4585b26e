"""Versions of the warehouse: kept, switched as a whole, hidden while unfinished, and rolled back."""

from __future__ import annotations

import pytest

from mercato.plans import versions


def test_versions_stay_readable_and_failed_refreshes_invisible(spark, scratch_dir, monkeypatch):
    def build(session, rows, folder, namespace):
        """Stands in for the whole refresh: stores one model, then stops if the delivery is broken."""
        session.createDataFrame([(r,) for r in rows], "state_code string").write.parquet(f"{folder}/core/dim_state")
        if "broken" in rows:
            raise RuntimeError("stopped midway")

    monkeypatch.setattr(versions.jobs, "build_warehouse", build)
    warehouse = versions.VersionedWarehouse(spark, scratch_dir)
    states = lambda version=None: sorted(r[0] for r in warehouse.read("dim_state", version).collect())
    assert warehouse.current() is None

    assert warehouse.refresh(["RJ", "SP"]) == 1
    with pytest.raises(RuntimeError, match="midway"):
        warehouse.refresh(["broken"])
    assert list(warehouse.versions()) == [1] and states() == ["RJ", "SP"]

    assert warehouse.refresh(["SP"]) == 2
    assert states() == ["SP"] and states(1) == ["RJ", "SP"]
    warehouse.roll_back(1)
    assert warehouse.current() == 1 and states() == ["RJ", "SP"] and states(2) == ["SP"]
    assert warehouse.refresh(["MG"]) == 3 and states() == ["MG"]
    with pytest.raises(KeyError):
        warehouse.roll_back(4)


def test_total_of_all_numbers(spark):
    table = spark.createDataFrame([(1, 0.5, "7", True), (None, 2.0, "8", None)], "a long, b double, c string, d boolean")
    total = lambda df: df.agg(versions.numeric_total(df)).first()[0]
    assert total(table) == 3.5
    assert total(table.select("c", "d")) is None
    assert total(table.where("a IS NULL").select("a")) is None
