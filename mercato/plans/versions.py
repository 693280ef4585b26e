"""A warehouse that keeps every full refresh as a version and can go back to any of them.

Each refresh builds all models in a folder of its own.  One small record,
written last, gives the folder its number and makes it the current version,
so a refresh that fails or stops stays invisible.  Going back writes another
such record and moves no data.  One refresh runs at a time; readers need no
lock, as nothing that a record names is ever changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import jobs
from mercato.plans.views import view_texts
from mercato.plans.warehouse import MODEL_BY_NAME, MODELS, TABLE, ModelSpec

RECORD = "number long, version long, folder string"


class VersionedWarehouse:
    """The versions of one warehouse under a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _records(self) -> list:
        """Every switch to a version so far, oldest first; one per refresh or step back."""
        try:
            return self.spark.read.schema(RECORD).parquet(f"{self.root}/switches/*").orderBy("number").collect()
        except AnalysisException:  # no refresh has ended yet
            return []

    def versions(self) -> dict[int, str]:
        """The folder of each version."""
        return {r["version"]: r["folder"] for r in self._records()}

    def current(self) -> int | None:
        """The version that readers see: the newest, or the one last gone back to."""
        records = self._records()
        return records[-1]["version"] if records else None

    def _switch(self, version: int, folder: str) -> None:
        number = len(self._records()) + 1
        record = self.spark.createDataFrame([(number, version, folder)], RECORD)
        record.coalesce(1).write.parquet(f"{self.root}/switches/{number:08d}-{uuid.uuid4().hex}")

    def refresh(self, raw: Mapping[str, DataFrame]) -> int:
        """Build all models from the raw sources; returns the new version's number once all are stored."""
        name = f"refresh_{uuid.uuid4().hex}"
        jobs.build_warehouse(self.spark, raw, f"{self.root}/{name}", namespace=f"{name}_")
        version = max(self.versions(), default=0) + 1
        self._switch(version, name)
        return version

    def roll_back(self, version: int) -> None:
        """Make an earlier version the current one, all models at once."""
        self._switch(version, self.versions()[version])

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A model as it is in a version, the current one by default.

        To read several models of one state, take ``current()`` once and pass it.
        """
        folder = f"{self.root}/{self.versions()[version or self.current()]}"
        return self._model(MODEL_BY_NAME[name], folder)

    def _model(self, model: ModelSpec, folder: str) -> DataFrame:
        if model.kind == TABLE:
            return self.spark.read.parquet(f"{folder}/{model.layer}/{model.name}")
        return self.spark.sql(view_texts(folder)[model.name])

    def contents(self) -> DataFrame:
        """Rows and the total of all numbers of each model in each version, to compare versions by."""
        current = self.current()
        parts = []
        for version, folder in self.versions().items():
            for m in MODELS:
                table = self._model(m, f"{self.root}/{folder}")
                parts.append(table.agg(F.count(F.lit(1)).alias("row_count"), numeric_total(table).alias("numeric_total")).select(
                    F.lit(version).cast("long").alias("version"), F.lit(m.layer).alias("layer"), F.lit(m.name).alias("object_name"),
                    "row_count", "numeric_total", F.lit(version == current).alias("is_current"),
                ))
        return reduce(DataFrame.unionAll, parts)


def numeric_total(table: DataFrame) -> Column:
    """Sum of all values in the table's long and double columns; null if it has none."""
    sums = [F.sum(F.col(name).cast("double")) for name, kind in table.dtypes if kind in ("bigint", "double")]
    if not sums:
        return F.lit(None).cast("double")
    some = reduce(lambda x, y: x | y, [s.isNotNull() for s in sums])
    return F.when(some, reduce(lambda x, y: x + y, [F.coalesce(s, F.lit(0.0)) for s in sums]))
