"""Tables whose rows lie in buckets of a key, changed by whole batches.

A batch writes new files only for the buckets it touches; all others keep
theirs.  Which files make up a table is listed in one record per batch, and
that record is written last.  Readers see either all tables as they were
before a batch or all as they are after it, whenever the batch stopped, and
a batch that is delivered again is recognised.

Different tables may be written by several threads at a time; Spark then
shares its cores between them.

Nothing is ever overwritten.  Files that newer records no longer list can be
removed by the owner of the folder once no reader uses them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
RECORD = "number long, batch_id string, tables string"
# A bucket of this many files is rewritten as one when the next batch touches it.
MOST_PARTS = 16


class BucketedTables:
    """A folder of bucketed tables; ``buckets`` counts only when the folder is new."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self._new_buckets = buckets
        self.reload()

    def reload(self) -> None:
        """Forget uncommitted changes and take up the latest committed state."""
        try:
            records = self.spark.read.schema(RECORD).parquet(f"{self.root}/commits/*")
            self.applied = {r["batch_id"] for r in records.select("batch_id").collect()}
            last = records.orderBy(F.desc("number")).first()
        except AnalysisException:  # nothing committed yet
            self.applied, last = set(), None
        state = json.loads(last["tables"]) if last else {"buckets": self._new_buckets, "tables": {}}
        self.buckets, self._tables = state["buckets"], state["tables"]
        self._number = last["number"] + 1 if last else 0

    def commit(self, batch_id: str | None) -> None:
        """Make all changes since the last record visible at once."""
        state = json.dumps({"buckets": self.buckets, "tables": self._tables})
        record = self.spark.createDataFrame([(self._number, batch_id, state)], RECORD)
        record.coalesce(1).write.parquet(f"{self.root}/commits/{self._number:08d}-{uuid.uuid4().hex}")
        self.reload()

    def bucket_of(self, *key: str | Column) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")

    def files(self, name: str) -> dict[int, list[str]]:
        """The folders that make up each bucket of a table."""
        parts = self._tables[name]["parts"] if name in self._tables else {}
        return {int(b): [f"{self.root}/{name}/{part}/{BUCKET}={b}" for part in of_b] for b, of_b in parts.items()}

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table, or only some of its buckets."""
        schema = T.StructType.fromJson(self._tables[name]["schema"])
        files = self.files(name)
        chosen = files if buckets is None else [b for b in buckets if b in files]
        paths = [path for b in chosen for path in files[b]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def matching(self, name: str, keys: DataFrame, key: str) -> DataFrame:
        """The rows of a table bucketed by ``key`` that hold one of the keys; reads only their buckets."""
        return self.read(name, self._buckets_in(keys.select(self.bucket_of(key).alias(BUCKET)))).join(keys, key, "left_semi")

    @staticmethod
    def _buckets_in(rows: DataFrame) -> list[int]:
        return [r[BUCKET] for r in rows.select(BUCKET).distinct().collect()]  # at most the number of buckets

    def _put(self, name: str, rows: DataFrame, bucket: Column | None) -> tuple[str, list[int]]:
        part = f"{self._number:08d}-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{part}"
        # Spark joins small buckets and splits large ones between tasks.
        dealt = rows.withColumn(BUCKET, F.lit(0)) if bucket is None else rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
        dealt.write.partitionBy(BUCKET).parquet(path, compression="zstd")
        self._tables.setdefault(name, {"parts": {}, "schema": json.loads(rows.schema.json())})
        return part, self._buckets_in(self.spark.read.schema(f"{BUCKET} int").parquet(path))

    def append(self, name: str, rows: DataFrame, *key: str) -> DataFrame:
        """Add rows; returns them as stored."""
        return self.merge(name, rows, self.bucket_of(*key))

    def replace(self, name: str, rows: DataFrame, bucket: Column | None = None, touched: Iterable[int] | None = None) -> DataFrame:
        """Put rows in place of all rows, or of all rows of the touched buckets."""
        if touched is None:
            self._tables.pop(name, None)
        part, written = self._put(name, rows, bucket)
        parts = self._tables[name]["parts"]
        for b in touched or ():
            parts.pop(str(b), None)
        parts.update({str(b): [part] for b in written})
        return self.read(name)

    def merge(self, name: str, rows: DataFrame, bucket: Column, outdated: DataFrame | None = None, key: str | list[str] = "") -> DataFrame:
        """Add rows and drop the earlier ones whose key is outdated; returns the added rows as stored.

        The new rows of a key lie in the bucket of its earlier rows.  A bucket
        without outdated rows only gets a file more.
        """
        part, written = self._put(name, rows, bucket)
        parts = self._tables[name]["parts"]
        files = self.files(name)
        crowded = {b for b in written if len(files.get(b, [])) >= MOST_PARTS}
        earlier = self.read(name, written) if any(b in files for b in written) else None
        rewritten = crowded
        if earlier is not None and outdated is not None:
            rewritten = crowded | set(self._buckets_in(earlier.join(outdated, key, "left_semi").select(bucket.alias(BUCKET))))
        if rewritten:
            kept = self.read(name, rewritten)
            if outdated is not None:
                kept = kept.join(outdated, key, "left_anti")
            rest, with_rest = self._put(name, kept, bucket)
            parts.update({str(b): [rest] if b in with_rest else [] for b in rewritten})
        for b in written:
            parts.setdefault(str(b), []).append(part)
        schema = T.StructType.fromJson(self._tables[name]["schema"])
        added = [f"{self.root}/{name}/{part}/{BUCKET}={b}" for b in written]
        return self.spark.read.schema(schema).parquet(*added) if added else self.spark.createDataFrame([], schema)
