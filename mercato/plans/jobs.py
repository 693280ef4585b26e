"""Warehouse jobs: ingest, load, export and refresh.

A warehouse is a folder (on the cluster's shared file system) holding

* ``staged/<table>``: the nine staged tables,
* ``<layer>/<model>``: the 19 stored models, one folder per model,
* ``_manifests/<layer>.<object>``: one small Parquet record per object with
  its status, the fingerprint of the inputs it was built from and its row
  count.  A staged table's inputs are the raw files; a model's inputs are the
  staged tables and the stored models before it, as they were when it was
  built.

Every object is written in three steps: its manifest is set to
``building``, the data is replaced, then the manifest is set to ``done``.
A stop at any point therefore leaves either a ``done`` manifest over
complete data, or a manifest that is not ``done``.  A resumed run keeps an
object only when its manifest is ``done``, carries the current input
fingerprint and matches the stored row count; everything else is rebuilt by
replacing it, never by appending.  Upper layers read the stored lower
tables, so each model is computed once and long lineages are cut.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.views import publish_views
from mercato.plans.warehouse import LAYERS, MODELS, TABLE, VIEW, Marketplace, ModelSpec
from mercato.session import fresh_dir, together, use_utc
from mercato.sources import cleaning, sinks
from mercato.sources.contracts import CONTRACTS, RAW_TABLES, Contract
from mercato.sources.raw import RawFolder
from mercato.sources.validation import (
    ContractViolation,
    check_sources,
)

# Bumped whenever a model's definition changes, so stored objects built by an
# older definition count as stale.
MODEL_VERSION = "1"

# Objects that are stored side by side.  One that waits for its last tasks leaves
# no cores idle, and few enough run at a time to share an executor's memory.
SIDE_BY_SIDE = 4

STAGED = "staged"
BUILDING = "building"
DONE = "done"

REPORT_SCHEMA = "layer string, object_name string, kind string, row_count bigint"
MANIFEST_SCHEMA = (
    "object_name string, status string, fingerprint string, row_count bigint, written_at string"
)


class MissingLayer(RuntimeError):
    """Raised when a refresh needs a lower-layer object that is not stored."""


def input_fingerprint(raw: Mapping[str, DataFrame], names: Iterable[str] = RAW_TABLES) -> str:
    """Fingerprint of the raw input files: path, size and modification time.

    Computed by one Spark job over the file metadata columns of every source,
    so it needs no file-system client on the driver.
    """
    parts = []
    for name in names:
        meta = raw[name].select(
            F.lit(name).alias("t"),
            F.col("_metadata.file_path").alias("p"),
            F.col("_metadata.file_size").alias("s"),
            F.col("_metadata.file_modification_time").cast("long").alias("m"),
        )
        parts.append(meta.distinct())
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("t", "p", "s", "m").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"v{MODEL_VERSION}-{row['n']}-{row['h']}"


def derived_fingerprint(name: str, inputs: Mapping[str, str]) -> str:
    """Fingerprint of a model from the fingerprints of the stored objects it may read."""
    text = json.dumps([MODEL_VERSION, name, sorted(inputs.items())])
    return hashlib.sha256(text.encode()).hexdigest()


class Warehouse:
    """Paths, manifests and catalog registration of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = namespace_prefix
        self._catalog = Lock()

    # Paths ---------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def manifest_path(self, layer: str, name: str) -> str:
        return f"{self.root}/_manifests/{layer}.{name}"

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    # Manifests -----------------------------------------------------------
    def manifest(self, layer: str, name: str):
        try:
            return self.spark.read.parquet(self.manifest_path(layer, name)).first()
        except AnalysisException:
            return None

    def write_manifest(self, layer: str, name: str, status: str, fingerprint: str, rows: int | None):
        record = [(f"{layer}.{name}", status, fingerprint, rows, _dt.datetime.now(_dt.UTC).isoformat())]
        self.spark.createDataFrame(record, MANIFEST_SCHEMA).coalesce(1).write.mode(
            "overwrite"
        ).parquet(self.manifest_path(layer, name))

    def stored_rows(self, layer: str, name: str) -> int | None:
        try:
            return self.spark.read.parquet(self.path(layer, name)).count()
        except AnalysisException:
            return None

    def is_complete(self, layer: str, name: str) -> bool:
        m = self.manifest(layer, name)
        return m is not None and m["status"] == DONE and self.stored_rows(layer, name) == m["row_count"]

    def is_current(self, layer: str, name: str, fingerprint: str) -> bool:
        m = self.manifest(layer, name)
        return (
            m is not None
            and m["status"] == DONE
            and m["fingerprint"] == fingerprint
            and self.stored_rows(layer, name) == m["row_count"]
        )

    # Writes --------------------------------------------------------------
    def replace(self, layer: str, name: str, df: DataFrame, fingerprint: str) -> int:
        """Replace one stored object; returns its row count."""
        self.write_manifest(layer, name, BUILDING, fingerprint, None)
        df.write.mode("overwrite").parquet(self.path(layer, name), compression="zstd")
        rows = self.stored_rows(layer, name)
        self.write_manifest(layer, name, DONE, fingerprint, rows)
        self.register(layer, name)
        return rows

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def register(self, layer: str, name: str) -> None:
        """Expose a stored object as ``<layer>.<name>`` in the session catalog."""
        db = self.database(layer)
        with self._catalog:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}'")
            self.spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
            self.spark.sql(
                f"CREATE TABLE {db}.{name} USING parquet LOCATION '{self.path(layer, name)}'"
            )


def _report(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), REPORT_SCHEMA)


def _ingest(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    wh: Warehouse,
    fingerprint: str,
    *,
    resume: bool,
) -> tuple[cleaning.Staged, list[tuple[str, int]]]:
    """Validate all sources, then replace the staged tables that need it."""
    todo: list[Contract] = [
        c for c in CONTRACTS if not (resume and wh.is_current(STAGED, c.staged_table, fingerprint))
    ]
    if todo:
        # One action checks every source before anything is replaced.  Tables that
        # are kept come from these same files, which were checked before they were staged.
        check_sources(raw, todo)
    staged = cleaning.stage_sources(raw)
    tables = {c.staged_table: staged.table(c.staged_table) for c in todo}
    together(*[lambda name=name, df=df: wh.replace(STAGED, name, df, fingerprint) for name, df in tables.items()], most=SIDE_BY_SIDE)
    counts = []
    for c in CONTRACTS:
        m = wh.manifest(STAGED, c.staged_table)
        counts.append((c.staged_table, m["row_count"]))
    return _stored_staged(wh), counts


def _stored_staged(wh: Warehouse) -> cleaning.Staged:
    return cleaning.staged_from_tables({c.staged_table: wh.read(STAGED, c.staged_table) for c in CONTRACTS})


def ingest_into(
    spark: SparkSession, raw: Mapping[str, DataFrame], warehouse_dir: str, *, resume: bool = False
) -> DataFrame:
    """Validate and stage the nine sources into ``warehouse_dir``; one row per staged table."""
    use_utc(spark)
    wh = Warehouse(spark, warehouse_dir)
    _, counts = _ingest(spark, raw, wh, input_fingerprint(raw), resume=resume)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def ingest_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the raw sources of ``source_dir`` and write the nine staged tables.

    Writes into a new warehouse folder under the session's checkpoint root.
    """
    return ingest_into(spark, RawFolder(spark, source_dir), fresh_dir(spark, "warehouse"))


def _needed_lower(layers: Sequence[str]) -> list[ModelSpec]:
    rebuilt = set(layers)
    top = max(LAYERS.index(layer) for layer in rebuilt)
    return [
        m for m in MODELS if m.kind == TABLE and m.layer not in rebuilt and LAYERS.index(m.layer) < top
    ]


def build_warehouse(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    warehouse_dir: str,
    *,
    layers: Sequence[str] = LAYERS,
    resume: bool = False,
    namespace: str = "",
    views: bool = True,
) -> DataFrame:
    """Rebuild the named layers in dependency order.

    A refresh of all four layers ingests the raw sources first.  A refresh of
    some layers reads the staged tables and the other layers as stored, and
    changes nothing outside the layers it names.
    Tables are stored under the warehouse folder and registered as
    ``<layer>.<model>``, and so are the views, for all sessions of the catalog.
    ``namespace`` goes before the layer's name and keeps several warehouses of
    one catalog apart.  With ``resume``, objects that are complete and built from
    the current inputs are kept.  Without ``views``, only tables are stored, for
    callers that publish and read the views themselves.  Returns one row per rebuilt model:
    ``layer, object_name, kind, row_count``.
    """
    use_utc(spark)
    layers = [layer for layer in LAYERS if layer in set(layers)]
    if not layers:
        raise ValueError("name at least one of the layers core, rollup, kpi, bi")
    wh = Warehouse(spark, warehouse_dir, namespace)
    ingest = layers == list(LAYERS)

    lower_specs = _needed_lower(layers)
    missing = [f"{m.layer}.{m.name}" for m in lower_specs if not wh.is_complete(m.layer, m.name)]
    if not ingest:
        missing += [f"{STAGED}.{c.staged_table}" for c in CONTRACTS if not wh.is_complete(STAGED, c.staged_table)]
    if missing:
        raise MissingLayer(f"stored lower-layer objects are missing or incomplete: {', '.join(missing)}")

    if ingest:
        staged, _ = _ingest(spark, raw, wh, input_fingerprint(raw), resume=resume)
    else:
        staged = _stored_staged(wh)
    stored: dict[str, DataFrame] = {m.name: wh.read(m.layer, m.name) for m in lower_specs}
    inputs = {f"{STAGED}.{c.staged_table}": wh.manifest(STAGED, c.staged_table)["fingerprint"] for c in CONTRACTS}
    inputs |= {f"{m.layer}.{m.name}": wh.manifest(m.layer, m.name)["fingerprint"] for m in lower_specs}

    report = []
    for layer in layers:
        specs = [m for m in MODELS if m.layer == layer and m.kind == TABLE]
        fingerprints = {}
        for spec in specs:
            fingerprints[spec.name] = inputs[f"{layer}.{spec.name}"] = derived_fingerprint(spec.name, inputs)
        # Models of one layer are planned from the layers below, so none waits for another.
        market = Marketplace(spark, staged, lower=stored)

        def store(name: str, df: DataFrame | None, layer: str = layer, fingerprints: dict[str, str] = fingerprints) -> int:
            if df is not None:
                return wh.replace(layer, name, df, fingerprints[name])
            wh.register(layer, name)
            return wh.manifest(layer, name)["row_count"]

        kept = {m.name for m in specs if resume and wh.is_current(layer, m.name, fingerprints[m.name])}
        models = {m.name: None if m.name in kept else market.model(m.name) for m in specs}
        rows = together(*[lambda name=name, df=df: store(name, df) for name, df in models.items()], most=SIDE_BY_SIDE)
        stored |= {m.name: wh.read(layer, m.name) for m in specs}
        report += [(layer, m.name, TABLE, n) for m, n in zip(specs, rows, strict=True)]

    published = publish_views(spark, wh.root, namespace, layers) if views else []
    counts = together(*[lambda view=view: spark.table(f"{wh.database(view[0])}.{view[1]}").count() for view in published], most=SIDE_BY_SIDE)
    report += [(layer, name, VIEW, n) for (layer, name), n in zip(published, counts, strict=True)]
    return _report(spark, report)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the raw sources and rebuild all four layers in a new warehouse folder."""
    return build_warehouse(spark, RawFolder(spark, source_dir), fresh_dir(spark, "warehouse"))


def publish_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a warehouse from ``source_dir``, publish its views and read them back from another session.

    Returns one row per view: ``layer, view_name, row_count, header``.
    """
    root = fresh_dir(spark, "warehouse")
    build_warehouse(spark, RawFolder(spark, source_dir), root, views=False)
    reader = spark.newSession()
    use_utc(reader)
    views = {view: reader.table(".".join(view)) for view in publish_views(spark, root)}
    counts = together(*[view.count for view in views.values()], most=SIDE_BY_SIDE)
    report = [(*name, n, ",".join(view.columns)) for (name, view), n in zip(views.items(), counts, strict=True)]
    return spark.createDataFrame(report, "layer string, view_name string, row_count bigint, header string")


def refresh_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the core, rollup, kpi and bi layers (all four by default) in a new warehouse folder."""
    return build_warehouse(
        spark, RawFolder(spark, source_dir), fresh_dir(spark, "warehouse"), layers=LAYERS
    )


def load_staged(spark: SparkSession, staged: cleaning.Staged, warehouse_dir: str, database: str = STAGED) -> DataFrame:
    """Validate staged tables and replace typed catalog tables in ``database``.

    Returns one row per column: ``table_name, column_name, data_type, nullable``
    as the catalog records them (nullability from the ``required`` comment).
    """
    wh = Warehouse(spark, warehouse_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{wh.root}/catalog_{database}'")
    checks = []
    for c in CONTRACTS:
        df = staged.table(c.staged_table)
        required = [col.staged for col in c.columns if not col.nullable]
        checks.append(
            df.agg(*[F.count_if(F.col(r).isNull()).alias(r) for r in required]).select(
                F.lit(c.staged_table).alias("table_name"),
                F.to_json(F.struct(*[F.col(r) for r in required])).alias("nulls"),
            )
        )
    union = checks[0]
    for ch in checks[1:]:
        union = union.unionByName(ch)
    for row in union.collect():
        bad = {k: v for k, v in json.loads(row["nulls"]).items() if v}
        if bad:
            raise ContractViolation(f"staged {row['table_name']}: nulls in required columns {bad}")

    out = []
    for c in CONTRACTS:
        location = f"{wh.root}/catalog_{database}/{c.staged_table}"
        name = sinks.create_typed_table(spark, database, c, location)
        staged.table(c.staged_table).select(*c.staged_names).write.insertInto(name, overwrite=True)
        for col in spark.catalog.listColumns(name):
            out.append(
                (c.staged_table, col.name, col.dataType, (col.description or "") != sinks.REQUIRED_COMMENT)
            )
    return spark.createDataFrame(out, "table_name string, column_name string, data_type string, nullable boolean")


def load_staged_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw sources and load them as typed tables of the ``staged`` namespace."""
    use_utc(spark)
    raw = RawFolder(spark, source_dir)
    check_sources(raw)
    return load_staged(spark, cleaning.stage_sources(raw), fresh_dir(spark, "warehouse"))


def load_inferred(spark: SparkSession, df: DataFrame, database: str, name: str, location: str) -> DataFrame:
    """Replace a catalog table whose column types are guessed from the values."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    typed = sinks.apply_inferred_types(as_text, sinks.infer_column_types(as_text))
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    typed.write.mode("overwrite").option("path", location).saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def load_inferred_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw geolocation readings with inferred column types into ``staged.geolocation_inferred``."""
    use_utc(spark)
    raw = RawFolder(spark, source_dir)
    location = f"{fresh_dir(spark, 'warehouse')}/inferred/geolocation"
    return load_inferred(spark, raw["geolocation"], STAGED, "geolocation_inferred", location)


def export_csv(spark: SparkSession, staged: cleaning.Staged, out_dir: str) -> DataFrame:
    """Write each staged table as a folder of headed CSV files and read it back.

    Returns ``table_name, row_count, header``; the count is of the rows read
    back with the staged types, so it also proves the round trip.
    """
    out = []
    for c in CONTRACTS:
        path = f"{out_dir.rstrip('/')}/{c.staged_table}"
        sinks.write_csv(staged.table(c.staged_table), path)
        back = sinks.read_csv(spark, path, c.staged_schema())
        out.append((c.staged_table, back.count(), ",".join(c.staged_names)))
    return spark.createDataFrame(out, "table_name string, row_count bigint, header string")


def export_processed_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the staged tables of ``source_dir`` as CSV folders under a new output folder."""
    use_utc(spark)
    staged = cleaning.stage_sources(RawFolder(spark, source_dir))
    return export_csv(spark, staged, fresh_dir(spark, "processed-csv"))
