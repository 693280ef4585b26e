"""Sinks: CSV export, typed catalog tables and tables with inferred types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.contracts import SPARK_TYPES, TIMESTAMP_PATTERN, Contract

# Read-side marker for an unquoted empty field.  Writers emit NULL as an empty
# unquoted field and the empty string as "", so reading with this marker keeps
# the two apart; the NUL character does not occur in the text columns.
CSV_NULL_MARKER = "\u0000"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_PATTERN,
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_PATTERN,
    "mode": "FAILFAST",
}

REQUIRED_COMMENT = "required"


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headed CSV parts; quotes doubled, text kept as is."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, check_header: bool = True) -> DataFrame:
    """Read headed CSV parts; quoted line breaks stay inside their field.

    Without a schema every column is read as text and named by the first
    file's header.  With one, a file whose header differs fails the job unless
    ``check_header`` is off.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", str(not check_header).lower())
    return reader.csv(path)


def check_supported_types(contract: Contract) -> None:
    for col in contract.columns:
        if col.dtype not in SPARK_TYPES:
            raise TypeError(
                f"{contract.staged_table}.{col.staged}: type {col.dtype!r} cannot be stored"
            )


def create_typed_table(
    spark: SparkSession, database: str, contract: Contract, location: str
) -> str:
    """Replace a catalog table whose columns carry the contract types.

    Required columns are declared NOT NULL and commented ``required``; the
    Parquet tables of the session catalog report every column as nullable,
    so the comment keeps the contract visible in the catalog.
    """
    check_supported_types(contract)
    name = f"{database}.{contract.staged_table}"
    cols = ", ".join(
        f"`{c.staged}` {c.dtype.upper()}"
        + ("" if c.nullable else f" NOT NULL COMMENT '{REQUIRED_COMMENT}'")
        for c in contract.columns
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")
    return name


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Guess a type for each text column from its values, in one aggregate pass.

    A column becomes bigint when every value is a whole number whose text
    round-trips exactly, then double (zero-padded codes such as zip prefixes
    stay text), then timestamp (``yyyy-MM-dd HH:mm:ss``), then boolean; otherwise
    it stays text.  Columns that are not text keep their type.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return {}

    def all_parse(c: str, parsed: Column) -> Column:
        return F.coalesce(F.bool_and(F.col(c).isNull() | parsed), F.lit(True))

    checks = []
    for c in text_cols:
        v = F.col(c)
        as_long = v.try_cast("long")
        checks += [
            all_parse(c, as_long.isNotNull() & (as_long.cast("string") == v)).alias(f"{c}\u0001bigint"),
            all_parse(c, v.try_cast("double").isNotNull() & ~v.rlike("^[+-]?0[0-9]")).alias(
                f"{c}\u0001double"
            ),
            all_parse(c, F.try_to_timestamp(v, F.lit(TIMESTAMP_PATTERN)).isNotNull()).alias(
                f"{c}\u0001timestamp"
            ),
            all_parse(c, F.lower(v).isin("true", "false")).alias(f"{c}\u0001boolean"),
            F.count(v).alias(f"{c}\u0001values"),
        ]
    row = df.agg(*checks).first()
    types = {}
    for c in text_cols:
        if not row[f"{c}\u0001values"]:
            types[c] = "string"
            continue
        for t in ("bigint", "double", "timestamp", "boolean"):
            if row[f"{c}\u0001{t}"]:
                types[c] = t
                break
        else:
            types[c] = "string"
    return types


def apply_inferred_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        t = types.get(f.name)
        if t is None or t == "string":
            cols.append(F.col(f.name))
        elif t == "timestamp":
            cols.append(F.to_timestamp(F.col(f.name), TIMESTAMP_PATTERN).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(t).alias(f.name))
    return df.select(*cols)
