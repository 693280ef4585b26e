"""Raw sources as delivered to a landing folder, one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.contracts import RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table; the scan prunes columns and pushes filters into Parquet."""
    return spark.read.parquet(table_path(folder, name))


class RawFolder(Mapping[str, DataFrame]):
    """Raw tables of a landing folder, opened only when first used."""

    def __init__(self, spark: SparkSession, folder: str, names: tuple[str, ...] = RAW_TABLES):
        self.spark = spark
        self.folder = folder
        self._names = names
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
