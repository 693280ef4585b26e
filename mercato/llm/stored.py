"""Intermediate tables of the text operators, kept where every executor can read them."""

from __future__ import annotations

import atexit
import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercato.session import fresh_dir


_folders: list[str] = []  # made by this process and not yet removed


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made, through Spark's own file systems."""
    with contextlib.suppress(Exception):  # the session may have ended, its files with it
        jvm = spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write a table to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that read the
    table, not those that made it.  The folder goes when the process ends.
    """
    spark = table.sparkSession
    path = fresh_dir(spark, label)
    table.write.parquet(path)
    _folders.append(path)
    atexit.register(remove_folder, spark, path)
    return spark.read.schema(table.schema).parquet(path)


def stored_result(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store what ``build`` returns, and remove the intermediate tables that it stored on the way."""
    before = len(_folders)
    result = stored(build(), label)
    for path in _folders[before:-1]:
        remove_folder(result.sparkSession, path)
    del _folders[before:-1]
    return result
