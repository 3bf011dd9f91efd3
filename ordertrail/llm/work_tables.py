"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordertrail.session import fresh_path, shared_dir

# For each open :func:`noted_tables`, the folders written since.
_notes: list[list[str]] = []


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = fresh_path(f"{shared_dir(table.sparkSession)}/work", name)
    for paths in _notes:
        paths.append(path)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """The folders that :func:`stored` writes inside this block, in order."""
    paths: list[str] = []
    _notes.append(paths)
    try:
        yield paths
    finally:
        _notes.pop()


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that :func:`stored` has written in this run, once nothing reads them any more."""
    jvm = spark.sparkContext._jvm
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
