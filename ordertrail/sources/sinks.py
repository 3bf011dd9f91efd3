"""Publishing result tables.

A table is published by writing its rows under a new, never-reused version
folder and then pointing the catalog entry at that folder. Files of a
version are never rewritten, so a reader that resolved the table before the
switch keeps reading a complete old version, and one that resolves it after
reads the complete new one: readers never see a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def version_path(root: str, name: str) -> str:
    """A fresh folder for the next version of table ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{name}/v-{stamp}-{uuid.uuid4().hex[:12]}"


def define_table(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Make catalog entry ``name`` stand for the rows of an SQL query; return the table."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make catalog entry ``name`` read the files at ``path``; return the table.

    The entry is a view over the folder, so columns, partitions and location
    are replaced together, in one step.
    """
    return define_table(spark, name, f"SELECT * FROM parquet.`{path}`")


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` below ``root`` and switch to it.

    Replaces any previous version in one catalog update. Returns the
    published table, read back from storage.
    """
    spark = df.sparkSession
    path = version_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by and spark.read.schema(df.schema).parquet(path).isEmpty():
        # Without rows there are no partitions, and no file that tells the columns.
        path = version_path(root, name)
        spark.createDataFrame([], df.schema).write.parquet(path)
    return point_table(spark, name, path)
