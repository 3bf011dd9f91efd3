"""Readers for the order tables stored as Parquet.

Each reader returns a lazy DataFrame; Catalyst prunes unused columns and
pushes filters into the Parquet scan, so reports read only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
ORDER_FEED = "order_feed"
PRODUCT_CATALOG = "product_catalog"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines: one row per exported line, no natural key."""
    return read_table(spark, tables_dir, ORDER_LINES)


def order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed text lines with their file, line number and landing time."""
    return read_table(spark, tables_dir, ORDER_FEED)


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product, with its canonical category."""
    return read_table(spark, tables_dir, PRODUCT_CATALOG)
