"""Jobs for the cleaning steps and the cleaned-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import cleaning
from ordertrail.session import table_root
from ordertrail.sources.sinks import publish_table
from ordertrail.sources.tables import order_lines

CLEAN_TABLE = "clean_order_lines"
REPORT_TABLE = "cleaning_report"


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order lines with their discounted revenue."""
    return cleaning.add_revenue(order_lines(spark, tables_dir))


def price_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with missing prices set to the exact median price."""
    return cleaning.fill_price_median(order_lines(spark, tables_dir))


def price_iqr_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with prices capped at the upper interquartile fence."""
    return cleaning.cap_price_iqr(order_lines(spark, tables_dir))


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with no missing value."""
    return cleaning.drop_incomplete(order_lines(spark, tables_dir))


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines."""
    return cleaning.distinct_lines(order_lines(spark, tables_dir))


def publish_clean(spark: SparkSession, tables_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean the order lines, publish them and the cleaning report; return both tables."""
    root = root or table_root(spark)
    result = cleaning.clean(order_lines(spark, tables_dir))
    lines = publish_table(result.lines, root, CLEAN_TABLE)
    report = publish_table(result.report(), root, REPORT_TABLE)
    return lines, report


def clean_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the cleaned lines (with the cleaning report beside them); return the lines."""
    return publish_clean(spark, tables_dir, root)[0]


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row describing what cleaning changed."""
    return cleaning.clean(order_lines(spark, tables_dir)).report()
