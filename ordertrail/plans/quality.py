"""Jobs for profiling and data-quality checks of the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import quality
from ordertrail.session import table_root
from ordertrail.sources.sinks import publish_table
from ordertrail.sources.tables import order_lines, product_catalog

KEYED_TABLE = "keyed_order_lines"


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row overview of the order lines."""
    return quality.dataset_overview(order_lines(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and null count of each column."""
    return quality.column_profile(order_lines(spark, tables_dir))


def return_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines flagged above zero, with the suspect value 75 marked."""
    return quality.return_flag_audit(order_lines(spark, tables_dir))


def multi_item_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that span more than one line."""
    return quality.multi_item_orders(order_lines(spark, tables_dir))


def repeated_order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and product pairs on more than two lines."""
    return quality.repeated_order_products(order_lines(spark, tables_dir))


def later_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line numbers after the first within each order."""
    return quality.later_order_rows(order_lines(spark, tables_dir))


def dedup_first_per_order_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest line of each order and product pair."""
    return quality.dedup_first_per_order_product(order_lines(spark, tables_dir))


def keyed_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Number every line 1..n and publish the keyed table."""
    keyed = quality.keyed_lines(order_lines(spark, tables_dir))
    return publish_table(keyed, root or table_root(spark), KEYED_TABLE)


def unknown_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids the catalog does not know."""
    return quality.unknown_product_lines(order_lines(spark, tables_dir), product_catalog(spark, tables_dir))


def catalog_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose category differs from the catalog's."""
    return quality.catalog_category_conflicts(order_lines(spark, tables_dir), product_catalog(spark, tables_dir))
