"""Jobs for the category, basket, geography and return reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import baskets, catalog_reports, cleaning, products, spellings
from ordertrail.session import table_root
from ordertrail.sources.sinks import publish_table
from ordertrail.sources.tables import order_lines, product_catalog

SPELLINGS_TABLE = "unified_spellings"


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category performance of valid lines."""
    return products.category_performance(order_lines(spark, tables_dir))


def category_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders and lines per category."""
    return products.category_order_counts(order_lines(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category figures of the cleaned lines (the category chart)."""
    return products.category_summary(cleaning.clean_lines(order_lines(spark, tables_dir)))


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category pairs bought in the same order."""
    return products.category_affinity(order_lines(spark, tables_dir))


def payment_geo_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance per payment method, state and city."""
    return products.payment_geo_performance(order_lines(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cities with the most cleaned revenue."""
    return products.top_cities(cleaning.clean_lines(order_lines(spark, tables_dir)))


def return_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns, revenue lost and a quality rating per category."""
    return products.return_quality(order_lines(spark, tables_dir))


def city_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and customers per city and category of valid lines."""
    return products.city_category_revenue(order_lines(spark, tables_dir))


def unify_spellings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The order lines with one spelling for each category, payment method, city and state; publishes the mapping."""
    lines = order_lines(spark, tables_dir)
    mapping = publish_table(spellings.spelling_map(lines), root or table_root(spark), SPELLINGS_TABLE)
    return spellings.unify_spellings(lines, mapping)


def bought_together_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return baskets.bought_together_products(order_lines(spark, tables_dir), product_catalog(spark, tables_dir))


def catalog_sales_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, realised price and revenue rank of every catalog product."""
    return catalog_reports.catalog_sales_review(order_lines(spark, tables_dir), product_catalog(spark, tables_dir))


def product_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The return rate to expect of each sold product."""
    return catalog_reports.product_quality_score(order_lines(spark, tables_dir), product_catalog(spark, tables_dir))
