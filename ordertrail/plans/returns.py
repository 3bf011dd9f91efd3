"""Jobs for the reports on what moves returns: discount depth, delivery time and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import returns
from ordertrail.sources.tables import order_lines, product_catalog


def discount_band_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and return rate per discount band of valid lines."""
    return returns.discount_band_performance(order_lines(spark, tables_dir))


def delivery_time_return_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate per whole delivery day of valid lines."""
    return returns.delivery_time_return_link(order_lines(spark, tables_dir))


def payment_return_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate per payment method and order month of valid lines."""
    return returns.payment_return_rate_by_month(order_lines(spark, tables_dir))


def state_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median delivery days and return rate per state of valid lines."""
    return returns.state_delivery_performance(order_lines(spark, tables_dir))


def category_month_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate per category and order month of valid lines."""
    return returns.category_month_return_rate(order_lines(spark, tables_dir))


def product_return_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose return rate is well above their category's."""
    return returns.product_return_hotspots(order_lines(spark, tables_dir), product_catalog(spark, tables_dir))
