"""Jobs for the approximate dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import approx
from ordertrail.sources.tables import order_lines


def approx_monthly_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return approx.approx_monthly_unique_customers(order_lines(spark, tables_dir))


def approx_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated price quartiles and median."""
    return approx.approx_price_quartiles(order_lines(spark, tables_dir))
