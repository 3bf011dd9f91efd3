"""Jobs for the revenue-over-time reports: read the order lines, run the operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import forecasts, revenue_drivers, trends
from ordertrail.session import table_root
from ordertrail.sources.sinks import publish_table
from ordertrail.sources.tables import order_lines

REVENUE_AHEAD_TABLE = "revenue_ahead"
SEASON_TABLE = "revenue_seasons"


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue trend of valid lines with growth and a 3-month mean."""
    return trends.monthly_revenue_trend(order_lines(spark, tables_dir))


def monthly_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distinct customers, orders and sum of unit prices (``Jan-22`` labels)."""
    return trends.monthly_sales_summary(order_lines(spark, tables_dir))


def monthly_price_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sum of unit prices labelled by month name."""
    return trends.monthly_price_revenue(order_lines(spark, tables_dir))


def monthly_price_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth of the monthly sum of unit prices."""
    return trends.monthly_price_growth(order_lines(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in revenue, split by what customers did."""
    return revenue_drivers.revenue_change_drivers(order_lines(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Revenue to expect of each category, beside the actual one; publishes the months after the data and the seasons."""
    lines, root = order_lines(spark, tables_dir), root or table_root(spark)
    ahead = forecasts.revenue_forecast(lines, forecasts.last_month_end(lines) or forecasts.AS_OF)
    publish_table(ahead.drop("actual_revenue"), root, REVENUE_AHEAD_TABLE)
    publish_table(forecasts.seasonal_pattern(lines), root, SEASON_TABLE)
    return forecasts.revenue_forecast(lines)
