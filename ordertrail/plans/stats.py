"""Jobs for the statistics of the cleaned order lines (the exploration report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import cleaning, stats, trends
from ordertrail.sources.tables import order_lines


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_lines(order_lines(spark, tables_dir))


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.complete_distinct_lines(order_lines(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of the numeric columns."""
    return stats.describe_numeric(_clean(spark, tables_dir))


def numeric_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness and kurtosis of the numeric columns."""
    return stats.numeric_moments(_clean(spark, tables_dir))


def categorical_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each text dimension."""
    return stats.categorical_cardinality(_distinct(spark, tables_dir))


def revenue_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each numeric column with revenue."""
    return stats.revenue_correlation(_clean(spark, tables_dir))


def numeric_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histograms of the numeric columns."""
    return stats.numeric_histograms(_clean(spark, tables_dir))


def category_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines per category."""
    return stats.category_line_counts(_distinct(spark, tables_dir))


def payment_method_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines and share per payment method."""
    return stats.payment_method_share(_distinct(spark, tables_dir))


def delivery_time_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines per delivery time."""
    return stats.delivery_time_distribution(_distinct(spark, tables_dir))


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and lines of the cleaned lines."""
    return trends.monthly_volume(_clean(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the cleaned lines."""
    return trends.kpi_summary(_clean(spark, tables_dir))
