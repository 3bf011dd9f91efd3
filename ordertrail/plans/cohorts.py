"""Jobs for the cohort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import cleaning, cohorts
from ordertrail.sources.tables import order_lines


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per cohort month and offset."""
    return cohorts.cohort_activity(order_lines(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month cohort retention of valid lines."""
    return cohorts.cohort_retention(order_lines(spark, tables_dir))


def cohort_retention_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention with integer percentages, all offsets."""
    return cohorts.cohort_retention_indexed(order_lines(spark, tables_dir))


def cohort_retention_day_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention with cohorts by first purchase day."""
    return cohorts.cohort_retention_day_grain(order_lines(spark, tables_dir))


def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-by-seven retention grid of the cleaned lines."""
    return cohorts.cohort_retention_matrix(cleaning.complete_distinct_lines(order_lines(spark, tables_dir)))
