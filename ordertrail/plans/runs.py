"""End-to-end runs of the two report suites.

Each run publishes every report it produces as a table below ``root`` and
returns one row per published table with its row count.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import cleaning, cohorts, customers, products, quality, stats, trends
from ordertrail.session import table_root
from ordertrail.sources.sinks import publish_table
from ordertrail.sources.tables import order_lines


# Reports built and written at the same time. Each report is a small job over
# shared inputs; running a few at once keeps the cluster's cores busy.
CONCURRENT_REPORTS = 4


def _publish_all(spark: SparkSession, root: str, reports: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    def publish(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, build = item
        return name, publish_table(build(), root, name).count()

    with ThreadPoolExecutor(max_workers=CONCURRENT_REPORTS) as pool:
        rows = list(pool.map(publish, reports.items()))
    return spark.createDataFrame(rows, "report string, rows bigint")


def eda_report_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The exploration job: profile, clean, describe, segment customers, chart data.

    The lines are cleaned once and published; every later report reads the
    published cleaned table.
    """
    root = root or table_root(spark)
    lines = order_lines(spark, tables_dir)
    result = cleaning.clean(lines)
    clean = publish_table(result.lines, root, "eda_clean_lines")
    scores = customers.rfm_quantile_scores(clean)
    reports: dict[str, Callable[[], DataFrame]] = {
        "eda_dataset_overview": lambda: quality.dataset_overview(lines),
        "eda_column_profile": lambda: quality.column_profile(lines),
        "eda_cleaning_report": result.report,
        "eda_describe_numeric": lambda: stats.describe_numeric(clean),
        "eda_numeric_moments": lambda: stats.numeric_moments(clean),
        "eda_categorical_cardinality": lambda: stats.categorical_cardinality(clean),
        "eda_revenue_correlation": lambda: stats.revenue_correlation(clean),
        "eda_category_summary": lambda: products.category_summary(clean),
        "eda_top_cities": lambda: products.top_cities(clean),
        "eda_kpi_summary": lambda: trends.kpi_summary(clean),
        "eda_rfm_quantile_segments": lambda: customers.rfm_quantile_segments(scores),
        "eda_rfm_quantile_summary": lambda: customers.rfm_quantile_summary(scores),
        "eda_numeric_histograms": lambda: stats.numeric_histograms(clean),
        "eda_category_line_counts": lambda: stats.category_line_counts(clean),
        "eda_monthly_volume": lambda: trends.monthly_volume(clean),
        "eda_payment_method_share": lambda: stats.payment_method_share(clean),
        "eda_delivery_time_distribution": lambda: stats.delivery_time_distribution(clean),
        "eda_cohort_retention_matrix": lambda: cohorts.cohort_retention_matrix(clean),
    }
    return _publish_all(spark, root, reports)


def kpi_suite_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The KPI report suite over the typed lines: trends, RFM, customers, cohorts, categories, geography, returns."""
    root = root or table_root(spark)
    lines = order_lines(spark, tables_dir)
    segments = customers.rfm_ntile_segments(lines)
    reports: dict[str, Callable[[], DataFrame]] = {
        "kpi_monthly_revenue_trend": lambda: trends.monthly_revenue_trend(lines),
        "kpi_rfm_segments": lambda: segments,
        "kpi_rfm_segment_summary": lambda: customers.rfm_segment_summary(segments),
        "kpi_top_customers": lambda: customers.top_customers(lines),
        "kpi_category_performance": lambda: products.category_performance(lines),
        "kpi_cohort_retention": lambda: cohorts.cohort_retention(lines),
        "kpi_customer_lifetime": lambda: customers.customer_lifetime(lines),
        "kpi_purchase_frequency_buckets": lambda: customers.purchase_frequency_buckets(lines),
        "kpi_payment_geo_performance": lambda: products.payment_geo_performance(lines),
        "kpi_return_quality": lambda: products.return_quality(lines),
    }
    return _publish_all(spark, root, reports)
