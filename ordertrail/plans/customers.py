"""Jobs for the customer reports: RFM, top customers, lifetime, loyalty and the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import churn, cleaning, customers, forecasts, reach, repurchase, segment_migration, suggestions
from ordertrail.session import fresh_path, table_root
from ordertrail.sources.sinks import publish_table
from ordertrail.sources.tables import order_lines, product_catalog

CUSTOMER_TABLE = "customer_mart"
RISK_SEPARATION_TABLE = "churn_risk_separation"
VALUE_AHEAD_TABLE = "customer_value_ahead"


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency, monetary value and active months per customer."""
    return customers.rfm_metrics(order_lines(spark, tables_dir))


def rfm_ntile_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI-suite RFM quintiles and segments."""
    return customers.rfm_ntile_segments(order_lines(spark, tables_dir))


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and value of each KPI-suite RFM segment."""
    return customers.rfm_segment_summary(customers.rfm_ntile_segments(order_lines(spark, tables_dir)))


def rfm_four_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook RFM with four segments."""
    return customers.rfm_four_segments(order_lines(spark, tables_dir))


def _quantile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_quantile_scores(cleaning.clean_lines(order_lines(spark, tables_dir)))


def rfm_quantile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration-script RFM scores from quantile edges."""
    return _quantile_scores(spark, tables_dir)


def rfm_quantile_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration-script RFM segment per customer."""
    return customers.rfm_quantile_segments(_quantile_scores(spark, tables_dir))


def rfm_quantile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and monetary value per exploration-script segment."""
    return customers.rfm_quantile_summary(_quantile_scores(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest-revenue customers."""
    return customers.top_customers(order_lines(spark, tables_dir))


def top_customers_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the largest sum of unit prices."""
    return customers.top_customers_dense(order_lines(spark, tables_dir))


def bottom_customers_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the smallest sum of unit prices."""
    return customers.bottom_customers_dense(order_lines(spark, tables_dir))


def customer_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, value and tenure per customer."""
    return customers.customer_lifetime(order_lines(spark, tables_dir))


def purchase_frequency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per purchase-count bucket."""
    return customers.purchase_frequency_buckets(order_lines(spark, tables_dir))


def repeat_vs_one_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-time against repeat customers."""
    return customers.repeat_vs_one_time(order_lines(spark, tables_dir))


def loyalty_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per loyalty tier."""
    return customers.loyalty_segments(order_lines(spark, tables_dir))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of customers with more than one order."""
    return customers.repeat_purchase_rate(order_lines(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share of the top fifth of customers."""
    return customers.revenue_concentration(order_lines(spark, tables_dir))


def customer_mart(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build and publish the customer table, replacing the previous version."""
    mart = customers.customer_mart(order_lines(spark, tables_dir))
    return publish_table(mart, root or table_root(spark), CUSTOMER_TABLE)


def customer_next_purchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and mean days between consecutive distinct orders, per customer."""
    return customers.customer_next_purchase_gap(order_lines(spark, tables_dir))


def rfm_segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who moved from one RFM segment to another, per month."""
    return segment_migration.rfm_segment_migration(order_lines(spark, tables_dir))


def churn_risk(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each customer's risk of not buying again within three months; publishes how well it tells who left."""
    risks = churn.churn_risk(order_lines(spark, tables_dir))
    publish_table(churn.risk_separation(risks), root or table_root(spark), RISK_SEPARATION_TABLE)
    return risks


def time_to_next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon customers buy again after each purchase."""
    return repurchase.time_to_next_purchase(order_lines(spark, tables_dir))


def customer_reach_sketches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Distinct customers of the last day, week, month, quarter and year up to each day, from stored daily summaries."""
    folder = fresh_path(root or table_root(spark), "customer_reach")
    reach.store_days(order_lines(spark, tables_dir), folder)
    return reach.trailing_reach(reach.stored_days(spark, folder))


def customer_product_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products to suggest to each customer, by what buyers of the same products bought."""
    return suggestions.customer_product_suggestions(order_lines(spark, tables_dir), product_catalog(spark, tables_dir))


def customer_value_forecast(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Orders and revenue to expect of each customer, beside the actual ones; publishes those of the months after the data."""
    lines = order_lines(spark, tables_dir)
    ahead = forecasts.customer_value_forecast(lines, forecasts.last_month_end(lines) or forecasts.AS_OF)
    publish_table(ahead.drop("actual_orders", "actual_revenue"), root or table_root(spark), VALUE_AHEAD_TABLE)
    return forecasts.customer_value_forecast(lines)
