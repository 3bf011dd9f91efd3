"""Jobs for the table of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import orders
from ordertrail.session import table_root
from ordertrail.sources.sinks import publish_table
from ordertrail.sources.tables import order_lines

ORDER_TABLE = "order_mart"
CONFLICT_TABLE = "conflicting_orders"
SUMMARY_TABLE = "order_summary"


def order_mart(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish one row for each order, the orders whose lines disagree, and a summary; return the orders."""
    root = root or table_root(spark)
    facts = publish_table(orders.order_facts(order_lines(spark, tables_dir)), root, ORDER_TABLE)
    publish_table(orders.conflicting_orders(facts), root, CONFLICT_TABLE)
    publish_table(orders.order_summary(facts), root, SUMMARY_TABLE)
    return facts.drop(orders.DISAGREEING)
