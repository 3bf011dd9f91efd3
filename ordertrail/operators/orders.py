"""One row for each order, built from the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions.columns import count_where, line_revenue
from ordertrail.functions.rounding import percent_rounded, rounded_ratio

# What all lines of an order should agree on.
SHARED = ("customer_id", "order_date", "payment_method", "city", "state")
DISAGREEING = "disagreeing"


def order_facts(lines: DataFrame) -> DataFrame:
    """One row for each order identifier, with an array of the columns on which its lines disagree.

    Customer, payment method, city and state are null where the lines hold
    none or several; the date is the earliest. Lines without an order
    identifier belong to no order.
    """
    # First by product, so that even a huge order is counted in many tasks.
    by_product = lines.where("order_id is not null").groupBy("order_id", "product_id").agg(
        *[F.min(c).alias(f"least_{c}") for c in SHARED],
        *[F.max(c).alias(f"most_{c}") for c in SHARED],
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_revenue().cast("bigint")).alias("revenue"),
        count_where(F.col("return_flag") == 1).alias("returned_lines"),
    )
    orders = by_product.groupBy("order_id").agg(
        *[F.min(f"least_{c}").alias(f"least_{c}") for c in SHARED],
        *[F.max(f"most_{c}").alias(f"most_{c}") for c in SHARED],
        F.count("product_id").alias("products"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "units", "revenue", "returned_lines")],
    )
    agreed = {c: F.when(F.col(f"least_{c}") == F.col(f"most_{c}"), F.col(f"least_{c}")) for c in SHARED}
    agreed["order_date"] = F.col("least_order_date")
    differing = F.array_compact(F.array(*[F.when(F.col(f"least_{c}") != F.col(f"most_{c}"), c) for c in SHARED]))
    return orders.select(
        "order_id", *[value.alias(c) for c, value in agreed.items()], "lines", "products", "units", "revenue", "returned_lines", differing.alias(DISAGREEING)
    )


def conflicting_orders(facts: DataFrame) -> DataFrame:
    """Orders whose lines disagree, and on which columns."""
    return facts.where(F.size(DISAGREEING) > 0).select("order_id", "lines", DISAGREEING)


def order_summary(facts: DataFrame) -> DataFrame:
    """Number of orders, their mean value and the percentage with a returned line, in one row."""
    orders = F.count("*")
    return facts.agg(
        orders.alias("orders"),
        rounded_ratio(F.sum("revenue"), orders).alias("mean_order_value"),
        percent_rounded(count_where(F.col("returned_lines") > 0), orders).alias("returned_orders_pct"),
    )
