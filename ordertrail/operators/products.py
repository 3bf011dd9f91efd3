"""Category, basket, geography and return reports.

Category text is compared exactly as exported, so ``Home & Kitchen`` and
``home and kitchen`` are separate rows. Per-group tables here are small (one
row per category or per payment method, state and city), so the ranking
windows that follow the aggregation are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.columns import count_where, is_valid_line, line_revenue
from ordertrail.functions.rounding import mean_rounded, percent_rounded, rounded_ratio
from ordertrail.operators.distinct import aggregate_with_distinct


def _with_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", line_revenue().cast("bigint"))


def category_performance(lines: DataFrame) -> DataFrame:
    """Per category of valid lines: orders, customers, units, revenue, value, returns and rank.

    ``avg_order_value`` is mean revenue per *line*; ``avg_discount_given``
    divides the discount sum by all lines, so a missing discount counts as
    0; ``revenue_percentile`` is (rank - 1) / (categories - 1), best is 0.
    """
    per_category = aggregate_with_distinct(
        _with_revenue(lines.where(is_valid_line() & F.col("category").isNotNull())),
        ["category"],
        {"order_count": "order_id", "unique_customers": "customer_id"},
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("revenue").alias("total_revenue"),
        F.count("revenue").alias("_priced"),
        F.count(F.lit(1)).alias("_lines"),
        count_where(F.col("return_flag") == 1).alias("_returned"),
        F.sum("discount").alias("_discount"),
        F.sum("delivery_time").alias("_delivery"),
        F.count("delivery_time").alias("_timed"),
    )
    # One row per category: a bounded table.
    by_revenue = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    rank = F.rank().over(by_revenue)
    categories = F.count(F.lit(1)).over(Window.partitionBy())
    return per_category.select(
        "category",
        "order_count",
        "unique_customers",
        "units_sold",
        "total_revenue",
        mean_rounded("total_revenue", "_priced", 2).alias("avg_order_value"),
        rounded_ratio("total_revenue", "order_count", 2).alias("revenue_per_order"),
        percent_rounded("_returned", "_lines", 2).alias("return_rate_pct"),
        mean_rounded(F.coalesce(F.col("_discount"), F.lit(0)), "_lines", 2, scale=2).alias("avg_discount_given"),
        mean_rounded("_delivery", "_timed", 1, scale=2).alias("avg_delivery_days"),
        rank.alias("revenue_rank"),
        F.when(categories <= 1, F.lit(0.0)).otherwise((rank - 1) / (categories - 1)).alias("revenue_percentile"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "category")


def category_order_counts(lines: DataFrame) -> DataFrame:
    """Per category, all lines: distinct orders and lines, by orders descending."""
    return (
        lines.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count_distinct("order_id").alias("total_orders"), F.count(F.lit(1)).alias("total_item"))
        .orderBy(F.col("total_orders").desc(), "category")
    )


def category_summary(clean: DataFrame) -> DataFrame:
    """Per category of the cleaned lines: lines, revenue, mean revenue and return rate.

    The return rate averages the flag as a number (half-even), so a stray 75
    counts at its value, as in the category chart.
    """
    return (
        clean.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.sum("return_flag").alias("_flags"),
        )
        .select(
            "category",
            "lines",
            "revenue",
            rounded_ratio("revenue", "lines", 2, half_even=True).alias("avg_revenue"),
            rounded_ratio("_flags", "lines", 2, half_even=True).alias("return_rate"),
            percent_rounded("_flags", "lines", 2, half_even=True).alias("return_rate_pct"),
        )
        .orderBy(F.col("revenue").desc(), "category")
    )


def category_affinity(lines: DataFrame) -> DataFrame:
    """Category pairs bought in the same order, with the number of such orders.

    Each order is reduced to its sorted set of distinct categories; orders are
    then counted per distinct set, and pairs are generated from the distinct
    sets only, weighted by how many orders have that set. No per-order pairs
    are produced, and a single huge order is reduced map-side to one set.
    Pairs are unordered with ``cat1 < cat2`` in binary text order.
    """
    baskets = (
        lines.where(F.col("order_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("cats"))
        .where(F.size("cats") > 1)
        .groupBy("cats")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    first = baskets.select("cats", "orders", F.posexplode("cats").alias("i", "cat1"))
    pairs = first.select("orders", "cat1", F.explode(F.slice("cats", F.col("i") + 2, F.size("cats"))).alias("cat2"))
    return (
        pairs.groupBy("cat1", "cat2")
        .agg(F.sum("orders").cast("bigint").alias("orders_count"))
        .orderBy(F.col("orders_count").desc(), "cat1", "cat2")
    )


def payment_geo_performance(lines: DataFrame) -> DataFrame:
    """Valid-line performance per (payment method, state, city), ranked within the method.

    A null method, state or city is a group value of its own. The rank is
    by revenue descending with gaps, null revenue last.
    """
    per_place = aggregate_with_distinct(
        _with_revenue(lines.where(is_valid_line())),
        ["payment_method", "state", "city"],
        {"order_count": "order_id", "unique_customers": "customer_id"},
        F.sum("revenue").alias("total_revenue"),
        F.count("revenue").alias("_priced"),
        F.count(F.lit(1)).alias("_lines"),
        count_where(F.col("return_flag") == 1).alias("_returned"),
        F.sum("delivery_time").alias("_delivery"),
        F.count("delivery_time").alias("_timed"),
    )
    # Partitioned by payment method: each window holds that method's places only.
    by_method = Window.partitionBy("payment_method").orderBy(F.col("total_revenue").desc_nulls_last())
    return per_place.select(
        "payment_method",
        "state",
        "city",
        "order_count",
        "unique_customers",
        "total_revenue",
        mean_rounded("total_revenue", "_priced", 2).alias("avg_order_value"),
        percent_rounded("_returned", "_lines", 2).alias("return_rate_pct"),
        mean_rounded("_delivery", "_timed", 1, scale=2).alias("avg_delivery_days"),
        F.rank().over(by_method).alias("rank_by_payment"),
    ).orderBy("payment_method", F.col("total_revenue").desc_nulls_last())


def top_cities(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` cities with the most cleaned revenue, by city name alone; ties by name."""
    return (
        clean.groupBy("city")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("city"))
        .limit(n)
    )


# Quality ratings by share of returned lines: below 5% Excellent, below 10% Good,
# below 15% Fair, otherwise Poor. Thresholds are percents of lines.
QUALITY_RATINGS = ((5, "Excellent"), (10, "Good"), (15, "Fair"))


def return_quality(lines: DataFrame) -> DataFrame:
    """Per category over all lines: returns, revenue kept and lost, delivery and a rating.

    Stray and null flags stay in the line counts, so kept + lost revenue can be
    less than the total. The rating compares the unrounded share of returned
    lines with the thresholds exactly.
    """
    per_category = aggregate_with_distinct(
        _with_revenue(lines),
        ["category"],
        {"product_count": "product_id", "total_orders": "order_id"},
        count_where(F.col("return_flag") == 1).alias("return_count"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(F.col("return_flag") == 0, F.col("revenue")).otherwise(0)).alias("net_revenue_kept"),
        F.sum(F.when(F.col("return_flag") == 1, F.col("revenue")).otherwise(0)).alias("lost_revenue_to_returns"),
        F.sum("revenue").alias("_revenue"),
        F.sum("delivery_time").alias("_delivery"),
        F.count("delivery_time").alias("_timed"),
    )
    rating = F.lit("Poor")
    for threshold, label in reversed(QUALITY_RATINGS):
        rating = F.when(F.col("return_count") * 100 < F.col("_lines") * threshold, F.lit(label)).otherwise(rating)
    return per_category.select(
        "category",
        "product_count",
        "total_orders",
        "return_count",
        percent_rounded("return_count", "_lines", 2).alias("return_rate_pct"),
        F.col("net_revenue_kept").cast("bigint").alias("net_revenue_kept"),
        F.col("lost_revenue_to_returns").cast("bigint").alias("lost_revenue_to_returns"),
        percent_rounded("lost_revenue_to_returns", "_revenue", 2).alias("pct_revenue_lost"),
        mean_rounded("_delivery", "_timed", 1, scale=2).alias("avg_delivery_days"),
        rating.alias("quality_rating"),
    ).orderBy(F.col("return_rate_pct").desc_nulls_last(), "category")


def city_category_revenue(lines: DataFrame) -> DataFrame:
    """Per city and category of valid lines: lines, distinct orders and customers, revenue.

    The cross-tab behind a regional category chart. City and category text
    is taken as exported; a missing city or category keeps its own row.
    """
    return (
        aggregate_with_distinct(
            _with_revenue(lines.where(is_valid_line())),
            ["city", "category"],
            {"order_count": "order_id", "unique_customers": "customer_id"},
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue").alias("total_revenue"),
        )
        .select("city", "category", "lines", "order_count", "unique_customers", "total_revenue")
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("city").asc_nulls_last(), F.col("category").asc_nulls_last())
    )
