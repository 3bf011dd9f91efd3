"""What moves returns: discount depth, delivery time, payment method, state and category.

Each report is one aggregation of the valid lines (return flag 0 or 1) on a
low-cardinality key (a discount band, a whole delivery day, a payment method
and month, a state, a category and month), so Spark combines partial
aggregates before the shuffle and sends one row per key and map partition;
no key can make a group large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.columns import count_where, is_valid_line, month_start, with_revenue
from ordertrail.functions.rounding import mean_rounded, percent_rounded

# Width of a discount band, in percent.
DISCOUNT_BAND_WIDTH = 10


def discount_band(discount: str = "discount", width: int = DISCOUNT_BAND_WIDTH) -> tuple[Column, Column]:
    """Band number and label of a discount percent.

    No discount is band 0, labelled ``0``; band ``k`` holds discounts in
    ``((k - 1) * width, k * width]`` and is labelled ``1-10``, ``11-20`` and so
    on for a width of 10. A missing or negative discount has no band.
    """
    d = F.col(discount)
    number = F.when(d == 0, F.lit(0)).when(d > 0, F.ceil(d / F.lit(width)).cast("int"))
    label = F.when(number == 0, F.lit("0")).when(
        number > 0,
        F.concat(((number - 1) * width + 1).cast("string"), F.lit("-"), (number * width).cast("string")),
    )
    return number, label


def _return_figures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        count_where(F.col("return_flag") == 1).alias("returned_lines"),
    ]


def discount_band_performance(lines: DataFrame, width: int = DISCOUNT_BAND_WIDTH) -> DataFrame:
    """Per discount band of valid lines: lines, units, revenue, returns and return rate.

    ``return_rate_pct`` is returned lines over all lines of the band, rounded
    half-up to 2 places; ``revenue_share_pct`` is the band's share of the
    revenue of all bands.
    """
    number, label = discount_band("discount", width)
    per_band = (
        with_revenue(lines.where(is_valid_line()))
        .groupBy(number.alias("band_index"), label.alias("discount_band"))
        .agg(
            *_return_figures(),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    # One row per band: a bounded table, so the grand total is a cheap window.
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return per_band.select(
        "discount_band",
        "band_index",
        "lines",
        "units_sold",
        "total_revenue",
        percent_rounded("total_revenue", grand, 2).alias("revenue_share_pct"),
        "returned_lines",
        percent_rounded("returned_lines", "lines", 2).alias("return_rate_pct"),
    ).orderBy(F.col("band_index").asc_nulls_last())


def delivery_time_return_link(lines: DataFrame) -> DataFrame:
    """Per whole delivery day of valid lines: lines, returns, return rate and revenue lost.

    ``delivery_days`` is the delivery time rounded down to a whole day, so
    4.5 days count as 4; unusual values such as -1 keep their own row and a
    missing time has a null day.
    """
    per_day = (
        with_revenue(lines.where(is_valid_line()))
        .groupBy(F.floor("delivery_time").cast("int").alias("delivery_days"))
        .agg(
            *_return_figures(),
            F.sum(F.when(F.col("return_flag") == 1, F.col("revenue")).otherwise(0)).cast("bigint").alias("revenue_lost_to_returns"),
        )
    )
    return per_day.select(
        "delivery_days",
        "lines",
        "returned_lines",
        percent_rounded("returned_lines", "lines", 2).alias("return_rate_pct"),
        "revenue_lost_to_returns",
    ).orderBy(F.col("delivery_days").asc_nulls_last())


def payment_return_rate_by_month(lines: DataFrame) -> DataFrame:
    """Per payment method and order month of valid lines: lines, returns and return rate."""
    per_month = (
        lines.where(is_valid_line())
        .groupBy("payment_method", month_start("order_date").alias("month"))
        .agg(*_return_figures())
    )
    return per_month.select(
        "payment_method",
        "month",
        "lines",
        "returned_lines",
        percent_rounded("returned_lines", "lines", 2).alias("return_rate_pct"),
    ).orderBy(F.col("payment_method").asc_nulls_last(), F.col("month").asc_nulls_last())


def state_delivery_performance(lines: DataFrame) -> DataFrame:
    """Per state of valid lines: lines, mean and median delivery days, returns and return rate.

    The mean (half-up, 2 places) and the exact median (interpolated between
    the middle two values) are over lines with a delivery time, including
    unusual values such as -1. The median's partial aggregate holds one
    count per distinct delivery time, so a state with most of the lines
    costs no more memory than a small one.
    """
    per_state = (
        lines.where(is_valid_line())
        .groupBy("state")
        .agg(
            *_return_figures(),
            F.count("delivery_time").alias("timed_lines"),
            F.sum("delivery_time").alias("_delivery"),
            F.percentile(F.col("delivery_time"), 0.5).alias("median_delivery_days"),
        )
    )
    return per_state.select(
        "state",
        "lines",
        "timed_lines",
        mean_rounded("_delivery", "timed_lines", 2, scale=2).alias("mean_delivery_days"),
        "median_delivery_days",
        "returned_lines",
        percent_rounded("returned_lines", "lines", 2).alias("return_rate_pct"),
    ).orderBy(F.col("state").asc_nulls_last())


def category_month_return_rate(lines: DataFrame) -> DataFrame:
    """Per category and order month of valid lines: lines, returns, return rate and revenue lost."""
    per_month = (
        with_revenue(lines.where(is_valid_line()))
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(
            *_return_figures(),
            F.sum(F.when(F.col("return_flag") == 1, F.col("revenue")).otherwise(0)).cast("bigint").alias("revenue_lost_to_returns"),
        )
    )
    return per_month.select(
        "category",
        "month",
        "lines",
        "returned_lines",
        percent_rounded("returned_lines", "lines", 2).alias("return_rate_pct"),
        "revenue_lost_to_returns",
    ).orderBy(F.col("category").asc_nulls_last(), F.col("month").asc_nulls_last())


# A product stands out with at least so many lines and so many times its category's return rate.
HOTSPOT_MIN_LINES = 30
HOTSPOT_TIMES = 1.5


def product_return_hotspots(lines: DataFrame, catalog: DataFrame, min_lines: int = HOTSPOT_MIN_LINES, times: float = HOTSPOT_TIMES) -> DataFrame:
    """Products that come back much more often than their category as a whole.

    Over all lines of catalog products, by the catalog's category: products
    with at least ``min_lines`` lines whose return rate is at least ``times``
    their category's. Only lines with return flag 1 are returns; a category
    without any has no hot spots. The revenue lost is that of the returned lines.
    """
    returned = F.col("return_flag") == 1
    per_product = (
        with_revenue(lines.where(F.col("product_id").isNotNull()))
        .groupBy("product_id")
        .agg(F.count("*").alias("lines"), count_where(returned).alias("return_count"), F.coalesce(F.sum(F.when(returned, F.col("revenue"))), F.lit(0)).cast("bigint").alias("lost_revenue_to_returns"))
        .join(catalog.select("product_id", "product_name", "category"), "product_id")
    )
    per_category = per_product.groupBy("category").agg(F.sum("lines").alias("_lines"), F.sum("return_count").alias("_returned"))
    compared = per_product.join(per_category, "category")
    # Both rates are compared as whole numbers of lines, without rounding.
    above = F.col("return_count") * F.col("_lines") >= times * F.col("_returned") * F.col("lines")
    return compared.where((F.col("lines") >= min_lines) & (F.col("return_count") > 0) & above).select(
        "product_id",
        "product_name",
        "category",
        "lines",
        "return_count",
        percent_rounded("return_count", "lines", 2).alias("return_rate_pct"),
        percent_rounded("_returned", "_lines", 2).alias("category_return_rate_pct"),
        "lost_revenue_to_returns",
    )
