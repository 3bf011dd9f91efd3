"""Revenue and volume over time.

Every report here groups lines by calendar month first. The monthly table has
one row per month present, so the windows that follow it (previous month,
moving average) run over a few dozen rows and are cheap even though they use a
single partition; the heavy work is the month aggregation, which Spark does
with a partial (map-side) aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.columns import count_where, is_valid_line, line_revenue, month_start
from ordertrail.functions.rounding import mean_rounded, percent_rounded, rounded_ratio
from ordertrail.operators.distinct import aggregate_with_distinct


def monthly_revenue_trend(lines: DataFrame) -> DataFrame:
    """Monthly trend of valid lines (return flag 0 or 1), newest month first.

    Per month: distinct orders and customers, revenue, mean revenue per line
    (2 places), percent of lines returned (unrounded), previous present
    month's revenue, month-over-month growth (2 places; null without a
    previous month or when it is 0) and the mean revenue of this and up to
    two previous present months (0 places). Gaps between months are not
    filled, as in the source reports.
    """
    valid = (
        lines.where(is_valid_line() & F.col("order_date").isNotNull())
        .select(
            month_start("order_date").alias("month"),
            "order_id",
            "customer_id",
            "return_flag",
            line_revenue().cast("bigint").alias("revenue"),
        )
    )
    monthly = aggregate_with_distinct(
        valid,
        ["month"],
        {"total_orders": "order_id", "unique_customers": "customer_id"},
        F.sum("revenue").alias("total_revenue"),
        F.count("revenue").alias("_priced_lines"),
        F.count(F.lit(1)).alias("_lines"),
        count_where(F.col("return_flag") == 1).alias("_returned"),
    )
    # One row per month: the unpartitioned window is bounded by the date span.
    by_month = Window.orderBy("month")
    last_three = by_month.rowsBetween(-2, 0)
    prev = F.lag("total_revenue").over(by_month)
    return (
        monthly.select(
            "month",
            "total_orders",
            "unique_customers",
            "total_revenue",
            mean_rounded("total_revenue", "_priced_lines", 2).alias("avg_order_value"),
            (F.col("_returned").cast("double") / F.col("_lines") * 100).alias("return_rate"),
            prev.alias("prev_month_revenue"),
            percent_rounded(F.col("total_revenue") - prev, prev, 2).alias("mom_growth_pct"),
            rounded_ratio(F.sum("total_revenue").over(last_three), F.count("total_revenue").over(last_three), 0).alias(
                "moving_avg_3m"
            ),
        )
        .orderBy(F.col("month").desc())
    )


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))


def monthly_sales_summary(lines: DataFrame) -> DataFrame:
    """Per month, all lines: distinct customers and orders and the sum of unit prices.

    The label reads like ``Jan-22``. The money figure is the sum of unit
    prices alone (not times quantity), as the workbook report defines it.
    Ordered by that sum, smallest first.
    """
    return (
        aggregate_with_distinct(
            _dated(lines), ["month"], {"unique_customers": "customer_id", "total_orders": "order_id"}, F.sum("price").alias("revenue")
        )
        .select(
            "month",
            F.date_format("month", "MMM-yy").alias("month_label"),
            "unique_customers",
            "total_orders",
            F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        )
        .orderBy("revenue", "month")
    )


def monthly_price_revenue(lines: DataFrame) -> DataFrame:
    """Per month, all lines: the sum of unit prices, labelled ``Jan``, oldest first.

    The label drops the year, so it repeats across years; the month's first
    day is returned beside it.
    """
    return (
        _dated(lines)
        .groupBy("month")
        .agg(F.sum("price").cast("decimal(22,2)").alias("curr_mon_rev"))
        .select("month", F.date_format("month", "MMM").alias("month_label"), "curr_mon_rev")
        .orderBy("month")
    )


def monthly_price_growth(lines: DataFrame) -> DataFrame:
    """Month-over-month growth of the monthly sum of unit prices.

    Growth is (current - previous) / previous * 100 at 2 places, against the
    previous month present; null for the first month or a zero previous sum.
    """
    by_month = Window.orderBy("month")
    monthly = monthly_price_revenue(lines)
    prev = F.lag("curr_mon_rev").over(by_month)
    # Sums of prices carry 2 fractional digits; shift both sides to integers.
    growth = percent_rounded((F.col("curr_mon_rev") - prev) * 100, prev * 100, 2)
    return monthly.select(
        "month", "month_label", "curr_mon_rev", prev.alias("prev_mon_rev"), growth.alias("mom_growth_pct")
    ).orderBy("month")


def monthly_volume(clean: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` month of cleaned lines: revenue and line count (the trend chart)."""
    return (
        clean.groupBy(F.date_format("order_date", "yyyy-MM").alias("month_label"))
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .orderBy("month_label")
    )


def kpi_summary(clean: DataFrame) -> DataFrame:
    """Headline figures of the cleaned lines, one row.

    Repeat customers are those with more than one *line* (not order), and the
    return rate averages the flag as a number, so stray flags such as 75 count
    at their value; both follow the exploration script.
    """
    per_customer = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.sum("return_flag").alias("flags"),
    )
    totals = per_customer.agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("lines").alias("total_lines"),
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("lines") > 1).alias("_repeat"),
        F.sum("flags").alias("_flags"),
    )
    return totals.select(
        F.col("total_revenue").cast("bigint").alias("total_revenue"),
        F.col("total_lines").cast("bigint").alias("total_lines"),
        "customers",
        rounded_ratio("total_revenue", "total_lines", 0, half_even=True).alias("avg_line_revenue"),
        percent_rounded("_repeat", "customers", 1, half_even=True).alias("repeat_customer_pct"),
        percent_rounded("_flags", "total_lines", 2, half_even=True).alias("return_rate_pct"),
    )
