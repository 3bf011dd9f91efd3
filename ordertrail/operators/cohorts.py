"""Cohort activity and retention.

A customer's cohort is the month (or day) of their first purchase; the month
offset of a later line is the difference of ``year * 12 + month``. Lines are
first reduced per customer to the set of months they were active in (one
shuffle by customer, combined map-side, and bounded by the months of the
date span however many lines a customer has); offsets are computed from
that set, and only then counted per cohort and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.columns import is_valid_line, month_number, month_start
from ordertrail.functions.rounding import percent_rounded
from ordertrail.session import ensure_checkpoint_dir


def _active_months(lines: DataFrame) -> DataFrame:
    """Per customer: the sorted set of months with a line, and the first order date."""
    return (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set(month_start("order_date"))).alias("months"), F.min("order_date").alias("first_day"))
    )


def _customer_offsets(lines: DataFrame) -> DataFrame:
    """(customer_id, cohort_month, offset) for every month a customer was active."""
    per_customer = _active_months(lines).select(
        "customer_id", F.col("months")[0].alias("cohort_month"), F.explode("months").alias("month")
    )
    return per_customer.select(
        "customer_id", "cohort_month", (month_number("month") - month_number("cohort_month")).cast("int").alias("offset")
    )


def _cohort_counts(lines: DataFrame) -> DataFrame:
    return _customer_offsets(lines).groupBy("cohort_month", "offset").agg(F.count(F.lit(1)).alias("customers"))


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Distinct active customers per first-purchase month and month offset, all lines."""
    return (
        _cohort_counts(lines)
        .select("cohort_month", F.col("offset").alias("month_no"), "customers")
        .orderBy("cohort_month", "month_no")
    )


def cohort_retention(lines: DataFrame, max_offset: int = 12) -> DataFrame:
    """Monthly retention of valid lines for offsets 0..``max_offset``, newest cohort first.

    ``retention_pct`` is active / cohort customers * 100, half-up 1 place;
    offset 0 is always 100.
    """
    counts = _cohort_counts(lines.where(is_valid_line()))
    # The cohort table has one row per cohort and offset: small, partitioned by cohort.
    by_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("offset") == 0, F.col("customers"))).over(by_cohort)
    return (
        counts.withColumn("cohort_customers", size)
        .where(F.col("offset").between(0, max_offset))
        .select(
            "cohort_month",
            "cohort_customers",
            F.col("offset").alias("month_offset"),
            F.col("customers").alias("active_customers"),
            percent_rounded("customers", "cohort_customers", 1).alias("retention_pct"),
        )
        .orderBy(F.col("cohort_month").desc(), "month_offset")
    )


def cohort_retention_indexed(lines: DataFrame) -> DataFrame:
    """Retention of all lines against each cohort's first month, integer percent, no offset limit.

    ``retention_pct`` = customers * 100 div the customers at the cohort's
    smallest offset (2 of 3 gives 66).
    """
    counts = _cohort_counts(lines)
    first = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("offset"))
    return (
        counts.select(
            "cohort_month",
            F.col("offset").alias("month_number"),
            "customers",
            F.floor(F.col("customers") * 100 / first).cast("bigint").alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_number")
    )


def cohort_retention_day_grain(lines: DataFrame) -> DataFrame:
    """Retention with cohorts by first purchase *day*, as the workbook writes it.

    ``month_number`` is the number of whole months from the cohort day to the
    first day of the line's month, and 0 when negative: a customer first
    buying on the 15th has that month and the next both at 0.
    """
    per_customer = _active_months(lines)
    day = F.col("first_day")

    def whole_months(m):
        return month_number(m) - month_number(day) - F.when(F.dayofmonth(day) > 1, 1).otherwise(0)

    numbers = F.array_distinct(F.transform("months", lambda m: F.greatest(F.lit(0), whole_months(m))))
    exploded = per_customer.select(F.col("first_day").alias("cohort_day"), F.explode(numbers).alias("month_number"))
    counts = exploded.groupBy("cohort_day", "month_number").agg(F.count(F.lit(1)).alias("customers"))
    first = F.first("customers").over(Window.partitionBy("cohort_day").orderBy("month_number"))
    return counts.select(
        "cohort_day",
        F.col("month_number").cast("int").alias("month_number"),
        "customers",
        F.floor(F.col("customers") * 100 / first).cast("bigint").alias("retention_pct"),
    ).orderBy("cohort_day", "month_number")


def cohort_retention_matrix(clean: DataFrame, cohorts: int = 12, periods: int = 7) -> DataFrame:
    """The cohort heatmap grid of the cleaned lines, one row per cell.

    Percent of each cohort active at each month index, unrounded, 0 where no
    customer is active. The slice is positional: the first ``cohorts``
    cohorts and the first ``periods`` month indexes observed anywhere.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    counts = _cohort_counts(clean).checkpoint(eager=True)
    # The slice bounds are a handful of values: read them to build the grid.
    offsets = [r[0] for r in counts.select("offset").distinct().orderBy("offset").limit(periods).collect()]
    sizes = (
        counts.where(F.col("offset") == 0)
        .select("cohort_month", F.col("customers").alias("_size"))
        .orderBy("cohort_month")
        .limit(cohorts)
    )
    grid = sizes.select("cohort_month", "_size", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset"))
    cells = grid.join(counts, ["cohort_month", "offset"], "left")
    return cells.select(
        "cohort_month",
        F.col("offset").alias("month_index"),
        (F.coalesce(F.col("customers"), F.lit(0)) / F.col("_size") * 100).alias("retention_pct"),
    ).orderBy("cohort_month", "month_index")
