"""Distinct customers over any range of days, from one small summary a day.

A summary is a HyperLogLog sketch of the customers with a line on that day. The
union of several days' sketches counts a customer once, so ranges are answered
from the summaries alone, and a new day adds one without touching the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 2**14 registers: a standard error of 0.8 percent in at most 16 KB a day.
PRECISION = 14
RANGES = (1, 7, 30, 90, 365)


def store_days(lines: DataFrame, folder: str) -> None:
    """Write the summary of each day in ``lines`` below ``folder``; other days stored there stay as they are."""
    known = lines.where("customer_id is not null and order_date is not null")
    days = known.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(folder)


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("customers binary, order_date date").parquet(folder)


def customers_between(days: DataFrame, first: dt.date, last: dt.date) -> float:
    """About how many distinct customers bought from ``first`` to ``last``, both included."""
    union = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return float(days.where(F.col("order_date").between(first, last)).agg(union).first()[0] or 0)


def trailing_reach(days: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """For each stored day, the distinct customers of the last so many days up to it.

    Sketches of 2, 4, 8 and more days come from two halves each. As a customer
    may be counted twice in a union, any range is the union of two such
    sketches that overlap. All windows run over one row for each calendar day.
    """
    bounds = days.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    spans = calendar.join(days, "order_date", "left").select("order_date", F.col("customers").alias("span1"))
    by_day = Window.orderBy("order_date")

    def union(a, b):
        return F.coalesce(F.hll_union(a, b), a, b)

    width = 1
    while 2 * width <= max(ranges):
        spans = spans.withColumn(f"span{2 * width}", union(F.col(f"span{width}"), F.lag(f"span{width}", width).over(by_day)))
        width *= 2
    for n in ranges:
        width = 1 << (n.bit_length() - 1)
        whole = union(F.col(f"span{width}"), F.lag(f"span{width}", n - width).over(by_day)) if n > width else F.col(f"span{width}")
        spans = spans.withColumn(f"customers_{n}d", F.hll_sketch_estimate(whole).cast("double"))
    return spans.where("span1 is not null").select("order_date", *[f"customers_{n}d" for n in ranges])
