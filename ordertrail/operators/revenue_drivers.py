"""What each month's change in revenue comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.columns import is_valid_line, line_revenue, month_start

PARTS = ("new_revenue", "reactivated_revenue", "increased_revenue", "decreased_revenue", "lost_revenue", "unknown_customer_change")


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """For each month with valid lines, its revenue and the six parts of the change since the month before.

    Months without any valid line are passed over. A customer who buys for the
    first time is new, one who skipped the month before is reactivated, and one
    who bought in the month before but not now is lost. Lines without a
    customer are compared as a whole.
    """
    valid = lines.where(is_valid_line() & F.col("order_date").isNotNull()).withColumn("month", month_start("order_date"))
    # A few hundred months at most, however many lines.
    months = sorted(r[0] for r in valid.select("month").distinct().collect())
    calendar = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>")
    bought = valid.groupBy("customer_id", "month").agg(F.coalesce(F.sum(line_revenue().cast("bigint")), F.lit(0)).alias("revenue"))
    bought = bought.withColumn("place", F.array_position(calendar, F.col("month")))
    history = Window.partitionBy("customer_id").orderBy("place")
    last_place, next_place = F.lag("place").over(history), F.lead("place").over(history)
    stayed = F.coalesce(last_place == F.col("place") - 1, F.lit(False))
    steps = bought.select(
        "customer_id", "place", "revenue", last_place.alias("last_place"), stayed.alias("stayed"),
        (F.col("revenue") - F.when(stayed, F.lag("revenue").over(history)).otherwise(0)).alias("change"),
        (F.coalesce(next_place != F.col("place") + 1, F.lit(True)) & (F.col("place") < len(months))).alias("leaves"),
    )
    unknown = F.col("customer_id").isNull()
    part = (
        F.when(unknown, "unknown_customer_change")
        .when(F.col("last_place").isNull(), "new_revenue")
        .when(~F.col("stayed"), "reactivated_revenue")
        .when(F.col("change") > 0, "increased_revenue")
        .otherwise("decreased_revenue")
    )
    now = F.struct("place", "revenue", "change", part.alias("part"))
    # Whoever doesn't buy in the next month takes their revenue away from it.
    after = F.struct(
        (F.col("place") + 1).alias("place"), F.lit(0).cast("bigint").alias("revenue"), (-F.col("revenue")).alias("change"),
        F.when(unknown, "unknown_customer_change").otherwise("lost_revenue").alias("part"),
    )
    changes = steps.select(F.inline(F.when(F.col("leaves"), F.array(now, after)).otherwise(F.array(now))))
    sums = changes.groupBy("place").agg(
        F.sum("revenue").alias("total_revenue"), *[F.sum(F.when(F.col("part") == p, F.col("change")).otherwise(0)).alias(p) for p in PARTS]
    )
    return sums.select(F.get(calendar, F.col("place").cast("int") - 1).alias("month"), "total_revenue", *PARTS)
