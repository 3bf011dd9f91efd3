"""How soon customers buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.operators.churn import purchase_days


def time_to_next_purchase(lines: DataFrame) -> DataFrame:
    """For each purchase number, the share of customers who have bought again after so many days.

    A customer's purchases are the distinct days of valid lines. Customers who
    haven't returned yet are followed up to the last day of the data and then
    leave the count (``at_risk``), so the share (``returned_share``) isn't too
    low for recent buyers.
    """
    days = purchase_days(lines)
    last = days.agg(F.max("order_date")).first()[0]
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    bought_again = F.lead("order_date").over(by_day)
    purchases = days.select(
        F.row_number().over(by_day).alias("purchase_number"),
        F.datediff(F.coalesce(bought_again, F.lit(last).cast("date")), "order_date").alias("days"),
        bought_again.isNotNull().cast("long").alias("returned"),
    )
    counts = purchases.groupBy("purchase_number", "days").agg(F.sum("returned").alias("returned"), F.count("*").alias("n"))
    # From here on there is at most one row for each purchase number and day of the calendar.
    onward = Window.partitionBy("purchase_number").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("purchase_number").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    followed = counts.withColumn("at_risk", F.sum("n").over(onward)).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return followed.select("purchase_number", "days", "at_risk", "returned", (1 - still_away).alias("returned_share"))
