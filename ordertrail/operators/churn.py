"""Each customer's risk of not buying again in the next months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.columns import is_valid_line

AS_OF = dt.date(2023, 10, 31)
HORIZON_MONTHS = 3
# Days that a customer is taken to have been there before the first purchase, so that one purchase isn't a high rate.
HEAD_START = 30
# Customers of average risk that each class of buyers is topped up with.
PRIOR = 5


def purchase_days(lines: DataFrame) -> DataFrame:
    """The distinct days on which each customer bought something, from valid lines."""
    known = is_valid_line() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    return lines.where(known).select("customer_id", "order_date").distinct()


def _buyers(days: DataFrame, until: Column, end: Column) -> DataFrame:
    """Customers with a purchase up to ``until``: their class, and whether none followed up to ``end``.

    Classes are steps of purchase days per day since the first one, two for each doubling.
    """
    past = F.col("order_date") <= until
    per_customer = days.groupBy("customer_id").agg(
        F.count(F.when(past, 1)).alias("n"),
        F.min("order_date").alias("first"),
        F.max(F.when(past, F.col("order_date"))).alias("last_purchase_date"),
        (F.count(F.when(~past & (F.col("order_date") <= end), 1)) == 0).alias("churned"),
    )
    rate = F.col("n") / (F.datediff(until, "first") + HEAD_START)
    return per_customer.where("n > 0").select("customer_id", "last_purchase_date", "churned", F.floor(2 * F.log2(rate)).alias("class"))


def churn_risk(lines: DataFrame, as_of: dt.date = AS_OF, months: int = HORIZON_MONTHS) -> DataFrame:
    """For each customer up to ``as_of``, the estimated probability that no purchase follows within ``months``.

    How often a customer buys tells best who comes back. The share that stayed
    away is measured for each class of buyers over the last ``months`` before
    ``as_of``, so no later line has any effect on a risk. ``churned`` tells
    what really happened. Without any customer to learn from, the risk is 0.5.
    """
    days = purchase_days(lines)
    today = F.lit(as_of)
    earlier = F.last_day(F.add_months(today, -months))
    learned = _buyers(days.where(F.col("order_date") <= today), earlier, today).groupBy("class").agg(F.count("*").alias("n"), F.count_if("churned").alias("lost"))
    # One row for each class, of which there are a few dozen.
    overall = F.sum("lost").over(Window.partitionBy()) / F.sum("n").over(Window.partitionBy())
    learned = learned.select("class", ((F.col("lost") + PRIOR * overall) / (F.col("n") + PRIOR)).alias("risk"))
    average = learned.agg(F.avg("risk")).first()[0]
    buyers = _buyers(days, today, F.last_day(F.add_months(today, months)))
    risk = F.coalesce("risk", F.lit(0.5 if average is None else average)).alias("churn_risk")
    return buyers.join(F.broadcast(learned), "class", "left").select("customer_id", "last_purchase_date", risk, "churned")


def risk_separation(risks: DataFrame) -> DataFrame:
    """How well the risks tell churned customers from others, in one row.

    ``separation`` is the share of pairs of a churned and another customer in
    which the churned one has the higher risk; equal risks count half.
    """
    # One row for each class.
    levels = risks.groupBy("churn_risk").agg(F.count_if("churned").alias("lost"), F.count_if(~F.col("churned")).alias("stayed"))
    below = Window.orderBy("churn_risk").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("pairs", F.col("lost") * (F.coalesce(F.sum("stayed").over(below), F.lit(0)) + F.col("stayed") / 2))
    lost, stayed = F.sum("lost"), F.sum("stayed")
    return levels.agg(
        (lost + stayed).alias("customers"),
        F.try_divide(F.sum("pairs"), lost * stayed).alias("separation"),
        F.try_divide(F.sum(F.col("churn_risk") * (F.col("lost") + F.col("stayed"))), lost + stayed).alias("mean_risk"),
        F.try_divide(lost, lost + stayed).alias("churned_share"),
    )
