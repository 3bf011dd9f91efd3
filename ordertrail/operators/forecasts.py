"""Revenue to expect: by category and month, and by customer.

A few extreme lines can outweigh a whole month, so both forecasts count a line
at most up to a limit that all but one in a thousand lines keep.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.columns import is_valid_line, line_revenue, month_number, month_start
from ordertrail.session import ensure_checkpoint_dir

AS_OF = dt.date(2023, 10, 31)
HORIZON_MONTHS = 3
# Share of lines that count in full.
USUAL_SHARE = 0.999
# Classes of line revenue for each doubling of it.
STEPS = 8
# Days that a customer is taken to have been there before the first order, so that one order isn't a high rate.
HEAD_START = 30
# Orders of average size or frequency that customers and classes of them are topped up with.
PRIOR = 20


def _valid_revenue(lines: DataFrame) -> DataFrame:
    valid = lines.where(is_valid_line() & F.col("order_date").isNotNull())
    return valid.withColumn("revenue", F.coalesce(line_revenue().cast("bigint"), F.lit(0)))


def _size() -> Column:
    return F.floor(STEPS * F.log2(F.greatest("revenue", F.lit(0)) + 1)).alias("size")


def _with_limit(sizes: DataFrame, *keys: str) -> DataFrame:
    """Add the greatest revenue in the class that the limit falls into, for each of ``keys``.

    ``sizes`` has the number of lines and the greatest revenue of each class,
    of which there are a few hundred.
    """
    whole = Window.partitionBy(*keys)
    so_far = F.sum("lines").over(whole.orderBy("size").rangeBetween(Window.unboundedPreceding, 0))
    counted = sizes.withColumn("so_far", so_far).withColumn("wanted", USUAL_SHARE * F.sum("lines").over(whole))
    return counted.withColumn("limit", F.min(F.when(F.col("so_far") >= F.col("wanted"), F.col("greatest"))).over(whole)).drop("so_far", "wanted")


def expected_lines(counts: dict[int, int], first: int, months: int = HORIZON_MONTHS) -> list[float]:
    """Lines to expect in each of ``months`` from month number ``first`` on, from the earlier months' numbers of lines.

    The same month of the year before, times the growth of the last three
    months over theirs. Without a year before, the mean of the last three months.
    """
    recent = range(first - 3, first)
    now = sum(counts.get(m, 0) for m in recent)
    before = sum(counts.get(m - 12, 0) for m in recent)
    # Months more than a year ahead repeat the last known year.
    same = [first - 12 + k % 12 for k in range(months)]
    if before and all(m in counts for m in same):
        return [counts[m] * now / before for m in same]
    return [now / 3] * months


def revenue_forecast(lines: DataFrame, as_of: dt.date = AS_OF, months: int = HORIZON_MONTHS) -> DataFrame:
    """Revenue of each category in each of the ``months`` after ``as_of``, a month's last day: expected and actual.

    All categories share one season and growth, those of the number of lines.
    A category's part is its revenue for each line sold in the last twelve
    months. No line after ``as_of`` has any effect on a forecast. Categories
    without a line in those twelve months are expected to sell nothing.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    sold = _valid_revenue(lines).groupBy("category", month_start().alias("month"), _size())
    sold = sold.agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"), F.max("revenue").alias("greatest")).checkpoint()
    past = sold.where(F.col("month") <= F.lit(as_of))
    # One number a month reaches the driver.
    counts = {r.month: r.lines for r in past.groupBy(month_number("month").alias("month")).agg(F.sum("lines").alias("lines")).collect()}
    first = as_of.year * 12 + as_of.month + 1
    year_lines = sum(counts.get(m, 0) for m in range(first - 12, first))

    year = past.where(month_number("month") >= first - 12).groupBy("category", "size")
    year = _with_limit(year.agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.max("greatest").alias("greatest")), "category")
    # In the class that holds the limit, the greatest revenue is the limit itself.
    usual = F.when(F.col("greatest") <= F.col("limit"), F.col("revenue")).otherwise(F.col("limit") * F.col("lines"))
    level = year.groupBy("category").agg((F.sum(usual) / year_lines if year_lines else F.lit(0.0)).alias("level"))

    date_of = lambda m: dt.date((m - 1) // 12, (m - 1) % 12 + 1, 1)
    ahead = F.array(*[F.struct(F.lit(date_of(first + k)).alias("month"), F.lit(float(n)).alias("expected")) for k, n in enumerate(expected_lines(counts, first, months))])
    actual = sold.where(F.col("month") > F.lit(as_of)).groupBy("category", "month").agg(F.sum("revenue").alias("actual_revenue"))
    rows = past.select("category").distinct().select("category", F.inline(ahead)).alias("r")
    same = lambda other: F.col("r.category").eqNullSafe(F.col(f"{other}.category"))
    joined = rows.join(level.alias("l"), same("l"), "left").join(actual.alias("a"), same("a") & (F.col("r.month") == F.col("a.month")), "left")
    return joined.select(
        "r.category", "r.month",
        (F.col("expected") * F.coalesce("level", F.lit(0.0))).alias("forecast_revenue"),
        F.coalesce("actual_revenue", F.lit(0)).alias("actual_revenue"),
    )


def seasonal_pattern(lines: DataFrame) -> DataFrame:
    """For each calendar month, how its number of lines compares to the twelve months around it; 1 is average.

    Months without half a year of lines on both sides don't count.
    """
    months = _valid_revenue(lines).groupBy(month_number().alias("number")).agg(F.count("*").alias("lines"))
    # One row a month. Both ends of the thirteen months count half, so that each calendar month counts once.
    order = Window.orderBy("number")
    around = lambda k: F.sum("lines").over(order.rangeBetween(-k, k))
    full = F.count("*").over(order.rangeBetween(-6, 6)) == 13
    compared = months.select("number", (F.col("lines") * 24 / (around(6) + around(5))).alias("ratio"), full.alias("full")).where("full")
    return compared.groupBy((F.pmod(F.col("number") - 1, F.lit(12)) + 1).alias("calendar_month")).agg(F.avg("ratio").alias("season"))


def _order_rate(orders: str, until: dt.date | Column) -> Column:
    return F.col(orders) / (F.datediff(F.lit(until), "first") + HEAD_START)


def _rate_class(rate: Column) -> Column:
    """Two classes for each doubling of the rate; a few dozen in all."""
    return F.floor(2 * F.log2(rate))


def customer_value_forecast(lines: DataFrame, as_of: dt.date = AS_OF, months: int = HORIZON_MONTHS) -> DataFrame:
    """Orders and revenue of each customer up to ``as_of`` in the ``months`` after it: expected and actual.

    A customer's rate of orders so far is carried on, corrected by how such
    rates held up over the last ``months`` before ``as_of``. Revenue is the
    expected orders times the customer's mean order, drawn towards everyone's.
    No line after ``as_of`` has any effect on what is expected.
    """
    today = F.lit(as_of)
    # Two dates reach the driver.
    earlier, end = lines.sparkSession.range(1).select(F.last_day(F.add_months(today, -months)), F.last_day(F.add_months(today, months))).first()
    valid = _valid_revenue(lines).where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(end)))
    past = F.col("order_date") <= today
    sizes = valid.where(past).groupBy(_size()).agg(F.count("*").alias("lines"), F.max("revenue").alias("greatest"))
    limit = _with_limit(sizes).agg(F.max("limit")).first()[0] or 0

    period = F.when(F.col("order_date") <= F.lit(earlier), 0).when(past, 1).otherwise(2)
    orders = valid.groupBy("customer_id", "order_id", period.alias("period")).agg(
        F.min("order_date").alias("first"), F.sum("revenue").alias("revenue"), F.sum(F.least("revenue", F.lit(limit))).alias("usual")
    )
    in_period = lambda *p: F.col("period").isin(*p)
    count = lambda *p: F.count(F.when(in_period(*p), F.col("order_id")))
    total = lambda c, *p: F.coalesce(F.sum(F.when(in_period(*p), F.col(c))), F.lit(0))
    ensure_checkpoint_dir(lines.sparkSession)
    customers = orders.groupBy("customer_id").agg(
        F.min("first").alias("first"), count(0).alias("earlier_orders"), count(1).alias("recent_orders"), count(0, 1).alias("orders"),
        total("usual", 0, 1).alias("usual"), count(2).alias("actual_orders"), total("revenue", 2).alias("actual_revenue"),
    ).where(F.col("first") <= today).checkpoint()

    rate = _order_rate("earlier_orders", earlier)
    learned = customers.where("earlier_orders > 0").groupBy(_rate_class(rate).alias("class")).agg(F.sum(rate).alias("rates"), F.sum("recent_orders").alias("followed"))
    figures = learned.agg(F.sum("followed") / F.sum("rates")).first()[0]
    # Without anybody to learn from, rates go on as they are.
    overall = figures or float((end - as_of).days)
    learned = learned.select("class", ((F.col("followed") + PRIOR) / (F.col("rates") + PRIOR / overall)).alias("days"))
    mean_order = customers.agg(F.try_divide(F.sum("usual"), F.sum("orders"))).first()[0] or 0.0

    now = _order_rate("orders", today)
    expected = now * F.coalesce("days", F.lit(overall))
    order_value = (F.col("usual") + PRIOR * mean_order) / (F.col("orders") + PRIOR)
    rated = customers.withColumn("class", _rate_class(now)).join(F.broadcast(learned), "class", "left")
    return rated.select("customer_id", expected.alias("expected_orders"), (expected * order_value).alias("expected_revenue"), "actual_orders", "actual_revenue")


def last_month_end(lines: DataFrame) -> dt.date | None:
    """The last day of the last month with a valid line."""
    return lines.where(is_valid_line()).agg(F.last_day(F.max("order_date"))).first()[0]
