"""Customer reports: RFM scores and segments, top customers, lifetime and loyalty.

The per-customer table grows with the data (millions of customers at
scale), so it is never windowed in one partition: quintiles and ranks over
all customers use the distributed positions of
:mod:`ordertrail.operators.ranking`, and top-N reports take the N rows first
(a distributed top-k) and rank only those.

Three RFM variants exist side by side because the source reports define
them differently:

* KPI suite (:func:`rfm_ntile_segments`): valid lines, revenue, NTILE
  quintiles, six segments.
* Workbook (:func:`rfm_four_segments`): all lines, sum of unit prices,
  recency from a fixed date, four segments.
* Exploration script (:func:`rfm_quantile_scores`): cleaned lines, quantile
  edges where equal values share a score, six segments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.columns import count_where, is_valid_line, line_revenue, month_start
from ordertrail.functions.rounding import mean_rounded, percent_rounded, rounded_ratio
from ordertrail.operators.distinct import distinct_rows, task_count
from ordertrail.operators.quantiles import quantile_values, round_half_up
from ordertrail.operators.ranking import POSITION, TOTAL, rank_cut, with_ntile, with_positions
from ordertrail.session import ensure_checkpoint_dir

# Fixed "today" of the workbook and top-customer reports, so results are reproducible.
DEFAULT_AS_OF = dt.date(2024, 2, 1)


def _valid_customer_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_valid_line() & F.col("customer_id").isNotNull()).withColumn(
        "revenue", line_revenue().cast("bigint")
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a per-customer table that several global sorts will read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _snapshot(lines: DataFrame) -> Column:
    """The last order date of all lines plus one day, as a literal (one value reaches the driver)."""
    last = lines.agg(F.max("order_date")).first()[0]
    return F.date_add(F.lit(last), 1) if last is not None else F.lit(None).cast("date")


def _per_customer(valid: DataFrame, months: bool = True) -> DataFrame:
    """Dates, distinct orders, revenue and, if wanted, distinct months of each customer.

    Lines are summed up per order first and months per customer beside them,
    each after its own shuffle. Two distinct counts in one aggregate would make
    Spark collect several rows for every line of a file part in memory.
    """
    tasks = task_count(valid)
    orders = (
        valid.select("customer_id", "order_id", "order_date", "revenue")
        .repartition(tasks, "customer_id", "order_id")
        .groupBy("customer_id", "order_id")
        .agg(F.max("order_date").alias("last"), F.min("order_date").alias("first"), F.sum("revenue").alias("revenue"), F.count("revenue").alias("priced"))
        .withColumn("orders", F.col("order_id").isNotNull().cast("int"))
        .drop("order_id")
    )
    if months:
        active = distinct_rows(valid.where("order_date is not null").select("customer_id", month_start("order_date").alias("month")), tasks)
        orders = orders.unionByName(active.select("customer_id", F.lit(1).alias("months")), allowMissingColumns=True)
    return orders.groupBy("customer_id").agg(
        F.max("last").alias("last_purchase_date"),
        F.min("first").alias("first_purchase_date"),
        F.sum("orders").alias("frequency"),
        F.sum("revenue").alias("monetary"),
        *([F.coalesce(F.sum("months"), F.lit(0)).alias("months_active")] if months else []),
        F.sum("priced").alias("_priced"),
    )


def customer_facts(lines: DataFrame, months: bool = True) -> DataFrame:
    """Per customer with a valid line: everything the KPI customer reports use.

    Columns: customer_id, last and first order date, frequency (distinct
    orders), monetary (sum of revenue), months_active (unless ``months`` is
    false), priced line counts, and recency_days from the snapshot (last date
    of *all* lines + 1).
    """
    facts = _per_customer(_valid_customer_lines(lines), months)
    return facts.withColumn("recency_days", F.datediff(_snapshot(lines), "last_purchase_date"))


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and active months per customer (valid lines)."""
    return customer_facts(lines).select("customer_id", "recency_days", "frequency", "monetary", "months_active")


def score_quintiles(customers: DataFrame, recency: str, frequency: str, monetary: str) -> DataFrame:
    """Add r_score, f_score and m_score as NTILE(5) over all customers, 5 best.

    Recency sorts descending, frequency and monetary ascending; ties go by
    customer_id ascending and nulls sort as the lowest value.
    """
    base = _materialize(customers)
    cid = F.col("customer_id").asc()
    scored = with_ntile(base, [F.col(recency).desc_nulls_last(), cid], "r_score")
    scored = with_ntile(scored, [F.col(frequency).asc_nulls_first(), cid], "f_score")
    return with_ntile(scored, [F.col(monetary).asc_nulls_first(), cid], "m_score")


def kpi_segment(r: Column, f: Column) -> Column:
    """KPI-suite segment from r and f scores; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4), "Champion")
        .when((r >= 3) & (f >= 3), "Loyal")
        .when((r >= 4) & (f <= 2), "New Customer")
        .when(r.between(2, 3) & (f >= 3), "At Risk")
        .when((r <= 1) & (f >= 3), "Lost")
        .otherwise("Need Attention")
    )


def rfm_ntile_segments(lines: DataFrame) -> DataFrame:
    """RFM quintiles and the six KPI-suite segments per customer."""
    scored = score_quintiles(rfm_metrics(lines), "recency_days", "frequency", "monetary")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        kpi_segment(F.col("r_score"), F.col("f_score")).alias("segment"),
    )


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Size, behaviour and revenue share of each segment, by revenue descending."""
    per_segment = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("recency_days").alias("_recency"),
        F.count("recency_days").alias("_dated"),
        F.sum("frequency").alias("_frequency"),
        F.sum("monetary").alias("total_segment_revenue"),
        F.count("monetary").alias("_valued"),
    )
    # At most six rows: the unpartitioned windows are cheap.
    everyone = Window.partitionBy()
    return per_segment.select(
        "segment",
        "customer_count",
        percent_rounded("customer_count", F.sum("customer_count").over(everyone), 2).alias("pct_of_base"),
        rounded_ratio("_recency", "_dated", 1).alias("avg_recency_days"),
        rounded_ratio("_frequency", "customer_count", 2).alias("avg_purchase_frequency"),
        rounded_ratio("total_segment_revenue", "_valued", 2).alias("avg_clv"),
        "total_segment_revenue",
        percent_rounded("total_segment_revenue", F.sum("total_segment_revenue").over(everyone), 2).alias(
            "revenue_contribution_pct"
        ),
    ).orderBy(F.col("total_segment_revenue").desc_nulls_last())


def rfm_four_segments(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Workbook RFM: all lines, unit-price spend, recency from ``as_of``, four segments."""
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("price").cast("decimal(22,2)").alias("monetary"),
        )
    )
    scored = score_quintiles(per_customer, "recency", "frequency", "monetary")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r == 5) & (f == 5) & (m == 5), "champions")
        .when((r >= 4) & (f >= 4), "loyal_customer")
        .when(r <= 2, "at_risk")
        .otherwise("other")
    )
    return scored.select("customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", segment.alias("segment"))


def rfm_quantile_scores(clean: DataFrame) -> DataFrame:
    """Exploration-script RFM scores of the cleaned lines.

    Recency counts from the last cleaned date + 1, frequency counts *lines*,
    monetary sums revenue. r and m come from the quantile edges at 0.2, 0.4,
    0.6 and 0.8 (rounded half-up to 6 places): the score is 1 + the number of
    edges strictly below the value, so equal values share a score (r is
    reversed, 5 = most recent). f cuts the rank by frequency (ties by
    customer_id) into five equal-width bins.
    """
    per_customer = (
        clean.groupBy("customer_id")
        .agg(
            F.max("order_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("revenue").alias("monetary"),
        )
        .select("customer_id", F.datediff(_snapshot(clean), "_last").alias("recency"), "frequency", "monetary")
    )
    per_customer = _materialize(per_customer)
    long = per_customer.select(
        F.explode(
            F.array(
                F.struct(F.lit("recency").alias("k"), F.col("recency").cast("decimal(38,6)").alias("v")),
                F.struct(F.lit("monetary").alias("k"), F.col("monetary").cast("decimal(38,6)").alias("v")),
            )
        ).alias("s")
    ).select("s.*")
    probs = [0.2, 0.4, 0.6, 0.8]
    # Eight values reach the driver: four edges for each of two columns.
    found = quantile_values(long, "v", probs, group="k")
    edges = {c: [round_half_up(found.get((c, p)), 6) for p in probs] for c in ("recency", "monetary")}

    def bin_of(c: str) -> Column:
        score = F.lit(1)
        for e in edges[c]:
            if e is not None:
                score = score + F.when(F.col(c).cast("decimal(38,6)") > F.lit(str(e)).cast("decimal(38,6)"), 1).otherwise(0)
        return score

    ranked = with_positions(per_customer, [F.col("frequency").asc(), F.col("customer_id").asc()])
    return ranked.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        (F.lit(6) - bin_of("recency")).cast("int").alias("r_score"),
        rank_cut(F.col(POSITION) + 1, F.col(TOTAL), 5).alias("f_score"),
        bin_of("monetary").cast("int").alias("m_score"),
    )


def eda_segment(r: Column, f: Column) -> Column:
    """Exploration-script segment; the first matching rule wins (``New`` is never reached)."""
    return (
        F.when((r >= 4) & (f >= 4), "Champion")
        .when((r >= 3) & (f >= 3), "Loyal")
        .when((r >= 3) & (f <= 2), "Potential")
        .when((r >= 4) & (f <= 1), "New")
        .when((r <= 2) & (f >= 3), "At Risk")
        .otherwise("Lost")
    )


def rfm_quantile_segments(scores: DataFrame) -> DataFrame:
    """Label each customer with the exploration-script segment."""
    return scores.select(
        "customer_id", "r_score", "f_score", "m_score", eda_segment(F.col("r_score"), F.col("f_score")).alias("segment")
    )


def rfm_quantile_summary(scores: DataFrame) -> DataFrame:
    """Customers, mean and total monetary value per segment (the segment chart)."""
    labelled = scores.withColumn("segment", eda_segment(F.col("r_score"), F.col("f_score")))
    return (
        labelled.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("total_monetary"), F.count("monetary").alias("_n"))
        .select(
            "segment",
            "customers",
            rounded_ratio("total_monetary", "_n", 2, half_even=True).alias("avg_monetary"),
            F.col("total_monetary").cast("bigint").alias("total_monetary"),
        )
        .orderBy(F.col("total_monetary").desc_nulls_last())
    )


def top_customers(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most revenue from valid lines.

    The ``n`` rows are chosen first (a distributed top-k), then ranked among
    themselves: every customer with a larger total is among them, so the
    rank with gaps equals the rank over all customers. The share of revenue
    is against the total of all customers.
    """
    valid = _valid_customer_lines(lines)
    per_customer = _per_customer(valid).withColumnsRenamed({"frequency": "total_purchases", "monetary": "total_lifetime_value"})
    top = per_customer.orderBy(F.col("total_lifetime_value").desc_nulls_last(), "customer_id").limit(n)
    grand = F.lit(valid.agg(F.sum("revenue")).first()[0]).cast("bigint")
    # n rows: an unpartitioned window over them is cheap.
    by_value = Window.orderBy(F.col("total_lifetime_value").desc_nulls_last())
    return (
        top.select(
            "customer_id",
            "total_purchases",
            "months_active",
            "total_lifetime_value",
            mean_rounded("total_lifetime_value", "_priced", 2).alias("avg_order_value"),
            "last_purchase_date",
            F.datediff(F.lit(as_of), "last_purchase_date").alias("days_since_last_purchase"),
            F.rank().over(by_value).alias("revenue_rank"),
            rounded_ratio(F.col("total_lifetime_value") * 100, grand, 3).alias("pct_of_total_revenue"),
        )
        .orderBy(F.col("total_lifetime_value").desc_nulls_last(), "customer_id")
    )


def _price_spend(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("price").cast("decimal(22,2)").alias("revenue"), F.count_distinct("order_id").alias("frequency"))
    )


def top_customers_dense(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest sum of unit prices, with a dense rank."""
    top = _price_spend(lines).orderBy(F.col("revenue").desc_nulls_last(), "customer_id").limit(n)
    by_value = Window.orderBy(F.col("revenue").desc_nulls_last())
    return top.select("customer_id", "revenue", "frequency", F.dense_rank().over(by_value).alias("rev_rnk")).orderBy(
        F.col("revenue").desc_nulls_last(), "customer_id"
    )


def bottom_customers_dense(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the smallest sum of unit prices, dense-ranked from the top.

    The rank from the top is (number of distinct sums) + 1 - (dense rank from
    the bottom); the bottom rank is exact within the ``n`` smallest.
    """
    spend = _price_spend(lines).where(F.col("revenue").isNotNull())
    bottom = spend.orderBy(F.col("revenue").asc(), "customer_id").limit(n)
    distinct_sums = spend.agg(F.count_distinct("revenue")).first()[0]
    by_value = Window.orderBy(F.col("revenue").asc())
    return (
        bottom.select(
            "customer_id", "revenue", "frequency", (F.lit(distinct_sums) + 1 - F.dense_rank().over(by_value)).cast("int").alias("rev_rnk")
        )
        .orderBy("revenue", "customer_id")
    )


def customer_lifetime(lines: DataFrame) -> DataFrame:
    """Per customer from valid lines: purchases, lifetime value, first and last date, tenure."""
    facts = customer_facts(lines, months=False)
    return facts.select(
        "customer_id",
        F.col("frequency").alias("purchase_count"),
        F.col("monetary").alias("lifetime_value"),
        "first_purchase_date",
        "last_purchase_date",
        F.datediff("last_purchase_date", "first_purchase_date").alias("customer_lifetime_days"),
    )


# Purchase-count buckets: (label, lowest count, highest count or None for no limit).
PURCHASE_BUCKETS = (("1 Purchase", 1, 1), ("2-3 Purchases", 2, 3), ("4-6 Purchases", 4, 6), ("7+ Purchases", 7, None))

# Loyalty tiers by distinct orders: (label, lowest, highest or None).
LOYALTY_TIERS = (("One-time", 1, 1), ("Occasional", 2, 3), ("Frequent", 4, 6), ("Loyal", 7, None))


def _bucket(count: Column, buckets) -> tuple[Column, Column]:
    label = F.lit(None).cast("string")
    order = F.lit(None).cast("int")
    for name, lo, hi in reversed(buckets):
        cond = count >= lo if hi is None else count.between(lo, hi)
        label = F.when(cond, F.lit(name)).otherwise(label)
        order = F.when(cond, F.lit(lo)).otherwise(order)
    return label, order


def purchase_frequency_buckets(lines: DataFrame) -> DataFrame:
    """Customers per purchase-count bucket, with value, tenure and revenue share."""
    lifetime = customer_lifetime(lines).where(F.col("purchase_count") > 0)
    label, order = _bucket(F.col("purchase_count"), PURCHASE_BUCKETS)
    per_bucket = (
        lifetime.select(label.alias("purchase_frequency"), order.alias("_lo"), "lifetime_value", "customer_lifetime_days")
        .groupBy("purchase_frequency", "_lo")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("lifetime_value").alias("segment_revenue"),
            F.count("lifetime_value").alias("_valued"),
            F.sum("customer_lifetime_days").alias("_days"),
            F.count("customer_lifetime_days").alias("_dated"),
        )
    )
    everyone = Window.partitionBy()  # four rows at most
    return per_bucket.select(
        "purchase_frequency",
        "customer_count",
        percent_rounded("customer_count", F.sum("customer_count").over(everyone), 2).alias("pct_of_customers"),
        rounded_ratio("segment_revenue", "_valued", 2).alias("avg_clv"),
        F.col("segment_revenue").cast("bigint").alias("segment_revenue"),
        rounded_ratio("_days", "_dated", 0).alias("avg_customer_tenure_days"),
        percent_rounded("segment_revenue", F.sum("segment_revenue").over(everyone), 2).alias("revenue_contribution_pct"),
        "_lo",
    ).orderBy("_lo").drop("_lo")


def orders_per_customer(lines: DataFrame) -> DataFrame:
    """Distinct orders per customer over all lines; customers without an order id are left out."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .where(F.col("total_orders") > 0)
    )


def repeat_vs_one_time(lines: DataFrame) -> DataFrame:
    """Customers with one distinct order against those with more."""
    kind = F.when(F.col("total_orders") == 1, "one_time").otherwise("repeat")
    return orders_per_customer(lines).groupBy(kind.alias("customer_type")).agg(F.count(F.lit(1)).alias("customers"))


def loyalty_segments(lines: DataFrame) -> DataFrame:
    """Customers per loyalty tier of distinct orders, largest tier first."""
    label, _ = _bucket(F.col("total_orders"), LOYALTY_TIERS)
    return (
        orders_per_customer(lines)
        .groupBy(label.alias("loyalty_segment"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc())
    )


def repeat_purchase_rate(lines: DataFrame) -> DataFrame:
    """Percent of customers with more than one distinct order (half-up, 2 places)."""
    per = orders_per_customer(lines)
    return per.agg(count_where(F.col("total_orders") > 1).alias("_repeat"), F.count(F.lit(1)).alias("_all")).select(
        percent_rounded("_repeat", "_all", 2).alias("repeat_purchase_rate")
    )


def revenue_concentration(lines: DataFrame, top_share: float = 0.2) -> DataFrame:
    """Share of valid-line revenue that comes from the top ``top_share`` of customers.

    With n customers, the top k = ceil(top_share * n) by revenue count. Their
    revenue is found from the distribution of per-customer revenue: values
    are counted, placed in descending order, and each value contributes
    ``min(count, max(0, k - position)) * value``. Customers without known
    revenue count as 0.
    """
    per_customer = (
        _valid_customer_lines(lines)
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"))
    )
    counts = per_customer.groupBy("revenue").agg(F.count(F.lit(1)).alias("_w"))
    placed = with_positions(counts, [F.col("revenue").desc()], weight="_w")
    k = F.ceil(F.col(TOTAL) * F.lit(top_share)).cast("long")
    taken = F.least(F.col("_w"), F.greatest(F.lit(0), k - F.col(POSITION)))
    summary = placed.agg(
        F.first(TOTAL).alias("customers"),
        F.first(k).alias("top_customers"),
        F.sum(taken * F.col("revenue")).cast("bigint").alias("top_revenue"),
        F.sum(F.col("_w") * F.col("revenue")).cast("bigint").alias("total_revenue"),
    )
    return summary.select(
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("top_customers", F.lit(0)).cast("bigint").alias("top_customers"),
        "top_revenue",
        "total_revenue",
        percent_rounded("top_revenue", "total_revenue", 2).alias("top_share_pct"),
    )


def customer_mart(lines: DataFrame) -> DataFrame:
    """One row of facts per customer with a valid line, for downstream reports.

    Joins, by construction rather than by key, the KPI-suite RFM scores and
    segment, active months, lifetime dates, cohort month, loyalty tier and
    one-time/repeat type, all from valid lines.
    """
    scored = score_quintiles(customer_facts(lines), "recency_days", "frequency", "monetary")
    tier, _ = _bucket(F.col("frequency"), LOYALTY_TIERS)
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "months_active",
        "r_score",
        "f_score",
        "m_score",
        kpi_segment(F.col("r_score"), F.col("f_score")).alias("segment"),
        "first_purchase_date",
        "last_purchase_date",
        F.datediff("last_purchase_date", "first_purchase_date").alias("customer_lifetime_days"),
        month_start("first_purchase_date").alias("cohort_month"),
        tier.alias("loyalty_segment"),
        F.when(F.col("frequency") == 1, "one_time").otherwise("repeat").alias("customer_type"),
    )


def customer_next_purchase_gap(lines: DataFrame) -> DataFrame:
    """Per customer: distinct orders and the median and mean days between consecutive ones.

    An order's day is its earliest valid line. Orders are taken in day order;
    orders on the same day are 0 days apart. ``mean_gap_days`` (half-up, 2
    places) is (last day - first day) / (orders - 1); ``median_gap_days``
    interpolates between the middle two gaps. Both are null for a customer
    with one order.

    Orders are first reduced to one row per customer and day with its number
    of orders, so the per-customer window holds at most one row per calendar
    day: a customer with a third of all lines still fits one task. Each day
    then contributes ``orders - 1`` gaps of 0 and one gap from the previous
    day, fed to an exact, frequency-weighted median.
    """
    valid = _valid_customer_lines(lines).where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    orders = valid.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("order_day"))
    days = orders.groupBy("customer_id", "order_day").agg(F.count(F.lit(1)).alias("orders"))
    previous = F.lag("order_day").over(Window.partitionBy("customer_id").orderBy("order_day"))
    gaps = days.select("customer_id", "order_day", "orders", F.datediff("order_day", previous).alias("gap"))
    weighted = gaps.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("gap"), (F.col("orders") - 1).alias("w"), F.col("orders").alias("n"), F.col("order_day").alias("day")),
                F.struct(F.col("gap").alias("gap"), F.lit(1).cast("long").alias("w"), F.lit(0).cast("long").alias("n"), F.col("order_day").alias("day")),
            )
        ).alias("g"),
    ).select("customer_id", "g.*")
    per_customer = weighted.groupBy("customer_id").agg(
        F.sum("n").alias("order_count"),
        F.min("day").alias("first_order_date"),
        F.max("day").alias("last_order_date"),
        F.expr("percentile(gap, 0.5, w)").alias("median_gap_days"),
    )
    return per_customer.select(
        "customer_id",
        "order_count",
        "first_order_date",
        "last_order_date",
        "median_gap_days",
        rounded_ratio(F.datediff("last_order_date", "first_order_date"), F.col("order_count") - 1, 2).alias("mean_gap_days"),
    )
