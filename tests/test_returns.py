import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertrail.operators import customers, products, returns
from ordertrail.plans import customers as customer_jobs
from ordertrail.plans import products as product_jobs
from ordertrail.plans import returns as jobs
from ordertrail.reference_sql import reference_sql
from ordertrail.schema import LINE_SCHEMA
from tests.support import assert_matches_sql

JOBS = {
    "discount_band_performance": jobs.discount_band_performance,
    "delivery_time_return_link": jobs.delivery_time_return_link,
    "payment_return_rate_by_month": jobs.payment_return_rate_by_month,
    "city_category_revenue": product_jobs.city_category_revenue,
    "customer_next_purchase_gap": customer_jobs.customer_next_purchase_gap,
    "state_delivery_performance": jobs.state_delivery_performance,
    "category_month_return_rate": jobs.category_month_return_rate,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf_dir, odd_dir, name):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(JOBS[name](spark, d), d, reference_sql(name))


def _line(order_id, customer_id=1, day=1, discount="0", delivery="2", flag=0, price="100", method="UPI", month=1, product=1):
    return (
        order_id, customer_id, dt.date(2022, month, day), product, "Books", Decimal(price), 1,
        None if discount is None else Decimal(discount), method, "Pune", "MH",
        None if delivery is None else Decimal(delivery), flag,
    )


def test_discount_bands(spark):
    rows = [
        _line(1, discount="0"), _line(2, discount="0.5"), _line(3, discount="10"), _line(4, discount="10.01", flag=1),
        _line(5, discount="43.56"), _line(6, discount=None), _line(7, discount="20", flag=75),
    ]
    out = returns.discount_band_performance(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    got = [(r.discount_band, r.band_index, r.lines, r.returned_lines, r.return_rate_pct) for r in out]
    # The stray flag 75 is left out; a missing discount has no band and no revenue.
    assert got == [
        ("0", 0, 1, 0, 0.0),
        ("1-10", 1, 2, 0, 0.0),
        ("11-20", 2, 1, 1, 100.0),
        ("41-50", 5, 1, 0, 0.0),
        (None, None, 1, 0, 0.0),
    ]
    revenue = {r.discount_band: r.total_revenue for r in out}
    assert revenue == {"0": 100, "1-10": 99 + 90, "11-20": 89, "41-50": 56, None: None}
    assert sum(r.revenue_share_pct for r in out if r.revenue_share_pct is not None) == pytest.approx(100.0, abs=0.02)


def test_delivery_days(spark):
    rows = [
        _line(1, delivery="4.5", flag=1), _line(2, delivery="4"), _line(3, delivery="-1", flag=1),
        _line(4, delivery=None), _line(5, delivery="5", flag=None),
    ]
    out = returns.delivery_time_return_link(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [tuple(r) for r in out] == [(-1, 1, 1, 100.0, 100), (4, 2, 1, 50.0, 100), (None, 1, 0, 0.0, 0)]


def test_payment_months(spark):
    rows = [
        _line(1, method="UPI", month=1, flag=1), _line(2, method="UPI", month=1, day=31), _line(3, method="UPI", month=1),
        _line(4, method="COD", month=2, flag=1), _line(5, method=None, month=2),
    ]
    out = returns.payment_return_rate_by_month(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [tuple(r) for r in out] == [
        ("COD", dt.date(2022, 2, 1), 1, 1, 100.0),
        ("UPI", dt.date(2022, 1, 1), 3, 1, 33.33),
        (None, dt.date(2022, 2, 1), 1, 0, 0.0),
    ]


def test_city_category(spark):
    rows = [_line(1, customer_id=1), _line(1, customer_id=1), _line(2, customer_id=2, flag=1), _line(3, flag=75)]
    out = products.city_category_revenue(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [tuple(r) for r in out] == [("Pune", "Books", 3, 2, 2, 300)]


def test_purchase_gaps_by_hand(spark):
    rows = [
        # Customer 1: orders on days 1, 1, 4 and 10 (order 12 also has a later line on day 20).
        _line(10, customer_id=1, day=1), _line(11, customer_id=1, day=1), _line(12, customer_id=1, day=4),
        _line(12, customer_id=1, day=20), _line(13, customer_id=1, day=10),
        # Customer 2: one order over two lines; customer 3 only a stray flag.
        _line(20, customer_id=2, day=5), _line(20, customer_id=2, day=6), _line(30, customer_id=3, flag=75),
    ]
    out = {r.customer_id: r for r in customers.customer_next_purchase_gap(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert set(out) == {1, 2}
    one = out[1]
    # Gaps 0, 3 and 6: median 3, mean (10 - 1) / 3 = 3.
    assert (one.order_count, one.first_order_date, one.last_order_date) == (4, dt.date(2022, 1, 1), dt.date(2022, 1, 10))
    assert (one.median_gap_days, one.mean_gap_days) == (3.0, 3.0)
    two = out[2]
    assert (two.order_count, two.median_gap_days, two.mean_gap_days) == (1, None, None)


def test_purchase_gaps_hot_customer(spark):
    """One customer with most of the orders, many on the same day, against a brute-force median."""
    rows = []
    oid = 0
    for day in range(1, 29):
        for _ in range(1 + (day * 7) % 5):
            oid += 1
            rows.append(_line(oid, customer_id=9, day=day))
    rows += [_line(10_000, customer_id=8, day=3), _line(10_001, customer_id=8, day=17)]
    out = {r.customer_id: r for r in customers.customer_next_purchase_gap(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    days = sorted(r[2].day for r in rows if r[1] == 9)
    gaps = sorted(b - a for a, b in zip(days, days[1:]))
    mid = (len(gaps) - 1) / 2
    median = (gaps[int(mid)] + gaps[int(mid + 0.5)]) / 2
    assert out[9].order_count == len(days)
    assert out[9].median_gap_days == median
    assert out[9].mean_gap_days == round((days[-1] - days[0]) / (len(days) - 1), 2)
    assert (out[8].median_gap_days, out[8].mean_gap_days) == (14.0, 14.0)


def test_state_delivery_against_brute_force(spark):
    """A hot state with most lines, odd delivery times and stray flags, against a plain median."""
    rows = []
    for i in range(301):
        rows.append(_line(i, delivery=str((i * 7) % 11 + (i % 2) * 0.5), flag=1 if i % 9 == 0 else 0))
    rows += [
        _line(1000, delivery="-1", flag=0), _line(1001, delivery=None, flag=1), _line(1002, delivery="9", flag=75),
    ]
    hot = rows[:]
    rows += [_line(2000 + i, delivery=d) for i, d in enumerate(["2", "3"])]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    rows_for = {"MH": hot, "KA": rows[len(hot):]}
    df = df.withColumn("state", F.when(F.col("order_id") >= 2000, F.lit("KA")).otherwise(F.col("state")))
    out = {r.state: r for r in returns.state_delivery_performance(df).collect()}
    assert set(out) == {"MH", "KA"}
    for state, rs in rows_for.items():
        valid = [r for r in rs if r[12] in (0, 1)]
        times = sorted(float(r[11]) for r in valid if r[11] is not None)
        mid = (len(times) - 1) / 2
        median = (times[int(mid)] + times[int(mid + 0.5)]) / 2
        got = out[state]
        assert (got.lines, got.timed_lines) == (len(valid), len(times))
        assert got.median_delivery_days == median
        assert got.mean_delivery_days == float(
            (sum(Decimal(str(t)) for t in times) / len(times)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        )
        assert got.returned_lines == sum(1 for r in valid if r[12] == 1)


def test_category_months(spark):
    rows = [
        _line(1, month=1, flag=1), _line(2, month=1, day=31), _line(3, month=2, flag=75),
        _line(4, month=2, flag=None), _line(5, month=3, flag=1, price="50", discount="10"),
    ]
    out = returns.category_month_return_rate(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [tuple(r) for r in out] == [
        ("Books", dt.date(2022, 1, 1), 2, 1, 50.0, 100),
        ("Books", dt.date(2022, 3, 1), 1, 1, 100.0, 45),
    ]


def test_product_hotspots(spark):
    lines = [_line(k, product=1, flag=int(k < 15)) for k in range(30)] + [_line(100 + k, product=2, flag=2 * int(k < 2)) for k in range(70)]
    lines += [_line(300 + k, product=3, flag=1) for k in range(5)]
    catalog = spark.createDataFrame([(1, "Lamp", "Home"), (2, "Chair", "Home"), (3, "Pen", "Office")], "product_id long, product_name string, category string")
    out = returns.product_return_hotspots(spark.createDataFrame(lines, LINE_SCHEMA), catalog).collect()
    # Half of product 1 comes back, against 15 of 100 lines of its category; product 3 has too few lines.
    assert [(r.product_id, r.return_rate_pct, r.category_return_rate_pct, r.lost_revenue_to_returns) for r in out] == [(1, 50.0, 15.0, 1500)]
