import datetime as dt
from decimal import Decimal

import pytest

from ordertrail.operators import products
from ordertrail.schema import LINE_SCHEMA

NAMES = [
    "category_performance", "category_order_counts", "category_summary", "category_affinity",
    "payment_geo_performance", "top_cities", "return_quality",
]


def _line(order_id, category, flag=0, price="10"):
    return (order_id, 1, dt.date(2022, 1, 1), 1, category, Decimal(price), 1, Decimal("0"), "UPI", "A", "B", Decimal("1"), flag)


def test_affinity_by_hand(spark):
    rows = [_line(1, "A"), _line(1, "A"), _line(1, "B"), _line(2, "A"), _line(2, "B"), _line(2, "C"), _line(3, "C")]
    out = products.category_affinity(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert sorted(tuple(r) for r in out) == [("A", "B", 2), ("A", "C", 1), ("B", "C", 1)]


def test_rating_boundaries(spark):
    rows = []
    for returns, cat in enumerate(["w", "x", "y", "z"]):
        rows += [_line(i, cat, 1 if i < returns else 0) for i in range(20)]
    out = {r.category: r.quality_rating for r in products.return_quality(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert out == {"w": "Excellent", "x": "Good", "y": "Fair", "z": "Poor"}


def test_stray_flag(spark):
    rows = [_line(1, "A", 0), _line(2, "A", 1), _line(3, "A", 75)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    perf = products.category_performance(df).collect()[0]
    assert perf.return_rate_pct == 50.0
    q = products.return_quality(df).collect()[0]
    assert (q.return_rate_pct, q.net_revenue_kept, q.lost_revenue_to_returns) == (33.33, 10, 10)
