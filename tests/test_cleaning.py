from decimal import Decimal

import pytest

from ordertrail.operators import cleaning

SIMPLE = ["line_revenue", "price_median_fill", "price_iqr_cap", "drop_incomplete_lines", "distinct_lines", "cleaning_report"]


def test_median_and_fence_by_hand(spark):
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in ["10", "20", None]], "price decimal(12,2)")
    assert cleaning.price_median(df) == Decimal("15")
    df = spark.createDataFrame([(Decimal(v),) for v in ["1", "2", "2", "5", "7", "30"]], "price decimal(12,2)")
    assert cleaning.iqr_fence(df) == Decimal("13.25")
    capped = [r.price for r in cleaning.cap_price(df, Decimal("13.25")).collect()]
    assert max(capped) == Decimal("13.25") and len(capped) == 6


def test_revenue_exact(spark):
    rows = [(Decimal("99.99"), 3, Decimal("10")), (Decimal("1000"), 1, Decimal("7")), (None, 1, Decimal("0"))]
    df = spark.createDataFrame(rows, "price decimal(12,2), quantity int, discount decimal(5,2)")
    assert [r.revenue for r in cleaning.add_revenue(df).collect()] == [269, 930, None]
