from decimal import Decimal

import pytest

from ordertrail.operators import stats

NAMES = [
    "describe_numeric", "numeric_moments", "categorical_cardinality", "revenue_correlation", "numeric_histograms",
    "category_line_counts", "payment_method_share", "delivery_time_distribution", "monthly_volume", "kpi_summary",
]


def test_moments_and_constant_column(spark):
    rows = [(Decimal(v), 1) for v in ["1", "2", "2", "5", "7", "30"]]
    df = spark.createDataFrame(rows, "price decimal(12,2), quantity int")
    out = {r.column_name: r for r in stats.numeric_moments(df, ["price", "quantity"]).collect()}
    assert (out["price"].skewness, out["price"].kurtosis) == (1.631, 0.905)
    assert out["quantity"].skewness is None and out["quantity"].kurtosis is None
    corr = {r.column_name: r.correlation for r in stats.revenue_correlation(df, ["price", "quantity"], "price").collect()}
    assert corr == {"price": 1.0, "quantity": None}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,)], "v double")
    out = stats.numeric_histograms(df, {"v": 5}).collect()
    assert [r["count"] for r in out] == [1, 1, 0, 0, 1]
    assert sum(r["count"] for r in out) == 3
