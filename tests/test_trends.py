import datetime as dt
from decimal import Decimal

from ordertrail.operators import trends
from ordertrail.plans import trends as trend_jobs
from ordertrail.reference_sql import reference_sql
from ordertrail.schema import LINE_SCHEMA
from tests.support import assert_matches_sql


def _line(order_id, customer_id, day, price, quantity=1, discount="0", flag=0):
    return (
        order_id, customer_id, day, 1, "Books", None if price is None else Decimal(price), quantity,
        Decimal(discount), "UPI", "Pune", "MH", Decimal("2.00"), flag,
    )


def test_monthly_revenue_trend_matches_sql(spark, sf_dir):
    df = trend_jobs.monthly_revenue_trend(spark, sf_dir)
    assert_matches_sql(df, sf_dir, reference_sql("monthly_revenue_trend"))


def test_monthly_revenue_trend_odd(spark, odd_dir):
    df = trend_jobs.monthly_revenue_trend(spark, odd_dir)
    assert_matches_sql(df, odd_dir, reference_sql("monthly_revenue_trend"))


def test_gap_and_zero_month(spark):
    rows = [
        _line(1, 1, dt.date(2022, 1, 3), "100"),
        _line(2, 1, dt.date(2022, 2, 3), "0"),
        _line(3, 2, dt.date(2022, 4, 3), "50"),
        _line(4, 2, dt.date(2022, 4, 4), "10", flag=75),  # stray flag: not a valid line
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    out = {r["month"]: r for r in trends.monthly_revenue_trend(df).collect()}
    assert [out[m]["mom_growth_pct"] for m in sorted(out)] == [None, -100.0, None]
    assert [out[m]["moving_avg_3m"] for m in sorted(out)] == [100.0, 50.0, 50.0]
    assert out[dt.date(2022, 4, 1)]["total_orders"] == 1


def test_workbook_monthly_reports_match_sql(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        for name in ("monthly_sales_summary", "monthly_price_revenue", "monthly_price_growth"):
            assert_matches_sql(getattr(trend_jobs, name)(spark, d), d, reference_sql(name))
