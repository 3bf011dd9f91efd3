"""Forecasts against held-out months, and the reports on orders, customers' months and suggestions."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ordertrail.operators import forecasts, orders, revenue_drivers
from ordertrail.plans import customers as customer_jobs
from ordertrail.plans import orders as order_jobs
from ordertrail.plans import trends as trend_jobs
from tests.conftest import data_root
from tests.support import assert_same_rows, duckdb_rows
from tests.test_market_reports import lines_of

JOBS = {
    "order_mart": order_jobs.order_mart,
    "revenue_change_drivers": trend_jobs.revenue_change_drivers,
    "customer_product_suggestions": customer_jobs.customer_product_suggestions,
}
YEAR_BEFORE = """
WITH v AS (
  SELECT category, date_trunc('month', order_date)::DATE AS m, sum(trunc(price * quantity * (100 - discount) / 100)::BIGINT)::DOUBLE AS r
  FROM order_lines WHERE return_flag IN (0, 1) GROUP BY ALL
)
SELECT category, (m + INTERVAL 1 YEAR)::DATE, coalesce(r, 0) FROM v WHERE m IN ('2022-11-01', '2022-12-01', '2023-01-01')
"""


@pytest.fixture(scope="module")
def many_lines(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.1", "order_lines.parquet"))


def test_parts_of_the_change_add_up(spark, odd_dir):
    rows = sorted(trend_jobs.revenue_change_drivers(spark, odd_dir).collect())
    for before, now in zip(rows, rows[1:]):
        assert sum(now[p] for p in revenue_drivers.PARTS) == now.total_revenue - before.total_revenue


def test_orders_whose_lines_disagree(spark):
    rows = [{"order_id": 1, "city": "Pune", "customer_id": 5}, {"order_id": 1, "city": "pune", "customer_id": None}, {"order_id": 2, "city": None}]
    facts = orders.order_facts(lines_of(spark, rows))
    assert_same_rows(facts.select("order_id", "customer_id", "city", "lines", "products").collect(), [(1, 5, None, 2, 0), (2, None, None, 1, 0)])
    assert [(r.order_id, r.disagreeing) for r in orders.conflicting_orders(facts).collect()] == [(1, ["city"])]
    assert tuple(orders.order_summary(facts).first()) == (2, 0.0, 0.0)


def test_revenue_forecast_beats_the_year_before(spark, many_lines):
    rows = forecasts.revenue_forecast(many_lines).collect()
    naive = {(c, m): r for c, m, r in duckdb_rows(os.path.join(data_root(), "sf0.1"), YEAR_BEFORE)[1]}
    error = sum(abs(r.forecast_revenue - r.actual_revenue) for r in rows)
    assert error <= 0.75 * sum(abs(naive.get((r.category, r.month), 0) - r.actual_revenue) for r in rows)


def test_customer_values_meet_what_followed(many_lines):
    rows = sorted(forecasts.customer_value_forecast(many_lines).collect(), key=lambda r: -r.expected_revenue)
    revenue = sum(r.actual_revenue for r in rows)
    assert len(rows) >= 10_000
    assert sum(r.expected_orders for r in rows) == pytest.approx(sum(r.actual_orders for r in rows), rel=0.25)
    assert sum(r.expected_revenue for r in rows) == pytest.approx(revenue, rel=0.4)
    assert sum(r.actual_revenue for r in rows[: len(rows) // 5]) >= 0.67 * revenue


def test_later_lines_change_no_forecast(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "order_lines.parquet"))
    known = lines.where(F.col("order_date") <= dt.date(2023, 10, 31))
    for forecast in (forecasts.revenue_forecast, forecasts.customer_value_forecast):
        learned = lambda df: df.select([c for c in df.columns if not c.startswith("actual")]).collect()
        assert_same_rows(learned(forecast(known)), learned(forecast(lines)))


def test_expected_lines():
    year = {m: 10 * (m % 12 + 1) for m in range(100, 112)}
    grown = year | {m + 12: 2 * n for m, n in year.items()}
    assert forecasts.expected_lines(grown, 124, 3) == [2 * grown[m] for m in (112, 113, 114)]
    assert forecasts.expected_lines({1: 30, 2: 60}, 3, 2) == [30, 30]
