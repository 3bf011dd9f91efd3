"""Distinct rows and distinct counts: right with nulls, and compared only after the shuffle."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertrail.operators import cleaning, distinct, products, trends
from ordertrail.operators.distinct import aggregate_with_distinct
from ordertrail.schema import LINE_SCHEMA


@pytest.fixture
def lines(spark):
    row = lambda order, customer, category: (order, customer, dt.date(2022, 1, 1), 1, category, Decimal("10"), 1, Decimal("0"), "UPI", "A", None, Decimal("1"), 0)
    rows = [row(1, 7, "x"), row(1, 7, "x"), row(2, 7, "x"), row(None, 8, "x"), row(3, None, None), row(3, None, None), row(4, None, None)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_counts_with_nulls(lines):
    out = aggregate_with_distinct(lines, ["category", "state"], {"orders": "order_id", "customers": "customer_id"}, F.count("*").alias("lines"))
    assert {tuple(r) for r in out.collect()} == {("x", None, 4, 2, 2), (None, None, 3, 2, 0)}


@pytest.mark.parametrize("report", [
    products.category_performance, products.payment_geo_performance, products.return_quality, trends.monthly_revenue_trend,
])
def test_distinct_counts_do_not_multiply_the_lines(lines, capsys, report):
    report(lines).explain()
    assert "Expand" not in capsys.readouterr().out


def test_repeated_lines_are_compared_after_the_shuffle(lines, capsys):
    out = cleaning.distinct_lines(lines)
    assert out.count() == 5
    out.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


@pytest.mark.parametrize("deal", [cleaning.distinct_lines, cleaning.complete_distinct_lines, cleaning.clean_lines])
def test_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch, deal):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 2, raising=False)
    rows = [(k, 7, dt.date(2022, 1, 1), 1, "x", Decimal(k), 1, Decimal(0), "UPI", "A", "B", Decimal(1), 0) for k in range(20)] * 2
    out = deal(spark.createDataFrame(rows, LINE_SCHEMA))
    assert out.rdd.getNumPartitions() == 20
    assert out.count() == 20
