import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertrail.operators import cohorts, customers, distinct
from ordertrail.operators.ranking import with_positions
from ordertrail.schema import LINE_SCHEMA

NAMES = [
    "rfm_four_segments", "rfm_quantile_scores",
    "rfm_quantile_segments", "rfm_quantile_summary", "top_customers", "top_customers_dense", "bottom_customers_dense",
    "customer_lifetime", "purchase_frequency_buckets", "repeat_vs_one_time", "loyalty_segments", "repeat_purchase_rate",
    "revenue_concentration",
]
COHORTS = ["cohort_activity", "cohort_retention", "cohort_retention_indexed", "cohort_retention_day_grain", "cohort_retention_matrix"]


def _line(customer, day, order, price="10", flag=0):
    return (order, customer, day, 1, "Books", Decimal(price), 1, Decimal("0"), "UPI", "A", "B", Decimal("1"), flag)


def test_day_grain_offsets(spark):
    rows = [_line(1, dt.date(2022, 1, 15), 1), _line(1, dt.date(2022, 2, 10), 2), _line(1, dt.date(2022, 3, 5), 3)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    by_month = sorted(r.month_no for r in cohorts.cohort_activity(df).collect())
    by_day = sorted(r.month_number for r in cohorts.cohort_retention_day_grain(df).collect())
    assert by_month == [0, 1, 2] and by_day == [0, 1]


def test_customer_counts_do_not_multiply_the_lines(spark, capsys):
    """An order over two months, lines without order or date, and a repeated line."""
    jan, feb = dt.date(2022, 1, 3), dt.date(2022, 2, 3)
    rows = [_line(1, jan, 1), _line(1, feb, 1), _line(1, feb, 1), _line(1, feb, 2), _line(1, jan, None), _line(2, None, 3), _line(3, jan, None)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    facts = customers.rfm_metrics(df)
    assert {tuple(r) for r in facts.collect()} == {(1, 1, 2, 50, 2), (2, None, 1, 10, 0), (3, 32, 0, 10, 1)}
    facts.explain()
    customers.top_customers(df).explain()
    assert "Expand" not in capsys.readouterr().out


def test_orders_of_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 2)
    df = spark.createDataFrame([_line(k % 3, dt.date(2022, 1, 3), k) for k in range(40)], LINE_SCHEMA)
    facts = customers.rfm_metrics(df)
    assert {r.customer_id: r.frequency for r in facts.collect()} == {0: 14, 1: 13, 2: 13}
    facts.explain()
    dealt = [x for x in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in x]
    assert dealt and all(", 20), REPARTITION_BY_NUM" in x for x in dealt)


def test_retention_rounding(spark):
    rows = [_line(c, dt.date(2022, 1, 3), c) for c in (1, 2, 3)] + [_line(c, dt.date(2022, 2, 3), 10 + c) for c in (1, 2)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    kpi = {r.month_offset: r.retention_pct for r in cohorts.cohort_retention(df).collect()}
    indexed = {r.month_number: r.retention_pct for r in cohorts.cohort_retention_indexed(df).collect()}
    assert kpi == {0: 100.0, 1: 66.7} and indexed == {0: 100, 1: 66}


def test_ties_and_ranks(spark):
    rows = [_line(1, dt.date(2022, 1, 3), 1, "50"), _line(2, dt.date(2022, 1, 3), 2, "50"), _line(3, dt.date(2022, 1, 3), 3, "10")]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    top = {r.customer_id: r.revenue_rank for r in customers.top_customers(df).collect()}
    dense = {r.customer_id: r.rev_rnk for r in customers.top_customers_dense(df).collect()}
    assert top == {1: 1, 2: 1, 3: 3} and dense == {1: 1, 2: 1, 3: 2}


def test_lines_against_orders(spark):
    rows = [_line(1, dt.date(2022, 1, 3), 1), _line(1, dt.date(2022, 1, 3), 1, "20")]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    assert customers.repeat_purchase_rate(df).first()[0] == 0.0


def test_quintiles_of_seven(spark):
    rows = [_line(c, dt.date(2022, 1, c), c, str(c)) for c in range(1, 8)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    tiles = [r.m_score for r in sorted(customers.rfm_ntile_segments(df).collect(), key=lambda r: r.customer_id)]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_segments_by_hand(spark):
    """Ten customers: customer c buys c times, the last time on day c, so r and f scores rise together."""
    rows = [_line(c, dt.date(2022, 1, c), 100 * c + k, "10", 0) for c in range(1, 11) for k in range(c)]
    # Customer 11 buys most often, but first of all; returned and unknown flags.
    rows += [_line(11, dt.date(2021, 1, 1), 2000 + k, "1", 1) for k in range(20)] + [_line(12, dt.date(2022, 1, 20), 9, "5", 75)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    metrics = {r.customer_id: (r.recency_days, r.frequency, r.monetary, r.months_active) for r in customers.rfm_metrics(df).collect()}
    assert metrics[1] == (20, 1, 10, 1) and metrics[10] == (11, 10, 100, 1) and metrics[11] == (385, 20, 20, 1) and 12 not in metrics
    segments = customers.rfm_ntile_segments(df)
    found = {r.customer_id: (r.r_score, r.f_score, r.segment) for r in segments.collect()}
    # Eleven customers in five tiles: 3, 2, 2, 2, 2.
    assert found[11] == (1, 5, "Lost") and found[1] == (1, 1, "Need Attention") and found[10] == (5, 5, "Champion")
    assert found[6] == (3, 3, "Loyal") and found[5] == (3, 2, "Need Attention") and found[4] == (2, 2, "Need Attention")
    summary = {r.segment: r for r in customers.rfm_segment_summary(segments).collect()}
    assert sum(r.customer_count for r in summary.values()) == 11
    assert summary["Lost"].total_segment_revenue == 20 and summary["Lost"].avg_recency_days == 385.0
    mart = {r.customer_id: r for r in customers.customer_mart(df).collect()}
    assert {c: r.segment for c, r in mart.items()} == {c: x[2] for c, x in found.items()}
    assert mart[1].customer_type == "one_time" and mart[10].customer_type == "repeat" and mart[11].cohort_month == dt.date(2021, 1, 1)


@pytest.mark.parametrize("r,f,segment", [(5, 4, "Champion"), (3, 5, "Loyal"), (4, 1, "New Customer"), (2, 3, "At Risk"), (1, 5, "Lost"), (2, 2, "Need Attention"), (3, 1, "Need Attention")])
def test_every_segment(spark, r, f, segment):
    assert spark.range(1).select(customers.kpi_segment(F.lit(r), F.lit(f))).first()[0] == segment


def test_positions_over_partitions(spark):
    """Positions, weighted or not, with ties and nulls, against a sorted list."""
    values = [(i, None if i % 7 == 0 else i % 5, i % 3) for i in range(200)]
    df = spark.createDataFrame(values, "id int, v int, w int").repartition(5)
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    expected = sorted(values, key=lambda x: (x[1] is not None, x[1] or 0, x[0]))
    got = sorted(with_positions(df, order).collect(), key=lambda r: r._pos)
    assert [r.id for r in got] == [x[0] for x in expected] and {r._total for r in got} == {200}
    before, at = 0, {}
    for i, _, w in expected:
        at[i] = before
        before += w
    assert {r.id: r._pos for r in with_positions(df, order, "w").collect()} == at
