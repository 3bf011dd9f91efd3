import os

from ordertrail.plans import approx as approx_jobs
from ordertrail.plans import runs
from tests.support import duckdb_rows


def test_eda_run_publishes_every_report(spark, odd_dir, scratch):
    out = {r.report: r.rows for r in runs.eda_report_run(spark, odd_dir, root=scratch).collect()}
    assert out["eda_cleaning_report"] == 1 and out["eda_describe_numeric"] == 5
    assert out["eda_numeric_histograms"] == 140
    assert spark.table("eda_top_cities").count() == 5


def test_kpi_run_publishes_every_report(spark, odd_dir, scratch):
    out = {r.report: r.rows for r in runs.kpi_suite_run(spark, odd_dir, root=scratch).collect()}
    assert len(out) == 10 and all(n > 0 for n in out.values())


def test_approx_distinct_within_bound(spark, sf_dir):
    est = {r.month: r.approx_customers for r in approx_jobs.approx_monthly_unique_customers(spark, sf_dir).collect()}
    _, exact = duckdb_rows(sf_dir, "SELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_id) FROM order_lines "
                                   "WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1")
    assert len(est) == len(exact)
    for month, n in exact:
        assert abs(est[month] - n) <= 0.05 * n


def test_approx_quartiles_within_rank_bound(spark, sf_dir):
    row = approx_jobs.approx_price_quartiles(spark, sf_dir).first()
    _, prices = duckdb_rows(sf_dir, "SELECT price FROM order_lines WHERE price IS NOT NULL ORDER BY price")
    values = [p for (p,) in prices]
    n = len(values)
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        assert q in values
        lo = values.index(q)
        hi = n - values[::-1].index(q)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
