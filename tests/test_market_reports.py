"""Reports on products, baskets and customers' next steps, compared with reference SQL, brute force or hand-computed rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ordertrail.operators import churn, reach, repurchase, spellings
from ordertrail.plans import customers as customer_jobs
from ordertrail.plans import products as product_jobs
from ordertrail.plans import returns as return_jobs
from ordertrail.schema import LINE_COLUMNS, LINE_SCHEMA
from tests.support import assert_same_rows

JOBS = {
    "product_return_hotspots": return_jobs.product_return_hotspots,
    "bought_together_products": product_jobs.bought_together_products,
    "catalog_sales_review": product_jobs.catalog_sales_review,
    "product_quality_score": product_jobs.product_quality_score,
    "rfm_segment_migration": customer_jobs.rfm_segment_migration,
    "time_to_next_purchase": customer_jobs.time_to_next_purchase,
}


def lines_of(spark, rows):
    """Order lines from dictionaries; other columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in LINE_COLUMNS) for r in rows], LINE_SCHEMA)


def test_spellings(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "order_lines.parquet"))
    mapping = spellings.spelling_map(lines)
    unified = spellings.unify_spellings(lines, mapping)
    others = [c for c in LINE_COLUMNS if c not in spellings.COLUMNS]
    assert_same_rows(unified.select(*others).collect(), lines.select(*others).collect())
    forms = {}
    for r in lines.select(*spellings.COLUMNS).collect():
        for c in spellings.COLUMNS:
            if r[c] is not None:
                form = spellings.common_form(r[c])
                form = "cash on delivery" if (c, form) == ("payment_method", "cod") else form
                forms.setdefault((c, form), []).append(r[c])
    best = {text: min(set(texts), key=lambda t: (-texts.count(t), t.encode())) for (c, _), texts in forms.items() if c == "city" for text in texts}
    cities = [r.city for r in lines.select("city").collect()]
    assert sorted(map(str, (best.get(c) for c in cities))) == sorted(str(r.city) for r in unified.select("city").collect())
    assert unified.select("payment_method").distinct().count() < lines.select("payment_method").distinct().count()
    assert spellings.spelling_map(unified).where("spelling <> unified").count() == 0


def test_common_form():
    same = ["Home & Kitchen", " home　and\tkitchen ", "HOME AND KITCHEN", "Ｈome ＆ Kitchen"]
    assert {spellings.common_form(x) for x in same} == {"home and kitchen"}
    assert spellings.common_form("Café") == spellings.common_form("Café") != spellings.common_form("Cafe")


def test_churn_risk(spark, sf_dir):
    lines = spark.read.parquet(os.path.join(sf_dir, "order_lines.parquet"))
    risks = churn.churn_risk(lines)
    figures = churn.risk_separation(risks).first()
    assert figures.customers >= 1000 and figures.separation >= 0.72 and abs(figures.mean_risk - figures.churned_share) <= 0.1
    cut = F.col("order_date") <= dt.date(2023, 10, 31)
    known = lambda df: df.select("customer_id", "last_purchase_date", "churn_risk").collect()
    assert_same_rows(known(churn.churn_risk(lines.where(cut))), known(risks))
    rows = risks.collect()
    lost, stayed = ([r.churn_risk for r in rows if r.churned == x] for x in (True, False))
    pairs = sum((a > b) + (a == b) / 2 for a in lost for b in stayed)
    assert abs(figures.separation - pairs / len(lost) / len(stayed)) < 1e-9


def test_reach_of_random_ranges(spark, sf_dir, scratch):
    lines = spark.read.parquet(os.path.join(sf_dir, "order_lines.parquet")).where("customer_id is not null and order_date is not null")
    last = dt.date(2023, 12, 1)
    reach.store_days(lines.where(F.col("order_date") < last), f"{scratch}/days")
    before = {f for _, _, names in os.walk(f"{scratch}/days/order_date=2023-05-02") for f in names}
    reach.store_days(lines.where(F.col("order_date") >= last), f"{scratch}/days")
    assert before == {f for _, _, names in os.walk(f"{scratch}/days/order_date=2023-05-02") for f in names}
    days = reach.stored_days(spark, f"{scratch}/days").cache()
    bought = {}
    for r in lines.select("order_date", "customer_id").distinct().collect():
        bought.setdefault(r.order_date, set()).add(r.customer_id)
    between = lambda a, b: len(set().union(*(c for d, c in bought.items() if a <= d <= b)))
    draw = random.Random(3)
    for _ in range(8):
        first, until = sorted(draw.sample(sorted(bought), 2))
        assert reach.customers_between(days, first, until) == pytest.approx(between(first, until), rel=0.05)
    found = reach.trailing_reach(days).collect()
    assert len(found) == len(bought)
    for r in found:
        for n in reach.RANGES:
            assert r[f"customers_{n}d"] == pytest.approx(between(r.order_date - dt.timedelta(n - 1), r.order_date), rel=0.05)
    days.unpersist(blocking=True)


def test_customers_who_have_not_returned_leave_the_count(spark):
    day = lambda k: dt.date(2023, 1, 1) + dt.timedelta(k)
    # Customer 1 returns after 5 days, 2 after 10; 3 is followed for 7 days and 4 for 20.
    bought = {1: [0, 5], 2: [0, 10], 3: [13], 4: [0, 0]}
    rows = [{"customer_id": c, "order_date": day(k), "return_flag": 0} for c, days in bought.items() for k in days] + [{"customer_id": 5, "order_date": day(20), "return_flag": 1}]
    found = {(r.purchase_number, r.days): (r.at_risk, r.returned, round(r.returned_share, 9)) for r in repurchase.time_to_next_purchase(lines_of(spark, rows)).collect()}
    assert found == {(1, 5): (4, 1, 0.25), (1, 10): (2, 1, 0.625)}
