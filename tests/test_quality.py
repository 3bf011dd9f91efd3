import datetime as dt
from decimal import Decimal

import pytest

from ordertrail.operators import quality
from ordertrail.plans import quality as jobs
from ordertrail.reference_sql import reference_sql
from ordertrail.schema import LINE_SCHEMA
from tests.support import assert_matches_sql

NAMES = [
    "dataset_overview", "column_profile", "return_flag_audit", "multi_item_orders", "repeated_order_products",
    "later_order_rows", "dedup_first_per_order_product", "unknown_product_lines", "catalog_category_conflicts",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_dir, odd_dir, name):
    for d in (sf_dir, odd_dir):
        assert_matches_sql(getattr(jobs, name)(spark, d), d, reference_sql(name))


def test_keyed_lines(spark, odd_dir, scratch):
    df = jobs.keyed_lines(spark, odd_dir, root=scratch)
    assert_matches_sql(df, odd_dir, reference_sql("keyed_lines"))


def test_keyed_lines_many_partitions(spark):
    rows = [(i % 7, None if i % 5 == 0 else i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(9)
    from pyspark.sql import functions as F
    from ordertrail.operators.ranking import with_row_number

    out = with_row_number(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], "k").collect()
    keys = sorted(r.k for r in out)
    assert keys == list(range(1, 501))
    ordered = [(r.a, -1 if r.b is None else r.b) for r in sorted(out, key=lambda r: r.k)]
    assert ordered == sorted(ordered)


def test_later_rows_counts(spark):
    line = (1, 1, dt.date(2022, 1, 1), 1, "Books", Decimal("1"), 1, Decimal("0"), "UPI", "A", "B", Decimal("1"), 0)
    rows = [line] * 4 + [(2,) + line[1:]] + [(None,) + line[1:]]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    assert sorted(tuple(r) for r in quality.later_order_rows(df).collect()) == [(1, 2), (1, 3), (1, 4)]
