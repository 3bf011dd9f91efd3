import datetime as dt
import os

import pytest

from ordertrail.operators import feed, trends
from ordertrail.plans import feed as jobs
from ordertrail.schema import FEED_SCHEMA, RAW_LINE_SCHEMA
from ordertrail.sources.csv import read_csv_inferred, read_csv_raw, write_csv
from ordertrail.sources.inference import infer_typed_lines, unfit_values
from ordertrail.sources.sinks import publish_table
from tests.support import assert_same_rows

NAMES = ["raw_text_lines", "feed_rejected_lines", "feed_redelivered_lines", "feed_line_key_duplicates"]


def _landed(values, file="landing/a.csv", line=1, at=dt.datetime(2023, 1, 5, 10, 0)):
    return tuple(values) + (file, line, at)


GOOD = ["7", "3", "05-03-22", "11", "Books", " 99.99 ", "3", "10", "UPI", "Pune", "MH", "2.50", "1.0"]


def test_parsing_rules(spark):
    rows = [
        _landed(GOOD, line=1),
        _landed(GOOD[:2] + ["05-03-95"] + GOOD[3:], line=2),
        _landed(GOOD[:2] + ["31-02-22"] + GOOD[3:], line=3),
        _landed(GOOD[:6] + ["1.0"] + GOOD[7:], line=4),
        _landed(GOOD[:5] + ["1,299.00"] + GOOD[6:], line=5),
        _landed(GOOD[:2] + [""] + GOOD[3:12] + [None], line=6),
        # A stray header line: every column holds its own name.
        _landed(["order_id", "customer_id", "order_date", "product_id", "category", "price", "quantity", "discount",
                 "payment_method", "city", "state", "delivery_time", "return_flag"], line=7),
        # A re-sent copy landing later: dropped.
        _landed(GOOD, file="landing/a.csv.resend", line=1, at=dt.datetime(2023, 1, 8)),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    acc = {r.source_line: r for r in feed.feed_accepted_lines(df).collect()}
    rej = {r.source_line: (r.column_name, r.raw_value) for r in feed.feed_rejected_lines(df).collect()}
    assert sorted(acc) == [1, 2, 6]
    assert acc[1].order_date == dt.date(2022, 3, 5) and acc[2].order_date == dt.date(1995, 3, 5)
    assert acc[1].return_flag == 1 and str(acc[1].price) == "99.99" and acc[1].source_file == "landing/a.csv"
    assert acc[6].order_date is None and acc[6].return_flag is None
    assert rej == {3: ("order_date", "31-02-22"), 4: ("quantity", "1.0"), 5: ("price", "1,299.00"), 7: ("order_id", "order_id")}


def test_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write("order_id,customer_id,order_date,product_id,category,price,quantity,discount,payment_method,city,state,delivery_time,return_flag\n")
        f.write("1,2,05-03-22,3,Books,10.50,2,5,UPI,Pune,MH,3,0\n")
        f.write("2,2,2022-03-06,3,Books,12.00,1,0,UPI,Pune,MH,4,1\n")
    raw = read_csv_raw(spark, path).collect()
    assert len(raw) == 2 and raw[0].price == "10.50"
    typed = read_csv_inferred(spark, path)
    types = dict(typed.dtypes)
    assert types["order_id"] == "bigint" and types["price"] == "double" and types["order_date"] == "date"
    assert sorted(r.order_date for r in typed.collect()) == [dt.date(2022, 3, 5), dt.date(2022, 3, 6)]


def test_inferred_typed_lines(spark, sf_dir):
    df = jobs.inferred_typed_lines(spark, sf_dir)
    assert df.count() == spark.read.parquet(os.path.join(sf_dir, "order_feed.parquet")).count()
    types = dict(df.dtypes)
    assert types["order_date"] == "date" and types["category"] == "string"
    assert all(types[c] in ("bigint", "double") for c in ("order_id", "customer_id", "product_id", "price", "quantity"))


def test_csv_export_to_trend(spark, scratch):
    path = os.path.join(scratch, "quoted.csv")
    header = "order_id,customer_id,order_date,product_id,category,price,quantity,discount,payment_method,city,state,delivery_time,return_flag\n"
    with open(path, "w") as f:
        f.write(header + '1,2,05-03-22,3,"The ""Big"", Shop",10.50,2,0,UPI,"Pune, West",MH,3,0\n2,2,06-03-22,3,Books,12.00,1,0,UPI,Pune,MH,4,0\n')
    lines = jobs.load_csv(spark, path, root=scratch, strict=True)
    assert {r.category for r in lines.collect()} == {'The "Big", Shop', "Books"}
    trend = trends.monthly_revenue_trend(lines).collect()
    assert len(trend) == 1 and trend[0].month == dt.date(2022, 3, 1)
    with open(path, "a") as f:
        f.write("3,2,06-03-22,3,Books,N/A,1,0,UPI,Pune,MH,4,0\n")
    with pytest.raises(Exception, match="cannot read price: N/A"):
        jobs.load_csv(spark, path, root=scratch, strict=True)
    assert jobs.load_csv(spark, path, root=scratch).count() == 2
    assert [(r.column_name, r.raw_value) for r in spark.table(jobs.CSV_QUARANTINE_TABLE).collect()] == [("price", "N/A")]


def test_guessed_types_ignore_headers_and_strays(spark):
    values = [("1", "2.5", "x")] * 18 + [("id", "price", "name"), ("99999999999999999999", "N/A", "7")]
    df = infer_typed_lines(spark.createDataFrame(values, "id string, price string, name string"))
    assert dict(df.dtypes) == {"id": "bigint", "price": "double", "name": "string"}
    rows = df.collect()
    assert sum(r.id is None for r in rows) == 2 and sum(r.price == 2.5 for r in rows) == 18


def test_republished_table_has_new_columns_and_partitions(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "id int, part string")
    assert publish_table(first, scratch, "republished_lines", ["part"]).count() == 1
    second = spark.createDataFrame([(1, "a", 2.0), (2, "b", 3.0)], "id int, part string, price double")
    table = publish_table(second, scratch, "republished_lines", ["part"])
    assert sorted((r.id, r.part, r.price) for r in table.collect()) == [(1, "a", 2.0), (2, "b", 3.0)]
    assert set(publish_table(second.limit(0), scratch, "republished_lines", ["part"]).columns) == {"id", "part", "price"}


@pytest.mark.parametrize("files", [1, 4])
def test_every_text_survives_the_csv_export(spark, odd_dir, scratch, files):
    feed_lines = spark.read.parquet(os.path.join(odd_dir, "order_feed.parquet"))
    # Made up: texts that an export must quote.
    texts = ['a "quoted" word', '"', '""', "one, two", "two\nlines", "two\r\nlines", "", " ", None, ' "x",\n"y" ', "\\", '\\"', "#", "NULL", "é"]
    made_up = spark.createDataFrame([tuple(texts[(k + c) % len(texts)] for c in range(13)) for k in range(len(texts))], RAW_LINE_SCHEMA)
    lines = feed.raw_text_lines(feed_lines).unionByName(made_up).repartition(files)
    path = os.path.join(scratch, "export")
    write_csv(lines, path)
    assert_same_rows(read_csv_raw(spark, path).collect(), lines.collect())


def test_values_that_do_not_fit_a_guessed_type_are_listed(spark):
    rows = [(str(k), "05-03-22", "UPI") for k in range(30)] + [("N/A", "31-02-22", "UPI"), ("two", "05-03-22", None), ("two", "order_date", ""), ("id", None, "x")]
    df = spark.createDataFrame(rows, "id string, order_date string, payment string")
    assert sorted(tuple(r) for r in unfit_values(df).collect()) == [("id", "two", 2), ("order_date", "31-02-22", 1)]
