"""Column names and types of the order-line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen columns of the order-line export, in export order.
LINE_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "category",
    "price",
    "quantity",
    "discount",
    "payment_method",
    "city",
    "state",
    "delivery_time",
    "return_flag",
)

# Spark types of the typed order lines.
LINE_TYPES: dict[str, T.DataType] = {
    "order_id": T.LongType(),
    "customer_id": T.LongType(),
    "order_date": T.DateType(),
    "product_id": T.LongType(),
    "category": T.StringType(),
    "price": T.DecimalType(12, 2),
    "quantity": T.IntegerType(),
    "discount": T.DecimalType(5, 2),
    "payment_method": T.StringType(),
    "city": T.StringType(),
    "state": T.StringType(),
    "delivery_time": T.DecimalType(9, 2),
    "return_flag": T.IntegerType(),
}

LINE_SCHEMA = T.StructType([T.StructField(c, LINE_TYPES[c], True) for c in LINE_COLUMNS])

# Raw export: the same thirteen columns, all text.
RAW_LINE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LINE_COLUMNS])

# Load metadata carried by every landed line.
FEED_META_COLUMNS: tuple[str, ...] = ("source_file", "source_line", "loaded_at")

FEED_SCHEMA = T.StructType(
    list(RAW_LINE_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("source_line", T.IntegerType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# Numeric and text dimensions used by the profiling reports.
NUMERIC_COLUMNS: tuple[str, ...] = ("price", "quantity", "discount", "delivery_time", "revenue")
TEXT_DIMENSIONS: tuple[str, ...] = ("category", "city", "state", "payment_method")

# Price type once it is imputed or capped: wide enough for an exact median or fence.
WIDE_PRICE = T.DecimalType(18, 6)
