"""Profiling and data-quality checks of the order lines.

The export has no natural key: an order spans several lines, a product may
repeat within an order and whole lines may repeat. These operators measure
that, number lines with a surrogate key, and validate lines against the
product catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions.columns import count_where, null_cells
from ordertrail.functions.rounding import percent_rounded
from ordertrail.operators.ranking import with_row_number
from ordertrail.schema import LINE_COLUMNS

# Lines of one order are numbered in chunks of this many, so that a huge order
# is spread over many tasks instead of one.
_NUMBER_CHUNK = 100_000


def dataset_overview(lines: DataFrame) -> DataFrame:
    """One row: rows, columns, date range, distinct customers and missing cells.

    ``missing_pct`` divides missing *cells* by *rows*, so it can exceed 100.
    """
    cols = [c for c in lines.columns]
    return lines.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(null_cells(cols)).cast("bigint").alias("null_cells"),
    ).select(
        "row_count",
        F.lit(len(cols)).alias("column_count"),
        "first_date",
        "last_date",
        "customers",
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
        percent_rounded("null_cells", "row_count", 2, half_even=True).alias("missing_pct"),
    )


def column_profile(lines: DataFrame) -> DataFrame:
    """Per column: its Spark type name and number of nulls (one pass over the data)."""
    fields = lines.schema.fields
    counts = lines.agg(*[count_where(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(stacked.alias("s")).select("s.*")


def return_flag_audit(lines: DataFrame, suspect: int = 75) -> DataFrame:
    """Every line flagged above 0, with ``result`` = 1 for the suspect value."""
    return (
        lines.where(F.col("return_flag") > 0)
        .select("return_flag", F.when(F.col("return_flag") == suspect, 1).otherwise(0).alias("result"))
    )


def key_counts(df: DataFrame, keys: list[str], more_than: int = 1, name: str = "n") -> DataFrame:
    """Key values held by more than ``more_than`` rows, with their row count.

    Rows with a null in any key column are ignored. Empty output for
    ``more_than=1`` means the key is unique. Aggregated map-side first, so a
    key held by a large share of the rows does not overload one task.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > more_than)


def multi_item_orders(lines: DataFrame) -> DataFrame:
    """Orders with more than one line: ``order_id`` is not a line key."""
    return key_counts(lines, ["order_id"], 1, "line_count")


def repeated_order_products(lines: DataFrame, more_than: int = 2) -> DataFrame:
    """(order, product) pairs on more than ``more_than`` lines."""
    return key_counts(lines, ["order_id", "product_id"], more_than, "line_count")


def later_order_rows(lines: DataFrame) -> DataFrame:
    """``(order_id, rn)`` for every line after the first of its order.

    Lines are numbered 1..k within an order by date; only the numbers
    matter, so an order of k lines yields rn = 2..k. The numbers are generated
    from the per-order count in chunks, which keeps a very large order from
    becoming one task.
    """
    sizes = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    chunks = (
        sizes.where(F.col("k") > 1)
        .select("order_id", "k", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("k") - 2) / _NUMBER_CHUNK).cast("long"))).alias("chunk"))
        .repartition("order_id", "chunk")
    )
    first = F.col("chunk") * _NUMBER_CHUNK + 2
    last = F.least(F.col("k"), first + _NUMBER_CHUNK - 1)
    numbers = F.sequence(first.cast("int"), last.cast("int"))
    return chunks.select("order_id", F.explode(numbers).alias("rn"))


def dedup_first_per_order_product(lines: DataFrame) -> DataFrame:
    """Keep the earliest line of each (order, product) pair.

    Earliest means first by order date, then by the remaining columns in table
    order, nulls last. Implemented as a ``min`` over a struct of the sort keys,
    an aggregate Spark combines map-side, so a pair with very many lines is
    reduced before the shuffle. Lines missing the order or product id are kept
    as they are.
    """
    keyed = F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    rest = ["order_date"] + [c for c in LINE_COLUMNS if c not in ("order_id", "product_id", "order_date")]
    # (is_null, value) per column sorts nulls last within an ascending order.
    sort_key = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in rest])
    firsts = (
        lines.where(keyed)
        .groupBy("order_id", "product_id")
        .agg(F.min(sort_key).alias("first"))
        .select(*[F.col(c) if c in ("order_id", "product_id") else F.col(f"first.{c}.v").alias(c) for c in LINE_COLUMNS])
    )
    return firsts.unionByName(lines.where(~keyed).select(*LINE_COLUMNS))


def keyed_lines(lines: DataFrame, key: str = "item_order_id") -> DataFrame:
    """All lines plus a dense surrogate key 1..n.

    Lines are numbered in ascending order of all thirteen columns (nulls
    first, text by code point), so repeated rows get consecutive numbers.
    The numbering is one distributed sort (see :mod:`ordertrail.operators.ranking`).
    """
    ordered = [F.col(c).asc_nulls_first() for c in LINE_COLUMNS]
    return with_row_number(lines.select(*LINE_COLUMNS), ordered, key)


def unknown_product_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product ids on order lines that the catalog does not list, with lines and orders."""
    known = catalog.select("product_id").distinct()
    unknown = lines.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti")
    return unknown.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")
    )


def catalog_category_conflicts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose category text differs (exactly) from their product's catalog category."""
    cat = catalog.select("product_id", F.col("category").alias("catalog_category"))
    return (
        lines.where(F.col("product_id").isNotNull() & F.col("category").isNotNull())
        .join(cat, "product_id")
        .where(F.col("category") != F.col("catalog_category"))
        .groupBy("product_id", F.col("category").alias("line_category"), "catalog_category")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("product_id", "line_category", "catalog_category", "lines")
    )
