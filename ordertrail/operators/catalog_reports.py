"""Reports with one row for each product of the catalog: sales, and the return rate to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions.columns import count_where, is_valid_line, with_revenue
from ordertrail.functions.rounding import percent_rounded
from ordertrail.operators.ranking import POSITION, TOTAL, with_positions
from ordertrail.session import ensure_checkpoint_dir


def catalog_sales_review(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales, realised price, rank and running revenue share of every catalog product, unsold ones included.

    Over valid lines. ``realised_price_pct`` compares the revenue with what the
    same units would have brought at list price. ``cumulative_revenue_pct`` is
    the revenue share of all products with this or a better rank, so products
    of equal revenue share a value.

    Ranks and running totals come from the distinct revenues, put in one order
    over all tasks, so no task has to hold the whole catalog.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    sales = with_revenue(lines.where(is_valid_line() & F.col("product_id").isNotNull())).groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units_sold"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.when(F.col("revenue").isNotNull(), F.col("quantity"))).alias("_priced_units"),
        F.max("order_date").alias("last_sale_date"),
    )
    totals = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "units_sold", "total_revenue")]
    products = catalog.join(sales, "product_id", "left").select(*[catalog[c] for c in catalog.columns], *totals, "_priced_units", "last_sale_date").checkpoint(eager=True)

    levels = products.groupBy("total_revenue").agg(F.count("*").alias("_n"))
    levels = levels.withColumn("_sum", F.col("_n") * F.col("total_revenue"))
    best_first = [F.desc("total_revenue")]
    levels = with_positions(levels, best_first, weight="_n").withColumn("revenue_rank", (F.col(POSITION) + 1).cast("int")).drop(POSITION, TOTAL)
    levels = with_positions(levels, best_first, weight="_sum")
    share = F.try_divide((F.col(POSITION) + F.col("_sum")).cast("double"), F.col(TOTAL).cast("double")) * 100
    levels = levels.select("total_revenue", "revenue_rank", share.alias("cumulative_revenue_pct"))
    at_list_price = (F.col("list_price") * F.col("_priced_units") * 100).cast("decimal(38,0)")
    return products.join(levels, "total_revenue").select(
        "product_id", "product_name", "brand", "category", "is_active", "orders", "units_sold", "total_revenue", "last_sale_date",
        percent_rounded(F.col("total_revenue") * 100, at_list_price, 2).alias("realised_price_pct"), "revenue_rank", "cumulative_revenue_pct",
    )


def product_quality_score(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The return rate to expect of each sold product, and a rating from it.

    A product with few lines tells little, so its own rate is drawn towards its
    category's. How far follows from the category: the more the rates of its
    products differ beyond what chance explains, the more a product's own lines
    count. All lines count, whatever their flag.
    """
    sold = lines.groupBy("product_id").agg(F.count("*").alias("lines"), count_where(F.col("return_flag") == 1).alias("return_count"))
    products = sold.join(catalog.select("product_id", "product_name", "category"), "product_id")
    n = F.col("lines")
    category = products.groupBy("category").agg(F.sum(n).alias("_n"), F.sum("return_count").alias("_returns"))
    rated = products.join(category, "category").withColumns({"p": F.col("return_count") / n, "m": F.col("_returns") / F.col("_n")})
    s = F.col("m") * (1 - F.col("m"))
    spread = rated.groupBy("category").agg(
        F.sum(n * F.pow(F.col("p") - F.col("m"), 2)).alias("_between"), F.count("*").alias("_k"), F.sum(n.cast("double") * n).alias("_squares")
    )
    divisor = F.col("_n") - F.col("_squares") / F.col("_n")
    between = F.when(divisor > 0, F.greatest(F.lit(0.0), (F.col("_between") - (F.col("_k") - 1) * s) / divisor)).otherwise(0.0)
    scored = rated.join(spread, "category").withColumns({"s": s, "v": between})
    expected = F.when(F.col("v") > 0, F.col("m") + (F.col("p") - F.col("m")) * F.col("v") / (F.col("v") + F.col("s") / n)).otherwise(F.col("m"))
    rate = F.col("expected_return_rate")
    rating = F.when(rate < 0.05, "Excellent").when(rate < 0.10, "Good").when(rate < 0.15, "Fair").otherwise("Poor")
    return scored.withColumn("expected_return_rate", expected).select(
        "product_id", "product_name", "category", "lines", "return_count", "expected_return_rate", rating.alias("quality_rating")
    )
