"""Descriptive statistics and distributions of the cleaned order lines.

Per-column figures are computed in one wide aggregate (one pass over the
lines, partial aggregation before the single shuffle) and then turned into
one row per column. Exact quantiles use :mod:`ordertrail.operators.quantiles`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.rounding import percent_rounded, rounded_ratio
from ordertrail.operators.quantiles import quantile_table
from ordertrail.schema import NUMERIC_COLUMNS, TEXT_DIMENSIONS

# Equal-width histogram bins per numeric column, as in the distribution charts.
HISTOGRAM_BINS = {"revenue": 50, "price": 50, "discount": 20, "quantity": 10, "delivery_time": 10}


def _scale(df: DataFrame, column: str) -> int:
    dtype = df.schema[column].dataType
    return getattr(dtype, "scale", 0)


def _rows(columns: list[str], fields: dict[str, list[Column]]) -> Column:
    """An array of structs, one per column, for exploding a wide row into long rows."""
    structs = []
    for i, c in enumerate(columns):
        structs.append(F.struct(F.lit(c).alias("column_name"), *[v[i].alias(k) for k, v in fields.items()]))
    return F.explode(F.array(*structs))


def _long(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    """(column_name, value) rows for ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("s")).select("s.*")


def describe_numeric(clean: DataFrame, columns: list[str] | tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per column.

    All figures are rounded half-even to 2 places; quartiles interpolate
    linearly at ``p (n - 1)``.
    """
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.sum(c).alias(f"s{i}"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"sd{i}"),
            F.min(c).cast("decimal(38,6)").alias(f"lo{i}"),
            F.max(c).cast("decimal(38,6)").alias(f"hi{i}"),
        ]
    wide = clean.agg(*aggs)
    fields = {
        "count": [F.col(f"n{i}") for i in range(len(columns))],
        # Sum and count shifted to integers by the column's scale; the exact
        # mean is rounded once on the long rows rather than once per column.
        "_num": [(F.col(f"s{i}") * F.lit(10 ** _scale(clean, c))).cast("decimal(38,0)") for i, c in enumerate(columns)],
        "_den": [(F.col(f"n{i}") * F.lit(10 ** _scale(clean, c))).cast("decimal(38,0)") for i, c in enumerate(columns)],
        "std": [F.bround(f"sd{i}", 2) for i in range(len(columns))],
        "min": [F.bround(f"lo{i}", 2).cast("double") for i in range(len(columns))],
        "max": [F.bround(f"hi{i}", 2).cast("double") for i in range(len(columns))],
    }
    summary = (
        wide.select(_rows(columns, fields).alias("r"))
        .select("r.*")
        .withColumn("mean", rounded_ratio("_num", "_den", 2, True))
    )
    q = quantile_table(_long(clean, columns, "decimal(38,6)"), "value", [0.25, 0.5, 0.75], group="column_name")
    qwide = q.groupBy("column_name").agg(
        *[
            F.first(F.when(F.col("p") == F.lit(p).cast("decimal(10,6)"), F.bround("quantile", 2).cast("double")), ignorenulls=True).alias(name)
            for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))
        ]
    )
    return summary.join(qwide, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def numeric_moments(clean: DataFrame, columns: list[str] | tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Population skewness and excess kurtosis per column, half-even 3 places.

    Null for a constant column.
    """
    columns = list(columns)
    wide = clean.agg(
        *[F.skewness(F.col(c).cast("double")).alias(f"sk{i}") for i, c in enumerate(columns)],
        *[F.kurtosis(F.col(c).cast("double")).alias(f"ku{i}") for i, c in enumerate(columns)],
    )

    def tidy(c: str) -> Column:
        return F.bround(F.when(F.isnan(c), None).otherwise(F.col(c)), 3)

    fields = {
        "skewness": [tidy(f"sk{i}") for i in range(len(columns))],
        "kurtosis": [tidy(f"ku{i}") for i in range(len(columns))],
    }
    return wide.select(_rows(columns, fields).alias("r")).select("r.*")


def categorical_cardinality(clean: DataFrame, columns: list[str] | tuple[str, ...] = TEXT_DIMENSIONS) -> DataFrame:
    """Distinct values per text column, compared exactly (case and spaces matter)."""
    columns = list(columns)
    wide = clean.agg(*[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(columns)])
    fields = {"distinct_values": [F.col(f"d{i}") for i in range(len(columns))]}
    return wide.select(_rows(columns, fields).alias("r")).select("r.*")


def revenue_correlation(
    clean: DataFrame, columns: list[str] | tuple[str, ...] = NUMERIC_COLUMNS, target: str = "revenue"
) -> DataFrame:
    """Pearson correlation of each column with ``target``, unrounded, largest first.

    The target with itself is 1. Null, not an error, when either column is
    constant.
    """
    columns = list(columns)
    y = F.col(target).cast("double")
    # covariance / (sd_x * sd_y); built-in corr raises on a constant column.
    wide = clean.agg(
        *[F.covar_samp(F.col(c).cast("double"), y).alias(f"cv{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"sd{i}") for i, c in enumerate(columns)],
        F.stddev_samp(y).alias("sdy"),
    ).select(
        "*", *[F.try_divide(F.col(f"cv{i}"), F.col(f"sd{i}") * F.col("sdy")).alias(f"r{i}") for i in range(len(columns))]
    )

    def corr(i: int, c: str) -> Column:
        constant = (F.col(f"sd{i}") == 0) | (F.col("sdy") == 0) | F.col(f"sd{i}").isNull()
        value = F.lit(1.0) if c == target else F.col(f"r{i}")
        return F.when(constant | F.isnan(F.col(f"r{i}")), F.lit(None).cast("double")).otherwise(value)

    fields = {"correlation": [corr(i, c) for i, c in enumerate(columns)]}
    out = wide.select(_rows(columns, fields).alias("r")).select("r.*")
    return out.orderBy(F.col("correlation").desc_nulls_last())


def numeric_histograms(clean: DataFrame, bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width histograms, one row per column and bin, empty bins included.

    Bin edges split [min, max] evenly (``first + i * step``, the last edge
    being max itself); bin i covers [lo, hi) and the last bin also holds max.
    A constant column spans its value +- 0.5.
    """
    bins = bins or HISTOGRAM_BINS
    columns = list(bins)
    values = _long(clean, columns, "double").where(F.col("value").isNotNull())
    spark = clean.sparkSession
    sizes = spark.createDataFrame([(c, n) for c, n in bins.items()], "column_name string, nbins int")
    ranges = (
        values.groupBy("column_name")
        .agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
        .join(sizes, "column_name")
        .select(
            "column_name",
            "nbins",
            F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_first"),
            F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_last"),
        )
        .withColumn("_step", (F.col("_last") - F.col("_first")) / F.col("nbins"))
    )

    def edge(k: Column) -> Column:
        return F.when(k >= F.col("nbins"), F.col("_last")).otherwise(k * F.col("_step") + F.col("_first"))

    # One row per histogram column: bounded, broadcast to the value rows.
    r = F.broadcast(ranges)
    guess = F.floor((F.col("value") - F.col("_first")) * F.col("nbins") / (F.col("_last") - F.col("_first"))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.col("nbins") - 1)
    lower = F.when(F.col("value") < edge(guess), guess - 1).otherwise(guess)
    upper = F.when((F.col("value") >= edge(lower + 1)) & (lower != F.col("nbins") - 1), lower + 1).otherwise(lower)
    counts = values.join(r, "column_name").select("column_name", (upper + 1).alias("bin")).groupBy("column_name", "bin").count()
    grid = ranges.select(
        "column_name", "nbins", "_first", "_last", "_step", F.explode(F.sequence(F.lit(1), F.col("nbins"))).alias("bin")
    ).select(
        "column_name",
        "bin",
        edge(F.col("bin") - 1).alias("lo"),
        edge(F.col("bin")).alias("hi"),
    )
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select("column_name", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        .orderBy("column_name", "bin")
    )


def value_counts(df: DataFrame, column: str, name: str = "lines") -> DataFrame:
    """Rows per exact value of ``column`` (nulls ignored), most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column))
    )


def category_line_counts(clean: DataFrame) -> DataFrame:
    """Cleaned lines per category text, most frequent first."""
    return value_counts(clean, "category")


def payment_method_share(clean: DataFrame) -> DataFrame:
    """Cleaned lines per payment method and their percent of all lines (half-even, 1 place)."""
    counts = clean.groupBy("payment_method").agg(F.count(F.lit(1)).alias("lines"))
    # One row per payment method: a small table, so an unpartitioned window is fine.
    total = F.sum("lines").over(Window.partitionBy())
    return counts.select("payment_method", "lines", percent_rounded(F.col("lines"), total, 1, True).alias("pct")).orderBy(
        F.col("lines").desc()
    )


def delivery_time_distribution(clean: DataFrame) -> DataFrame:
    """Cleaned lines per exact delivery time, shortest first."""
    return clean.groupBy("delivery_time").agg(F.count(F.lit(1)).alias("lines")).orderBy("delivery_time")
