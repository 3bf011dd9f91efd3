"""Distinct rows and distinct counts in tasks of bounded memory.

For ``distinct()`` and ``count_distinct`` Spark first collects the distinct
rows of each file part, however large the part is, and only then shuffles
them. When most rows differ, that saves no shuffling and takes memory for
every row of the part; several distinct counts at once take it once more for
each. Here the rows are shuffled first, so a task compares only its share of
them, and each count reads no column but its own. Larger tables are dealt to more
tasks, not to fuller ones.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a task compares; order lines take about 170 MB then.
ROWS_PER_TASK = 400_000


def task_count(rows: DataFrame) -> int:
    """How many tasks share ``rows``: ``spark.sql.shuffle.partitions``, or more if they would get too many each.

    This counts the rows. For a table as it is stored, that reads no column.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(rows.count() / ROWS_PER_TASK))


def distinct_rows(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per distinct combination of all column values (nulls equal).

    The rows are dealt to ``tasks`` tasks, or as many as :func:`task_count`
    finds. The number is given explicitly, as Spark would otherwise join parts
    by their compressed size, which says little about the memory that they take.
    """
    return rows.repartition(tasks or task_count(rows), *rows.columns).dropDuplicates()


def aggregate_with_distinct(rows: DataFrame, keys: list[str], distinct: dict[str, str], *sums: Column) -> DataFrame:
    """``sums`` per group of ``keys``, and for each ``{name: column}`` the group's distinct non-null values.

    A null key is a group value of its own. There must be few groups, such as
    categories, months or places: the results are joined group by group.
    """
    result, tasks = rows.groupBy(*keys).agg(*sums), task_count(rows)
    for name, column in distinct.items():
        values = distinct_rows(rows.where(F.col(column).isNotNull()).select(*keys, F.col(column).alias("_value")), tasks)
        counts = values.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_values"))
        same_group = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        result = result.join(counts, same_group, "left").withColumn(name, F.coalesce("_values", F.lit(0))).drop("_values", *[f"_{k}" for k in keys])
    return result
