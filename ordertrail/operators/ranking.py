"""Global positions, row numbers and tiles without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition key moves every
row into one task. Here the rows are instead range-partitioned and sorted by
Spark (``orderBy``), each row takes ``monotonically_increasing_id()`` (its
partition index in the upper bits, its place in the partition in the lower
33 bits), and the result is checkpointed so that the partition boundaries are
fixed. A per-partition count (one row per partition, so its size is bounded
by the partition count, not by the data) gives each partition's starting
offset, which is broadcast back. The heavy work is one distributed sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1

POSITION = "_pos"
TOTAL = "_total"


def _ordered_checkpoint(df: DataFrame, order_cols: list[Column]) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    # Cut the lineage: the offsets computed below must describe exactly these partitions.
    return staged.checkpoint(eager=True).withColumn("_part", F.shiftright("_mid", 33))


def _partition_offsets(staged: DataFrame, size: Column) -> DataFrame:
    per_part = staged.groupBy("_part").agg(size.alias("_size"))
    # One row per partition of the sort: a bounded table, safe to window and broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(TOTAL),
    )


def with_positions(df: DataFrame, order_cols: list[Column], weight: str | None = None) -> DataFrame:
    """Add ``_pos`` and ``_total`` following the global order ``order_cols``.

    Without ``weight``, ``_pos`` is the 0-based row number in that order and
    ``_total`` the row count. With a non-negative integral ``weight`` column,
    ``_pos`` is the sum of the weights of all earlier rows and ``_total`` the
    sum of all weights, so a row covers positions ``[_pos, _pos + weight)``.
    Rows equal in ``order_cols`` get distinct, consecutive positions in an
    unspecified order; add a unique tie-breaker to make positions
    deterministic.
    """
    staged = _ordered_checkpoint(df, order_cols)
    if weight is None:
        offsets = _partition_offsets(staged, F.count(F.lit(1)))
        local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    else:
        offsets = _partition_offsets(staged, F.sum(weight))
        within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
        local = F.coalesce(F.sum(weight).over(within), F.lit(0))
    out = staged.join(F.broadcast(offsets), "_part").withColumn(POSITION, (F.col("_offset") + local).cast("long"))
    return out.drop("_part", "_mid", "_offset")


def with_row_number(df: DataFrame, order_cols: list[Column], name: str = "row_number") -> DataFrame:
    """Add a dense 1..n row number in the global order ``order_cols``."""
    ranked = with_positions(df, order_cols)
    return ranked.withColumn(name, F.col(POSITION) + 1).drop(POSITION, TOTAL)


def ntile_of_rank(rank: Column, total: Column, tiles: int = 5) -> Column:
    """SQL ``NTILE(tiles)`` of a 1-based rank among ``total`` rows.

    With ``q = total div tiles`` and ``m = total mod tiles``, the first ``m``
    tiles hold ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(total / tiles).cast("long")
    m = total - q * tiles
    big = m * (q + 1)
    small_q = F.when(q == 0, F.lit(1)).otherwise(q)
    first = F.floor((rank - 1) / (q + 1)).cast("long") + 1
    rest = m + F.floor((rank - 1 - big) / small_q).cast("long") + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def with_ntile(df: DataFrame, order_cols: list[Column], name: str, tiles: int = 5) -> DataFrame:
    """Add ``name`` = NTILE(tiles) over the global order ``order_cols``.

    ``order_cols`` should end with a unique key so the split is deterministic.
    """
    ranked = with_positions(df, order_cols)
    return ranked.withColumn(name, ntile_of_rank(F.col(POSITION) + 1, F.col(TOTAL), tiles)).drop(POSITION, TOTAL)


def rank_cut(rank: Column, total: Column, bins: int = 5) -> Column:
    """Equal-width cut of 1-based ranks 1..n into ``bins`` labels.

    ``max(1, ceil(bins * (rank - 1) / (n - 1)))``, and 1 when n is 1: the
    first rank falls in bin 1 and the last in bin ``bins``.
    """
    cut = F.ceil((rank - 1) * bins / (total - 1))
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), cut)).cast("int")
