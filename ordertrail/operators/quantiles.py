"""Exact quantiles with linear interpolation, found by counting.

Spark's ``percentile`` is exact but merges a map of every distinct value into
a single task. Here values are first counted per distinct value (a partial
aggregate, so repeated values never travel). Then the lines in each of some
thousand ranges of values are counted, and again inside the range that holds a
wanted position, until only one value is left there. Nothing is sorted, and
only the counts of the ranges reach the driver. The quantile at probability
``p`` of ``n`` values sits at zero-based position ``p * (n - 1)``; between two
positions it interpolates linearly, as NumPy, pandas and SQL's
``percentile_cont`` do.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.session import ensure_checkpoint_dir

_VALUE_TYPE = "decimal(38,6)"
# Ranges for each doubling of a value at first, and then inside each range that is looked into.
_STEPS = 32
_PARTS = 2048


def _first_range() -> Column:
    """Ranges of equal ratio, so that a few extreme values don't leave all others in one range."""
    size = F.floor(_STEPS * F.log2(F.abs(F.col("_v").cast("double")) + 1))
    return F.when(F.col("_v") < 0, -size).otherwise(size)


def _count_ranges(counts: DataFrame, ranges: Column, *keys: Column) -> list:
    """Lines, least and greatest value of each range, in order of value."""
    found = counts.groupBy(*keys, ranges.alias("_range")).agg(F.sum("_w").alias("lines"), F.min("_v").alias("low"), F.max("_v").alias("high"))
    return sorted(found.collect(), key=lambda r: r["low"])


def _values_at(counts: DataFrame, group: str | None, ranges: dict, wanted: dict[object, set[int]]) -> dict[tuple[object, int], Decimal]:
    """The value at each wanted zero-based position of each group, given the group's ranges in order of value."""
    found = {}
    # Ranges still to be looked into: their lines are numbered from ``start``.
    open_ranges = [(g, 0, ranges[g], sorted(positions)) for g, positions in wanted.items()]
    while open_ranges:
        inside = []
        for g, start, rows, positions in open_ranges:
            for r in rows:
                here = [p for p in positions if start <= p < start + r["lines"]]
                if here and r["low"] == r["high"]:
                    found.update({(g, p): r["low"] for p in here})
                elif here:
                    inside.append((g, start, r["low"], r["high"], here))
                start += r["lines"]
        if not inside:
            break
        number, part = F.lit(None).cast("int"), F.lit(None).cast("long")
        for i, (g, _, low, high, _) in enumerate(inside):
            low_value, width = F.lit(low).cast(_VALUE_TYPE), float(high - low)
            hit = F.col("_v").between(low_value, F.lit(high).cast(_VALUE_TYPE))
            if group:
                hit = hit & F.col(group).eqNullSafe(F.lit(g))
            number = F.when(hit, i).otherwise(number)
            part = F.when(hit, F.floor((F.col("_v") - low_value).cast("double") / width * _PARTS)).otherwise(part)
        split = _count_ranges(counts.withColumn("_number", number).where("_number is not null"), part, F.col("_number"))
        open_ranges = [(g, start, [r for r in split if r["_number"] == i], here) for i, (g, start, _, _, here) in enumerate(inside)]
    return found


def quantile_values(
    df: DataFrame, value: str, probs: list[float], group: str | None = None
) -> dict[tuple[object, float], Decimal | None]:
    """Exact quantiles of ``value`` (nulls ignored) per group and probability.

    Returns ``{(group value or None, p): quantile}``. Groups must be few (for
    example the names of unpivoted columns): some thousand counts for each
    reach the driver.
    """
    keys = [group] if group else []
    ensure_checkpoint_dir(df.sparkSession)
    # One row per distinct value: stored once, then counted a few times.
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast(_VALUE_TYPE).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_w"))
        .checkpoint(eager=True)
    )
    ranges: dict[object, list] = {}
    for r in _count_ranges(counts, _first_range(), *[F.col(k) for k in keys]):
        ranges.setdefault(r[group] if group else None, []).append(r)
    if not ranges:
        return {(None, p): None for p in probs}

    plan = {}
    wanted: dict[object, set[int]] = {}
    for g, rows in ranges.items():
        last = sum(r["lines"] for r in rows) - 1
        for p in probs:
            pos = Decimal(str(p)) * last
            lo = int(pos)  # positions are non-negative, so int() is the floor
            hi = lo if pos == lo else lo + 1
            plan[(g, p)] = (lo, hi, pos - lo)
            wanted.setdefault(g, set()).update((lo, hi))
    values = _values_at(counts, group, ranges, wanted)
    return {(g, p): values[g, lo] + frac * (values[g, hi] - values[g, lo]) for (g, p), (lo, hi, frac) in plan.items()}


def quantile_table(df: DataFrame, value: str, probs: list[float], group: str | None = None) -> DataFrame:
    """:func:`quantile_values` as a small DataFrame of (group, p, quantile decimal(38,6))."""
    values = quantile_values(df, value, probs, group)
    rows = [((g,) if group else ()) + (str(Decimal(str(p))), None if q is None else str(q)) for (g, p), q in values.items()]
    schema = (f"{group} string, " if group else "") + "p string, quantile string"
    out = df.sparkSession.createDataFrame(rows, schema)
    return out.select(
        *([group] if group else []),
        F.col("p").cast("decimal(10,6)").alias("p"),
        F.col("quantile").cast(_VALUE_TYPE).alias("quantile"),
    )


def quantiles(df: DataFrame, value: str, probs: list[float]) -> list[Decimal | None]:
    """Exact quantiles of one column as Python decimals, in the order of ``probs``.

    ``None`` when the column has no non-null value.
    """
    values = quantile_values(df, value, probs)
    return [values.get((None, p)) for p in probs]


def round_half_up(value: Decimal | None, places: int = 6) -> Decimal | None:
    """Round a decimal half-up (away from zero on a tie)."""
    if value is None:
        return None
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
