"""Cleaning the order lines for analysis.

The steps run in this order, each on the previous result: fill missing
prices with the exact median of the known prices, drop rows with any missing
value, keep one copy of rows repeated in all columns, cap prices above the
upper interquartile fence, and add the line revenue. The median is taken
before de-duplication and the quartiles after it. Text is not normalised:
``UPI`` and ``upi`` stay different values.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions.columns import count_where, line_revenue, null_cells
from ordertrail.operators.distinct import distinct_rows, task_count
from ordertrail.operators.quantiles import quantiles, round_half_up
from ordertrail.schema import LINE_COLUMNS, WIDE_PRICE
from ordertrail.session import ensure_checkpoint_dir


def _price_literal(value: Decimal | None):
    return F.lit(None if value is None else str(value)).cast(WIDE_PRICE)


def _with_price(df: DataFrame, price) -> DataFrame:
    """Replace ``price`` in place, keeping the column order."""
    return df.select(*[price.alias("price") if c == "price" else F.col(c) for c in df.columns])


def price_median(lines: DataFrame, column: str = "price") -> Decimal | None:
    """Exact median of the non-null values (mean of the middle two for an even count)."""
    return quantiles(lines, column, [0.5])[0]


def fill_price_median(lines: DataFrame, median: Decimal | None = None) -> DataFrame:
    """Missing prices become the exact median of the known prices.

    ``price`` is widened to decimal(18,6) so the median is kept exactly.
    """
    if median is None:
        median = price_median(lines)
    return _with_price(lines, F.coalesce(F.col("price").cast(WIDE_PRICE), _price_literal(median)))


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Rows with a value in every column; empty text counts as a value."""
    return lines.dropna(how="any")


def distinct_lines(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per distinct combination of all column values (nulls equal), found by ``tasks`` tasks."""
    return distinct_rows(lines, tasks)


def iqr_fence(lines: DataFrame, k: float = 1.5, column: str = "price") -> Decimal | None:
    """Upper fence ``Q3 + k (Q3 - Q1)``, rounded half-up to 6 places.

    Quartiles interpolate linearly at position ``p (n - 1)``.
    """
    q1, q3 = quantiles(lines, column, [0.25, 0.75])
    if q1 is None:
        return None
    return round_half_up(q3 + Decimal(str(k)) * (q3 - q1), 6)


def cap_price(lines: DataFrame, fence: Decimal | None) -> DataFrame:
    """Prices strictly above ``fence`` become the fence; nothing is dropped."""
    price = F.col("price").cast(WIDE_PRICE)
    if fence is None:
        return _with_price(lines, price)
    limit = _price_literal(fence)
    return _with_price(lines, F.when(price > limit, limit).otherwise(price))


def cap_price_iqr(lines: DataFrame, k: float = 1.5) -> DataFrame:
    """Cap prices at the upper interquartile fence of this table's prices."""
    return cap_price(lines, iqr_fence(lines, k))


def add_revenue(lines: DataFrame) -> DataFrame:
    """Append ``revenue`` (exact, truncated to whole rupees) as a bigint."""
    return lines.withColumn("revenue", line_revenue().cast("bigint"))


def complete_distinct_lines(lines: DataFrame) -> DataFrame:
    """The cleaned lines before prices are capped: enough for reports that use neither price nor revenue."""
    return distinct_lines(drop_incomplete(fill_price_median(lines.select(*LINE_COLUMNS))), task_count(lines))


@dataclass(frozen=True)
class Cleaned:
    """Result of :func:`clean`: the analysis-ready lines and what cleaning did."""

    lines: DataFrame
    median: Decimal | None
    fence: Decimal | None
    source: DataFrame
    filled: DataFrame
    deduped: DataFrame

    def report(self) -> DataFrame:
        """One row: null cells before and after, rows dropped, fill and fence values.

        Two small aggregates (over the input and the stored de-duplicated
        lines) supply eight numbers.
        """
        filled_price = F.coalesce(F.col("price").cast(WIDE_PRICE), _price_literal(self.median))
        others = [c for c in LINE_COLUMNS if c != "price"]
        before = self.source.agg(
            F.count(F.lit(1)),
            F.coalesce(F.sum(null_cells(LINE_COLUMNS)), F.lit(0)),
            count_where((null_cells(others) == 0) & filled_price.isNotNull()),
        ).first()
        complete = before[2]
        final = self.deduped.agg(
            F.count(F.lit(1)), count_where(F.col("price") > _price_literal(self.fence))
        ).first()
        row = {
            "input_rows": before[0],
            "null_cells_before": before[1],
            "price_median": self.median,
            "rows_after_null_drop": complete,
            "duplicates_removed": complete - final[0],
            "price_fence": self.fence,
            "outliers_capped": final[1],
            "null_cells_after": 0,
            "final_rows": final[0],
        }
        schema = (
            "input_rows bigint, null_cells_before bigint, price_median decimal(18,6), rows_after_null_drop bigint, "
            "duplicates_removed bigint, price_fence decimal(18,6), outliers_capped bigint, null_cells_after bigint, "
            "final_rows bigint"
        )
        return self.lines.sparkSession.createDataFrame([tuple(row.values())], schema)


def clean(lines: DataFrame, k: float = 1.5) -> Cleaned:
    """Run the five cleaning steps.

    The de-duplicated lines are checkpointed to the shared folder: both the
    quartiles and the final output read them, and de-duplication is a full
    shuffle that should run once.
    """
    lines = lines.select(*LINE_COLUMNS)
    median = price_median(lines)
    filled = fill_price_median(lines, median)
    ensure_checkpoint_dir(lines.sparkSession)
    deduped = distinct_lines(drop_incomplete(filled), task_count(lines)).checkpoint(eager=True)
    fence = iqr_fence(deduped, k)
    cleaned = add_revenue(cap_price(deduped, fence))
    return Cleaned(cleaned, median, fence, lines, filled, deduped)


def clean_lines(lines: DataFrame, k: float = 1.5) -> DataFrame:
    """The analysis-ready order lines: 13 columns (price as decimal(18,6)) plus revenue."""
    return clean(lines, k).lines
