"""Column expressions shared by the order-line reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed through the optimizer like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Return flags that mark a line as kept (0) or returned (1); other values are strays.
VALID_FLAGS = (0, 1)


def line_revenue(price: str = "price", quantity: str = "quantity", discount: str = "discount") -> Column:
    """Discounted line value, truncated toward zero to whole rupees.

    ``price * quantity * (100 - discount) / 100`` with ``discount`` a percent.
    The product is an exact decimal and the division is an integral one, so
    99.99 x 3 at 10% gives 269 and 1000 x 1 at 7% gives 930 (a float would
    give 929). Null when any input is null.
    """
    return F.expr(f"(`{price}` * `{quantity}` * (100 - `{discount}`)) DIV 100")


def with_revenue(df, name: str = "revenue"):
    """Add :func:`line_revenue` as a bigint column."""
    return df.withColumn(name, line_revenue().cast("bigint"))


def is_valid_line(flag: str = "return_flag") -> Column:
    """Lines whose return flag is 0 or 1; nulls and stray flags are excluded."""
    return F.col(flag).isin(*VALID_FLAGS)


def month_start(date_col: str | Column = "order_date") -> Column:
    """First day of the month, still a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")


def month_number(date_col: str | Column = "order_date") -> Column:
    """``year * 12 + month``: consecutive integers for consecutive months."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(c) * 12 + F.month(c)


def null_cells(columns) -> Column:
    """Number of null values among ``columns`` on one row."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint."""
    return F.count(F.when(cond, F.lit(1)))
