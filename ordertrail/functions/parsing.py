"""Strict parsing of landed text into typed order-line values.

Every parser returns a pair of columns: the parsed value, and a flag that is
true when the text is present but does not parse. Surrounding white space is
trimmed first; null or empty text parses to null without failing. All rules
are plain Spark expressions (regular expressions and casts), so typing a
line stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.schema import LINE_COLUMNS, LINE_TYPES

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DAY_FIRST = r"^([0-9]{2})-([0-9]{2})-([0-9]{2}|[0-9]{4})$"
_WIDE_DECIMAL = "decimal(38,18)"

# Two-digit years below this pivot are 20xx, the others 19xx (as PostgreSQL reads them).
TWO_DIGIT_YEAR_PIVOT = 70


def trimmed(c: Column) -> Column:
    """Text without surrounding white space; null when nothing is left."""
    t = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


# The parsers below take text that is already trimmed (see :func:`type_text_lines`).


def parse_integer(t: Column, spark_type: str) -> Column:
    """Optional sign and digits only (``1.0`` fails), fitting ``spark_type``."""
    return F.when(t.rlike(_INTEGER), t.try_cast(spark_type))


def parse_decimal(t: Column, spark_type: str) -> Column:
    """A decimal with ``.`` as point whose value fits ``spark_type`` exactly."""
    wide = F.when(t.rlike(_DECIMAL), t.try_cast(_WIDE_DECIMAL))
    narrow = wide.try_cast(spark_type)
    return F.when(narrow.cast(_WIDE_DECIMAL) == wide, narrow)


def parse_integral_decimal(t: Column, spark_type: str = "int") -> Column:
    """A decimal with an integral value (``1.0`` gives 1), fitting ``spark_type``."""
    wide = F.when(t.rlike(_DECIMAL), t.try_cast(_WIDE_DECIMAL))
    return F.when(wide == F.floor(wide), wide.try_cast(spark_type))


def parse_day_first_date(t: Column) -> Column:
    """``dd-mm-yyyy`` or ``dd-mm-yy`` with ``-`` separators and a real calendar date.

    Two-digit years below :data:`TWO_DIGIT_YEAR_PIVOT` are 20xx, others 19xx.
    """
    parts = F.split(t, "-")
    year_text = parts.getItem(2)
    short = year_text.cast("int")
    year = (
        F.when(F.length(year_text) == 4, year_text)
        .when(short < TWO_DIGIT_YEAR_PIVOT, (short + 2000).cast("string"))
        .otherwise((short + 1900).cast("string"))
    )
    iso = F.concat(year, F.lit("-"), parts.getItem(1), F.lit("-"), parts.getItem(0))
    return F.when(t.rlike(_DAY_FIRST), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_column(name: str, t: Column) -> Column:
    """Parse the trimmed text of export column ``name`` to its typed value."""
    dtype = LINE_TYPES[name].simpleString()
    if name == "order_date":
        return parse_day_first_date(t)
    if name == "return_flag":
        return parse_integral_decimal(t, dtype)
    if dtype in ("bigint", "int"):
        return parse_integer(t, dtype)
    return parse_decimal(t, dtype)


PARSED_COLUMNS = tuple(c for c in LINE_COLUMNS if LINE_TYPES[c].simpleString() != "string")


def type_text_lines(df: DataFrame, keep: list[str]) -> DataFrame:
    """Type the thirteen text columns of ``df``; add ``_fail_column`` and ``_fail_value``.

    ``_fail_column`` is the first column in export order whose text is
    present but does not parse, ``_fail_value`` its raw text; both are null
    when the line parses. Text columns are kept exactly as landed. The work
    is split into three projections (trim, parse, first failure) so that no
    expression is evaluated twice.
    """
    trim = df.select(*keep, *LINE_COLUMNS, *[trimmed(F.col(c)).alias(f"_t_{c}") for c in PARSED_COLUMNS])
    parsed = trim.select(
        *keep,
        *LINE_COLUMNS,
        *[F.col(f"_t_{c}") for c in PARSED_COLUMNS],
        *[parse_column(c, F.col(f"_t_{c}")).alias(f"_v_{c}") for c in PARSED_COLUMNS],
    )
    failed = {c: F.col(f"_t_{c}").isNotNull() & F.col(f"_v_{c}").isNull() for c in PARSED_COLUMNS}
    return parsed.select(
        *[F.col(f"_v_{c}").alias(c) if c in failed else F.col(c) for c in LINE_COLUMNS],
        *keep,
        F.coalesce(*[F.when(failed[c], F.lit(c)) for c in PARSED_COLUMNS]).alias("_fail_column"),
        F.coalesce(*[F.when(failed[c], F.col(c)) for c in PARSED_COLUMNS]).alias("_fail_value"),
    )
