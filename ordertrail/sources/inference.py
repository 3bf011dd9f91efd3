"""Guessing column types and date formats from landed text.

Exploration work reads an export without a declared schema: a column whose
values nearly all look like integers becomes an integer column, one whose
values nearly all look like numbers becomes a floating-point column, anything
else stays text, and ``order_date`` is parsed with the date layouts found in the data.
The guess is made from one aggregate pass (a few counts per column reach the
driver); the typing itself is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.functions.parsing import parse_day_first_date, trimmed

# Text read as missing, as common CSV readers do by default.
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Share of a column's values that must fit a type; the others become null.
MIN_SHARE = 0.9

_INTEGER = r"^[+-]?[0-9]+$"
_FLOAT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date layouts tried for order_date: (name, pattern that recognises it, Spark format or None
# for the day-first layouts, which are parsed with the two-digit-year rule).
DATE_LAYOUTS = (
    ("dd-mm-yy", r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$", None),
    ("dd-mm-yyyy", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", None),
    ("yyyy-mm-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    ("dd/mm/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    ("yyyy/mm/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
)


def _cleaned(df: DataFrame) -> DataFrame:
    """Every column trimmed and with missing markers as null, computed once per value."""
    trim = df.select(*[trimmed(F.col(c)).alias(c) for c in df.columns])
    return trim.select(
        *[F.when(F.col(c).isin(*MISSING_MARKERS[1:]), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def guess_types(df: DataFrame, date_column: str = "order_date") -> tuple[dict[str, str], list[tuple[str, str | None]]]:
    """Per text column its guessed type, and the date layouts present, most frequent first.

    Each value is cleaned once and classified once in a projection (0 missing
    or a repeated header, 1 integer, 2 other number or one too long for an integer, 3 text; for the date column the index of the
    first matching layout), so the single aggregate only counts small codes.
    """
    cols = [c for c in df.columns if c != date_column]
    clean = _cleaned(df)
    codes = [
        F.when(F.col(c).isNull() | (F.col(c) == c), 0).when(F.col(c).rlike(_INTEGER) & F.col(c).try_cast("bigint").isNotNull(), 1).when(F.col(c).rlike(_FLOAT), 2).otherwise(3).alias(c)
        for c in cols
    ]
    if date_column in df.columns:
        layout = F.lit(None).cast("int")
        for j in reversed(range(len(DATE_LAYOUTS))):
            layout = F.when(F.col(date_column).rlike(DATE_LAYOUTS[j][1]), F.lit(j)).otherwise(layout)
        codes.append(layout.alias(date_column))
    coded = clean.select(*codes)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c) > 0).alias(f"n{i}"), F.count_if(F.col(c) == 1).alias(f"i{i}"), F.count_if(F.col(c).isin(1, 2)).alias(f"f{i}")]
    if date_column in df.columns:
        aggs += [F.count_if(F.col(date_column) == j).alias(f"d{j}") for j in range(len(DATE_LAYOUTS))]
    row = coded.agg(*aggs).first()
    types = {}
    for i, c in enumerate(cols):
        n = row[f"n{i}"]
        if n and row[f"i{i}"] >= MIN_SHARE * n:
            types[c] = "bigint"
        elif n and row[f"f{i}"] >= MIN_SHARE * n:
            types[c] = "double"
        else:
            types[c] = "string"
    layouts = []
    if date_column in df.columns:
        found = [(row[f"d{j}"], j) for j in range(len(DATE_LAYOUTS)) if row[f"d{j}"]]
        layouts = [(DATE_LAYOUTS[j][1], DATE_LAYOUTS[j][2]) for _, j in sorted(found, key=lambda x: (-x[0], x[1]))]
    return types, layouts


def parse_date_layouts(t: Column, layouts: list[tuple[str, str | None]]) -> Column:
    """Parse trimmed text with the first layout that recognises it; invalid dates give null."""
    parsed = F.lit(None).cast("date")
    for pattern, fmt in reversed(layouts):
        value = parse_day_first_date(t) if fmt is None else F.try_to_date(t, fmt)
        parsed = F.when(t.rlike(pattern), value).otherwise(parsed)
    return parsed


def _typed_columns(df: DataFrame, date_column: str) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` with each text trimmed beside it, computed once per value, and the typed value of each column that isn't text."""
    types, layouts = guess_types(df, date_column)
    trim = df.select(*df.columns, *[trimmed(F.col(c)).alias(f"_t_{c}") for c in df.columns])
    marked = trim.select(
        *df.columns,
        *[F.when(F.col(f"_t_{c}").isin(*MISSING_MARKERS[1:]), F.lit(None).cast("string")).otherwise(F.col(f"_t_{c}")).alias(f"_t_{c}") for c in df.columns],
    )
    typed = {}
    for c in df.columns:
        t = F.col(f"_t_{c}")
        if c == date_column:
            typed[c] = parse_date_layouts(t, layouts)
        elif types[c] != "string":
            typed[c] = F.when(t.rlike(_INTEGER if types[c] == "bigint" else _FLOAT), t.try_cast(types[c]))
    return marked, typed


def infer_typed_lines(df: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Type each text column by its guessed type and parse ``date_column`` as a date.

    Text columns keep their value as landed; typed columns are null where the
    text does not fit, and :func:`unfit_values` lists these texts.
    """
    marked, typed = _typed_columns(df, date_column)
    return marked.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in df.columns])


def unfit_values(df: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Texts that :func:`infer_typed_lines` turns into nulls, though they are neither missing nor a repeated header.

    One row for each column and text (``column_name``, ``raw_value``), with the number of ``lines``.
    """
    marked, typed = _typed_columns(df, date_column)
    unfit = [
        F.when(F.col(f"_t_{c}").isNotNull() & (F.col(f"_t_{c}") != c) & value.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, value in typed.items()
    ]
    found = marked.select(F.explode(F.filter(F.array(*unfit), lambda x: x.isNotNull())).alias("x")).select("x.*")
    return found.groupBy("column_name", "raw_value").agg(F.count("*").alias("lines"))
