"""One spelling for each value of the text columns.

An export holds ``Home & Kitchen``, ``home and kitchen `` and so on, and every
report splits on them. Here each column's distinct texts are counted and brought
to a common form, and every text gets the original spelling that stands on the
most rows of its form. Only distinct texts pass through Python, which has the
Unicode tables; the lines themselves are joined with the few spellings that
change, so a common value moves no row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

COLUMNS = ("category", "payment_method", "city", "state")
# Abbreviations that stand for another value, by column.
SAME_AS = {"payment_method": {"cod": "cash on delivery"}}

# The characters that Unicode counts as white space.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def common_form(text: str) -> str:
    """Compatibility characters resolved, lower case, ``and`` for ``&``, and single spaces between words only."""
    lowered = unicodedata.normalize("NFKC", text).lower().replace("&", "and")
    return _SPACES.sub(" ", lowered).strip(" ")


@F.pandas_udf(StringType())
def _forms(columns: pd.Series, texts: pd.Series) -> pd.Series:
    forms = map(common_form, texts)
    return pd.Series([SAME_AS.get(column, {}).get(form, form) for column, form in zip(columns, forms)], dtype=object)


def spelling_map(lines: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Every original spelling of each column (``column_name``, ``spelling``, ``lines``) and the one that replaces it (``unified``).

    The most frequent spelling of a value wins; of equally frequent ones the
    first in binary order does. Nulls have no spelling.
    """
    texts = lines.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])).alias("x")).select("x.*")
    counts = texts.where("spelling is not null").groupBy("column_name", "spelling").agg(F.count("*").alias("lines"))
    formed = counts.withColumn("form", _forms("column_name", "spelling"))
    best = formed.groupBy("column_name", "form").agg(F.min(F.struct(-F.col("lines"), "spelling")).alias("best"))
    return formed.join(best, ["column_name", "form"]).select("column_name", "spelling", "lines", F.col("best.spelling").alias("unified"))


def unify_spellings(lines: DataFrame, mapping: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """The lines with each text replaced as ``mapping`` says; all rows and other columns stay as they are."""
    changed = mapping.where("spelling <> unified")
    for c in columns:
        own = changed.where(F.col("column_name") == c).select(F.col("spelling").alias("_spelling"), F.col("unified").alias("_unified"))
        replaced = F.coalesce("_unified", c).alias(c)
        lines = lines.join(own, F.col(c) == F.col("_spelling"), "left").select(*[replaced if x == c else x for x in lines.columns if not x.startswith("_")])
    return lines
