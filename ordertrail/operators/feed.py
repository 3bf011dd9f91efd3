"""Loading landed order lines: copies, typing and quarantine.

Lines land as text in daily files. A file may be delivered again later under
the same name with ``.resend`` appended, and a concatenated file may repeat a
header line. A landed line is identified by its file name without the
``.resend`` suffix and its line number; of its copies the earliest landing is
kept. The kept copy is then typed with the strict rules of
:mod:`ordertrail.functions.parsing`: a line whose text does not parse in some
column is rejected whole and goes to quarantine with that column and its raw
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions.parsing import type_text_lines
from ordertrail.operators.quality import key_counts
from ordertrail.schema import LINE_COLUMNS

RESEND_SUFFIX = ".resend"
LANDING_KEY = ("base_file", "source_line")

ACCEPTED_COLUMNS = list(LINE_COLUMNS) + ["source_file", "source_line"]
REJECTED_COLUMNS = ["source_file", "source_line", "loaded_at", "column_name", "raw_value"]


def base_file(source_file: str = "source_file"):
    """The file name with one trailing ``.resend`` removed."""
    return F.regexp_replace(F.col(source_file), r"\.resend$", "")


def raw_text_lines(feed: DataFrame) -> DataFrame:
    """The thirteen export columns by position, as text, exactly as landed."""
    return feed.select(*[F.col(c).cast("string").alias(name) for c, name in zip(feed.columns[:13], LINE_COLUMNS)])


def with_landing_key(feed: DataFrame) -> DataFrame:
    return feed.withColumn("base_file", base_file())


def earliest_copies(feed: DataFrame) -> DataFrame:
    """One row per landed line: the copy with the earliest landing time.

    A ``min`` over (loaded_at, file, values) per landing key: an aggregate
    that Spark combines map-side. Exact repeats are identical, so which of
    them wins does not matter; ties of landing time go to the smaller name.
    """
    payload = F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("source_file").alias("source_file"),
        *[F.col(c).alias(c) for c in LINE_COLUMNS],
    )
    return (
        with_landing_key(feed)
        .groupBy(*LANDING_KEY)
        .agg(F.min(payload).alias("c"))
        .select(*[F.col(f"c.{c}").alias(c) for c in LINE_COLUMNS], "c.source_file", "source_line", "c.loaded_at", "base_file")
    )


def type_lines(lines: DataFrame) -> DataFrame:
    """Typed columns plus ``_fail_column`` / ``_fail_value`` (null when the line parses).

    Keeps ``source_file``, ``source_line``, ``loaded_at`` and ``base_file``.
    """
    keep = [c for c in ("source_file", "source_line", "loaded_at", "base_file") if c in lines.columns]
    return type_text_lines(lines, keep)


def accepted(typed: DataFrame) -> DataFrame:
    """Lines that parse, as typed order lines with their landing file and line."""
    return typed.where(F.col("_fail_column").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(typed: DataFrame) -> DataFrame:
    """Lines that do not parse, with the first failing column and its raw text."""
    return typed.where(F.col("_fail_column").isNotNull()).select(
        "source_file", "source_line", "loaded_at", F.col("_fail_column").alias("column_name"), F.col("_fail_value").alias("raw_value")
    )


def all_accepted(typed: DataFrame) -> DataFrame:
    """All lines as typed order lines; reading one that does not parse fails, with its column and raw text."""
    message = F.concat(F.lit("cannot read "), F.col("_fail_column"), F.lit(": "), F.col("_fail_value"))
    checked = F.when(F.col("_fail_column").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return typed.where(checked).select(*LINE_COLUMNS)


def feed_rejected_lines(feed: DataFrame) -> DataFrame:
    """Landed lines the typed load rejects (after collapsing copies)."""
    return rejected(type_lines(earliest_copies(feed)))


def feed_accepted_lines(feed: DataFrame) -> DataFrame:
    """Landed lines the typed load accepts (after collapsing copies)."""
    return accepted(type_lines(earliest_copies(feed)))


def feed_redelivered_lines(feed: DataFrame) -> DataFrame:
    """Landed lines that arrived more than once, with first and last landing time."""
    return (
        with_landing_key(feed)
        .groupBy(*LANDING_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") > 1)
    )


def feed_line_key_duplicates(feed: DataFrame) -> DataFrame:
    """Values of the stored landing key (file name, line number) held by more than one row."""
    return key_counts(feed, ["source_file", "source_line"], 1, "n")
