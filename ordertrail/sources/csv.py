"""Reading and writing the order-line export as comma-separated files.

Values with commas, quotes or line breaks are quoted, and quotes inside them
doubled. A missing value is an empty field, empty text is a pair of quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.schema import RAW_LINE_SCHEMA
from ordertrail.sources.inference import infer_typed_lines

# What the reader takes for a missing value; no export holds this text, and an empty field stands for it.
_MISSING = "\x00"


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """The export's thirteen columns, by position, as text; each file's header line is skipped.

    As values may hold line breaks, a file is read by one task; large exports
    should come in several files.
    """
    return spark.read.csv(
        path, schema=RAW_LINE_SCHEMA, header=True, enforceSchema=True, mode="PERMISSIVE", multiLine=True, quote='"', escape='"', nullValue=_MISSING, emptyValue=""
    )


def write_csv(lines: DataFrame, path: str) -> None:
    """Write text columns as an export that :func:`read_csv_raw` reads back unchanged."""
    lines.write.csv(
        path, header=True, quote='"', escape='"', nullValue="", emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """The export with guessed column types and a parsed ``order_date``.

    :func:`ordertrail.sources.inference.unfit_values` lists what did not fit.
    """
    return infer_typed_lines(read_csv_raw(spark, path))
