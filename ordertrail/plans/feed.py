"""Jobs for loading the landed order lines."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions.parsing import type_text_lines
from ordertrail.operators import feed, trends
from ordertrail.schema import LINE_COLUMNS
from ordertrail.session import ensure_checkpoint_dir, table_root
from ordertrail.sources.csv import read_csv_raw
from ordertrail.sources.inference import infer_typed_lines
from ordertrail.sources.sinks import publish_table
from ordertrail.sources.tables import ORDER_FEED, order_feed
from ordertrail.streaming import feed_stream

TYPED_TABLE = "typed_order_lines"
QUARANTINE_TABLE = "order_lines_quarantine"
CSV_TABLE = "csv_order_lines"
CSV_QUARANTINE_TABLE = "csv_order_lines_quarantine"
CSV_TREND_TABLE = "csv_monthly_revenue_trend"
LOADED_TABLE = "loaded_order_lines"
LOADED_QUARANTINE_TABLE = "loaded_order_lines_quarantine"
# Landed files that one micro-batch reads at most.
FILES_PER_BATCH = 64
TREND_TABLE = "feed_monthly_revenue_trend"


def raw_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed rows as the thirteen raw text columns."""
    return feed.raw_text_lines(order_feed(spark, tables_dir))


def inferred_typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed rows with guessed column types and a parsed order date."""
    return infer_typed_lines(feed.raw_text_lines(order_feed(spark, tables_dir)))


def feed_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that the typed load rejects."""
    return feed.feed_rejected_lines(order_feed(spark, tables_dir))


def feed_redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that arrived more than once."""
    return feed.feed_redelivered_lines(order_feed(spark, tables_dir))


def feed_line_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored landing keys held by more than one row."""
    return feed.feed_line_key_duplicates(order_feed(spark, tables_dir))


def load_and_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Type the landed lines once, publish accepted lines and quarantine the rest.

    The typed lines are checkpointed so that the accepted and rejected
    tables are written from one parse. Returns (typed table, quarantine).
    """
    root = root or table_root(spark)
    ensure_checkpoint_dir(spark)
    typed = feed.type_lines(feed.earliest_copies(order_feed(spark, tables_dir))).checkpoint(eager=True)
    accepted = publish_table(feed.accepted(typed), root, TYPED_TABLE)
    quarantined = publish_table(feed.rejected(typed), root, QUARANTINE_TABLE)
    return accepted, quarantined


def load_csv(spark: SparkSession, path: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Type the order lines of a CSV export and publish them and their monthly revenue trend; return the lines.

    A line with a value that does not parse goes to the quarantine table, with
    the column and its text. With ``strict`` it fails the load instead, and
    nothing is published.
    """
    root = root or table_root(spark)
    typed = type_text_lines(read_csv_raw(spark, path), [])
    if strict:
        lines = publish_table(feed.all_accepted(typed), root, CSV_TABLE)
    else:
        # Both tables come from one parse.
        ensure_checkpoint_dir(spark)
        typed = typed.checkpoint(eager=True)
        bad = F.col("_fail_column").isNotNull()
        publish_table(typed.where(bad).select(F.col("_fail_column").alias("column_name"), F.col("_fail_value").alias("raw_value"), *LINE_COLUMNS), root, CSV_QUARANTINE_TABLE)
        lines = publish_table(typed.where(~bad).select(*LINE_COLUMNS), root, CSV_TABLE)
    publish_table(trends.monthly_revenue_trend(lines), root, CSV_TREND_TABLE)
    return lines


def feed_load_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the typed order-lines table from the landed lines; return it."""
    return load_and_publish(spark, tables_dir, root)[0]


def feed_monthly_revenue_trend(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed lines, then publish the monthly revenue trend of the accepted lines."""
    root = root or table_root(spark)
    accepted, _ = load_and_publish(spark, tables_dir, root)
    return publish_table(trends.monthly_revenue_trend(accepted), root, TREND_TABLE)


def _stream_whole_feed(spark: SparkSession, tables_dir: str, root: str | None, name: str, monthly_totals: bool) -> str:
    """Stream the files of the landed-lines table that are new since the last call; return the output folder.

    Output and checkpoint belong to the source table, so a call after a stop
    goes on where the last one ended.
    """
    source = f"{tables_dir.rstrip('/')}/{ORDER_FEED}.parquet"
    run = f"{root or table_root(spark)}/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    # As a pattern, the path fits a folder of files as well as a single file.
    stream = feed_stream.read_landed_stream(spark, f"{tables_dir.rstrip('/')}/{ORDER_FEED}.{{parquet}}", max_files=FILES_PER_BATCH)
    query = feed_stream.start_feed_load(stream, run, f"{run}/_checkpoint", monthly_totals=monthly_totals)
    query.awaitTermination()
    feed_stream.publish_outputs(spark, run, LOADED_TABLE, LOADED_QUARANTINE_TABLE)
    return run


def feed_incremental_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed lines with the streaming job; return all accepted lines."""
    run = _stream_whole_feed(spark, tables_dir, root, "feed_incremental_load", monthly_totals=False)
    return feed_stream.loaded_lines(spark, run)


def streaming_monthly_revenue(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep monthly totals while streaming the landed lines; return the final totals."""
    run = _stream_whole_feed(spark, tables_dir, root, "streaming_monthly_revenue", monthly_totals=True)
    return feed_stream.latest_monthly_totals(spark, run)
