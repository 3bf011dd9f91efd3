"""Incremental load of landed order lines with Structured Streaming.

Landed files are read as a stream, in any order. Each micro-batch is processed
by :class:`FeedBatchWriter` through ``foreachBatch``:

1. Copies inside the batch collapse to the earliest landing per landing key
   (file name without ``.resend``, line number), with an aggregate.
2. They are compared with the landings that earlier batches stored for these
   keys. A copy that landed later is dropped. One that landed earlier, but is
   read only now, replaces the stored line: it is loaded, and the line it
   replaces is noted as gone. The stored keys are partitioned by a hash bucket
   of the landing file name, and only the buckets of the files in the batch are
   read (a re-sent file carries its original name), so a batch of a few files
   reads a small slice of them.
3. The remaining lines are typed; accepted lines, quarantined lines, lines that
   are gone and the new keys are written under ``batch_id=<n>`` folders.
4. Optionally, monthly totals (lines, distinct orders, revenue) are advanced by
   what the batch adds and takes back, and published as a new table version.

Every write of batch ``n`` overwrites its own ``batch_id=n`` folder and reads
only batches before ``n``, so when Spark replays a batch after a failure or
restart (it replays the same input for the same batch id from the
checkpoint's offset log), the outputs are rewritten identically: nothing is
lost or written twice. The result after the whole input is read equals the
batch load, whatever the order of the files and the batch boundaries.

A batch never lists the folders of all batches before it: every
:data:`SUMMARY_EVERY` batches, the stored keys and orders are summed up in one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertrail.functions.columns import is_valid_line, line_revenue, month_start
from ordertrail.functions.parsing import type_text_lines
from ordertrail.operators import feed
from ordertrail.schema import FEED_SCHEMA, LINE_COLUMNS
from ordertrail.sources.sinks import define_table, point_table

# The key history is partitioned by a hash bucket of the landing file name: a
# re-sent file lands in the same bucket as its first delivery, so a batch reads
# only the buckets of its own files. The bucket count bounds the partitions.
FILE_BUCKETS = 128

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
GONE = "replaced_lines"
KEYS = "landing_keys"
MONTH_ORDERS = "month_orders"
TOTALS = "monthly_totals"
SUMMARY_EVERY = 16

# A landing's time, name and values: their order tells which of several copies is the earliest, as in the batch load.
_LANDING = ("loaded_at", "source_file", *LINE_COLUMNS)
_VALUES = ", ".join(f"{c}: string" for c in LINE_COLUMNS)
# Columns of the stored histories, with the one they are partitioned by last.
HISTORIES = {
    KEYS: f"base_file string, source_line int, landing struct<loaded_at: timestamp, source_file: string, {_VALUES}>, written_in bigint, file_bucket int",
    MONTH_ORDERS: "order_id bigint, lines bigint, month date",
}
_TOTALS_SCHEMA = "month date, lines bigint, orders bigint, revenue bigint, priced_lines bigint"


def file_bucket() -> Column:
    """Hash bucket of the landing file name (without ``.resend``)."""
    return F.pmod(F.xxhash64("base_file"), F.lit(FILE_BUCKETS)).cast("int")


def read_landed_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landed files below ``landing_dir`` as a stream, in the order they appear."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing_dir)


@dataclass
class FeedBatchWriter:
    """``foreachBatch`` handler: de-duplicate, type and write one micro-batch.

    ``out_root`` receives ``accepted/``, ``quarantine/``, ``replaced_lines/``,
    ``landing_keys/`` and, with ``monthly_totals=True``, ``month_orders/`` and
    ``monthly_totals/``; ``totals_table`` names the catalog table that always
    points at the latest totals.
    """

    out_root: str
    monthly_totals: bool = False
    totals_table: str = "streaming_monthly_revenue"

    def path(self, name: str, batch_id: int | None = None) -> str:
        folder = f"{self.out_root.rstrip('/')}/{name}"
        return folder if batch_id is None else f"{folder}/batch_id={batch_id}"

    def _write(self, df: DataFrame, name: str, batch_id: int, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            # Few files per folder; Spark splits a busy value, such as a month, by its size.
            writer = df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by)
        writer.parquet(self.path(name, batch_id))

    def _history(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """What all earlier batches stored: the last summary, and one folder for each batch since."""
        if not batch_id:
            return None
        schema = HISTORIES[name]

        def rows(start: int, stop: int) -> DataFrame:
            paths = [self.path(name, k) for k in range(start, stop)]
            paths += [self.path(f"{name}_until", start)] if start else []
            return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(p) for p in paths])

        start = batch_id - batch_id % SUMMARY_EVERY
        if start == batch_id:
            self._write(rows(start - SUMMARY_EVERY, start), f"{name}_until", start, schema.split()[-2])
        return rows(start, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        copies = feed.earliest_copies(batch).withColumns({"file_bucket": file_bucket(), "landing": F.struct(*_LANDING)}).persist()
        known = self._history(spark, KEYS, batch_id)
        if known is None:
            lines = copies.withColumn("replaces", F.lit(None).cast("bigint"))
        else:
            # At most FILE_BUCKETS values reach the driver.
            buckets = [r[0] for r in copies.select("file_bucket").distinct().collect()]
            first = known.where(F.col("file_bucket").isin(buckets)).groupBy(*feed.LANDING_KEY).agg(
                F.min("landing").alias("known"), F.min_by("written_in", "landing").alias("replaces")
            )
            lines = copies.join(first, list(feed.LANDING_KEY), "left").where(F.col("known").isNull() | (F.col("landing") < F.col("known")))
        keep = ["source_file", "source_line", "loaded_at", "base_file", "file_bucket", "landing", "replaces"]
        typed = type_text_lines(lines, keep).persist()
        try:
            self._write(feed.accepted(typed), ACCEPTED, batch_id)
            self._write(feed.rejected(typed), QUARANTINE, batch_id)
            self._write(typed.where("replaces is not null").select(*feed.LANDING_KEY, "replaces"), GONE, batch_id)
            if self.monthly_totals:
                self._advance_totals(spark, batch_id)
            # Keys last: a replay after a crash before this point recomputes the same batch.
            keys = typed.select(*feed.LANDING_KEY, "landing", F.lit(batch_id).cast("bigint").alias("written_in"), "file_bucket")
            self._write(keys, KEYS, batch_id, "file_bucket")
        finally:
            typed.unpersist()
            copies.unpersist()

    def _replaced(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The accepted lines of earlier batches that this batch has replaced."""
        gone = spark.read.parquet(self.path(GONE, batch_id))
        batches = [r[0] for r in gone.select("replaces").distinct().collect()]
        if not batches:
            return None
        lines = reduce(DataFrame.unionByName, [spark.read.parquet(self.path(ACCEPTED, k)).withColumn("replaces", F.lit(k).cast("bigint")) for k in batches])
        return feed.with_landing_key(lines).join(gone, [*feed.LANDING_KEY, "replaces"], "left_semi")

    def _advance_totals(self, spark: SparkSession, batch_id: int) -> None:
        """Add this batch's lines to the last totals, and take back those that it has replaced."""

        def changes(lines: DataFrame, sign: int) -> DataFrame:
            valid = lines.where(is_valid_line() & F.col("order_date").isNotNull())
            revenue = line_revenue().cast("bigint")
            return valid.select(
                month_start("order_date").alias("month"), "order_id", F.lit(sign).alias("lines"),
                (sign * F.coalesce(revenue, F.lit(0))).alias("revenue"), F.when(revenue.isNull(), 0).otherwise(sign).alias("priced_lines"),
            )

        changed = changes(spark.read.parquet(self.path(ACCEPTED, batch_id)), 1)
        replaced = self._replaced(spark, batch_id)
        if replaced is not None:
            changed = changed.unionByName(changes(replaced, -1))
        sums = [F.sum(c).alias(c) for c in ("lines", "revenue", "priced_lines")]
        per_order = changed.groupBy("month", "order_id").agg(*sums).persist()
        try:
            orders = per_order.where("order_id is not null").select("month", "order_id", "lines")
            before = self._history(spark, MONTH_ORDERS, batch_id)
            if before is None:
                orders = orders.withColumn("before", F.lit(0))
            else:
                months = [r[0] for r in per_order.select("month").distinct().collect()]  # a few months per batch
                before = before.where(F.col("month").isin(months)).groupBy("month", "order_id").agg(F.sum("lines").alias("before"))
                orders = orders.join(before, ["month", "order_id"], "left").withColumn("before", F.coalesce("before", F.lit(0)))
            # An order counts in a month as long as it has a line there.
            new = (F.col("before") + F.col("lines") > 0).cast("bigint") - (F.col("before") > 0).cast("bigint")
            steps = per_order.groupBy("month").agg(*sums).withColumn("orders", F.lit(0).cast("bigint"))
            nothing = [F.lit(0).cast("bigint").alias(c) for c in ("lines", "revenue", "priced_lines")]
            steps = steps.unionByName(orders.groupBy("month").agg(F.sum(new).alias("orders")).select("month", "orders", *nothing))
            if batch_id:
                steps = steps.unionByName(spark.read.schema(_TOTALS_SCHEMA).parquet(self.path(TOTALS, batch_id - 1)))
            totals = steps.groupBy("month").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("lines", "orders", "revenue", "priced_lines")])
            self._write(per_order.where("order_id is not null").select("order_id", "lines", "month"), MONTH_ORDERS, batch_id, "month")
            self._write(totals, TOTALS, batch_id)
            point_table(spark, self.totals_table, self.path(TOTALS, batch_id))
        finally:
            per_order.unpersist()


def start_feed_load(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    monthly_totals: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the incremental load of ``stream`` into ``out_root``.

    ``checkpoint`` holds the stream's progress; restarting with the same
    checkpoint resumes after the last completed batch.
    """
    writer = stream.writeStream.foreachBatch(FeedBatchWriter(out_root, monthly_totals)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _without_replaced(out_root: str, folder: str, columns: list[str]) -> str:
    """SQL for the rows of an output folder but those that a later batch has replaced."""
    root = out_root.rstrip("/")
    return f"""
        SELECT {", ".join(f"a.{c}" for c in columns)} FROM parquet.`{root}/{folder}` a
        LEFT ANTI JOIN parquet.`{root}/{GONE}` g
        ON g.base_file = regexp_replace(a.source_file, '[.]resend$', '') AND g.source_line = a.source_line AND g.replaces = a.batch_id
    """


def loaded_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """All accepted lines loaded so far."""
    return spark.sql(_without_replaced(out_root, ACCEPTED, feed.ACCEPTED_COLUMNS))


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """All rejected lines loaded so far."""
    return spark.sql(_without_replaced(out_root, QUARANTINE, feed.REJECTED_COLUMNS))


def latest_monthly_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The monthly totals after the latest completed batch."""
    totals = spark.read.parquet(f"{out_root.rstrip('/')}/{TOTALS}")
    last = totals.agg(F.max("batch_id")).first()[0]
    revenue = F.when(F.col("priced_lines") > 0, F.col("revenue")).alias("revenue")
    return totals.where((F.col("batch_id") == last) & (F.col("lines") > 0)).select("month", "lines", "orders", revenue)


def publish_outputs(spark: SparkSession, out_root: str, accepted_table: str, quarantine_table: str) -> None:
    """Name the accepted and the rejected lines loaded so far as tables."""
    define_table(spark, accepted_table, _without_replaced(out_root, ACCEPTED, feed.ACCEPTED_COLUMNS))
    define_table(spark, quarantine_table, _without_replaced(out_root, QUARANTINE, feed.REJECTED_COLUMNS))
