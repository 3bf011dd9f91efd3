"""How customers move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.columns import is_valid_line, month_start
from ordertrail.operators.customers import kpi_segment
from ordertrail.operators.ranking import POSITION, TOTAL, ntile_of_rank, with_positions
from ordertrail.session import ensure_checkpoint_dir


def customer_states(lines: DataFrame) -> DataFrame:
    """For each month with a line and each customer so far: last order date and number of orders up to the month's end.

    Lines are reduced to one row for each customer and active month. The state
    is then carried on to the months without activity.
    """
    dated = lines.where("order_date is not null")
    valid = dated.where(is_valid_line() & F.col("customer_id").isNotNull()).withColumn("month", month_start("order_date"))
    active = valid.groupBy("customer_id", "month").agg(F.max("order_date").alias("last"))
    # An order counts from its first month on.
    orders = valid.where("order_id is not null").groupBy("customer_id", "order_id").agg(F.min("month").alias("month"))
    orders = orders.groupBy("customer_id", "month").agg(F.count("*").alias("orders"))
    changes = active.join(orders, ["customer_id", "month"], "left")
    # A few hundred months at most, however many lines.
    months = sorted(r[0] for r in dated.select(month_start("order_date")).distinct().collect())
    calendar = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>")
    known = active.groupBy("customer_id").agg(F.min("month").alias("since"))
    known = known.select("customer_id", F.explode(F.filter(calendar, lambda m: m >= F.col("since"))).alias("month"))
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return known.join(changes, ["customer_id", "month"], "left").select(
        "customer_id", "month", F.max("last").over(so_far).alias("last"), F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("frequency")
    )


def _with_monthly_tile(states: DataFrame, by: str, name: str) -> DataFrame:
    """NTILE(5) of each month's customers by ``by``, ties by identifier.

    All months are put in one order over all tasks, and a customer's rank is
    the distance to the month's first row, so no month has to fit in one task.
    """
    placed = with_positions(states, [F.col("month"), F.col(by), F.col("customer_id")])
    months = placed.groupBy("month").agg(F.min(POSITION).alias("_start"), F.count("*").alias("_n"))
    tile = ntile_of_rank(F.col(POSITION) - F.col("_start") + 1, F.col("_n"))
    # One row a month.
    return placed.join(F.broadcast(months), "month").withColumn(name, tile).drop(POSITION, TOTAL, "_start", "_n")


def rfm_segment_migration(lines: DataFrame) -> DataFrame:
    """Customers per month, segment in the month before and segment now.

    Each month segments all customers so far by the lines up to its end, as the
    segments of that month's report. A customer's first month has no segment
    before it.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    scored = _with_monthly_tile(customer_states(lines), "last", "r")
    scored = _with_monthly_tile(scored, "frequency", "f").withColumn("to_segment", kpi_segment(F.col("r"), F.col("f")))
    before = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("month"))
    return scored.withColumn("from_segment", before).groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("customers"))
