"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.work_tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of ``edges`` but the roots.

    ``edges`` has two columns of longs, in any order and direction. Rounds of
    large and small stars move every edge towards the smallest node that can be
    seen from it, until only stars are left. Each round is a few joins and
    minima over edges, so no component is ever gathered in one place.
    """
    edges = stored(edges.toDF("u", "v").where("u <> v").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(nearest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(small.unionByName(nearest.toDF("u", "v")).distinct(), "edges")
