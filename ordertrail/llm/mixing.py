"""Mixing sources to target weights, in equal blocks of words.

The words of the mix are dealt out in blocks of equal size. Each source gets
blocks by the Sainte-Lague method: the next block always goes to the highest
quotient target / (2 * blocks so far + 1). A large source's documents lie in
several shards, and its blocks are dealt to these in the same way, by their
size. Each shard then repeats its documents as often as its quota allows and
takes what is left of it from its documents in a seeded order, so a rerun
selects the same. Documents are taken whole: where the next one no longer fits,
the gap is filled with others, the largest that fit first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 8
SHARD_DOCS = 20_000
# Documents that may fill a shard's gap are drawn from so many classes of size for each doubling, one from each.
SIZE_CLASSES = 8


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sources``, which has one row per source with its ``source_size`` in words.

    All sizes together are shared out by weight, but no source gets more than
    ``max_repeats`` times its size; what is above goes to the others by weight.
    The table has one row per source, so its windows are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    most = F.col("source_size") * max_repeats
    # Sources reach their limit in this order as the common level of target / weight rises.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    after = rising.rowsBetween(0, Window.unboundedFollowing)
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = sources.withColumns({"weight": weight, "most": most}).withColumn("level", left / F.sum("weight").over(after))
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(reached, F.lit(0.0)) * F.col("weight"))
    return levels.withColumn("target", target).drop("weight", "most", "level")


def apportion(parts: DataFrame, group: list[str], weight: str, seats: str, order: list[str], name: str) -> DataFrame:
    """Deal ``seats`` (equal in all rows of a group) to a group's rows by Sainte-Lague quotients of ``weight``.

    Rounding each row's exact share gives the method's result for some number
    of seats close to the wanted one. The few seats that are missing or too
    many are then dealt or taken back one by one, by the quotients that come
    next; equal quotients go by ``order``.
    """
    all_rows = Window.partitionBy(*group)
    total, rows = F.sum(weight).over(all_rows), F.count(F.lit(1)).over(all_rows)
    share = F.coalesce(F.try_divide(F.col(seats) * F.col(weight), total), F.lit(0.0))
    row = F.row_number().over(Window.partitionBy(*group).orderBy(*[F.col(x).asc_nulls_last() for x in order]))
    dealt = parts.withColumns({"_total": total, "_rows": rows, "_row": row, "_base": F.floor(share + 0.5)})
    dealt = dealt.withColumn("_missing", F.when(F.col("_total") > 0, F.col(seats) - F.sum("_base").over(all_rows)).otherwise(0))
    # As the quotients fall, a row's seats change by no more than this.
    near = F.floor(F.col(weight) * (F.abs("_missing") + F.col("_rows")) / F.col("_total")) + 1
    near = F.when(F.col("_missing") < 0, F.least(near, F.col("_base") - 1)).otherwise(near)
    changes = dealt.where("_missing != 0").withColumn("_near", near).where("_near >= 0")
    changes = changes.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_near"))))
    quotient = F.when(F.col("_missing") > 0, -F.col(weight) / (2 * (F.col("_base") + F.col("_k")) + 1)).otherwise(
        F.col(weight) / (2 * (F.col("_base") - F.col("_k")) - 1)
    )
    # Of equal quotients the first in order gets a seat first and loses it last.
    place = F.when(F.col("_missing") > 0, F.col("_row")).otherwise(-F.col("_row"))
    by_quotient = Window.partitionBy(*group).orderBy(quotient, place, "_k")
    chosen = changes.withColumn("_place", F.row_number().over(by_quotient)).where(F.col("_place") <= F.abs("_missing"))
    keys = list(dict.fromkeys([*group, *order]))
    moved = chosen.groupBy(*[F.col(x).alias(f"_{x}") for x in keys]).agg(F.sum(F.signum("_missing")).cast("long").alias("_moved"))
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in keys]
    out = dealt.join(moved, same, "left").withColumn(name, F.col("_base") + F.coalesce("_moved", F.lit(0)))
    return out.select(*parts.columns, name)


def _taken_words(docs: DataFrame, row: Column, seed: int = 17, block_words: int = BLOCK_WORDS, shard_docs: int = SHARD_DOCS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``row`` of each document with its ``size``, the ``source_size`` and ``target`` of its source, and the words ``taken``."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    # Sources of one shard need no row here, so the table is small however many sources there are.
    large = docs.groupBy(F.col(source_col).alias("large")).agg(F.ceil(F.count(F.lit(1)) / shard_docs).alias("shards")).where("shards > 1")
    # Identifiers can be null or repeated, so the text takes part in the draw.
    draw = lambda k: F.xxhash64(F.lit(seed + k), F.col(id_col), F.col(text_col))
    drawn = docs.select(row.alias("row"), F.col(source_col).alias("source"), size.alias("size"), draw(0).alias("place"), draw(1).alias("draw"))
    sized = drawn.join(F.broadcast(large), F.col("source").eqNullSafe(F.col("large")), "left")
    sized = sized.withColumn("shard", F.pmod("place", F.coalesce("shards", F.lit(1)))).drop("place", "large", "shards")

    cells = sized.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    sources = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")))
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    sources = apportion(sources.withColumn("mix", F.lit(1)), ["mix"], "target", "blocks", ["source"], "quota").drop("mix", "blocks")
    quotas = cells.alias("c").join(sources.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
    quotas = quotas.select("c.source", "shard", "cell_size", "source_size", "target", "quota")
    quotas = apportion(quotas, ["source"], "cell_size", "quota", ["shard"], "cell_quota")
    words = F.least(F.col("cell_quota") * block_words, F.col("cell_size") * MAX_REPEATS)

    # Without nulls, the join can use the order that the window has put the rows in.
    cell = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("cell")
    quotas = quotas.select(cell, "shard", "cell_size", "source_size", "target", words.alias("words"))
    seeded = Window.partitionBy("cell", "shard").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    ordered = sized.select(cell, "shard", "draw", "size", "row").withColumn("before", F.coalesce(F.sum("size").over(seeded), F.lit(0)))
    repeats = F.when(F.col("cell_size") > 0, F.floor(F.col("words") / F.col("cell_size"))).otherwise(0)
    placed = ordered.join(quotas, ["cell", "shard"]).withColumn("repeats", repeats)
    # Documents are picked for what the quota asks for beyond the full repeats, or, if that is most of the shard, for what it leaves out.
    rest = F.col("words") - F.col("repeats") * F.col("cell_size")
    placed = placed.withColumn("leaves_out", 2 * rest > F.col("cell_size"))
    placed = placed.withColumn("rest", F.when(F.col("leaves_out"), F.col("cell_size") - rest).otherwise(rest))
    placed = placed.withColumn("fits", F.col("before") + F.col("size") <= F.col("rest"))
    cell = Window.partitionBy("cell", "shard")
    placed = placed.withColumn("gap", F.col("rest") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(cell))
    may_fill = ~F.col("fits") & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    placed = placed.withColumn("class", F.when(may_fill, F.floor(SIZE_CLASSES * F.log2("size"))))
    of_class = Window.partitionBy("cell", "shard", "class").orderBy("draw")
    filler = F.when(F.col("class").isNotNull() & (F.row_number().over(of_class) == 1), F.struct("size", "draw"))
    # At most a few hundred of them, as sizes are whole numbers.
    placed = placed.withColumn("filler", filler).withColumn("fillers", F.when(F.col("filler").isNotNull(), F.sort_array(F.collect_list("filler").over(cell), asc=False)))
    # What larger fillers leave of the gap decides whether this document goes in.
    left = F.reduce(
        F.filter("fillers", lambda x: x > F.col("filler")), F.col("gap"), lambda gap, x: F.when(x["size"] <= gap, gap - x["size"]).otherwise(gap)
    )
    fills = F.coalesce(F.col("filler.size") <= left, F.lit(False))
    taken = F.col("size") * (F.col("repeats") + ((F.col("fits") | fills) != F.col("leaves_out")).cast("long"))
    return placed.select("row", "size", "source_size", "target", taken.alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """How many words the mix takes of each document, repeats counted (``taken``).

    ``size`` is the document's number of words, 0 for null and empty texts,
    which are never taken. ``source_size`` and ``target`` are those of its
    source; rows without a source form one of their own. Documents are taken
    whole, so each shard of about ``shard_docs`` documents of a source
    misses its quota by a gap that no other document of it fits in. Options are ``seed``, ``block_words``,
    ``shard_docs``, ``text_col`` and ``source_col``.
    """
    taken = _taken_words(docs, F.struct(F.col(id_col).alias("id")), id_col=id_col, **options)
    return taken.select(F.col("row.id").alias(id_col), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each document, whole, as often as it is taken.

    Keeps the columns of ``docs`` and adds ``repeat``, which counts a
    document's copies from 0 and replaces a column of that name. Rows with a
    null or repeated identifier are documents like all others. Takes the
    options of :func:`mix_sources`.
    """
    taken = _taken_words(docs, F.struct("*"), **options).where("taken > 0")
    copies = F.sequence(F.lit(0).cast("long"), F.floor(F.col("taken") / F.col("size")) - 1)
    kept = [c for c in docs.columns if c.lower() != "repeat"]
    return taken.withColumn("repeat", F.explode(copies)).select(*[F.col("row")[c].alias(c) for c in kept], "repeat")
