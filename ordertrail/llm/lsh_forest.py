"""Finding near copies with a forest of sorted MinHash signatures.

Each tree of the forest sorts the texts by the same MinHash values, but starts
at another one. Texts that agree on the first values of a tree are neighbours
there and become candidates. How many values they must agree on depends on the
region: four where few texts do, more where many do, so a region that holds a
passage common to very many texts falls into parts.

Texts with equal sets of shingles count as one. Each region's texts are
compared on their whole sets, and linked texts are joined to components. Where
more texts agree on ``SURE`` values than one task compares at once, going
deeper could miss a link. Such a region is looked at again afterwards: if all
its texts are in one component by then, as with a large group of near copies,
nothing can be missing; otherwise it is compared in full, in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertrail.llm.components import components
from ordertrail.llm.ngram_join import local_roots, set_key, shared_ngrams, whole_groups
from ordertrail.llm.text_hashes import shingle_hashes, text_bytes, word_hashes
from ordertrail.llm.work_tables import stored

WORDS = 3
SIMILARITY_PERCENT = 85

TREES = 16
STEP = 4
VALUES = TREES * STEP
# Values that candidates agree on at least. A pair of similarity 0.85 agrees on 4 in none of 16 trees with a
# probability of (1 - 0.85**4) ** 16 < 1e-5. A region that is split further gets a second look.
SURE = 4
DEPTHS = (SURE, 8, 16, 32, VALUES)
# Texts of a region that one task compares at once.
REGION = 500
# How likely a pair may be dropped for signatures that agree on too few of the 64 values.
TOLERANCE = 1e-6

# Bits of the filter that tells whose sets are wanted: 8 MB for any collection. Others that it takes cost time only.
FILTER_BITS = 1 << 26
_CHUNK = 1 << 15

_FACTORS = np.random.default_rng(8_311).integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_GROUP = ["region", "low", "high"]


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Hashes of the distinct ``words`` words in a row, A-Z in lower case; a shorter text has one of all its words."""
    return np.unique(shingle_hashes(word_hashes(_LOWER[text_bytes(text)]), words))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the set's values under each of 64 hash functions, as big-endian numbers, which sort like their bytes."""
    low = np.full(VALUES, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 2048):
        low = np.minimum(low, (_FACTORS[:, None] * shingles[k : k + 2048]).min(axis=1))
    return (low >> np.uint64(32)).astype(">u4")


def least_equal(percent: int, tolerance: float = TOLERANCE) -> int:
    """On how many values the signatures of a pair with this similarity agree, but for ``tolerance``."""
    share, total, k = percent / 100, 0.0, 0
    while (total := total + comb(VALUES, k) * share**k * (1 - share) ** (VALUES - k)) < tolerance:
        k += 1
    return k


def _sketch(words: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(x, words) for x in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"].to_numpy(),
                "n": [len(x) for x in sets],
                "node": pd.array([set_key(x) for x in sets], "Int64"),
                "signature": [signature(x).tobytes() if len(x) else None for x in sets],
            })

    return run


def _sets(words: int, wanted: np.ndarray) -> Callable:
    """The sets of texts whose bit ``at`` is set in ``wanted``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["at"].to_numpy()
            sets = [shingle_set(x, words) for x in batch["text"][(wanted[at >> 3] >> (at & 7)) & 1 == 1]]
            yield pd.DataFrame({"node": pd.array([set_key(x) for x in sets], "Int64"), "shingles": [x.tobytes() for x in sets]})

    return run


def likely_pairs(table: pd.DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs within each region whose signatures agree on ``least`` values.

    Rows of a region lie together. Where it is compared in pairs of blocks,
    only rows of different blocks pair, or all if both are the same block. A
    pair that agrees on ``SURE`` values of an earlier tree is left to that one.
    """
    keys, block = table[_GROUP].to_numpy(), table["block"].to_numpy()
    across = keys[:, 1] != keys[:, 2]
    group = np.cumsum(np.concatenate(([False], (keys[1:] != keys[:-1]).any(axis=1))))
    ends = np.searchsorted(group, group, side="right")
    values = np.frombuffer(b"".join(table["signature"]), ">u4").astype(np.uint32).reshape(-1, VALUES)
    tree = table["tree"].to_numpy()
    found = [(np.zeros(0, np.int64),) * 2]
    rows = np.arange(len(table))
    for apart in range(1, len(table)):
        rows = rows[rows + apart < ends[rows]]
        if not len(rows):
            break
        a = rows[~across[rows] | (block[rows] != block[rows + apart])]
        equal = values[a] == values[a + apart]
        likely = equal.sum(axis=1) >= least
        a, equal = a[likely], equal[likely]
        # A last column that always agrees stands for no tree.
        agreed = np.pad(equal.reshape(-1, TREES, STEP)[:, :, :SURE].all(axis=2), ((0, 0), (0, 1)), constant_values=True)
        a = a[agreed.argmax(axis=1) >= tree[a]]
        found.append((a, a + apart))
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _candidates(least: int) -> Callable:
    """The rows that are in a likely pair."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in whole_groups(batches, _GROUP):
            yield table.iloc[np.union1d(*likely_pairs(table, least))]

    return run


def _linked(percent: int) -> Callable:
    """Compare the whole sets of likely pairs; each linked text with the first one of its region that links lead to."""

    least = least_equal(percent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in whole_groups(batches, _GROUP, 1024):
            table = table.reset_index(drop=True)
            a, b = likely_pairs(table, least)
            sets = [np.frombuffer(x, np.uint64) for x in table["shingles"]]
            sizes = np.array([len(x) for x in sets])
            group = table.groupby(_GROUP, sort=False).ngroup().to_numpy()
            order = np.argsort(group[a], kind="stable")
            a, b = a[order], b[order]
            linked = np.zeros(len(a), bool)
            for pairs in np.split(np.arange(len(a)), np.flatnonzero(np.diff(group[a])) + 1) if len(a) else []:
                rows = np.union1d(a[pairs], b[pairs])
                common = shared_ngrams([sets[k] for k in rows])
                both = common[np.searchsorted(rows, a[pairs]), np.searchsorted(rows, b[pairs])].astype(np.int64)
                linked[pairs] = 100 * both >= percent * (sizes[a[pairs]] + sizes[b[pairs]] - both)
            root = local_roots(len(table), a[linked], b[linked])
            rows = np.flatnonzero(root != np.arange(len(table)))
            nodes = table["node"].to_numpy()
            yield pd.DataFrame({"node": nodes[rows], "near": nodes[root[rows]]})

    return run


def _regions(classes: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Who is in which region of the forest (``node``, ``tree``, ``region``), and the regions of ``SURE`` values that were split further."""
    # Doubled, so that every tree can read the values from its own first one on to the one before it.
    label = F.expr(f"substring(concat(signature, signature), tree * {4 * STEP} + 1, {4 * VALUES})")
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    key = lambda depth: F.xxhash64("tree", F.substring(label, 1, 4 * depth))
    signed, ready, wide = classes.select("node", "signature", trees), [], None
    for depth in DEPTHS:
        keyed = signed.select("node", "tree", key(depth).alias("region"))
        crowds = keyed.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
        found = stored(keyed.join(crowds, "region"), "regions")
        ready.append(found.where(F.col("n") <= size).select("node", "tree", "region"))
        still_open = found.where(F.col("n") > size)
        wide = still_open if wide is None else wide
        if still_open.isEmpty():
            break
        signed = still_open.join(classes.select("node", "signature"), "node")
    else:
        # Texts that agree on all 64 values, dealt to parts by another draw in each tree.
        parts = F.pmod(F.xxhash64("tree", "node"), F.ceil(F.col("n") / size))
        ready.append(still_open.select("node", "tree", F.xxhash64("region", parts).alias("region")))
    regions = ready[0]
    for more in ready[1:]:
        regions = regions.unionByName(more)
    return regions, wide


def _bit(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS))


def _bits_of(ids: DataFrame) -> np.ndarray:
    """The bits of all values of ``first_id``, 8 a byte."""
    chunks = ids.groupBy(F.floor(_bit("first_id") / _CHUNK).cast("int").alias("chunk")).agg(F.bitmap_construct_agg(_bit("first_id") % _CHUNK).alias("bits"))
    bits = np.zeros((FILTER_BITS // _CHUNK, _CHUNK // 8), np.uint8)
    for r in chunks.collect():
        bits[r.chunk] = np.frombuffer(r.bits, np.uint8)
    return bits.ravel()


def _compare(members: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the texts that share a region, or a pair of a region's blocks."""
    grouped = members.join(classes.select("node", "signature"), "node").repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    candidates = stored(grouped.mapInPandas(_candidates(least_equal(percent)), grouped.schema), "candidates")
    wanted = candidates.select("node").distinct().join(classes.select("node", "first_id"), "node")
    # Texts are not moved: each task makes the sets of those that the filter takes, and only these are joined.
    sets = texts.select("text", _bit("id").alias("at")).mapInPandas(_sets(words, _bits_of(wanted)), "node long, shingles binary")
    sets = sets.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])
    complete = candidates.join(sets, "node").repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    return stored(complete.mapInPandas(_linked(percent), "node long, near long"), "links")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, words: int = WORDS, region: int = REGION, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document its number of shingles, the component of near copies that it belongs to, and whether it is ``kept``.

    Two documents are linked if their sets of ``words`` words in a row have at
    least ``percent`` percent in common. ``component_id`` is the smallest
    identifier that links lead to, one after the other; the document that has it
    is kept. Null texts and those without words have no shingles and no links,
    and are kept. Repeated rows get equal results; a null identifier stands
    for itself unless a link leads to another.
    """
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType().add("id", id_type).add("n", "long").add("node", "long").add("signature", "binary")
    sketches = stored(texts.mapInPandas(_sketch(words), schema), "sketches")
    known = sketches.where("node is not null")
    classes = stored(known.groupBy("node").agg(F.min("id").alias("first_id"), F.first("signature").alias("signature")), "classes")

    one_block = [F.lit(0).cast("long").alias(x) for x in ("low", "high", "block")]
    regions, wide = _regions(classes, region)
    links = _compare(regions.select("region", "tree", *one_block, "node"), classes, texts, words, percent)
    if not wide.isEmpty():
        roots = components(links)
        placed = wide.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        mixed = placed.groupBy("region").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
        blocks = F.ceil(F.col("n") / region)
        rest = wide.join(mixed, "region", "left_semi").withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("node"), blocks)})
        rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        rest = rest.select("region", "tree", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node")
        links = links.unionByName(_compare(rest, classes, texts, words, percent))

    rooted = classes.select("node", "first_id").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    component = sketches.join(rooted.join(first, "root").select("node", "component"), "node", "left")
    component = component.withColumn("component_id", F.coalesce("component", "id"))
    return component.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
