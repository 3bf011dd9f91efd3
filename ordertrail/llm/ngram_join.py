"""Joining a collection with itself on the Jaccard similarity of word n-grams.

Texts with the same set of n-grams form one class, so copies cost no more than
one text. Classes that share two MinHash values at the same place become
candidates. Their other MinHash values are compared a few at a time, and a
pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a tolerance. What is left is verified on the
whole sets of n-grams.

Pairs are made and judged inside the tasks; only each class's number of links
and a spanning forest of the links leave them. A crowded group of candidates
is cut into blocks, and every pair of blocks is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ordertrail.llm.components import components
from ordertrail.llm.text_hashes import mix, shingle_hashes, text_bytes, word_hashes
from ordertrail.llm.work_tables import stored

WORDS = 5
SIMILARITY = 0.8
TOLERANCE = 1e-6

# MinHash values; the first 2 * BANDS of them also find the candidates. A pair
# of similarity 0.8 is missed with a probability of (1 - 0.8**2) ** 12 < 1e-5.
VALUES = 64
BANDS = 12
STEP = 8
# Classes in a block of a crowded group.
BLOCK = 500
# Rows that are compared at once, and n-grams whose occurrences are held side by side.
BATCH = 4096
COLUMNS = 4096

_FACTORS = np.random.default_rng(5_417).integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The hashes of the distinct n-grams; a text of fewer words has one of all its words, one without words none."""
    return np.unique(shingle_hashes(word_hashes(text_bytes(text)), words))


def set_key(ngrams: np.ndarray) -> int | None:
    """A key that equal sets share."""
    return int(mix(ngrams + np.uint64(len(ngrams))).sum(dtype=np.uint64).view(np.int64)) if len(ngrams) else None


def minhash(ngrams: np.ndarray) -> np.ndarray:
    low = np.full(VALUES, np.iinfo(np.uint64).max)
    for k in range(0, len(ngrams), 2048):
        low = np.minimum(low, (_FACTORS[:, None] * ngrams[k : k + 2048]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32)


def band_keys(values: np.ndarray) -> np.ndarray:
    """For each row of values, one key for each two of the first, which differs from band to band."""
    first, second = values[..., : 2 * BANDS : 2].astype(np.uint64), values[..., 1 : 2 * BANDS : 2]
    return mix(mix((first << np.uint64(32)) | second) + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64)


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> list[int]:
    """How many of the first 8, 16, ... values must match for a pair to stay.

    With a uniform prior, the similarity's distribution after ``m`` matches in
    ``n`` values is Beta(m + 1, n - m + 1). It exceeds ``similarity`` with the
    probability that at most ``m`` of ``n + 1`` draws succeed.
    """
    needed = []
    for n in range(STEP, VALUES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return needed


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], rows: int = BATCH) -> Iterator[pd.DataFrame]:
    """Put sorted batches together so that no group of ``keys`` is torn apart."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        table = pd.concat(held, ignore_index=True)
        same = (table[keys] == table[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(table) - int(same.sum())
        if start:
            yield table.iloc[:start]
        held = [table.iloc[start:]]
    if held and len(table := pd.concat(held, ignore_index=True)):
        yield table


def surviving_pairs(group: np.ndarray, side: np.ndarray, across: np.ndarray, bucket: np.ndarray, values: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs within a group that the comparison of MinHash values leaves.

    Groups lie in a row. Where ``across`` holds, only rows of different sides
    pair. A pair that several bands find counts in the first of them alone.
    """
    bands = band_keys(values)
    ends = np.searchsorted(group, group, side="right")
    found = []
    open_rows = np.arange(len(group))
    for apart in range(1, len(group)):
        open_rows = open_rows[open_rows + apart < ends[open_rows]]
        if not len(open_rows):
            break
        a, b = open_rows, open_rows + apart
        meet = ~across[a] | (side[a] != side[b])
        a, b = a[meet], b[meet]
        matches = np.zeros(len(a), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * STEP, (k + 1) * STEP)
            matches += (values[a, part] == values[b, part]).sum(axis=1)
            stay = matches >= least
            a, b, matches = a[stay], b[stay], matches[stay]
        if len(a):
            first = (bands[a] == bands[b]).argmax(axis=1)
            own = bands[a, first] == bucket[a]
            found.append((a[own], b[own]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[gram] > 1
    # Number the common n-grams anew, in order.
    owner, gram = owner[common], np.cumsum(count > 1)[gram[common]] - 1
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, COLUMNS):
        part = slice(*np.searchsorted(gram, (start, start + COLUMNS)))
        present = np.zeros((len(sets), min(COLUMNS, int(gram[-1]) + 1 - start)), np.float32)
        present[owner[part], gram[part] - start] = 1
        total += present @ present.T
    return total


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number that each of ``n`` rows is linked to, directly or not."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


_PART = ["bucket", "low", "high"]


def _pruned(table: pd.DataFrame, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    keys = table[_PART].to_numpy()
    group = np.cumsum(np.concatenate(([False], (keys[1:] != keys[:-1]).any(axis=1))))
    values = np.frombuffer(b"".join(table["minhash"]), np.uint32).reshape(-1, VALUES)
    low, high = keys[:, 1], keys[:, 2]
    return surviving_pairs(group, table["block"].to_numpy(), low != high, keys[:, 0], values, needed)


def _candidates(needed: list[int]) -> Callable:
    """Rows that are in a pair which the MinHash values can't rule out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in whole_groups(batches, _PART):
            a, b = _pruned(table, needed)
            yield table.iloc[np.union1d(a, b)]

    return run


def _verified(needed: list[int], similarity: float) -> Callable:
    """Links of each row in its group, and the smallest class that they lead to there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in whole_groups(batches, _PART, BATCH // 4):
            a, b = _pruned(table, needed)
            table = table.reset_index(drop=True)
            sets = [np.frombuffer(x, np.uint64) for x in table["ngrams"]]
            sizes = np.array([len(x) for x in sets])
            group = table.groupby(_PART, sort=False).ngroup().to_numpy()
            order = np.argsort(group[a], kind="stable")
            a, b = a[order], b[order]
            linked = np.zeros(len(a), bool)
            for pairs in np.split(np.arange(len(a)), np.flatnonzero(np.diff(group[a])) + 1) if len(a) else []:
                rows = np.union1d(a[pairs], b[pairs])
                common = shared_ngrams([sets[i] for i in rows])
                both = common[np.searchsorted(rows, a[pairs]), np.searchsorted(rows, b[pairs])].astype(np.int64)
                linked[pairs] = both >= similarity * (sizes[a[pairs]] + sizes[b[pairs]] - both) - 1e-9
            a, b = a[linked], b[linked]
            copies, nodes = table["copies"].to_numpy(), table["node"].to_numpy()
            links = np.zeros(len(table), np.int64)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            rows = np.union1d(a, b)
            yield pd.DataFrame({"node": nodes[rows], "links": links[rows], "near": nodes[local_roots(len(table), a, b)[rows]]})

    return run


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, block: int = BLOCK, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the class of texts that it is linked to, and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words`` words in a row is at least ``similarity``. ``class_id`` is the
    smallest identifier among all documents that links lead to, one after the
    other; ``n_links`` counts the documents that are linked directly, copies
    included. Null texts and those without words have no links and are their
    own class. Repeated rows are copies of each other.
    """
    needed = least_matches(similarity)
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ngrams = ngram_set(text, words)
                values = minhash(ngrams)
                rows.append((set_key(ngrams), values.tobytes(), band_keys(values)) if len(ngrams) else (None, None, None))
            node, values, bands = (list(x) for x in zip(*rows))
            # A column of plain numbers would lose digits beside a null.
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "node": pd.array(node, "Int64"), "minhash": values, "bands": bands})

    schema = StructType().add("id", id_type).add("node", "long").add("minhash", "binary").add("bands", ArrayType(LongType()))
    sketches = stored(texts.mapInPandas(sketch, schema), "sketches")

    classes = sketches.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block)
    members = buckets.join(shared, "bucket").withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("node"), blocks)})
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node")

    # All copies have the same values, so any of them will do.
    minhashes = sketches.where("node is not null").groupBy("node").agg(F.first("minhash").alias("minhash"))
    grouped = members.join(minhashes, "node").repartition(*_PART).sortWithinPartitions(*_PART)
    candidates = stored(grouped.mapInPandas(_candidates(needed), grouped.schema), "candidates")

    def ngrams_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(x, words) for x in batch["text"]]
            yield pd.DataFrame({"node": pd.array([set_key(x) for x in sets], "Int64"), "ngrams": [x.tobytes() for x in sets]})

    wanted = candidates.select("node").distinct().join(classes.select("node", "first_id", "copies"), "node")
    # A class can be one of rows without an identifier alone.
    first = wanted.select("first_id").distinct()
    sets = texts.join(first, F.col("id").eqNullSafe(F.col("first_id")), "left_semi").mapInPandas(ngrams_of, "node long, ngrams binary")
    sets = sets.join(wanted.select("node", "copies"), "node").dropDuplicates(["node"])
    complete = candidates.join(sets, "node").repartition(*_PART).sortWithinPartitions(*_PART)
    links = stored(complete.mapInPandas(_verified(needed, similarity), "node long, links long, near long"), "links")

    roots = components(links.select("node", "near"))
    direct = links.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = classes.select("node", "first_id", "copies").join(roots, "node", "left").join(direct, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = rooted.join(first, "root").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
