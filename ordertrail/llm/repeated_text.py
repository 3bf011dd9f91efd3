"""Finding every long string of bytes that occurs twice or more in a collection.

Each string of ``length`` bytes is filed under the smallest hash of the short
grams inside it. Equal strings have equal hashes, so they meet under one key,
and as neighbouring strings mostly share their smallest gram, a text falls
into *stretches*: runs of strings with one key. Equal stretches are counted and
looked at once. The different stretches of some keys are then written one
after the other and searched with a Burrows-Wheeler transform: intervals of
its rows that start with the same string are extended backward, byte by byte
and breadth first. This yields the common prefixes of neighbouring rows by
increasing length, and stops at ``length``: rows that are still together then
start with the same string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertrail.llm.text_hashes import SPACES, StretchHashes, text_bytes
from ordertrail.llm.work_tables import stored

LENGTH = 400
GRAM = 32
# Bytes that are searched at once, and bytes of texts that are read before their stretches are passed on.
BLOCK_BYTES = 1 << 19
FLUSH_BYTES = 1 << 22
# Bytes of a long text whose stretches are found at once.
PIECE_BYTES = 1 << 21
# Different stretches of one key that are searched in one block, about 1 MB. The strings of larger keys are counted one by one.
CROWD = 2000
# Intervals of the transform that are extended at once.
INTERVALS = 1 << 16
# UTF-8 has no such byte.
_BETWEEN = 0xFF


def _smallest_in_window(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    blocks = np.concatenate((x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Each run of strings that share their smallest gram: its key, content hash, start and end, and whether it has that gram twice.

    In a long text, runs also end where a piece of it does; each string is still in one run.
    """
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    if len(data) >= PIECE_BYTES + length:
        parts = []
        for begin in range(0, len(data) - length + 1, PIECE_BYTES):
            key, content, start, stop, twice = stretches(data[begin : begin + PIECE_BYTES + length - 1], length, gram)
            parts.append((key, content, start + begin, stop + begin, twice))
        return tuple(map(np.concatenate, zip(*parts)))
    hashes, width = StretchHashes(data), length - gram + 1
    grams = hashes.of_length(gram)
    low = _smallest_in_window(grams, width)
    start = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    last = np.append(start[1:], len(low)) - 1
    key, inside = low[start], np.lib.stride_tricks.sliding_window_view(grams, width)
    first_place = start + (inside[start] == key[:, None]).argmax(axis=1)
    last_place = last + width - 1 - (inside[last, ::-1] == key[:, None]).argmax(axis=1)
    return key, hashes.of(start, last + length), start, last + length, first_place != last_place


def suffix_order(text: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and where one differs from its predecessor in the first ``known`` bytes.

    ``known`` is 8 times a power of 2. The suffixes are sorted by 8 bytes, then
    by 16, 32 and so on; only those that are still tied are sorted again.
    """
    n = len(text)
    words = np.ndarray(n, ">u8", np.concatenate((text, np.zeros(8, np.uint8))).tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(words)
    new = np.concatenate(([True], words[order[1:]] != words[order[:-1]]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    done, differs = 8, new.copy()
    while True:
        if done == known:
            differs = new.copy()
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            return order, differs if done >= known else np.ones(n, bool)
        at = order[tied]
        # Past the end there is nothing, which comes first.
        following = np.where(at + done < n, rank[np.minimum(at + done, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + following
        by_key = np.argsort(key)
        order[tied], key = at[by_key], key[by_key]
        new[tied] |= np.concatenate(([True], key[1:] != key[:-1]))
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        done *= 2


def common_prefix_breaks(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and where one has under ``length`` bytes in common with its predecessor."""
    n, level = len(text), 8
    while level * 4 <= min(length, 64):
        level *= 2
    order, breaks = suffix_order(text, level)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    # The transform: the byte before each suffix. Going back by it keeps the order of rows with equal bytes.
    before = text[order - 1].astype(np.int16)
    before[place[0]] = -1  # The first suffix has no byte before it.
    back = place[order - 1]
    by_byte = np.argsort(before, kind="stable")
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    next_same, last_same = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    next_same[by_byte[:-1][same]] = by_byte[1:][same]
    last_same[by_byte[1:][same]] = by_byte[:-1][same]
    del place, before, by_byte, same

    breaks = np.append(breaks, True)
    first = np.flatnonzero(breaks[:-1])
    last = np.append(first[1:], n) - 1
    while level < length and len(first):
        found = []
        for k in range(0, len(first), INTERVALS):
            low, high = first[k : k + INTERVALS], last[k : k + INTERVALS]
            # All rows of the intervals, with the ends of their own.
            size = high - low + 1
            starts = np.repeat(low, size)
            rows = np.arange(len(starts)) - np.repeat(np.cumsum(size) - size, size) + starts
            # In an interval, the rows with one byte before them go back to an interval.
            low = np.sort(back[rows[last_same[rows] < starts]])
            high = np.sort(back[rows[next_same[rows] > np.repeat(high, size)]])
            fresh = ~breaks[high + 1]
            found.append((low[fresh], high[fresh]))
            breaks[high[fresh] + 1] = True
        first, last = (np.concatenate(x) for x in zip(*found))
        level += 1
    return order, breaks[:-1]


def repeated_starts(parts: list[np.ndarray], counts: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each part, which of its strings of ``length`` bytes occur twice or more; part ``i`` stands for ``counts[i]`` equal ones."""
    sizes = np.array([len(x) for x in parts])
    text = np.full(int(sizes.sum()) + len(parts), _BETWEEN, np.uint8)
    begin = np.cumsum(sizes + 1) - sizes - 1
    weight = np.zeros(len(text), np.int64)
    for part, start, n in zip(parts, begin, counts):
        text[start : start + len(part)] = part
        weight[start : start + max(0, len(part) - length + 1)] = n
    order, breaks = common_prefix_breaks(text, length)
    run = np.cumsum(breaks) - 1
    total = np.bincount(run, weights=weight[order])
    repeated = np.zeros(len(text), bool)
    repeated[order] = total[run] > 1
    return [repeated[s : s + max(0, n - length + 1)] for s, n in zip(begin, sizes)]


def covered(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """From where to where bytes are covered by strings with the given sorted starts."""
    if not len(starts):
        return starts, starts
    gaps = np.flatnonzero(np.diff(starts) > length)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + length


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """The union of ``[from, to)`` rows, as few sorted rows as possible."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    return np.stack((spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]), axis=1)


def _search(length: int, block_bytes: int) -> Callable:
    """Search the stretches of a partition, sorted by key, in blocks that keep each key's together."""

    def of_block(rows: list) -> pd.DataFrame:
        found = repeated_starts([np.frombuffer(r.content, np.uint8) for r in rows], np.array([r.n for r in rows]), length)
        spans = [np.stack(covered(np.flatnonzero(x), length), axis=1).ravel() for x in found]
        out = pd.DataFrame({"key": [r.key for r in rows], "content_hash": [r.content_hash for r in rows], "spans": spans})
        return out[[len(x) > 0 for x in spans]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for r in batch.itertuples(index=False):
                if held and r.key == held[-1].key and r.content_hash == held[-1].content_hash:
                    continue  # From a repeated row.
                if size > block_bytes and r.key != held[-1].key:
                    yield of_block(held)
                    held, size = [], 0
                held.append(r)
                size += len(r.content)
        if held:
            yield of_block(held)

    return run


def _cut(length: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [stretches(text_bytes(x), length) for x in batch["text"]]
            each = [len(p[0]) for p in parts]
            key, content, start, stop, twice = (np.concatenate(x) for x in zip(*parts))
            docs = {c: np.repeat(batch[c].to_numpy(), each) for c in ("doc", "doc2")}
            yield pd.DataFrame(docs | {"key": key.view(np.int64), "content_hash": content.view(np.int64), "start": start, "stop": stop, "twice": twice})

    return run


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted stretches of each text."""
    columns = ["key", "content_hash", "n", "start", "stop"]
    for batch in batches:
        rows, size = [], 0
        for text, *wanted in batch[["text", *columns]].itertuples(index=False, name=None):
            data = text_bytes(text).tobytes()
            rows += [(key, content_hash, n, data[start:stop]) for key, content_hash, n, start, stop in zip(*(x.tolist() for x in wanted))]
            size += len(data)
            if size > FLUSH_BYTES:
                yield pd.DataFrame(rows, columns=["key", "content_hash", "n", "content"])
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=["key", "content_hash", "n", "content"])


def _strings(length: int) -> Callable:
    """The hashes of all single strings in the wanted stretches of each text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                data = text_bytes(row.text)
                for key, content_hash, n, start, stop in zip(row.key, row.content_hash, row.n, row.start, row.stop):
                    own = StretchHashes(data[start:stop]).of_length(length).view(np.int64)
                    yield pd.DataFrame({"key": key, "content_hash": content_hash, "n": n, "at": np.arange(len(own)), "string": own})

    return run


def mark_repeats(docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES, crowd: int = CROWD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document has bytes that are covered by repeated strings of ``length`` bytes.

    Returns ``row``, the document's own columns, and ``spans``, an array with
    start and end of one span after the other; spans may overlap, and the array
    is null where nothing repeats. A string counts as repeated if it starts
    anywhere else too, in the same or in another document, overlaps included;
    strings never cross documents. Null texts are empty. Repeated rows repeat
    each other's strings. ``length`` is at least 40.

    Keys with more than ``crowd`` different stretches, such as those at the
    edges of a passage in very many texts, would not fit in one block. Their
    strings are counted by hash instead, over all tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Two hashes tell documents apart, as identifiers may repeat.
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(id_col, text_col).alias("doc"), F.xxhash64(text_col, id_col, F.lit(1)).alias("doc2"))
    texts = rows.select("text", "doc", "doc2").where(F.octet_length("text") >= length)
    runs = stored(texts.mapInPandas(_cut(length), "doc long, doc2 long, key long, content_hash long, start int, stop int, twice boolean"), "stretches")

    # Of equal stretches one is looked at, with their number.
    place = F.struct("doc", "doc2", "start", "stop")
    kinds = runs.groupBy("key", "content_hash").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    # A string can occur twice if two stretches have its key, or one has its smallest gram twice.
    keys = runs.groupBy("key").agg(F.count("*").alias("all"), F.max("twice").alias("twice")).where("`all` > 1 or twice")
    kinds = kinds.join(keys, "key", "left_semi")
    crowds = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where(F.col("kinds") > crowd)
    kinds = stored(kinds.join(crowds, "key", "left").select("place.*", "key", "content_hash", "n", F.col("kinds").isNotNull().alias("crowded")), "kinds")
    each = F.struct("key", "content_hash", "n", "start", "stop")
    wanted = lambda crowded: texts.join(
        kinds.where("crowded" if crowded else "not crowded").groupBy("doc", "doc2").agg(F.collect_list(each).alias("wanted")), ["doc", "doc2"]
    ).select("text", *[F.col("wanted")[c].alias(c) for c in ("key", "content_hash", "n", "start", "stop")])

    contents = wanted(False).mapInPandas(_contents, "key long, content_hash long, n long, content binary")
    searched = contents.repartition("key").sortWithinPartitions("key", "content_hash").mapInPandas(_search(length, block_bytes), "key long, content_hash long, spans array<int>")
    strings = wanted(True).mapInPandas(_strings(length), "key long, content_hash long, n long, at int, string long")
    often = strings.groupBy("key", "string").agg(F.sum("n").alias("all")).where(F.col("all") > 1)
    starts = strings.join(often, ["key", "string"]).groupBy("key", "content_hash").agg(F.collect_set("at").alias("starts"))
    counted = starts.select("key", "content_hash", F.flatten(F.transform("starts", lambda at: F.array(at, at + length))).alias("spans"))

    found = searched.unionByName(counted)
    placed = runs.join(found, ["key", "content_hash"]).select("doc", "doc2", F.transform("spans", lambda x: x + F.col("start")).alias("spans"))
    spans = placed.groupBy("doc", "doc2").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return rows.drop("text").join(spans, ["doc", "doc2"], "left").select("row", "spans")


def _spans(flat: np.ndarray | None) -> np.ndarray:
    return joined_spans(np.asarray([] if flat is None else flat, np.int64).reshape(-1, 2))


def without_spans(data: np.ndarray, spans: np.ndarray) -> bytes:
    keep = np.ones(len(data), bool)
    for start, stop in spans:
        keep[start:stop] = False
    return data[keep].tobytes()


def removal_figures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """How much each document loses if every repeated string goes, and a digest of the bytes that stay."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, flat in zip(batch["text"], batch["spans"]):
                data, spans = text_bytes(text), _spans(flat)
                out.append((len(data), int((spans[:, 1] - spans[:, 0]).sum()), len(spans), hashlib.sha256(without_spans(data, spans)).hexdigest()))
            yield pd.concat([batch[["id"]].reset_index(drop=True), pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])], axis=1)

    marked = mark_repeats(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), id_col="id", text_col="text", **options)
    schema = StructType().add("id", docs.schema[id_col].dataType)
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept_sha256", "string")):
        schema = schema.add(name, kind)
    return marked.select("row.*", "spans").mapInPandas(run, schema).withColumnRenamed("id", id_col)


def remove_repeats(docs: DataFrame, min_words: int = 0, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without their repeated strings.

    Where repeated strings cover fewer than ``min_words`` words in a row, these
    stay. A space stays between the words around a cut, and a character that a
    span covers in part stays whole. Texts without repeats, null ones included,
    stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, flat in zip(texts, spans):
            data, joined = text_bytes(text), _spans(flat)
            if min_words:
                joined = joined[[len(data[start:stop].tobytes().split()) >= min_words for start, stop in joined]]
            if len(joined):
                inside = np.append((data & 0xC0) == 0x80, False)
                for span in joined:
                    while inside[span[0]]:
                        span[0] += 1
                    while inside[span[1]]:
                        span[1] -= 1
                    if span[0] < span[1] and SPACES[data[span[0]]] and SPACES[data[span[1] - 1]]:
                        span[1] -= 1
                text = without_spans(data, joined).decode("utf-8", "surrogatepass")
            out.append(text)
        return pd.Series(out, dtype=object)

    marked = mark_repeats(docs, id_col=id_col, text_col=text_col, **options)
    columns = [cut(F.col("row")[c], F.col("spans")).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return marked.select(*columns)
