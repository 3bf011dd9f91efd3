"""Finding passages of benchmark items in training texts, also edited or paraphrased ones.

An item's n-grams are the seeds: where a text has one, the passage around it is
aligned with the whole item by the Smith-Waterman method, word by word. Only
passages that lack too many of the item's words to reach the wanted score are
passed over. Words are compared in lower case and without ASCII punctuation.

The items are sent to the tasks that read the texts, in blocks of bounded size,
so the texts are never shuffled and a passage in very many texts is no burden.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertrail.llm.text_hashes import shingle_hashes, text_bytes, word_hashes

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
# Share of the score of a verbatim copy from which a passage counts as a copy.
MIN_SCORE = 0.6
# Matching words whose score makes a passage a copy however long the item is.
MIN_WORDS = 50
# Bytes of items that are looked for at once.
BLOCK_BYTES = 1 << 23
# Cells of alignments that are filled side by side.
CELLS = 1 << 20

_NOT_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def plain_words(text: str | None) -> np.ndarray:
    return word_hashes(text_bytes((text or "").lower()), _NOT_WORD)


@dataclass(frozen=True)
class Items:
    """Benchmark items and their n-grams, sorted, with the item and place that each comes from."""

    ids: list
    words: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        words = [plain_words(x) for x in texts]
        grams = [shingle_hashes(x, SEED_WORDS) if len(x) >= SEED_WORDS else np.zeros(0, np.uint64) for x in words]
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(x)) for x in grams]])
        return cls(ids, words, every[order], item[order], place[order])

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``words`` and rows of ``grams`` that are equal."""
        if len(words) < SEED_WORDS or not len(self.grams):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        own = shingle_hashes(words, SEED_WORDS)
        first = np.searchsorted(self.grams, own)
        at = np.flatnonzero(self.grams[np.minimum(first, len(self.grams) - 1)] == own)
        first, last = first[at], np.searchsorted(self.grams, own[at], side="right")
        size = last - first
        return np.repeat(at, size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment score of each row's two word lists, and the column of the passage where it ends.

    Items are padded with 0 and passages with 1.
    """
    n, width = passages.shape
    slope = -GAP * np.arange(width + 1, dtype=np.float32)
    before = np.zeros((n, width + 1), np.float32)
    best, end = np.zeros(n, np.float32), np.zeros(n, np.int64)
    for word in items.T:
        now = np.zeros_like(before)
        now[:, 1:] = np.maximum(before[:, :-1] + np.where(passages == word[:, None], MATCH, MISMATCH).astype(np.float32), before[:, 1:] + GAP)
        # Gaps along the passage: the best of all cells to the left, less their distance.
        now = np.maximum.accumulate(np.maximum(now, 0) + slope, axis=1) - slope
        at = now.argmax(axis=1)
        top = now[np.arange(n), at]
        end = np.where(top > best, at - 1, end)
        best = np.maximum(best, top)
        before = now
    return best, end


def highest_scores(words: np.ndarray, items: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """What aligning each item with its passage ``words[start:end]`` can score at most.

    An item's word that the passage lacks can't match, wherever it stands.
    """
    n, sizes = len(words), np.array([len(x) for x in items])
    known, code = np.unique(words, return_inverse=True)
    places = np.sort(code * n + np.arange(n))
    wanted, row = np.concatenate(items), np.repeat(np.arange(len(items)), sizes)
    code = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    after = np.searchsorted(places, code * n + start[row])
    there = (known[code] == wanted) & (after < n)
    there &= places[np.minimum(after, n - 1)] < code * n + np.minimum(end, n)[row]
    gain = np.where(there, MATCH, max(MISMATCH, GAP))
    total = np.cumsum(gain)
    # The lowest sum before each word, of its own item only: each item's sums are moved below all earlier ones.
    apart = row * 2.0 * (len(wanted) + 1)
    lowest = np.minimum.accumulate(total - gain - apart) + apart
    return np.maximum(np.maximum.reduceat(total - lowest, np.cumsum(sizes) - sizes), 0)


def _padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows))), fill, np.uint64)
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


def _is_copy(score: np.ndarray, lengths: np.ndarray, min_score: float) -> np.ndarray:
    return (score / (MATCH * lengths) >= min_score) | (score >= MATCH * MIN_WORDS)


def copies_in(words: np.ndarray, items: Items, min_score: float = MIN_SCORE) -> dict[int, tuple[float, int, int]]:
    """Score, first and last word of the best copy of each item that ``words`` has."""
    at, gram = items.hits(words)
    if not len(at):
        return {}
    lengths = np.array([len(x) for x in items.words])

    def promising(item: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _is_copy(highest_scores(words, [items.words[i] for i in item], start, end), lengths[item], min_score)

    item, begin = items.item[gram], at - items.place[gram]
    # Most items that only share a phrase with the text are ruled out by the text as a whole.
    shared = np.unique(item)
    near = np.isin(item, shared[promising(shared, np.zeros_like(shared), np.full_like(shared, len(words)))])
    if not near.any():
        return {}
    item, begin = item[near], begin[near]
    order = np.lexsort((begin, item))
    item, begin = item[order], begin[order]
    sizes = lengths[item]
    slack = sizes // 4 + 2
    # Seeds that would put the item's start at about the same word belong to one passage.
    new = np.concatenate(([True], (item[1:] != item[:-1]) | (np.diff(begin) > slack[1:])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    start, end = np.maximum(0, begin[first] - slack[first]), begin[last] + sizes[last] + slack[last]
    keep = promising(item[first], start, end)
    spans = sorted(zip((end - start)[keep].tolist(), start[keep].tolist(), item[first][keep].tolist()))
    found: dict[int, tuple[float, int, int]] = {}
    while spans:
        # The widest passages first, as many as fit.
        part = spans[-max(1, CELLS // max(1, spans[-1][0])) :]
        del spans[-len(part) :]
        own, passages = _padded([items.words[i] for _, _, i in part], 0), _padded([words[s : s + w] for w, s, _ in part], 1)
        score, end = align(own, passages)
        own_lengths = lengths[[i for _, _, i in part]]
        share = score / (MATCH * own_lengths)
        for k in np.flatnonzero(_is_copy(score, own_lengths, min_score)):
            _, start, i = part[k]
            if share[k] > found.get(i, (0,))[0]:
                # Backward from the end, the same alignment ends where it started.
                _, back = align(items.words[i][None, ::-1], passages[k : k + 1, : end[k] + 1][:, ::-1])
                found[i] = float(share[k]), int(start + end[k] - back[0]), int(start + end[k])
    return found


def _copies(items: Items, min_score: float) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(id_, items.ids[i], *x) for id_, text in zip(batch["id"], batch["text"]) for i, x in copies_in(plain_words(text), items, min_score).items()]
            yield pd.DataFrame(rows, columns=["id", "item_id", "score", "first_word", "last_word"])

    return run


def find_copies(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, block_bytes: int = BLOCK_BYTES, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it has a copy of.

    ``score`` is the alignment's share of the score of a verbatim copy, and
    ``first_word`` and ``last_word`` tell where the best copy lies. A passage is
    a copy from ``min_score`` on, and also below it if it scores as much as
    ``MIN_WORDS`` matching words, so a long part of a long item counts. Null and
    empty texts and items shorter than three words match nothing. Repeated rows
    each get their own result. The texts are read once for each ``block_bytes``
    of items.
    """
    items = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    n_blocks = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    schema = StructType().add("id", docs.schema[id_col].dataType).add("item_id", items.schema["id"].dataType)
    schema = schema.add("score", "double").add("first_word", "long").add("last_word", "long")
    parts = []
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == k).orderBy("id", "text").collect()
        block = Items.of([x.id for x in rows], [x.text for x in rows])
        parts.append(texts.mapInPandas(_copies(block, min_score), schema))
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("id", id_col)
