"""Finding runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that holds the period several times and can't be made longer. For each
possible period, the words on a grid are compared with those one period
later. The grid is so wide that every run has one of its points, so all periods
together need about ``n log n`` points. From a point that fits, the run's ends
follow from two questions: how many words do two places have in common, onward
and backward?

:class:`CommonWords` answers them. Of all suffixes only those that start at the
places of a difference cover are sorted. Any two places reach two of these
after the same few steps, which are compared word by word; the rest is the
smallest common prefix between the two in the sorted order, looked up in a
sparse table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ordertrail.llm.text_hashes import mix, shingle_hashes

MIN_WORDS = 24
MIN_REPEATS = 3

# Every difference modulo 16 is one between two members of the cover.
PERIOD = 16
COVER = np.array([0, 1, 2, 5, 8])
# Words that must be equal at a point of the grid before its run is looked for.
PROBE = 8
# Points of the grid that are looked at together.
POINTS = 1 << 18
# Bytes that are split into words at once.
PIECE = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _steps_to_cover() -> np.ndarray:
    """For two places, given modulo the period, the steps after which both are in the cover."""
    inside = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    i, j, step = np.ogrid[:PERIOD, :PERIOD, :PERIOD]
    return (inside[i + step] & inside[j + step]).argmax(axis=2)


_STEPS = _steps_to_cover()
_PLACE_IN_COVER = np.searchsorted(COVER, np.arange(PERIOD))


def numbered_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of a text, and the number of the word at each place, from 1."""
    data = (text or "").encode("utf-8", "surrogatepass")
    known: dict[bytes, int] = {}
    parts, start = [], 0
    while start < len(data):
        space = _SPACE.search(data, start + PIECE)
        stop = space.start() if space else len(data)
        words = data[start:stop].split()
        parts.append(np.fromiter((known.setdefault(w, len(known) + 1) for w in words), np.int32, len(words)))
        start = stop
    return list(known), np.concatenate(parts) if parts else np.zeros(0, np.int32)


class CommonWords:
    """How many words two places of a text have in common from there on."""

    def __init__(self, words: np.ndarray):
        n = len(words) + 1  # With the end, which equals no word.
        self._words = np.concatenate((words, np.zeros(PERIOD + 1, words.dtype)))
        blocks = np.arange(0, n, PERIOD)
        places = (blocks[:, None] + COVER).ravel()
        places = places[places < n]
        order = np.lexsort([self._words[np.minimum(places + k, n)] for k in reversed(range(PERIOD))])
        differs = np.zeros(len(places), bool)
        differs[0] = True
        for k in range(PERIOD):
            column = self._words[np.minimum(places[order] + k, n)]
            differs[1:] |= column[1:] != column[:-1]
        # Ranks by the first 16 words, then by 32, 64 and so on, until all suffixes differ.
        ranks = [np.empty(len(places), np.int32)]
        ranks[0][order] = np.cumsum(differs) - 1
        ahead = len(COVER)
        while not differs.all():
            rank = ranks[-1]
            later = np.full(len(rank), -1, np.int32)
            later[:-ahead] = rank[ahead:]
            order = np.lexsort((later, rank))
            differs = np.concatenate(([True], (rank[order[1:]] != rank[order[:-1]]) | (later[order[1:]] != later[order[:-1]])))
            ranks.append(np.empty(len(rank), np.int32))
            ranks[-1][order] = np.cumsum(differs) - 1
            ahead *= 2
        self._rank = ranks[-1]

        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for level in reversed(range(len(ranks))):
            same = np.flatnonzero(ranks[level][a] == ranks[level][b])
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
            common[same] += PERIOD << level
            # At the end nothing follows, so no later step may find more.
            a, b = np.minimum(a, len(places) - 1), np.minimum(b, len(places) - 1)
        common += self._equal_words(places[a], places[b], np.full(len(a), PERIOD))
        self._least = [common]
        while 2 << (len(self._least) - 1) <= len(common):
            half, last = 1 << (len(self._least) - 1), self._least[-1]
            self._least.append(np.minimum(last[:-half], last[half:]))

    def _equal_words(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from two places on, compared one by one, up to ``most``."""
        total = np.zeros(len(i), np.int32)
        going = np.flatnonzero((most > 0) & (i != j))
        for k in range(PERIOD):
            going = going[(most[going] > k) & (self._words[i[going] + k] == self._words[j[going] + k])]
            if not len(going):
                break
            total[going] += 1
        return total

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For places ``i < j``, which may be the end of the text."""
        steps = _STEPS[i % PERIOD, j % PERIOD]
        total = self._equal_words(i, j, steps)
        rest = np.flatnonzero(total == steps)
        slot = lambda x: self._rank[x // PERIOD * len(COVER) + _PLACE_IN_COVER[x % PERIOD]]
        a, b = slot(i[rest] + steps[rest]), slot(j[rest] + steps[rest])
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = level == k
            total[rest[own]] += np.minimum(self._least[k][low[own]], self._least[k][high[own] - (1 << k)])
        return total


def _grid(n: int, min_words: int, min_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at, so that every run has a place from which ``PROBE`` words recur one period later."""
    periods = np.arange(1, n // min_repeats + 1)
    widths = np.maximum(min_words, min_repeats * periods) - periods - PROBE + 1
    counts = np.maximum(0, -(-(n - periods - PROBE + 1) // widths))
    ends = np.cumsum(counts)
    start = 0
    while start < len(periods):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + POINTS, side="right")))
        part = slice(start, stop)
        period, count = np.repeat(periods[part], counts[part]), counts[part]
        place = np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)
        yield place * np.repeat(widths[part], count), period
        start = stop


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Start, length and smallest period of each run of numbered words, by start and period.

    A run has at least ``min_words`` words, 16 or more, and holds its period
    ``min_repeats`` times, 3 or more.
    """
    n = len(words)
    none = np.zeros((0, 3), np.int64)
    if n < min_words:
        return none
    probes = shingle_hashes(mix(words.astype(np.uint64)), PROBE)
    if len(np.unique(probes)) == len(probes):
        return none
    onward = backward = None
    found = [none]
    for place, period in _grid(n, min_words, min_repeats):
        fits = probes[place] == probes[place + period]
        place, period = place[fits], period[fits]
        if not len(place):
            continue
        if onward is None:
            onward, backward = CommonWords(words), CommonWords(words[::-1])
        start = place - backward(n - place - period, n - place)
        stop = place + period + onward(place, place + period)
        long_enough = stop - start >= np.maximum(min_words, min_repeats * period)
        found.append(np.unique(np.stack((start, stop - start, period), axis=1)[long_enough], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run is found with multiples of its period too; the smallest comes first.
    first = np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(distinct: list[bytes], words: np.ndarray, runs: np.ndarray) -> str:
    """The words joined by one space, with only the first period of each run."""
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    kept = words[np.cumsum(inside)[:-1] == 0]
    return b" ".join([distinct[k - 1] for k in kept.tolist()]).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of each whole text (``start``, ``length`` and ``period`` in words), and the text ``collapsed``.

    In the collapsed text, words are joined by one space and each run is cut to
    its first period. Null and empty texts have no runs and collapse to an
    empty text. Repeated rows each get their own, equal result.
    """
    names = ("start", "length", "period")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 1024):
                rows = batch.iloc[part : part + 1024]
                columns = {x: [] for x in (*names, "collapsed")}
                for text in rows["text"]:
                    distinct, words = numbered_words(text)
                    runs = find_runs(words, min_words, min_repeats)
                    for k, x in enumerate(names):
                        columns[x].append(runs[:, k])
                    columns["collapsed"].append(collapsed(distinct, words, runs))
                yield pd.DataFrame({"id": rows["id"].to_numpy(), **columns})

    schema = StructType().add("id", docs.schema[id_col].dataType)
    for name in names:
        schema = schema.add(name, ArrayType(LongType()))
    schema = schema.add("collapsed", "string")
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)
    return found.select(F.col("id").alias(id_col), F.arrays_zip(*names).alias("runs"), "collapsed")


def _stronger(a: Column, b: Column) -> Column:
    """Whether run ``a`` holds its period more often than ``b``; of equal ones the first in the text does."""
    # Whole numbers up to 2**31 each, so the products fit a long.
    left, right = a["length"] * b["period"], b["length"] * a["period"]
    return (left > right) | ((left == right) & (F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])))


def run_figures(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Of the result of :func:`collapse_runs`, each text's number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(_stronger(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    picked = found.withColumn("best", best)
    return picked.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("best")[x].alias(x) for x in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
