"""Mining phrases: words that follow each other far more often than chance would have it.

Every place of a text starts a stretch of up to five words. Tasks count equal
stretches in a trie: its upper levels lead from word to word, and below them
hash containers hold what follows, with its count. A container that grows too
large is burst into one for each next word. When the trie is full, its subtrees
are written out in order, as sorted runs.

Runs are cut where the *parts* of all stretches, in order, begin, so each part
can be merged by a task of its own. In sorted order the stretches that start
with the same phrase lie together, so one pass over a part gives the
frequencies of all phrases of one to five words. Only frequent ones leave it,
and those at its edges, which go on in the next part. However common a word or
phrase is, its stretches spread over as many parts as they fill.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.llm.work_tables import stored

LONGEST = 5
MIN_COUNT = 100
TOP = 2000

# Entries of a container before it is burst, levels that may be burst, and entries of the trie before it is written out.
BURST = 4096
LEVELS = 3
FULL = 400_000
# Bytes of text whose stretches make up one part, and stretches that are drawn for each part to find its begin.
PART_BYTES = 2 << 20
DRAWN = 20
# Words that are looked at together.
WORDS_AT_ONCE = 100_000

# UTF-8 has no such byte: it stands between pieces of a text.
_BREAK = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)


def pieces(text: str | None) -> Iterator[tuple[list[bytes], bool]]:
    """The words of each piece of a text, A-Z in lower case, and whether the piece ends with them.

    Long pieces come in parts, each of which starts with the last words of the one before.
    """
    for piece in (text or "").encode("utf-8", "surrogatepass").lower().translate(_PIECES).split(_BREAK):
        carried: list[bytes] = []
        while True:
            words = piece.split(None, WORDS_AT_ONCE)
            more = len(words) > WORDS_AT_ONCE
            piece = words.pop() if more else b""
            words = carried + words
            if words:
                yield words, not more
            if not more:
                break
            carried = words[1 - LONGEST :]


def in_order(stretches: np.ndarray, words: int) -> np.ndarray:
    """The order of stretches, given as one row for each of their places, with numbers below ``words``.

    As many places as fit are compared as one number.
    """
    bits = max(1, (words - 1).bit_length())
    at_once = 63 // bits
    keys = []
    for first in range(0, len(stretches), at_once):
        key = stretches[first].astype(np.int64)
        for column in stretches[first + 1 : first + at_once]:
            key = key << bits | column
        keys.append(key)
    return np.lexsort(keys[::-1])


class _Level(dict):
    """What lies below each next word: a further level, or a container.

    Containers are plain dicts from what follows, as packed word numbers, to
    how often it does. As they hold no other containers, Python's garbage
    collector passes them over.
    """


class PhraseTrie:
    """Counts of stretches of up to five words for one language."""

    def __init__(self):
        self._numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        self._root = _Level()
        self.entries = self.words = 0

    def add(self, words: list[bytes], ends: bool = True) -> None:
        """Count the stretches that start at each word; unless the piece ends here, the last four words are left out."""
        starts = len(words) if ends else len(words) - LONGEST + 1
        numbers = [*map(self._numbers.__getitem__, words), *[0] * (LONGEST - 1)]
        packed = array("I", numbers).tobytes()
        self.words += starts
        root, new = self._root, 0
        end = 4 * LONGEST
        for start in range(starts):
            above, at = root, start
            number = numbers[at]
            below = above.get(number)
            while type(below) is _Level:
                above, at = below, at + 1
                number = numbers[at]
                below = above.get(number)
            if below is None:
                below = above[number] = {}
            rest = packed[4 * at + 4 : end]
            end += 4
            if rest in below:
                below[rest] += 1
            else:
                below[rest] = 1
                new += 1
                if len(below) > BURST and at < start + LEVELS:
                    above[number] = self._burst(below)
        self.entries += new

    @staticmethod
    def _burst(container: dict[bytes, int]) -> _Level:
        parts = _Level()
        for rest, n in container.items():
            parts.setdefault(int.from_bytes(rest[:4], "little"), {})[rest[4:]] = n
        return parts

    def run(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """All words in order, all stretches in order as five places in that list each, and their counts.

        Words that a short stretch lacks are empty; so are all five of the first one, which counts all words.
        """
        words = [b"", *self._numbers]
        order = sorted(range(len(words)), key=words.__getitem__)
        place = np.empty(len(words), np.int32)
        place[order] = np.arange(len(words))
        stretches, counts = [bytes(4 * LONGEST)], [self.words]
        open_nodes = [(b"", self._root)]
        while open_nodes:
            before, node = open_nodes.pop()
            if type(node) is dict:
                stretches.append(before.join([b"", *node]))  # Each one after the words that lead to it.
                counts += node.values()
            else:
                open_nodes += [(before + k.to_bytes(4, "little"), below) for k, below in node.items()]
        found = place[np.frombuffer(b"".join(stretches), "<u4").reshape(-1, LONGEST)]
        by_word = in_order(found.T, len(words))
        return [words[k] for k in order], found[by_word], np.array(counts, np.int64)[by_word]


def first_not_before(begin: tuple[bytes, ...], words: list[bytes], stretches: np.ndarray) -> int:
    """The first of some ordered stretches that doesn't come before ``begin``."""
    low, high = 0, len(stretches)
    for word, column in zip(begin, stretches.T):
        at = bisect_left(words, word)
        found = low + np.searchsorted(column[low:high], [at, at + 1])
        low = int(found[0])
        if at == len(words) or words[at] != word:
            break
        high = int(found[1])
    return low


def _drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every 50th stretch of each text."""
    for batch in batches:
        found, at = [], 0
        for lang, text in zip(batch["lang"], batch["text"]):
            for words, _ in pieces(text):
                padded = words + [b""] * (LONGEST - 1)
                found += [(lang, padded[k : k + LONGEST]) for k in range(-at % 50, len(words), 50)]
                at += len(words)
        yield pd.DataFrame(found, columns=["lang", "stretch"])


def _part_begins(texts: DataFrame, part_bytes: int) -> list[tuple[str, tuple[bytes, ...]]]:
    """Language and words of the first stretches of all parts but the first, from a draw of about 20 stretches a part.

    They are about 40 bytes for each 2 MB of text, and only decide how even the parts are.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes)
    if parts < 2:
        return []
    # A word has 6 bytes or so.
    share = min(1.0, 50 * DRAWN * parts / (size / 6))
    drawn = texts.sample(share, seed=11).mapInPandas(_drawn, "lang string, stretch array<binary>")
    found = sorted((r.lang, tuple(map(bytes, r.stretch))) for r in drawn.collect())
    return sorted({found[k * len(found) // parts] for k in range(1, parts)}) if found else []


def _runs(begins: list[tuple[str, tuple[bytes, ...]]], full: int) -> Callable:
    """Count a task's stretches; write them out as runs, cut where parts begin."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=1).compress
        tries: defaultdict[str, PhraseTrie] = defaultdict(PhraseTrie)

        def written() -> Iterator[pd.DataFrame]:
            for lang, trie in tries.items():
                words, stretches, counts = trie.run()
                first = bisect_left(begins, (lang,))
                own = [begin for _, begin in takewhile(lambda x: x[0] == lang, begins[first:])]
                cuts = [0, *[first_not_before(begin, words, stretches) for begin in own], len(stretches)]
                rows = []
                for part, (a, b) in enumerate(zip(cuts, cuts[1:]), first):
                    if a < b:
                        used, places = np.unique(stretches[a:b].T, return_inverse=True)
                        texts = b" ".join([words[k] for k in used.tolist()])
                        rows.append((lang, part, *map(compress, (texts, places.astype(np.int32).tobytes(), counts[a:b].tobytes()))))
                yield pd.DataFrame(rows, columns=["lang", "part", "words", "stretches", "counts"])
            tries.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for words, ends in pieces(text):
                    tries[lang].add(words, ends)
                    if tries[lang].entries > full:
                        yield from written()
                if sum(x.entries for x in tries.values()) > full:
                    yield from written()
        yield from written()

    return run


def _frequent(words: list[bytes], stretches: np.ndarray, counts: np.ndarray, min_count: int) -> Iterator[tuple[bytes, int, int]]:
    """Phrases that some ordered stretches start with, their words and frequency; the first word is the empty one."""
    new = np.zeros(len(stretches), bool)
    new[0] = True
    for size in range(1, LONGEST + 1):
        new[1:] |= stretches[1:, size - 1] != stretches[:-1, size - 1]
        first = np.flatnonzero(new)
        total = np.add.reduceat(counts, first)
        wanted = total >= min_count
        wanted[[0, -1]] = True  # They may go on in the parts beside this one.
        missing = stretches[first, size - 1] == 0
        # The stretch without any word counts all words.
        wanted = wanted | missing if size == 1 else wanted & ~missing
        for at, frequency in zip(first[wanted], total[wanted].tolist()):
            yield b" ".join([words[k] for k in stretches[at, :size]]), size, frequency


def _merged(min_count: int) -> Callable:
    """Merge the runs of a part and count the phrases that its stretches start with."""

    def run(table: pd.DataFrame) -> pd.DataFrame:
        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        found = []
        for lang, runs in table.groupby("lang"):
            texts = [expand(x).split(b" ") for x in runs["words"]]
            words = sorted({b""}.union(*texts))
            place = dict(zip(words, range(len(words))))
            stretches = np.concatenate([
                np.array([place[w] for w in own], np.int32)[np.frombuffer(expand(x), np.int32).reshape(LONGEST, -1)]
                for own, x in zip(texts, runs["stretches"])
            ], axis=1)
            counts = np.concatenate([np.frombuffer(expand(x), np.int64) for x in runs["counts"]])
            order = in_order(stretches, len(words))
            frequent = _frequent(words, stretches[:, order].T, counts[order], min_count)
            found += [(lang, phrase.decode("utf-8", "surrogatepass"), size, n) for phrase, size, n in frequent]
        return pd.DataFrame(found, columns=["lang", "phrase", "size", "frequency"])

    return run


def phrase_frequencies(docs: DataFrame, min_count: int = MIN_COUNT, part_bytes: int = PART_BYTES, full: int = FULL, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each phrase of one to five words occurs in its language (``lang``, ``phrase``, ``size`` in words, ``frequency``).

    Returns all phrases that occur ``min_count`` times or more, and for each
    language one empty phrase with its number of words. Phrases don't cross
    punctuation or line breaks. Null texts are empty, a null language is
    ``und``, and repeated rows count each.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where(F.octet_length("text") > 0)
    runs = texts.mapInPandas(_runs(_part_begins(texts, part_bytes), full), "lang string, part int, words binary, stretches binary, counts binary")
    found = runs.groupBy("part").applyInPandas(_merged(min_count), "lang string, phrase string, size int, frequency long")
    whole = found.groupBy("lang", "phrase", "size").agg(F.sum("frequency").alias("frequency"))
    return whole.where((F.col("frequency") >= min_count) | (F.col("phrase") == ""))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, **options) -> DataFrame:
    """The ``top`` phrases of two to five words of each language whose words belong together most.

    A phrase is cut in two after each of its words. With ``a`` occurrences of
    the phrase, ``l`` and ``r`` of the two sides and ``n`` words in all, a cut
    scores ``1000 * a * n / (l * r)``, rounded down, and the phrase as much as
    its worst cut; of equal ones the first counts. A phrase that never occurs
    outside a longer one is left out. Equal scores rank by ``a``, then by text.
    Takes the options of :func:`phrase_frequencies`; a collection without
    frequent phrases gives no rows.
    """
    known = stored(phrase_frequencies(docs, min_count, **options), "phrases")
    phrases = known.where("phrase <> ''")
    words = known.where("phrase = ''").select("lang", F.col("frequency").alias("n"))
    longer = phrases.where("size > 2")
    # A phrase occurs as often as a longer one around it only if it does so with one word more, too.
    sides = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    inside = longer.select("lang", F.explode(sides).alias("phrase"), "frequency").distinct()
    own = phrases.where("size > 1").join(inside, ["lang", "phrase", "frequency"], "left_anti")

    cut = own.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    cut = cut.select("lang", "phrase", F.col("frequency").alias("a"), "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - size)").alias("right"))
    of_side = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("frequency").alias(name))
    cut = cut.join(of_side("left", "l"), ["lang", "left"]).join(of_side("right", "r"), ["lang", "right"]).join(words, "lang")
    # These products can pass 64 bits.
    wide = lambda x: f"cast({x} as decimal(19, 0))"
    score = F.expr(f"(1000 * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    worst = cut.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    ranked = worst.select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
