"""Quality rules for texts: basic counts first, then bands of compression ratios.

Repetitive text compresses far better than prose and random text far worse. The
ratio (compressed bytes / bytes, zstandard) is taken over the whole text, which
shows repetition at any distance, and over fixed chunks, which show a bad part
inside a good text. Short texts compress less well, so the limits depend on the
number of bytes.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

CHUNK_BYTES = 4096
LEVEL = 3
# (bytes, lowest and highest accepted ratio), as measured on texts labelled good: about one in a hundred lies below.
# Between two rows the limits change evenly with each doubling of the length.
BANDS = (
    (32, 1.1, 1.6), (64, 0.92, 1.3), (128, 0.74, 1.1), (256, 0.615, 0.9), (512, 0.575, 0.8), (1024, 0.505, 0.7),
    (2048, 0.474, 0.65), (4096, 0.445, 0.62), (8192, 0.426, 0.6), (16384, 0.411, 0.6), (65536, 0.36, 0.6), (1048576, 0.3, 0.6),
)
# A long text has many chunks, so they get a wider band than whole texts of their length.
CHUNK_BAND = (0.435, 0.65)

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "ratio double, min_chunk_ratio double, max_chunk_ratio double, kept boolean"
)


def repeated_window_words(words: list[str], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + size - max(i, end)
            end = i + size
    return total


def band(n_bytes: int) -> tuple[float, float]:
    """The lowest and the highest ratio that a text of this length may have."""
    after = bisect_right(BANDS, n_bytes, key=lambda row: row[0])
    if after in (0, len(BANDS)):
        return BANDS[min(after, len(BANDS) - 1)][1:]
    (start, *limits), (stop, *next_limits) = BANDS[after - 1 : after + 1]
    share = log2(n_bytes / start) / log2(stop / start)
    low, high = (a + share * (b - a) for a, b in zip(limits, next_limits))
    return low, high


def within(ratio: float, limits: tuple[float, float]) -> bool:
    return limits[0] <= ratio <= limits[1]


def judge(text: str | None, compress) -> tuple:
    """One row of :data:`SCHEMA` for a text; null counts as empty."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    repeated = repeated_window_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    data = text.encode("utf-8", "surrogatepass")
    ratio = len(compress(data)) / len(data) if data else 1.0
    # The last chunk is as long as the others, so it may overlap the one before it.
    starts = sorted({*range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES), max(0, len(data) - CHUNK_BYTES)})
    chunks = [data[i : i + CHUNK_BYTES] for i in starts] if len(data) > CHUNK_BYTES else []
    chunk_ratios = [len(compress(x)) / len(x) for x in chunks]
    kept = not failed and within(ratio, band(len(data))) and all(within(x, CHUNK_BAND) for x in chunk_ratios)
    ratios = chunk_ratios or [ratio]
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed, ratio, min(ratios), max(ratios), kept


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ratios and the verdict ``kept`` for each whole text.

    A text fails on the counts alone with fewer than 10 words or with more
    than a fifth of its words in repeated five-word windows; else the
    compression bands decide. Null and empty texts have no words and fail.
    Repeated rows each get their own, equal result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        for batch in batches:
            judged = pd.DataFrame([judge(x, compress) for x in batch["text"]], columns=names, index=batch.index)
            yield pd.concat([batch[["id"]], judged], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInPandas(run, f"id {id_type}, {SCHEMA}").withColumnRenamed("id", id_col)
