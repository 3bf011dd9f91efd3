"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams by rank. A text's own
most frequent n-grams are ranked in the same way, and its distance to a
language is the sum of how far each n-gram is out of place there; n-grams that
a profile lacks count as a whole profile length. The nearest language wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_NGRAMS = 300
# N-grams that a task holds before it adds them up.
HELD_NGRAMS = 1 << 20
UNDETERMINED = "und"
_SPACE = 32


@cache
def _letter_codes() -> np.ndarray:
    """Each code point's own code if it is a letter, else that of a space."""
    return np.array([i if chr(i).isalpha() else _SPACE for i in range(0x110000)], dtype=np.uint64)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters of ``text``, as codes, and their counts.

    Case is folded and everything but letters separates words; a separator at
    a word's start or end is part of its n-grams.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.concatenate(([_SPACE], _letter_codes()[points], [_SPACE])).astype(np.uint64)
    space = codes == _SPACE
    codes = codes[~(space & np.concatenate(([False], space[:-1])))]
    space = codes == _SPACE
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    triples = (pairs[:-1] << np.uint64(21)) | codes[2:]
    # A separator in the middle would join two words.
    return np.unique(np.concatenate((codes[~space], pairs, triples[~space[1:-1]])), return_counts=True)


def top_ngrams(grams: np.ndarray, counts: np.ndarray, n: int = PROFILE_NGRAMS) -> np.ndarray:
    """The ``n`` most frequent n-grams in order; ties by code."""
    return grams[np.lexsort((grams, -counts))[:n]]


class Profiles:
    """Ranks of every profile's n-grams, side by side."""

    def __init__(self, ranked: dict[str, list[int]], n: int = PROFILE_NGRAMS):
        self.languages, self.n = sorted(ranked), n
        self.grams = np.unique(np.array([g for x in ranked.values() for g in x], dtype=np.uint64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, dtype=np.int64)
        for k, language in enumerate(self.languages):
            at = np.searchsorted(self.grams, np.array(ranked[language], dtype=np.uint64))
            self.ranks[at, k] = np.arange(len(at))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 less the share of the greatest possible distance."""
        grams, counts = ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        own = top_ngrams(grams, counts, self.n)
        at = np.searchsorted(self.grams, own)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == own[known]
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        apart = np.where(ranks < 0, self.n, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.n * len(own)))


def fit_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", n: int = PROFILE_NGRAMS) -> Profiles:
    """Count the n-grams of every labelled text and rank each language's most frequent.

    Each task adds up its own texts, so what is shuffled is one row per
    language, n-gram and task. Rows without a language are left out. What
    reaches the driver is ``n`` n-grams per language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting, size = defaultdict(list), 0

        def add_up() -> None:
            for language, parts in waiting.items():
                parts += [totals[language]] if language in totals else []
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                totals[language] = grams, np.bincount(at, weights=np.concatenate([c for _, c in parts])).astype(np.int64)
            waiting.clear()

        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"]):
                found = ngrams(text)
                waiting[language].append(found)
                size += len(found[0])
                if size > HELD_NGRAMS:
                    add_up()
                    size = 0
        add_up()
        for language, (grams, counts) in totals.items():
            yield pd.DataFrame({"lang": language, "gram": grams.astype(np.int64), "n": counts})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    counted = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
    ranked: dict[str, list[int]] = defaultdict(list)
    for row in sorted(best.select("lang", "place", "gram").collect()):
        ranked[row.lang].append(row.gram)
    return Profiles(dict(ranked), n)


def language_of(profiles: Profiles):
    """A function from a text column to a struct of ``lang`` and ``score``."""

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(x) for x in texts], columns=["lang", "score"])

    return nearest


def has_letter(text: Column) -> Column:
    """Whether ``text`` has a letter of any script; false for nulls."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, x or "")) for x in texts], dtype=bool)

    return found(text)


def identify_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict the language of each whole text.

    Profiles are learned from the rows where ``learn_from`` holds. Texts that
    are null or have no letter are ``und`` with score 0, as is every text if
    no row has a language. At equal distances the first language by name wins.
    """
    profiles = fit_profiles(docs.where(learn_from), text_col, lang_col)
    return docs.select(F.col(id_col), language_of(profiles)(F.col(text_col)).alias("found")).select(
        id_col, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
