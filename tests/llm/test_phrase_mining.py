import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordertrail.llm import phrase_mining
from ordertrail.llm.phrase_mining import PhraseTrie, mine_phrases, pieces


def brute_force(rows, min_count, top):
    """Count the phrases of all lengths one by one and look at every longer phrase."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q[i:j] for q in candidates for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and candidates[q] >= f[q[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def collection():
    draw = random.Random(5)
    vocabulary = [*"abcdefgh", "it's", "é", "É", "a\x1cb", "\x01", "\U0001f600", "￮", "The", "the"]
    rows = [(None, None), ("en", ""), ("en us", " \t"), ("und", "a a a a a a a"), ("", "a b. a b")]
    for _ in range(300):
        words = [draw.choice(vocabulary) + draw.choice(["", "", "", "", ",", ".", "\n", "\t", "\x0b"]) for _ in range(draw.randrange(40))]
        rows.append((draw.choice(["en", "en", "en us", None, "ß\n"]), " ".join(words) + draw.choice(["", " new york city hall steps", " New York"])))
    return rows


@pytest.mark.parametrize("part_bytes, full, burst", [(1 << 20, 400_000, 4096), (700, 900, 5), (100, 50, 1)])
def test_equals_brute_force(spark, monkeypatch, part_bytes, full, burst):
    monkeypatch.setattr(phrase_mining, "BURST", burst)
    rows = collection()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, size int, n int")
    found = mine_phrases(docs, min_count=6, top=40, part_bytes=part_bytes, full=full)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 6, 40)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert mine_phrases(docs).count() == 0


def test_products_of_more_than_64_bits_stay_exact(spark, monkeypatch):
    large = 4_000_000_000_000_003
    counts = [("en", "", 1, 9 * large), ("en", "a", 1, large), ("en", "b", 1, large + 2), ("en", "a b", 2, large - 7)]
    monkeypatch.setattr(phrase_mining, "phrase_frequencies", lambda docs, min_count: docs)
    found = mine_phrases(spark.createDataFrame(counts, "lang string, phrase string, size int, frequency long")).collect()
    assert [r.score for r in found] == [1000 * (large - 7) * 9 * large // (large * (large + 2))]


def test_burst_containers_and_long_pieces_count_the_same(monkeypatch):
    draw = random.Random(2)
    text = " ".join(draw.choice("abcd") for _ in range(3000))
    whole = PhraseTrie()
    for words, ends in pieces(text):
        whole.add(words, ends)
    monkeypatch.setattr(phrase_mining, "BURST", 3)
    monkeypatch.setattr(phrase_mining, "WORDS_AT_ONCE", 17)
    parted = PhraseTrie()
    for words, ends in pieces(text):
        parted.add(words, ends)
    (words, stretches, counts), (same_words, same_stretches, same_counts) = parted.run(), whole.run()
    assert words == same_words and (stretches == same_stretches).all() and (counts == same_counts).all() and whole.words == 3000


@pytest.mark.parametrize("words", [1, 2, 5000, 70_000, 2**22, 2**31])
def test_stretches_are_ordered_by_each_place_in_turn(words):
    draw = np.random.default_rng(4)
    stretches = draw.integers(max(0, words - 3), words, (5, 400)).astype(np.int32)
    order = phrase_mining.in_order(stretches, words)
    assert order.tolist() == sorted(range(400), key=lambda k: stretches[:, k].tolist())
