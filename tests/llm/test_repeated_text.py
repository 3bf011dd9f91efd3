import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ordertrail.llm import repeated_text
from ordertrail.llm.repeated_text import removal_figures, remove_repeats


def brute_force(texts, length):
    data = [(x or "").encode() for x in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


@pytest.mark.parametrize("crowd,block_bytes", [(10_000, 1 << 20), (10_000, 500), (1, 500)])
def test_equals_brute_force(spark, crowd, block_bytes):
    draw = random.Random(4)
    prose = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    passages = [prose(n) for n in (60, 90, 250)]
    texts = [None, "", "ab" * 60, "xyz", passages[0]]
    texts += [prose(draw.randrange(200)) + draw.choice(passages)[draw.randrange(20) :] + prose(draw.randrange(200)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = removal_figures(docs, length=50, crowd=crowd, block_bytes=block_bytes).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(brute_force(texts, 50)))


def test_characters_stay_whole(spark):
    passage = "".join(random.Random(1).choice("abcdefg ") for _ in range(60))
    # The bytes before the passage are equal in their last half only: é and ĩ end with the same byte.
    docs = spark.createDataFrame([(1, "é" + passage + "x"), (2, "ĩ" + passage + "y"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeats(docs, length=50).collect()} == {1: "éx", 2: "ĩy", 3: None}


def test_long_texts_are_cut_into_pieces(monkeypatch):
    data = np.frombuffer(np.random.default_rng(3).integers(97, 100, 5000, dtype=np.uint8).tobytes(), np.uint8)
    strings = lambda found: {(int(key), at) for key, start, stop in zip(found[0], found[2], found[3]) for at in range(start, stop - 59)}
    whole = repeated_text.stretches(data, 60, 16)
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", 700)
    parts = repeated_text.stretches(data, 60, 16)
    assert strings(parts) == strings(whole) and len(parts[0]) > len(whole[0])
