import random

import pytest

from ordertrail.llm import lsh_forest


def brute_force(texts, percent=85, words=3):
    """Compare the sets of all pairs."""
    sets = {}
    for k, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {k: k for k in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in texts}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def collection():
    draw = random.Random(3)
    prose = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    passage = prose(40)
    texts = [None, "", " \n", "One", "one", "ONE two", "one two three", "one two three", "été É"]
    for _ in range(25):
        base = prose(draw.randrange(30, 150))
        texts += [edited(draw, base, draw.randrange(0, 6)) for _ in range(draw.randrange(1, 6))]
    texts += [" ".join(passage + prose(60)) for _ in range(30)]
    large = prose(120)
    texts += [edited(draw, large, draw.randrange(0, 4)) for _ in range(60)]
    draw.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("region", [500, 8])
def test_equals_comparing_all_pairs(spark, region):
    texts = collection()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = lsh_forest.near_duplicates(docs, region=region).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_a_crowded_region_of_two_groups_is_compared_in_full(spark):
    # Two groups that share most of their words, so they meet in every tree, but are linked by one text only.
    draw = random.Random(8)
    base = [f"w{k}" for k in range(200)]
    other = base[:170] + [f"v{k}" for k in range(30)]
    texts = {k: edited(draw, base if k % 2 else other, 1) for k in range(40)}
    texts[40] = " ".join(base[:185] + other[185:])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = lsh_forest.near_duplicates(docs, region=6).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts)
