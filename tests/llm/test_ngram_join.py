import random

import pytest

from ordertrail.llm.ngram_join import join_similar, least_matches


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1000, 4])
def test_equals_brute_force(spark, block):
    draw = random.Random(3)
    texts = [None, "", "one two", "one two", "one two three"]
    for _ in range(6):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(20, 200))]
        for _ in range(12):
            words = list(base)
            for _ in range(draw.randrange(6)):
                words[draw.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    sets = [shingles(x) for x in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    found = join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block=block).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {k: (root[k], links[k]) for k in range(len(texts))}


def test_more_matches_are_needed_as_values_are_compared():
    needed = least_matches(0.8)
    assert needed == sorted(needed) and 0 <= needed[0] < needed[-1] < 0.8 * 64
