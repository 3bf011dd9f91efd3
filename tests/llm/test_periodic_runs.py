import hashlib
import random

import numpy as np
import pytest

from ordertrail.llm.periodic_runs import CommonWords, collapse_runs, find_runs, numbered_words, run_figures


def brute_force(words, min_words=24, min_repeats=3):
    """Every stretch in which words a period apart are equal, for each period from 1."""
    n, found = len(words), {}
    for period in range(1, n // min_repeats + 1):
        start = 0
        for i in range(n - period + 1):
            if i == n - period or words[i] != words[i + period]:
                if i + period - start >= max(min_words, min_repeats * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def repetitive(draw, n):
    words = []
    while len(words) < n:
        words += [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randint(1, 20))] * draw.choice([1, 1, 2, 3, 5, 20])
    return words[:n]


@pytest.mark.parametrize("n", [0, 5, 23, 24, 40, 130, 400])
def test_runs_equal_brute_force(n):
    draw = random.Random(n)
    for _ in range(80):
        words = repetitive(draw, n)
        _, numbers = numbered_words(" ".join(map(str, words)))
        assert [tuple(x) for x in find_runs(numbers).tolist()] == brute_force(words)


def test_common_words_of_all_places():
    draw = random.Random(1)
    words = np.array(repetitive(draw, 90), np.int32) + 1
    i, j = np.triu_indices(91, 1)
    common = [next((k for k in range(90 - b) if words[a + k] != words[b + k]), 90 - b) for a, b in zip(i, j)]
    assert CommonWords(words)(i, j).tolist() == common


def test_figures_and_collapsed_text(spark):
    song = "la " * 30
    round_song = "row row your boat " * 9
    texts = [None, "", " \n\t", "one", song, f"we sing\n{song}and\x0b{round_song}end", song + "la " * 100_000, "é\x1c " * 24]
    rows = [(k, t, 1, 2, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, id int, start int, collapsed string")
    found = collapse_runs(docs)
    texts_left = {r.doc_id: r.collapsed for r in found.collect()}
    assert texts_left == {0: "", 1: "", 2: "", 3: "one", 4: "la", 5: "we sing la and row row your boat end", 6: "la", 7: "é\x1c"}
    figures = {r.doc_id: r for r in run_figures(found).collect()}
    assert found.count() == len(texts) + 1
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(figures[0])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert tuple(figures[5])[1:] == (2, 2, 30, 1, 30_000, digest("2,30,1\n33,36,4\n"), digest(texts_left[5]))
    assert collapse_runs(docs.limit(0)).count() == 0


def test_of_equally_strong_runs_the_first_counts(spark):
    # 8 repeats of 3 words each, then 9 repeats of 3 words.
    text = "a b c " * 8 + "x " + "d e f " * 8 + "y " + "g h i " * 9
    docs = spark.createDataFrame([(1, text), (2, text[: text.index("y")])], "doc_id long, text string")
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period) for r in run_figures(collapse_runs(docs)).collect()}
    assert found == {1: (3, 50, 27, 3), 2: (2, 0, 24, 3)}
