import random

import numpy as np

from ordertrail.llm.decontamination import align, find_copies, highest_scores


def test_finds_verbatim_and_edited_copies_only(spark):
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    items = [words(30) for _ in range(8)]
    edited = list(items[1])
    edited[4], edited[15] = "other", "changed"
    del edited[22]
    around = lambda part: " ".join(words(40) + part + words(40))
    texts = [
        around(items[0]),
        around([x.upper() + "," for x in items[0]]),
        around(edited),
        around(items[2][:8]),  # A short common phrase is no copy.
        around([]),
        around(items[3] + words(50) + items[4]),
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    for block_bytes in (1 << 20, 300):
        found = {(r.doc_id, r.item_id): r for r in find_copies(docs, bench, block_bytes=block_bytes).collect()}
        assert set(found) == {(0, 0), (1, 0), (2, 1), (5, 3), (5, 4)}
        assert (found[0, 0].score, found[0, 0].first_word, found[0, 0].last_word) == (1.0, 40, 69)
        assert 0.8 < found[2, 1].score < 1


def test_items_in_most_texts_are_found(spark):
    item = "seven grey geese fly low over the old stone bridge at dawn"
    docs = spark.createDataFrame([(k, f"start {k} {item} end {k}") for k in range(300)], "doc_id long, text string")
    assert find_copies(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).count() == 300


def test_a_copy_with_every_fifth_word_replaced_is_found(spark):
    item = [f"w{k}" for k in range(40)]
    edited = " ".join("other" if k % 5 == 4 else x for k, x in enumerate(item))
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for others in ([], [" ".join(item)] * 3):
        docs = spark.createDataFrame(list(enumerate([f"start {edited} end", *others])), "doc_id long, text string")
        found = {r.doc_id: (r.score, r.first_word, r.last_word) for r in find_copies(docs, bench).collect()}
        assert set(found) == set(range(1 + len(others)))
        # 32 words match, with 7 others between them.
        assert found[0] == ((32 - 7 / 2) / 40, 1, 39)


def test_a_long_part_of_a_long_item_is_a_copy(spark):
    item = [f"w{k}" for k in range(500)]
    docs = spark.createDataFrame([(1, " ".join(["start", *item[100:300], "end"])), (2, " ".join(item[100:140]))], "doc_id long, text string")
    found = find_copies(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.score, r.first_word, r.last_word) for r in found] == [(1, 200 / 500, 1, 200)]


def test_no_passage_that_reaches_the_score_is_passed_over():
    draw = np.random.default_rng(3)
    for _ in range(200):
        words, items = draw.integers(9, size=60).astype(np.uint64), [draw.integers(12, size=n).astype(np.uint64) for n in (5, 9, 20)]
        start = draw.integers(50, size=3)
        end = start + draw.integers(1, 30, size=3)
        most = highest_scores(words, items, start, end)
        assert all(align(x[None], words[None, a:b])[0][0] <= m <= len(x) for x, a, b, m in zip(items, start, end, most))
