import random
from collections import defaultdict
from fractions import Fraction

from ordertrail.llm.mixing import apportion, mix_sources, mixed_documents


def test_targets_and_rows(spark):
    rows = [(k, " ".join(["word"] * (k % 50)), ["a", "b", "c", None][k % 4 if k % 16 else 3]) for k in range(2000)] + [(9999, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, shard_docs=300).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs.repartition(7), shard_docs=300).collect()))
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    source = {r[0]: r[2] for r in rows}
    for r in found:
        assert r.size == (r.doc_id % 50 if r.doc_id < 2000 else 0) and 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
    total = sum(size.values())
    assert [round(target[s] * 7 / total, 6) for s in ("a", "b", "c", None)] == [1, 2, 3, 1]
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    mixed = mixed_documents(docs, shard_docs=300).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(taken.values())


def test_small_sources_stop_at_three_times_their_size(spark):
    docs = spark.createDataFrame([(k, "w " * 100, "a") for k in range(90)] + [(100, "w " * 100, "b"), (101, "w " * 900, "c")], "doc_id long, text string, source string")
    target = {r.doc_id: r.target for r in mix_sources(docs).collect()}
    assert (target[100], target[101]) == (300, 2700) and abs(target[0] - 7000) < 1e-6


def test_documents_of_small_sources_are_taken_whole(spark):
    rows = [(k, f"{k}" + " w" * (7 + k % 29), f"s{k % 30}") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = defaultdict(int), {}
    for r in mix_sources(docs, shard_docs=20).collect():
        assert r.taken % r.size == 0
        taken[rows[r.doc_id][2]] += r.taken
        target[rows[r.doc_id][2]] = r.target
    # Less than the shortest document and a block of words.
    assert len(target) == 30 and all(abs(taken[s] - target[s]) <= 8 + 8 for s in target)
    mixed = mixed_documents(docs, shard_docs=20).collect()
    assert all(r.text == rows[r.doc_id][1] for r in mixed) and sum(len(r.text.split()) for r in mixed) == sum(taken.values())


def test_seats_equal_dealing_them_one_by_one(spark):
    draw, rows, expected = random.Random(6), [], {}
    for group in range(150):
        weights = [draw.choice([0, 1, 1, 2, 3, 5, 5, 10, draw.randrange(1, 1000)]) for _ in range(draw.randrange(1, 9))]
        seats = draw.randrange(0, 60) if sum(weights) else 0
        dealt = [0] * len(weights)
        for _ in range(seats):
            dealt[max(range(len(weights)), key=lambda k: (Fraction(weights[k], 2 * dealt[k] + 1), -k))] += 1
        for name, (weight, own) in enumerate(zip(weights, dealt)):
            rows.append((group, name, float(weight), seats))
            expected[group, name] = own
    parts = spark.createDataFrame(rows, "mix int, name int, weight double, seats long")
    found = apportion(parts, ["mix"], "weight", "seats", ["name"], "quota").collect()
    assert {(r.mix, r.name): r.quota for r in found} == expected
