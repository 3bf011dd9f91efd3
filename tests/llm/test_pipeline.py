import os
import random

import corpus_pipeline
from ordertrail.llm.work_tables import noted_tables


def test_every_stage_takes_effect(spark, scratch):
    draw = random.Random(9)
    prose = lambda n: " ".join(draw.choice(["the", "and", "with"]) + " " + "".join(draw.choice("abcdefghij") for _ in range(7)) for _ in range(n))
    item, passage, copy = prose(20), prose(60), prose(80)
    texts = {1: prose(90), 2: copy, 3: copy + " more", 4: prose(50) + " " + passage, 5: prose(40) + " " + passage, 6: prose(30) + " " + item, 7: "123 456", 8: None, 9: prose(70), 10: prose(75)}
    rows = [(k, x, "en", "a", len(x or "")) for k, x in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(texts) - {7, 8} and set(kept[1]) == set(kept[0]) - {3} and set(kept[2]) == set(kept[1]) and set(kept[3]) == set(kept[2]) - {6}
    assert passage[10:-10] not in kept[2][4] and kept[2][1] == texts[1]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} <= set(kept[3])


def test_rows_with_null_or_repeated_identifiers_are_judged_by_themselves(spark, scratch):
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(7)) for _ in range(n))
    item, copy = prose(20), prose(79)
    clean = [prose(60) for _ in range(4)]
    rows = [(1, copy + " once"), (5, copy + " more"), (5, clean[0]), (None, clean[1]), (None, copy + " again"), (7, clean[2]), (7, clean[2]), (8, clean[3])]
    schema = "doc_id long, text string, repeat int, name string, row int"
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], schema)
    single = corpus_pipeline.one_of_near_copies(spark, docs, scratch)
    texts = [r.text for r in single.collect()]
    assert single.columns == docs.columns and sorted(texts) == sorted([copy + " once", *clean])

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    leaked = spark.createDataFrame([(None, item + " end", 1, "x", 2), (8, item, 1, "x", 2)], schema)
    kept = corpus_pipeline.without_benchmark_copies(spark, single.unionByName(leaked), scratch)
    assert sorted(r.text for r in kept.collect()) == sorted(texts)

    mixed = corpus_pipeline.mixed_sources(spark, kept.unionByName(kept).selectExpr("*", "'a' as source"), scratch)
    assert sorted(r.text for r in mixed.collect()) == sorted(texts * 2)


def test_texts_in_an_unlearned_script_have_no_known_language(spark, scratch):
    rows = [(1, "the old bridge", "en"), (2, "le vieux pont", "fr"), (3, "старый мост", None), (4, "the bridge", None), (5, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch).collect()} == {1, 2, 4}


def test_without_any_known_language_texts_with_a_letter_stay(spark, scratch):
    docs = spark.createDataFrame([(1, "the old bridge", None), (2, "старый мост", None), (3, "12 !", None), (4, None, None), (5, "", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch).collect()} == {1, 2}


def test_repeated_passages_of_more_than_50_words_go(spark, scratch):
    draw = random.Random(12)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randrange(3, 8))) for _ in range(n))
    long, short = prose(52), prose(45)
    texts = [f"{prose(30)} {x} {prose(30)}" for x in (long, long, short, short)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, scratch).collect()}
    assert 250 < len(long) < 330 and all(long[5:-5] not in found[k] and len(found[k].split()) == 60 for k in (0, 1))
    assert found[2] == texts[2] and found[3] == texts[3]


def test_an_empty_collection_gives_an_empty_mix_and_leaves_no_work_behind(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    with noted_tables() as paths:
        assert corpus_pipeline.run(spark, scratch).count() == 0
    assert len(paths) > 5 and [os.path.exists(x.removeprefix("file:")) for x in paths] == [False] * (len(paths) - 1) + [True]
