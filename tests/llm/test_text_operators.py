"""Odd tables through every operator: null, empty, very long and repeated texts, no rows, clashing column names."""

import os

import pytest

from ordertrail.llm import compression_rules, decontamination, language_id, mixing, ngram_join, quality_net, repeated_text, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, id string, key long, n long, node long, row int, spans int, taken int, doc int"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly box up my five dozen liquor jugs "
TEXTS = [None, "", " \n", "one", PROSE, PROSE, PROSE * 3000, "日本語 テキスト", "1234 5678", "é" * 500]


def table(spark, texts):
    rows = [(k, t, "en", "a" if k % 2 else None, "x", 1, 2, 3, 4, 5, 6, 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] if rows else [], SCHEMA)


def tokens(docs):
    return token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def quality(docs):
    labelled = docs.withColumn("quality", docs["doc_id"] % 2)
    return quality_net.score_texts(docs, quality_net.fit(docs, labelled))


OPERATORS = {
    "tokens": tokens,
    "near copies": ngram_join.join_similar,
    "quality": quality,
    "mix": mixing.mix_sources,
    "language": lambda d: language_id.identify_languages(d, d["doc_id"] >= 0),
    "repeats": repeated_text.removal_figures,
    "rules": compression_rules.judge_texts,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row(spark, name):
    found = OPERATORS[name](table(spark, TEXTS)).collect()
    assert sorted(r.doc_id for r in found) == [*range(len(TEXTS)), len(TEXTS) - 1]
    last = [tuple(r) for r in found if r.doc_id == len(TEXTS) - 1]
    # A mix may take one of two equal rows more often.
    assert last[0] == last[1] or name == "mix"


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows(spark, name):
    assert OPERATORS[name](table(spark, [])).count() == 0


def test_rows_are_kept_whole(spark):
    docs = table(spark, TEXTS)
    assert repeated_text.remove_repeats(docs).columns == docs.columns
    items = spark.createDataFrame([(1, None), (2, ""), (3, "two words")], "item_id long, text string")
    assert decontamination.find_copies(docs, items).count() == 0
    assert decontamination.find_copies(docs, items.limit(0)).count() == 0
    assert decontamination.find_copies(docs.limit(0), items).count() == 0
