from pyspark.sql import functions as F

from ordertrail.llm.language_id import identify_languages

SAID = {
    "en": "the cat sat on the mat and the dog ran with the children through their house".split(),
    "de": "der hund und die katze sind nicht mehr auf dem tisch weil das kind sie gerufen hat".split(),
}


def test_held_out_texts(spark):
    rows = [(k, " ".join(SAID[lang][(k * 3 + i * 5) % 14] for i in range(12)), lang) for k in range(60) for lang in SAID]
    rows += [(-1, None, "en"), (-2, "12 + 34", "de"), (-3, "the house", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_from=F.col("doc_id") % 3 != 1)
    expected = {(r[0], r[2]) for r in rows}
    got = {(r.doc_id, r.lang_pred) for r in found.collect()}
    assert {x for x in expected if x[0] >= 0} <= got and {(-1, "und"), (-2, "und"), (-3, "en")} <= got
