import random

from ordertrail.llm.quality_net import CHUNK, STRIDE, QualityNet, fit, score_texts


def test_separates_held_out_texts(spark):
    draw = random.Random(6)
    good = lambda: " ".join(draw.choice(["river", "stone", "walks", "under", "the", "bright"]) for _ in range(60))
    bad = lambda: " ".join(draw.choice(["$$$", "BUY!!", "click", "###", "free%%"]) for _ in range(60))
    rows = [(k, good() if k % 2 else bad(), k % 2) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_texts(docs, fit(docs, docs.where("doc_id < 300"))).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored) >= 98
    assert all(0 <= r.score <= 1 for r in scored)


def test_the_end_of_a_long_text_counts():
    net = QualityNet.new()
    start = "a" * (7 * CHUNK * STRIDE + 11)
    assert abs(net.score(start + "Q!z") - net.score(start + "aaa")) > 1e-9
