import random

from ordertrail.llm.compression_rules import BANDS, band, judge_texts, repeated_window_words


def test_counts_and_bands(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("etaoinshrdlu") for _ in range(draw.randrange(2, 9)))
    prose = " ".join(draw.choice(["the", "of", word(), word(), word(), word()]) for _ in range(900))
    noise = " ".join("".join(chr(draw.randrange(33, 0x2FF)) for _ in range(40)) for _ in range(80))
    lines = "one # line\nother\n \none # line\n\none # line"
    texts = [prose, noise, "short text", lines, "a b c d e " * 3]
    found = {r.doc_id: r for r in judge_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].kept and not found[1].kept and not found[1].base_failed and found[2].base_failed
    assert (found[3].n_words, found[3].word_chars, found[3].n_symbols, found[3].n_dup_lines) == (10, 29, 3, 2)
    assert found[4].n_repeat_words == 15 and found[4].base_failed


def test_repeated_words_equal_brute_force():
    draw = random.Random(4)
    for _ in range(300):
        words = [draw.choice("abc") for _ in range(draw.randrange(40))]
        windows = [words[i : i + 5] for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert repeated_window_words(words) == len(inside)


def test_limits_change_evenly_with_length():
    assert all(band(n) == (low, high) for n, low, high in BANDS)
    assert band(1) == BANDS[0][1:] and band(10**9) == BANDS[-1][1:]
    lows = [band(n)[0] for n in range(32, 1_100_000, 77)]
    assert lows == sorted(lows, reverse=True)
