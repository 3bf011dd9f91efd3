import random
import re

import pytest

from ordertrail.llm.url_filter import KeyList, Rule, judge_urls

RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]
URLS = [
    None, "", "example.net/en/x", "http://a.net", "http://a.net/", "https://EXAMPLE.net/en/1?q=http://b.org/fr/", "http://m.example.net/en",
    "http://notexample.com/de/1", "http://x.example.com/de/1#a", "http://example.com/DE/1", "http://org/fr/", "http://b.org/fr/ä?x", "http://net/", "a://b://c.net/d", "http://x.ÄB.net/\nq",
]


def brute_force(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
    path = found[2] if found else ""
    best = None
    for r in RULES:
        own, _, start = r.key.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start) and (not best or len(r.key) > len(best.key)):
            best = r
    return host, path, best and best.key, best.verdict if best else "allow"


@pytest.mark.parametrize("keys_per_cascade", [1_000_000, 1])
def test_equals_brute_force(spark, keys_per_cascade):
    rows = [(k, x, "x", 1) for k, x in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, keys int")
    found = judge_urls(pages, RULES, keys_per_cascade=keys_per_cascade).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {k: brute_force(x) for k, x in enumerate(URLS * 2)}
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_very_long_url_and_repeated_rows(spark):
    url = "http://a.net/" + "x" * 2_000_000
    pages = spark.createDataFrame([(1, url), (1, url)], "page_id long, url string")
    assert [(r.host, len(r.path), r.verdict) for r in judge_urls(pages, RULES).collect()] == [("a.net", 2_000_001, "block")] * 2


def test_a_long_list_stays_exact_in_a_small_plan(spark):
    listed = [f"host{k}.org/" for k in range(0, 1_000_000, 2)]
    universe = spark.range(0, 1_000_000, 5).selectExpr("concat('host', id, '.org/') as key")
    keys = KeyList.build(listed, universe, per_cascade=200_000)
    assert len(keys.cascades) == 3
    # The filters travel with the plan: a few bytes for each listed key.
    assert sum(len(level.data) for cascade in keys.cascades for level in cascade.levels) < 3 * len(listed)
    found = universe.where(keys.contains(universe["key"]))
    assert found.count() == 100_000 and {int(r.key[4:-5]) % 2 for r in found.take(1000)} == {0}
