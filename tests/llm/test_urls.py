"""Address verdicts."""

import re

from shelfwise.llm.urls import judge

RULES = {"net/": "block", "b.net/en/": "allow", "com/x": "allow"}
# addresses made up for the test
URLS = [None, "", "a.net/x", "http://A.net", "http://A.NET/", "ftp://x.b.net/en/1?q=://c/d", "http://b.net/EN/",
        "http://bb.net/en/", "://?a#b", "http://t.com/xyz#/y", "http://ü.org/" + "a1/" * 9000, "http://net/a", "x://a.org/1", "http://a.com/"]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_trees(spark):
    rows = [(i, u, "page") for i, u in enumerate(URLS * 3)]
    found = judge(spark.createDataFrame(rows, "page_id long, url string, features string"), RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.host, r.path, r.rule) == expected(r.url), r.url
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
        assert r.features == "page"


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in judge(pages.where("page_id = 1"), RULES).collect()] == ["allow"]
    assert {r.verdict for r in judge(pages, RULES).collect()} == {"block"}
    assert judge(pages.limit(0), RULES).count() == 0


def test_trees_learn_from_ruled_addresses(spark):
    """Long addresses full of digits are blocked by the rules, so others like them are blocked too."""
    rows = [(i, f"http://h{i}.bad/{i * 7919}/{i * 104729}/{i}?a={i}&b=1" if i % 2 else f"http://h.good/{'abc' * (i % 3)}")
            for i in range(400)]
    rows += [(1000, "http://q.org/7919123/104729123/13?a=4&b=1"), (1001, "http://h.org/abc")]
    found = judge(spark.createDataFrame(rows, "page_id long, url string"), {"bad/": "block", "good/": "allow"})
    assert {r.page_id: r.verdict for r in found.where("page_id >= 1000").collect()} == {1000: "block", 1001: "allow"}


def test_one_blocked_site_does_not_decide_for_its_domain(spark):
    """Addresses made up for the test: a rule blocks one .com site; other .com sites are judged by what they look like."""
    rows = [(i, f"http://h{i}.bad/{i * 7919}/{i * 104729}?a={i}&b=1" if i % 2 else f"http://h{i}.good/{'abc' * (i % 3)}") for i in range(400)]
    rows += [(i, f"http://shop.com/{i * 7919}/{i * 104729}?a={i}&b=1") for i in range(400, 500)]
    rows += [(1000, "http://q.com/7919123/104729123?a=4&b=1"), (1001, "http://h.com/abc")]
    found = judge(spark.createDataFrame(rows, "page_id long, url string"), {"bad/": "block", "shop.com/": "block", "good/": "allow"})
    assert {r.page_id: r.verdict for r in found.where("page_id >= 1000").collect()} == {1000: "block", 1001: "allow"}
