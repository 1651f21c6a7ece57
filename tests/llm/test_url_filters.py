from urllib.parse import urldefrag, urljoin

from pyspark.sql import functions as F

from revsense.llm.components import connected_components
from revsense.llm.url_filters import filter_urls, link_address

RULES = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("block", "spam.net", "/")]


def judged(spark, urls, **more):
    rows = [(i, u, "<p>", "x") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    return {r.page_id: r for r in filter_urls(pages, RULES, **more).collect()}


def test_components_match_a_search_over_the_graph(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_longest_rule_wins_and_odd_urls_are_judged(spark):
    got = judged(spark, ["http://A.Bad.ORG/x/1?q#f", "https://bad.org/y", "https://notbad.org", None, "no scheme", "",
                         "ftp://spam.net/a", "https://myspam.net/a", "x://spam.net/a", "x://spam.net/a"])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [
        ("a.bad.org", "/x/1", "bad.org/x/", "block"), ("bad.org", "/y", "org/", "allow"),
        ("notbad.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("spam.net", "/a", "spam.net/", "block"), ("myspam.net", "/a", None, "allow"),
        ("spam.net", "/a", "spam.net/", "block"), ("spam.net", "/a", "spam.net/", "block")]


def test_aliases_share_a_block_and_an_allow_goes_first(spark):
    hops = spark.createDataFrame([("http://one.com/a", "http://two.com/b"), ("http://two.com/b", "http://spam.net/z"),
                                  ("http://three.com/c", "http://spam.net/y"), ("http://three.com/c", "http://good.org/y")],
                                 "from_url string, to_url string")
    got = judged(spark, ["https://www.one.com/a.html?utm_source=feed#top", "http://three.com/c/", "http://one.com/other"],
                 redirects=hops)
    assert [got[i].verdict for i in range(3)] == ["block", "allow", "allow"]


def test_canonical_link_and_refresh_target_are_edges(spark):
    rows = [(1, "http://a.com/1", '<link rel="canonical" href="http://spam.net/1">'),
            (2, "http://a.com/2", "<META http-equiv='refresh' content='0; URL=http://spam.net/2'>"), (3, "http://a.com/3", None)]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "allow"}


def test_links_resolve_like_in_a_browser(spark):
    pages = ["http://a.com/x/y/page.html?q=1", "https://a.com", "http://a.com/x/", "http://a.com/only"]
    links = ["next.html", "/top", "//b.com/z", "http://c.com/1?a#b", "../up?k=2", "../../../far", "./here/./there", "?only=query", "a/../b", "deep/down/"]
    rows = [(p, x) for p in pages for x in links]
    got = spark.createDataFrame(rows, "page string, link string").select("page", "link", link_address(F.col("page"), F.col("link")).alias("to")).collect()
    for r in got:
        want = urldefrag(urljoin(r.page, r.link)).url.split("://")[1]
        assert r.to.replace("/?", "?").rstrip("/") == want.replace("/?", "?").rstrip("/"), r
    others = spark.createDataFrame([("http://a.com/x", x) for x in ("mailto:me@b.com", "javascript:void(0)", "", None)], "page string, link string")
    assert {r[0] for r in others.select(link_address(F.col("page"), F.col("link"))).collect()} == {None}


def test_relative_canonical_links_carry_a_block(spark):
    rows = [(1, "http://a.com/x/1", '<link rel="canonical" href="2">'), (2, "http://b.com/x/1", '<link rel="canonical" href="//spam.net/2">')]
    hops = spark.createDataFrame([("http://a.com/x/2", "http://spam.net/")], "from_url string, to_url string")
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES, hops).collect()
    assert {r.verdict for r in got} == {"block"}


def test_an_empty_table_gives_no_rows(spark):
    assert judged(spark, ["x"]) and filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
