"""Verdicts on page addresses: rules, and decisions carried over to other addresses of a page."""

from __future__ import annotations

import random

from finmart.llm import urls
from finmart.llm.urls import Rule

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def test_longest_rule_of_host_and_path(spark):
    cases = {
        "http://EXAMPLE.com/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://x.net/es/?q=http://example.com/en/": ("x.net", "/es/", "net/es/", "block"),
        "http://x.net?/es/": ("x.net", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://É.Net/es/": ("É.net", "/es/", "net/es/", "block"),
        "no scheme.com/en/": ("", "", None, "allow"),
        "://com/": ("com", "/", "com/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, host string")
    got = urls.judge_pages(pages, RULES)
    assert got.columns == ["url", "host", "path", "rule", "verdict"] and got.count() == 2 * len(cases)
    assert {r["url"]: tuple(r)[1:] for r in got.collect()} == cases


def test_decisions_reach_all_addresses_of_a_page(spark):
    rng = random.Random(4)
    names = [f"http://{i}.org/p" for i in range(60)] + ["http://bad.net/es/1", "http://bad.net/es/2", "http://good.com/1"]
    links = [(names[i], names[i + 1]) for i in range(0, 19)] + [(names[5], "http://bad.net/es/1")]
    links += [(names[i], names[30]) for i in range(20, 40)] + [(names[21], "http://bad.net/es/2"), ("http://good.com/1", names[33])]
    links += [(names[50], None), (None, names[51]), (names[52], names[52])]
    rng.shuffle(links)
    pages = spark.createDataFrame([(u,) for u in names] + [("https://www.7.org/p/?utm_source=x#top",)], "url string")
    got = {r["url"]: r["verdict"] for r in urls.judge_pages(pages, RULES, spark.createDataFrame(links, "url string, target string")).collect()}
    blocked = {*names[:20], "https://www.7.org/p/?utm_source=x#top", "http://bad.net/es/1", "http://bad.net/es/2"}
    assert {u for u, verdict in got.items() if verdict == "block"} == blocked


def test_links_that_pages_declare(spark):
    rows = [
        ("http://a.org/x", "<head><link href='http://b.org/y?a=1&amp;b=2' rel=canonical></head>"),
        ("https://a.org/2", '<LINK REL="canonical" HREF="/main">'),
        ("http://a.org/3", '<meta http-equiv="refresh" content="0; url=//c.org/z">'),
        ("http://a.org/4", '<link rel="stylesheet" href="http://b.org/s.css"><link rel="canonical" href="next">'),
        ("http://a.org/5", None),
        (None, '<link rel="canonical" href="http://b.org/">'),
    ]
    got = urls.declared_links(spark.createDataFrame(rows, "url string, html string"))
    assert sorted(map(tuple, got.collect())) == [("http://a.org/3", "http://c.org/z"), ("http://a.org/x", "http://b.org/y?a=1&b=2"), ("https://a.org/2", "https://a.org/main")]


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.judge_pages(none, RULES, urls.declared_links(none)).collect() == []
