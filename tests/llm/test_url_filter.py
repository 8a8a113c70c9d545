"""Address filtering against a plain loop over all rules. All addresses are made up for the tests."""

import re

from flocklens.llm.url_filter import PATTERNS, SITES, judge_addresses, page_verdicts, pattern_rule, rule_index, site_rule

ADDRESSES = [
    None, "", "no scheme/org/", "://", "http://", "http://org", "http://org/", "http://A.ORG/x", "http://example.org/es/7", "http://example.org/es",
    "http://m.example.org/en/19?q=1", "http://m.example.org/en/29", "http://badexample.org/en/1", "http://x.com/fr/a", "http://x.com/de/a#b", "http://com/de/",
    "http://x.com/DE/a", "HTTP://X.COM/de/a", "http://x.com?u=http://example.org/es/", "http://m.ads-track.x.net/p", "http://x.net/ads/1", "http://x.net/adsense/1",
    "http://x.net/blog/a/login", "http://x.net/login", "http://x.net/login-help", "http://x.net/LOGIN?x", "http://x.net/a.png", "http://x.net/a.png?x", "http://x.net/a\nb/ads/\n",
    "ftp://user@x.com:80/fr/", "http://K.org/", "http://x.net/" + "a/" * 5000 + "cart", "http://docs.x.net/search/", "http://x.net/search?q=ads",
]


def expected(url, sites):
    """``(host, path, rule, verdict of the rule)`` by trying every site rule."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule, verdict in sites:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fitting.append((len(rule), rule, verdict))
    return (host, path, *(max(fitting)[1:] if fitting else (None, None)))


def test_site_rules_match_a_plain_loop(spark):
    pages = spark.createDataFrame([(i % 30, u, "host", 1) for i, u in enumerate(ADDRESSES * 2)], "page_id long, url string, host string, word int")
    sites = SITES + [("x.net/", "allow"), ("net/ads/", "block")]
    rows = judge_addresses(pages, sites, []).collect()
    assert len(rows) == 2 * len(ADDRESSES)
    for r in rows:
        host, path, rule, verdict = expected(r.url, sites)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow"), r


def test_patterns_decide_where_no_site_rule_fits(spark):
    pages = spark.createDataFrame(list(enumerate(ADDRESSES)), "page_id long, url string")
    got = {r.url: r for r in judge_addresses(pages).collect()}
    blocked = ["http://m.ads-track.x.net/p", "http://x.net/ads/1", "http://x.net/login", "http://x.net/LOGIN?x", "http://x.net/a.png", "http://x.net/search?q=ads"]
    assert all(got[u].verdict == "block" and got[u].pattern and got[u].rule is None for u in blocked)
    allowed = ["http://x.net/adsense/1", "http://x.net/login-help", "http://x.net/blog/a/login", "http://docs.x.net/search/", "http://x.net/a.png?x"]
    assert all(got[u].verdict == "allow" for u in allowed)


def test_the_index_loses_no_match(spark):
    """Every pattern that matches when run on all addresses is also found through its word."""
    pages = spark.createDataFrame(list(enumerate(ADDRESSES + [f"http://{p.strip('|^@*')}" for p in PATTERNS])), "page_id long, url string").na.fill("")
    got = {r.url: r.verdict for r in judge_addresses(pages, []).collect()}
    rules = [(re.compile(r["regex"].replace(r"\z", r"\Z")), r["level"]) for r in map(pattern_rule, PATTERNS)]
    for url, verdict in got.items():
        levels = [level for regex, level in rules if regex.search(url.lower() if url.isascii() else url)]
        assert verdict == ("block" if levels and max(levels) == 0 else "allow"), url


def test_rules_are_filed_under_their_rarest_word(spark):
    pages = spark.createDataFrame([("http://a.example.com/de/",)] * 5 + [("http://b.com/fr/",)], "url string")
    filed = {r.rule: r.word for r in rule_index(pages, [site_rule("example.com/fr/", "block"), site_rule("com/de/", "block"), pattern_rule("x*y")]).collect()}
    assert filed == {"example.com/fr/": "fr", "com/de/": "de", "x*y": ""}


def test_empty_table_and_whole_pages_table(spark, sf001):
    assert judge_addresses(spark.createDataFrame([], "page_id long, url string")).count() == 0
    rows = page_verdicts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count() and {r.verdict for r in rows} == {"allow", "block"}
