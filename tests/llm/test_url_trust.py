"""URL parts and rules on odd addresses, and the spread of trust against plain matrix steps. All hosts are made up."""

from __future__ import annotations

from collections import defaultdict

from aerolake.llm import url_trust as ut


def test_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme/net/": ("", "", None, "allow"),
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "https://net/x://y": ("net", "/x://y", "net/", "block"),
        "http://subnet": ("subnet", "", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "ftp://x.org/fr/a b#?": ("x.org", "/fr/a b", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(cases)], "page_id int, url string, html string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in ut.judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))
    assert ut.judge_urls(pages.limit(0)).count() == 0


def test_trust_spreads_as_computed_by_hand(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("d", "x"), ("e", "d"), ("c", "a")]
    seeds = {"a": (1.0, 0.0), "x": (0.0, 1.0), "z": (0.5, 0.5)}
    own = {h: seeds.get(h, (0.0, 0.0)) for h in {h for link in links for h in link} | set(seeds)}
    trust, distrust = {h: 0.15 * s[0] for h, s in own.items()}, {h: s[1] for h, s in own.items()}
    for _ in range(6):
        t, d = defaultdict(float), defaultdict(float)
        for s, o in links:
            t[o] += 0.85 * trust[s] / sum(a == s for a, _ in links)
            d[s] += 0.85 * distrust[o] / sum(a == s for a, _ in links)
        trust = {h: 0.15 * own[h][0] + t[h] for h in own}
        distrust = {h: own[h][1] + (1 - own[h][1]) * d[h] for h in own}
    got = ut.spread_trust(
        spark.createDataFrame(links, "source string, target string"),
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trusted double, blocked double"),
        rounds=6,
    ).collect()
    assert {r["host"] for r in got} == set(own)
    for r in got:
        assert abs(r["trust"] - trust[r["host"]]) < 1e-12 and abs(r["distrust"] - distrust[r["host"]]) < 1e-12


def test_hosts_that_link_to_blocked_hosts(spark):
    link = '<a HREF="//Spam.net/x">x</a>' "<img src=https://spam.net>"
    rows = [(1, "http://spam.net/", ""), (2, "http://farm.com/a", link), (3, "http://farm.com/a", link), (4, "http://fine.com/", "<a href='/net/'>")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r["page_id"]: r["verdict"] for r in ut.judge_urls(pages).collect()} == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_many_hosts_that_link_to_one_blocked_host(spark):
    rows = [(0, "http://spam.net/", "")] + [(i, f"http://farm{i}.com/", "<a href='http://spam.net/'>") for i in range(1, 41)]
    links = "".join(f"<a href='http://site{i}.com/'>" for i in range(9))
    rows.append((41, "http://guide.com/", links + "<a href='http://spam.net/'>"))
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in ut.judge_urls(pages).collect()}
    assert got == {i: "block" for i in range(41)} | {41: "allow"}


def test_neither_many_links_nor_many_linkers_tip_a_verdict(spark):
    many = "".join(f"<a href='http://site{i}.com/'>" for i in range(999)) + "<a href='http://alone.net/'>"
    rows = [(0, "http://portal.com/", many), (1, "http://feeder.com/", "<a href='http://spam.net/'>" + "long " * 200_000)]
    rows += [(i, f"http://good{i}.org/fr/", "<a href='http://feeder.com/'>") for i in range(2, 12)]
    rows += [(20, "http://alone.net/", None), (21, "http://spam.net/", "<a href='http://site1.com/'>")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in ut.judge_urls(pages).collect()}
    assert got == {i: "allow" for i in range(12)} | {1: "block", 20: "block", 21: "block"}
