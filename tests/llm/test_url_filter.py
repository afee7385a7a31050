from strata.llm import url_filter as uf

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("bad.org", "/", "block"), ("good.org", "/", "allow")]


def page(page_id, url, *links):
    return page_id, url, "<a href='/own'>x</a>" + "".join(f'<A HREF = "{link}">x</A>' for link in links)


# Made-up pages; "ring" and "fan" hosts have no rule and are judged by their links.
PAGES = [
    page(1, "http://Shop.Example.COM/en/x?y#z"),
    page(2, "https://www.example.com/en/"),
    page(3, "http://a.www.example.com/en/1"),
    page(4, "http://example.com/de/1"),
    page(5, "http://notcom"),
    page(6, None),
    page(7, "no scheme.com/"),
    page(8, "http://x.com"),  # no path, so no rule fits
    page(9, "ftp://bad.org/1"),
    page(10, "http://bad.org/2"),
    page(11, "http://fan.net/1", "//BAD.org/1", "http://bad.org/2"),
    page(12, "http://ring.net/1", "http://good.org/", "mailto:a@bad.org"),
    page(13, "http://good.org/1", "https://friend.net/a"),
    page(14, "http://friend.net/?q=http://bad.org/"),
    (15, "http://lone.net/a b", None),
    (15, "http://lone.net/a b", None),
]


def test_rules_and_links(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    out = uf.judge_pages(pages, uf.rule_table(spark, RULES)).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out}
    assert len(out) == len(PAGES)
    assert got[1] == ("shop.example.com", "/en/x", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[3][2:] == ("www.example.com/en/", "allow")
    assert got[4][2:] == ("com/", "allow")
    assert got[5] == ("notcom", "", None, "allow")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8] == ("x.com", "", None, "allow")
    assert got[9][3] == "block" and got[11] == ("fan.net", "/1", None, "block")
    assert [got[n][3] for n in (12, 13, 14, 15)] == ["allow"] * 4
    assert uf.judge_pages(pages.limit(0), uf.rule_table(spark)).count() == 0


def test_spread_equals_plain_iteration(spark):
    hosts = {"a": (4.0, 3.0, 0.0), "b": (2.0, 0.0, 0.0), "c": (5.0, 0.0, 4.0), "d": (1.0, 0.0, 0.0)}
    links = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("b", "a"): 2, ("c", "a"): 1}
    trust, distrust = ({h: row[k] for h, row in hosts.items()} for k in (1, 2))
    for _ in range(200):
        new_trust, new_distrust = ({h: 0.15 * row[k] for h, row in hosts.items()} for k in (1, 2))
        for h in hosts:
            out = {t: n for (s, t), n in links.items() if s == h} or {h: 1}
            back = {s: n for (s, t), n in links.items() if t == h} or {h: 1}
            for other, n in out.items():
                new_trust[other] += 0.85 * trust[h] * n / sum(out.values())
            for other, n in back.items():
                new_distrust[other] += 0.85 * distrust[h] * n / sum(back.values())
        trust, distrust = new_trust, new_distrust
    table = spark.createDataFrame([(h, *row) for h, row in hosts.items()], "host string, pages double, trust double, distrust double")
    edges = spark.createDataFrame([(*pair, n) for pair, n in links.items()], "source string, target string, links long")
    for row in uf.spread(table, edges).collect():
        assert abs(row.trust - trust[row.host]) < 0.01 and abs(row.distrust - distrust[row.host]) < 0.01
