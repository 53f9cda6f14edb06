"""URL parts, written rules and mined rules on made-up URLs."""

from vetload.llm.url_rules import judge_urls, mine_url_rules

URLS = {
    None: ("", "", None), "": ("", "", None), "no-scheme.org/es/": ("", "", None),
    "http://A.Example.ORG/es/x?q=1": ("a.example.org", "/es/x", "example.org/es/"),
    "http://example.org/en/17#t": ("example.org", "/en/17", "example.org/en/1"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/"), "http://x.org": ("x.org", "", None),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"), "x://b.com/fr/u://v/": ("b.com", "/fr/u://v/", "com/fr/"),
    "http://b.com?/de/": ("b.com", "", None), "http://b.com/de/": ("b.com", "/de/", "com/de/"), "http://b.com:80/de/": ("b.com:80", "/de/", None),
}


def test_parts_and_written_rules(spark):
    rows = [(i, u, "clash") for i, u in enumerate([*URLS, *URLS])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    none = mine_url_rules(spark.createDataFrame([], "url string, unwanted boolean"))
    got = judge_urls(pages, none).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule) == URLS[rows[r.page_id][1]]
        assert r.verdict == ("block" if r.rule in ("example.org/es/", "example.org/en/1", "com/de/") else "allow")


def test_mined_rules(spark):
    labelled = [(f"http://s{i % 7}.net/casino/{i}", i % 10 > 0) for i in range(100)]
    labelled += [(f"http://s{i % 7}.net/news/{i}", i % 10 == 0) for i in range(300)] + [(None, True), ("http://s1.net/", None)]
    rules = mine_url_rules(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    assert ["path=casino"] in [r.tokens for r in rules.collect()]
    pages = spark.createDataFrame([(1, "http://new.net/casino/"), (2, "http://new.net/news/"), (3, "http://x.org/casino/")], "page_id long, url string")
    got = {r.page_id: (r.verdict, r.rule) for r in judge_urls(pages, rules).collect()}
    assert got == {1: ("block", None), 2: ("allow", None), 3: ("allow", "org/")}
