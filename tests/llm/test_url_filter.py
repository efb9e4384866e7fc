from hashlib import sha256

from docgraph.llm.url_filter import DEFAULT_RULES, judge_urls, rules_frame

URLS = [
    "https://a.org/x", "https://a.org?x=1", "http://www.Example.ORG/es/1", "http://example.org/en/12?q#f",
    "http://badexample.org/es/1", "https://x.com/fr/", "https://x.com/de/q", "https://x.com/dex", "com/de/",
    "ftp://com/de/://", "", None, "http://", "http://a.b.c.example.org/en/1", "http://example.org./es/",
    "http://x.org:80/", "http://x.com/de/" + "long/" * 3000, "junk\n http://q.example.org/es/\n?x",
]


def expected(url, rules, otherwise="allow"):
    """The definition, rule by rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, otherwise))


def judged(spark, urls, rules, **kw):
    pages = spark.createDataFrame([(i, u, "t") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(pages, rules_frame(spark, rules), **kw).orderBy("page_id").collect()
    return [tuple(r)[1:] for r in got]


def test_verdicts_equal_the_definition(spark):
    assert judged(spark, URLS, DEFAULT_RULES) == [expected(u, DEFAULT_RULES) for u in URLS]


def test_shuffled_rules_give_the_same(spark, monkeypatch):
    monkeypatch.setattr("docgraph.llm.url_filter.BROADCAST_RULES", 0)
    rules = [*DEFAULT_RULES, ("b.c.example.org", "/", "allow"), ("c", "", "block")]
    assert judged(spark, URLS, rules) == [expected(u, rules) for u in URLS]


def test_no_rules_ties_and_repeated_pages(spark):
    assert judged(spark, ["http://a.b/c"], [], otherwise="block") == [("a.b", "/c", None, "block")]
    twice = [("b", "/", "allow"), ("b", "/", "block")]
    assert judged(spark, ["http://a.b/c"], twice)[0][-1] == "block"
    pages = spark.createDataFrame([(1, "http://a.b/")] * 3 + [(None, None)], "page_id long, url string")
    assert judge_urls(pages, rules_frame(spark, twice)).count() == 4
    assert judge_urls(pages.where("false"), rules_frame(spark, twice)).count() == 0


def test_many_rules_and_short_prefixes_that_agree(spark):
    """Both rules' digests begin with the same eight digits; hundreds of others have paths of all lengths."""
    seen, number = {}, 0
    while (short := sha256(f"h.org/{number}".encode()).hexdigest()[:8]) not in seen:
        seen[short], number = number, number + 1
    alike = [("h.org", f"/{seen[short]}", "allow"), ("h.org", f"/{number}", "block")]
    rules = [*alike, *[(f"s{i}.h.org", "/" + "p" * i, "block") for i in range(300)]]
    urls = [f"http://h.org/{seen[short]}", f"http://www.h.org/{number}", "http://s7.h.org/ppppppppp", "http://s7.h.org/ppp"]
    assert judged(spark, urls, rules) == [expected(u, rules) for u in urls]
