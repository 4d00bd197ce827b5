import random
import re

from fleetbeat.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("a.net", "/e", "allow"), ("net", "", "block"), ("b.a.net", "/", "block"), ("com", "/", "allow"), (None, "/", "block")]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.partition("://")[2]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host):], re.S)[0]
    fits = [(len(h + p), len(h), v, h.lower() + p) for h, p, v in RULES
            if h and host and f".{host}".endswith("." + h.lower()) and path.startswith(p)]
    return (host, path, *(max(fits)[:1:-1] if fits else (None, "allow")))


def test_verdicts_equal_brute_force(spark):
    rng = random.Random(8)
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "notexample.com", "com", "a.net", "b.a.net", "c.b.a.net", "x.org", "", "é.net",
             "a.com:80", "." * 300 + "net"]
    paths = ["", "/", "/en/", "/en", "/en/x?y", "/es/#a", "?q=/en/", "#/en/", "/EN/", "/en/\n/b", "/e"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + [None, "", "no url", "a://b://c.com/", "/en/://x.net/es/"]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = judge_urls(pages, rules).collect()
    assert {r.page_id: tuple(r[1:]) for r in rows} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert len(rows) == len(urls)
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0
