import random

from claimwise.llm.url_filter import RULES, judge_urls

LIST = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "", "block"), ("a.org", "/ok", "allow"), ("b.a.org", "/", "block"),
        ("org", "/fr/", "allow"), ("x.com", "/p", "allow"), ("x.com", "/p", "block"), (None, "/", "block")]


def brute_force(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in LIST
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_verdicts_match_brute_force(spark):
    rng = random.Random(4)
    hosts = ["net", "Example.NET", "m.example.net", "notexample.net", "a.org", "b.a.org", "c.b.a.org", "x.com", "", "net.com"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en', '/ok/1', '/fr/x', '/p', '?a=/en/', '#/p'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "http://a.org/\n/ok", urls[0]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(LIST, RULES)
    got = judge_urls(pages, rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: brute_force(u) for i, u in enumerate(urls)}
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == len(urls)
    assert judge_urls(pages.limit(0), rules).count() == 0
