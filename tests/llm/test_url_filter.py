import re

from lakeloom.llm import url_filter as uf


def brute(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r, _ in uf.RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


#: Made up for the test.
URLS = [
    None, "", "no scheme", "http://", "://x", "http://A.Example.ORG/es/1", "http://example.org/en/12?q=/x", "http://badexample.org/es/1",
    "http://x.com", "http://x.com/fr/#a", "http://x.com/de/?b", "http://x.com/De/", "a://b://c/d", "http://x.net/\n/y", "http://ÄB.com/fr/", "org://org/",
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    got = {r.page_id: r for r in uf.filter_urls(pages).collect()}
    assert len(got) == 2 * len(URLS)
    for i, u in enumerate(URLS * 2):
        assert (got[i].host, got[i].path, got[i].rule) == brute(u)
        assert got[i].verdict == dict(uf.RULES).get(got[i].rule, got[i].verdict)
    assert uf.filter_urls(pages.limit(0)).count() == 0


def test_reputation_shrinks_to_the_domain(spark):
    rows = [("a.bad.com", 90, 100), ("b.bad.com", 95, 100), ("new.bad.com", 0, 0), ("one.good.com", 1, 1)]
    rows += [(f"w{i}.good.com", 1, 100) for i in range(9)] + [("lone.net", 0, 0)]
    got = {r.host: r for r in uf.host_reputation(spark.createDataFrame(rows, "host string, blocked long, labelled long")).collect()}
    assert got["a.bad.com"].lower_bound > 0.8
    assert got["new.bad.com"].blocked_share > 0.7 > 0.5 > got["one.good.com"].lower_bound
    assert got["one.good.com"].blocked_share < 0.5  # one outcome does not outweigh the domain
    assert 0.02 < got["lone.net"].blocked_share < 0.7


def test_hosts_are_blocked_by_their_outcomes(spark):
    urls = [f"http://spam.com/de/{i}" for i in range(60)] + ["http://spam.com/en/1"]
    urls += [f"http://fine.com/fr/{i}" for i in range(60)] + ["http://fine.com/en/1"]
    got = uf.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert {r.host: r.verdict for r in got.where("rule is null").collect()} == {"spam.com": "block", "fine.com": "allow"}
