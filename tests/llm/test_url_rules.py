import re

from fieldcatalog.llm.url_rules import RULES, judge_pages, judge_pages_job
from fieldcatalog.sources.tables import read_table


def expected(url, rules=RULES):
    m = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = ("", "") if not m else (re.sub("[A-Z]", lambda c: c[0].lower(), m[2]), m[3])
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[2], max(fits)[3]) if fits else (host, path, None, "allow")


def test_every_page(spark, sf_medium):
    urls = {r.page_id: r.url for r in read_table(spark, sf_medium, "pages").select("page_id", "url").collect()}
    rows = judge_pages_job(spark, sf_medium).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert tuple(r)[1:] == expected(urls[r.page_id])


def test_odd_urls_and_rules(spark):
    rules = RULES + [("a.b.net", "/x/y", "allow"), ("b.net", "/x/yz/", "block")]
    urls = [None, "", "no scheme", "http://", "http://NET/", "http://net", "http://Anet/", "http://a.b.net/x/yz/k?q=/", "http://c.b.net/x/yz/",
            "http://É.net/en/", "x://y://example.net/en/", "http://a.example.com/de", "http://a.example.com/de/\nx", "http://n.org/fr/" + "a/" * 3000, "http://..net/"]
    pages = spark.createDataFrame([(i, u, "host", 1) for i, u in enumerate(urls * 2)], "page_id int, url string, html string, prefix int")
    made = spark.createDataFrame(rules + [(None, "/", "block"), ("", "", "block")], "host string, path string, verdict string")
    rows = judge_pages(pages, made).collect()
    assert len(rows) == len(urls) * 2
    for r in rows:
        assert tuple(r)[1:] == expected(urls[r.page_id % len(urls)], rules)
    assert judge_pages(pages.limit(0), made).count() == 0
