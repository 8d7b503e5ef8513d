"""URL verdicts against a loop over the rules."""

from __future__ import annotations

import re

from peerlens.llm.url_rules import RULES, hashed_rules, judge_urls


def verdict(url: str | None) -> tuple:
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if c.isascii() else c for c in parts[1]) if parts else ""
    path = parts[2] if parts else ""
    fits = [(len(h + p), v, h + p) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_verdicts_equal_a_loop(spark):
    urls = [
        "http://a.example.org/es/1", "http://example.org/es", "https://EXAMPLE.Org/en/17?x=/es/", "http://notexample.org/es/2",
        "http://x.com/fr/1#a", "http://com/de/", "http://x.com?/de/", "http://org", "ftp://a..org//", "no scheme/es/", "", None,
        "http://é.org/\nnext", "HTTP://x.com/de/http://y.org/", "://org/x", "http://x.com/de/1", "http://x.com/de/1",
    ]
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r[0]: tuple(r)[1:] for r in judge_urls(pages, hashed_rules(spark)).collect()}
    assert found == {i: verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.where("false"), hashed_rules(spark)).collect() == []
    assert {r["verdict"] for r in judge_urls(pages, hashed_rules(spark, [])).collect()} == {"allow"}
