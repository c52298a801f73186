"""Rules against a brute-force reading, and the trees on invented addresses."""

from __future__ import annotations

import re

from scorebook.llm import url_filter as uf

URLS = ["http://example.org/es/1", "https://EXAMPLE.org/en/12?x=1", "http://a.example.org/en/2", "http://org", "http://myorg/", None,
        "", "no scheme/org/", "http://x.com/de/1", "http://x.com/fr/", "http://x.com/de?/de/", "http://x.net/a%20b?c=d&e=f",
        "a://b.org/c://d.com/fr/", "http://notexample.org/es/", "http://ß.net/#/x", "http://x.net/" + "9" * 5000, "://org/"]


def brute_force(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in uf.RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_verdicts(spark):
    bad = [f"http://casino{i}.example.org/es/{i}" for i in range(60)]
    good = [f"http://library.example.com/fr/{i}" for i in range(60)]
    df = spark.createDataFrame(list(enumerate([*URLS, *bad, *good])), "key long, url string")
    rows = uf.with_verdicts(df, uf.RULES).collect()
    assert len(rows) == len(URLS) + 120
    for r in rows:
        assert (r.host, r.path, r.rule) == brute_force(r.url)
        assert r.verdict == (uf.RULES[r.rule] if r.rule else r.verdict) and r.verdict in ("allow", "block")
    assert uf.with_verdicts(df.limit(0), uf.RULES).count() == 0
    assert {r.verdict for r in uf.with_verdicts(df, {"org/": "block"}).where("rule is null").collect()} == {"block"}
