"""Feed bodies that are not exactly one wrapped JSON value are refused."""

from __future__ import annotations

from scorebook.sources import schedule

# Made-up feed bodies, some deliberately damaged, for this test.
GOOD = '{"Matchsummary": [{"MatchID": 7, "MatchDate": "2026-05-12", "MatchStatus": "Post"}]}'


def test_only_one_wrapped_value_is_valid(spark):
    bodies = {
        "ok": f"cb({GOOD});", "spaces": f"\n cb( {GOOD} ) \n", "bare": GOOD, "trailing": f"cb({GOOD} trailing);",
        "two": f"cb({GOOD}); cb({GOOD});", "cut": f"cb({GOOD[:40]});", "list": f"cb({GOOD}, {GOOD});", "other": 'cb({"a": 1});',
    }
    feeds = spark.createDataFrame([(f"feeds/3/2026/{k}.js", None, v) for k, v in bodies.items()], "feed_file string, fetched_at timestamp, body string")
    refused = {r.feed_file.rsplit("/", 1)[1][:-3] for r in schedule.quarantined_feeds(feeds).collect()}
    assert refused == set(bodies) - {"ok", "spaces"}
