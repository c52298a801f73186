"""Saved JSONP schedule feeds to a fixture table.

A feed body is ``callback({"Matchsummary": [...]});``.  Bodies that are not a
wrapped, parseable payload go to quarantine with their file names.  Each
record becomes a fixture row; the same fixture appears in several fetches,
and the row from the latest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.columns import parse_loose_date
from scorebook.operators.scorecards import canonicalize

# A callback name, the payload in parentheses and an optional trailing ';'.
JSONP_PATTERN = r"(?s)^[A-Za-z_$][A-Za-z0-9_$.]*\((.*)\);?$"

FEED_SCHEMA = (
    "array<struct<Matchsummary: array<struct<MatchID: string, MatchDate: string, MatchStatus: string, MatchOrder: string, "
    "FirstBattingTeamName: string, SecondBattingTeamName: string, GroundName: string, city: string>>>>"
)

SCHEDULE_COLUMNS = [
    "league_id", "match_id", "match_date", "season", "match_status", "team_a", "team_b", "venue", "city",
    "match_number",
]


def _parsed(feeds: DataFrame) -> DataFrame:
    # Strip all surrounding white space (newlines and tabs too, not only spaces).
    body = F.regexp_replace(F.col("body"), r"^\s+|\s+$", "")
    wrapped = body.rlike(JSONP_PATTERN)
    payload = F.when(wrapped, F.regexp_extract(body, JSONP_PATTERN, 1))
    # Read as the only element of an array, a value with anything behind it is not valid.
    values = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), FEED_SCHEMA)
    return feeds.select(
        "feed_file",
        "fetched_at",
        F.regexp_extract("feed_file", r"feeds/(\d+)/", 1).cast("bigint").alias("league_id"),
        wrapped.alias("wrapped"),
        F.when(F.size(values) == 1, F.get(values, 0)["Matchsummary"]).alias("records"),
    )


def quarantined_feeds(feeds: DataFrame) -> DataFrame:
    """Feed files whose body is not a wrapped payload with a record array."""
    p = _parsed(feeds)
    return p.where(~F.col("wrapped") | F.col("records").isNull()).select(
        "feed_file",
        "fetched_at",
        F.when(~F.col("wrapped"), F.lit("not wrapped in a callback")).otherwise(F.lit("invalid JSON payload")).alias(
            "reason"
        ),
    )


def schedule_records(feeds: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every record of every valid feed, normalised, with its fetch time."""
    p = _parsed(feeds).where(F.col("wrapped") & F.col("records").isNotNull())
    recs = p.select("league_id", "feed_file", "fetched_at", F.posexplode("records").alias("pos", "r"))
    match_date = parse_loose_date(F.col("r.MatchDate"))
    order_digits = F.regexp_extract(F.col("r.MatchOrder"), r"(\d+)", 1)
    rows = recs.select(
        "league_id",
        "feed_file",
        "fetched_at",
        "pos",
        F.regexp_replace(F.trim(F.col("r.MatchID")), r"\.0+$", "").alias("match_id"),
        match_date.alias("match_date"),
        F.year(match_date).cast("int").alias("season"),
        F.lower(F.trim(F.col("r.MatchStatus"))).alias("match_status"),
        F.col("r.FirstBattingTeamName").alias("team_a"),
        F.col("r.SecondBattingTeamName").alias("team_b"),
        F.col("r.GroundName").alias("venue"),
        F.when(F.col("r.city") != "", F.col("r.city")).alias("city"),
        F.when(order_digits != "", order_digits.cast("double")).alias("match_number"),
    )
    return canonicalize(rows, ["team_a", "team_b", "venue"], aliases)


def current_schedule(records: DataFrame) -> DataFrame:
    """One row per ``(league_id, match_id)``: the record from the latest fetch."""
    latest = records.groupBy("league_id", "match_id").agg(
        F.max_by(
            F.struct(*[c for c in SCHEDULE_COLUMNS if c not in ("league_id", "match_id")]),
            F.struct("fetched_at", "feed_file", "pos"),
        ).alias("r")
    )
    return latest.select("league_id", "match_id", "r.*").select(*SCHEDULE_COLUMNS)


def upcoming_fixtures(schedule: DataFrame, season: int = 2026, as_of: str = "2026-05-10") -> DataFrame:
    """The season's fixtures marked upcoming and dated on or after ``as_of``."""
    return schedule.where(
        (F.col("season") == season)
        & (F.col("match_status") == "upcoming")
        & (F.col("match_date") >= F.to_date(F.lit(as_of)))
    ).select("league_id", "match_id", "match_date", "season", "team_a", "team_b", "venue", "city", "match_number")


def write_schedule(schedule: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write the schedule table (partitioned by league) and the quarantined feed list to a new folder."""
    schedule.write.partitionBy("league_id").parquet(f"{out_dir.rstrip('/')}/schedule")
    quarantine.write.parquet(f"{out_dir.rstrip('/')}/quarantine")
