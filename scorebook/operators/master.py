"""One trusted record per match out of documents, info files and the schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.scorecards import UNKNOWN_VENUE, canonicalize

MATCH_KEY = ["league_id", "match_id"]
#: Most trusted first.
SOURCES = ("documents", "info", "schedule")
FIELDS = ("date", "teams", "venue", "city", "toss_winner", "toss_decision", "winner")


def _fields(rows: DataFrame, source: str, date: str, sides: tuple[str, str]) -> DataFrame:
    """A row for each field that has a value: null, empty texts, unknown venues and half a pair of teams are none."""
    given = F.when((F.length(sides[0]) > 0) & (F.length(sides[1]) > 0), F.array_join(F.array_sort(F.array(*sides)), " v "))

    def value(field: str) -> Column:
        if field == "date":
            return F.col(date).cast("string")
        return given if field == "teams" else F.col(field) if field in rows.columns else F.lit(None).cast("string")

    values = F.array(*[F.struct(F.lit(f).alias("field"), value(f).alias("value")) for f in FIELDS])
    rows = rows.select(F.col("league_id").cast("bigint").alias("league_id"), "match_id", F.inline(values))
    return rows.where((F.length("value") > 0) & (F.col("value") != UNKNOWN_VENUE)).withColumn("trust", F.lit(SOURCES.index(source)))


def latest_info(info: DataFrame, files: DataFrame, aliases: DataFrame) -> DataFrame:
    """One info file per match, the one landed last and then the smallest name, with canonical names."""
    dated = info.join(files.select("file_name", "landed_at"), "file_name")
    order = F.struct(-F.unix_micros(F.col("landed_at").cast("timestamp")), F.col("file_name"))
    columns = [c for c in info.columns if c != "match_id"]
    latest = dated.groupBy("match_id").agg(F.min_by(F.struct(*columns), order).alias("r")).select("match_id", "r.*")
    return canonicalize(latest, ["team1", "team2", "venue", "toss_winner", "winner"], aliases)


def match_master(headers: DataFrame, info: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per match and field: the most trusted source's value, and whether the sources disagree.

    Info files carry no league: one of them joins every match with its id, or
    forms a match without a league if there is none.  The sources are stacked and
    reduced by one grouping instead of being joined field by field.
    """
    matches = headers.select(*MATCH_KEY).union(schedule.select(*MATCH_KEY)).distinct()
    stacked = (
        _fields(headers, "documents", "date", ("team_a", "team_b"))
        .union(_fields(info.join(matches, "match_id", "left"), "info", "match_date", ("team1", "team2")))
        .union(_fields(schedule, "schedule", "match_date", ("team_a", "team_b")))
    )
    merged = stacked.groupBy(*MATCH_KEY, "field").agg(
        F.min_by("value", "trust").alias("value"), F.min("trust").alias("trust"), F.count("*").cast("int").alias("sources"),
        (F.min("value") != F.max("value")).alias("conflict"))
    source = F.element_at(F.array(*map(F.lit, SOURCES)), F.col("trust") + 1)
    return merged.select(*MATCH_KEY, "field", "value", source.alias("source"), "sources", "conflict")


def one_row_per_match(master: DataFrame) -> DataFrame:
    """The merged values with a column for each field."""
    return master.groupBy(*MATCH_KEY).pivot("field", list(FIELDS)).agg(F.first("value"))
