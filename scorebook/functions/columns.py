"""Scalar column expressions used across scorecards, features and models.

Everything here builds JVM-side expressions, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wicket kinds for which the bowler is credited (run outs are not).
BOWLER_CREDITED_KINDS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")

# Phase boundaries by 0-based over: powerplay before over 6, middle before over 15.
POWERPLAY_OVERS = 6
MIDDLE_OVERS = 15


def match_id_from_file(col: str | Column) -> Column:
    """The match id is the file name without its trailing ``.json``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\.json$", "")


def phase(over: Column) -> Column:
    return (
        F.when(over < POWERPLAY_OVERS, F.lit("pp"))
        .when(over < MIDDLE_OVERS, F.lit("mid"))
        .otherwise(F.lit("death"))
    )


def overs_notation(balls: Column) -> Column:
    """Cricket overs notation: 3.4 is three overs and four balls (never summed)."""
    return (F.floor(balls / 6) + F.pmod(balls, F.lit(6)) / 10.0).cast("double")


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def clamp_scaled(x: Column, scale: float, cap: float = 2.0) -> Column:
    """N(x, s) = min(max(x / s, 0), cap)."""
    return F.least(F.greatest(x / F.lit(scale), F.lit(0.0)), F.lit(cap))


def clamp_inverse(x: Column, scale: float, cap: float = 2.0) -> Column:
    """I(x, s) = min(max((s - x) / s, 0), cap)."""
    return F.least(F.greatest((F.lit(scale) - x) / F.lit(scale), F.lit(0.0)), F.lit(cap))


def elo_expectation(diff: Column) -> Column:
    """E(d) = 1 / (1 + 10^(-d/400))."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -diff / F.lit(400.0)))


def lookup_id(people: Column, name: Column) -> Column:
    """The id paired with ``name`` in a registry list, falling back to the name."""
    hit = F.get(F.filter(people, lambda p: p["name"] == name), 0)["id"]
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(hit, name))


def parse_loose_date(s: Column) -> Column:
    """A date written with '-' or '/' separators; null when unparsable."""
    return F.try_to_date(F.regexp_replace(F.trim(s), "/", "-"), "yyyy-MM-dd")


def registry_map(people: Column) -> Column:
    """A name -> id map of a registry list, keeping each name's first id and dropping null names.

    Built once per document or innings, so resolving each delivery's names is
    a hash lookup instead of a scan of the whole registry.
    """
    named = F.filter(people, lambda p: p["name"].isNotNull())
    names = F.transform(named, lambda p: p["name"])
    first = F.filter(named, lambda p, i: F.array_position(names, p["name"]) == i + 1)
    return F.map_from_entries(F.transform(first, lambda p: F.struct(p["name"], p["id"])))


def lookup_id_in(registry: Column, name: Column) -> Column:
    """The id of ``name`` in a :func:`registry_map`, falling back to the name."""
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.element_at(registry, name), name))
