"""Player careers, batting and bowling form, expected batting order and bowling group.

Player state is sparse: "the last five innings" are the last five innings the
player batted (or bowled), not the last five appearances.  So each history is
windowed on its own rows first (post-match state including the row), and the
state is then attached to probes -- lineup players of a match or of a
fixture -- with :func:`scorebook.operators.asof.asof_attach`.  Only matches
that enter team history count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.columns import clamp_inverse, clamp_scaled
from scorebook.operators.asof import asof_attach

ORDER = ["date", "match_id"]
LAST = 5

# Defaults for a player without history.
DEFAULT_RUNS = 20.0
DEFAULT_STRIKE_RATE = 110.0
DEFAULT_WICKETS = 0.4
DEFAULT_ECONOMY = 8.8
ABSENT_POSITION = 8
UNKNOWN_POSITION = 7.5
NO_BATTING_PENALTY = 2.0
TOP_BATTERS = 7
TOP_BOWLERS = 6


def _match_context(history_matches: DataFrame) -> DataFrame:
    return history_matches.select("league_id", "match_id", "date", "season", "venue", "team_a", "team_b")


def _opposite(team: Column) -> Column:
    return F.when(team == F.col("team_a"), F.col("team_b")).otherwise(F.col("team_a"))


def career_events(history_matches: DataFrame, lineups: DataFrame, batting_cards: DataFrame,
                  bowling_cards: DataFrame, batting_order: DataFrame) -> DataFrame:
    """Per (league, player, match) of a history match: appeared, batted (with position), bowled.

    Each row carries running totals including the match: ``apps``, ``bats``,
    ``bowls``, ``pos_sum``.
    """
    ctx = _match_context(history_matches)
    apps = lineups.join(ctx.select("league_id", "match_id"), ["league_id", "match_id"], "left_semi").select(
        "league_id", "match_id", "player_id", F.lit(1).alias("app"), F.lit(0).alias("bat"),
        F.lit(0).alias("pos"), F.lit(0).alias("bowl"),
    )
    bats = (
        batting_cards.select("league_id", "match_id", "batting_team", "player_id")
        .join(batting_order, ["league_id", "match_id", "batting_team", "player_id"], "left")
        .join(ctx.select("league_id", "match_id"), ["league_id", "match_id"], "left_semi")
        .select("league_id", "match_id", "player_id", F.lit(0).alias("app"), F.lit(1).alias("bat"),
                F.coalesce(F.col("position"), F.lit(ABSENT_POSITION)).alias("pos"), F.lit(0).alias("bowl"))
    )
    bowls = bowling_cards.join(ctx.select("league_id", "match_id"), ["league_id", "match_id"], "left_semi").select(
        "league_id", "match_id", "player_id", F.lit(0).alias("app"), F.lit(0).alias("bat"),
        F.lit(0).alias("pos"), F.lit(1).alias("bowl"),
    )
    ev = (
        apps.unionByName(bats).unionByName(bowls)
        .where(F.col("player_id").isNotNull())
        .groupBy("league_id", "match_id", "player_id")
        .agg(
            F.max("app").alias("app"), F.sum("bat").alias("bat"), F.sum("pos").alias("pos"), F.sum("bowl").alias("bowl")
        )
        .join(ctx.select("league_id", "match_id", "date", "venue"), ["league_id", "match_id"])
    )
    w = Window.partitionBy("league_id", "player_id").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    return ev.select(
        "league_id", "match_id", "player_id", "date", "venue", "app", "bat", "bowl", "pos",
        F.sum("app").over(w).cast("bigint").alias("apps"),
        F.sum("bat").over(w).cast("bigint").alias("bats"),
        F.sum("bowl").over(w).cast("bigint").alias("bowls"),
        F.sum("pos").over(w).cast("bigint").alias("pos_sum"),
    )


def player_history(events: DataFrame) -> DataFrame:
    """Career counts before each match for every lineup player of a history match."""
    prior_bats = F.col("bats") - F.col("bat")
    return events.where(F.col("app") == 1).select(
        "league_id", "match_id", "player_id",
        (F.col("apps") - F.col("app")).alias("appearances"),
        prior_bats.alias("batting_innings"),
        (F.col("bowls") - F.col("bowl")).alias("bowling_innings"),
        F.when(prior_bats > 0, (F.col("pos_sum") - F.col("pos")) / prior_bats).cast("double").alias("mean_position"),
    )


def batting_states(history_matches: DataFrame, batting_cards: DataFrame) -> DataFrame:
    """Each batting innings with rolling last-5 means overall, at the venue and against the opponent."""
    ctx = _match_context(history_matches)
    rows = batting_cards.join(ctx, ["league_id", "match_id"]).select(
        "league_id", "match_id", "player_id", "date", "venue",
        _opposite(F.col("batting_team")).alias("opponent"), "runs", "balls",
    )
    sr = F.when(F.col("balls") > 0, F.col("runs") * 100.0 / F.col("balls"))

    def last5(*extra: str) -> Window:
        return Window.partitionBy("league_id", "player_id", *extra).orderBy(*ORDER).rowsBetween(-(LAST - 1), 0)

    return rows.select(
        "league_id", "match_id", "player_id", "date", "venue", "opponent",
        F.avg("runs").over(last5()).alias("r"),
        F.avg(sr).over(last5()).alias("sr"),
        F.avg("runs").over(last5("venue")).alias("v"),
        F.avg("runs").over(last5("opponent")).alias("o"),
    )


def bowling_states(history_matches: DataFrame, bowling_cards: DataFrame) -> DataFrame:
    """Each bowling spell with rolling last-5 wickets and economy overall, at the venue, by opponent.

    A spell's opponent is the side opposite the innings' batting team, which
    is the bowler's own side; so the opponent view matches only when a bowler
    meets a former team.
    """
    ctx = _match_context(history_matches)
    rows = bowling_cards.join(ctx, ["league_id", "match_id"]).select(
        "league_id", "match_id", "player_id", "date", "venue",
        _opposite(F.col("batting_team")).alias("opponent"), "wickets", "balls", "economy",
    )
    econ = F.when(F.col("balls") > 0, F.col("economy"))

    def last5(*extra: str) -> Window:
        return Window.partitionBy("league_id", "player_id", *extra).orderBy(*ORDER).rowsBetween(-(LAST - 1), 0)

    return rows.select(
        "league_id", "match_id", "player_id", "date", "venue", "opponent",
        F.avg("wickets").over(last5()).alias("w"),
        F.avg(econ).over(last5()).alias("e"),
        F.avg(econ).over(last5("venue")).alias("ve"),
        F.avg("wickets").over(last5("opponent")).alias("ow"),
    )


def player_form(probes: DataFrame, events: DataFrame, bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Career counts and batting/bowling form of each probe player before the probe.

    ``probes``: league_id, match_id, date, _fx, team, opponent, venue, slot,
    player_id (plus any payload).
    """
    attached = asof_attach(
        probes,
        [
            (events, [([], "_career", ["apps", "bats", "bowls", "pos_sum"])]),
            (bat, [([], "_bat", ["r", "sr"]), (["venue"], "_bat_v", ["v"]), (["opponent"], "_bat_o", ["o"])]),
            (bowl, [([], "_bowl", ["w", "e"]), (["venue"], "_bowl_v", ["ve"]), (["opponent"], "_bowl_o", ["ow"])]),
        ],
        by=["league_id", "player_id"],
    )
    r = F.coalesce(F.col("_bat.r"), F.lit(DEFAULT_RUNS))
    sr = F.coalesce(F.col("_bat.sr"), F.lit(DEFAULT_STRIKE_RATE))
    v = F.coalesce(F.col("_bat_v.v"), r)
    o = F.coalesce(F.col("_bat_o.o"), r)
    w = F.coalesce(F.col("_bowl.w"), F.lit(DEFAULT_WICKETS))
    e = F.coalesce(F.col("_bowl.e"), F.lit(DEFAULT_ECONOMY))
    ve = F.coalesce(F.col("_bowl_v.ve"), e)
    ow = F.coalesce(F.col("_bowl_o.ow"), w)
    bats = F.coalesce(F.col("_career.bats"), F.lit(0)).cast("bigint")
    return attached.select(
        *probes.columns,
        F.coalesce(F.col("_career.apps"), F.lit(0)).cast("bigint").alias("appearances"),
        bats.alias("batting_innings"),
        F.coalesce(F.col("_career.bowls"), F.lit(0)).cast("bigint").alias("bowling_innings"),
        F.when(bats > 0, F.col("_career.pos_sum") / bats).cast("double").alias("mean_position"),
        (0.45 * clamp_scaled(r, 35.0) + 0.35 * clamp_scaled(sr, 145.0) + 0.20 * clamp_scaled(v, 35.0)).alias(
            "batting_form"
        ),
        (0.6 * clamp_scaled(o, 35.0) + 0.4 * clamp_scaled(v, 35.0)).alias("batting_matchup"),
        (0.5 * clamp_scaled(w, 1.5) + 0.3 * clamp_inverse(e, 10.0) + 0.2 * clamp_inverse(ve, 10.0)).alias(
            "bowling_form"
        ),
        (0.6 * clamp_scaled(ow, 1.5) + 0.4 * clamp_inverse(ve, 10.0)).alias("bowling_matchup"),
    )


def match_probes(sides: DataFrame, lineups: DataFrame) -> DataFrame:
    """Lineup players of each given match side, as probes for :func:`player_form`."""
    s = sides.select("league_id", "match_id", "date", "venue", "team_a", "team_b")
    per_side = s.select(
        "league_id", "match_id", "date", "venue",
        F.inline(F.array(
            F.struct(F.col("team_a").alias("team"), F.col("team_b").alias("opponent")),
            F.struct(F.col("team_b").alias("team"), F.col("team_a").alias("opponent")),
        )),
    ).dropDuplicates(["league_id", "match_id", "team"])
    return per_side.join(lineups.select("league_id", "match_id", "team", "slot", "player_id"),
                         ["league_id", "match_id", "team"]).withColumn("_fx", F.lit(0))


def _side_window() -> Window:
    return Window.partitionBy("league_id", "match_id", "team")


def _batter_rank() -> Column:
    """Place in the expected top order: mean past position (7.5 unknown, +2 if never batted), appearances, slot."""
    key = F.coalesce(F.col("mean_position"), F.lit(UNKNOWN_POSITION)) + F.when(
        F.col("batting_innings") == 0, F.lit(NO_BATTING_PENALTY)
    ).otherwise(F.lit(0.0))
    w = _side_window().orderBy(key.asc(), F.col("appearances").desc(), F.col("slot").asc())
    return F.row_number().over(w).cast("int")


def _bowler_rank() -> Column:
    """Place in the expected bowling group: most past bowling innings, then appearances, then slot."""
    w = _side_window().orderBy(F.col("bowling_innings").desc(), F.col("appearances").desc(), F.col("slot").asc())
    return F.row_number().over(w).cast("int")


def top_batters(form: DataFrame, k: int = TOP_BATTERS) -> DataFrame:
    """The first ``k`` of each side's expected top order."""
    return form.withColumn("rank", _batter_rank()).where(F.col("rank") <= k)


def top_bowlers(form: DataFrame, k: int = TOP_BOWLERS) -> DataFrame:
    """The first ``k`` of each side's expected bowling group."""
    return form.withColumn("rank", _bowler_rank()).where(F.col("rank") <= k)


STRENGTH_DEFAULTS = {
    "batting_power": 0.5, "bowling_danger": 0.5, "xi_experience": 0.0, "xi_batting_form": 0.5,
    "xi_bowling_form": 0.5, "xi_batting_vs_opponent": 0.5, "xi_bowling_vs_opponent": 0.5, "known_xi_ratio": 0.0,
}


def strength_for_sides(sides: DataFrame, strength: DataFrame) -> DataFrame:
    """Lineup values for every side, with the empty-lineup defaults where a side has no lineup."""
    key = ["league_id", "match_id", "team"]
    j = sides.select(*key).distinct().join(strength, key, "left")
    return j.select(*key, *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in STRENGTH_DEFAULTS.items()])


def lineup_strength(form: DataFrame) -> DataFrame:
    """Eight lineup values per side from the expected batters and bowlers of its lineup.

    Both rankings and all sums share one grouping by side, so players are shuffled once.
    """
    key = ["league_id", "match_id", "team"]
    ranked = form.select(
        *key, "appearances", "batting_form", "batting_matchup", "bowling_form", "bowling_matchup",
        (_batter_rank() <= TOP_BATTERS).alias("_bats"), (_bowler_rank() <= TOP_BOWLERS).alias("_bowls"))

    def among(who: str, column: str) -> Column:
        return F.when(F.col(who), F.col(column))

    j = ranked.groupBy(*key).agg(
        F.avg(among("_bats", "batting_form")).alias("_bf"), F.avg(among("_bats", "batting_matchup")).alias("_bm"),
        F.sum(among("_bats", "appearances")).alias("_bapps"), F.count_if("_bats").alias("_bn"),
        F.avg(among("_bowls", "bowling_form")).alias("_wf"), F.avg(among("_bowls", "bowling_matchup")).alias("_wm"),
        F.sum(among("_bowls", "appearances")).alias("_wapps"), F.count_if("_bowls").alias("_wn"),
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("appearances") > 0).alias("_known"),
    )
    n_exp = F.coalesce(F.col("_bn"), F.lit(0)) + F.coalesce(F.col("_wn"), F.lit(0))
    apps = F.coalesce(F.col("_bapps"), F.lit(0)) + F.coalesce(F.col("_wapps"), F.lit(0))
    return j.select(
        *key,
        F.coalesce(F.col("_bf"), F.lit(0.5)).alias("batting_power"),
        F.coalesce(F.col("_wf"), F.lit(0.5)).alias("bowling_danger"),
        F.coalesce(F.try_divide(apps.cast("double"), n_exp.cast("double")), F.lit(0.0)).alias("xi_experience"),
        F.coalesce(F.col("_bf"), F.lit(0.5)).alias("xi_batting_form"),
        F.coalesce(F.col("_wf"), F.lit(0.5)).alias("xi_bowling_form"),
        F.coalesce(F.col("_bm"), F.lit(0.5)).alias("xi_batting_vs_opponent"),
        F.coalesce(F.col("_wm"), F.lit(0.5)).alias("xi_bowling_vs_opponent"),
        F.coalesce(F.try_divide(F.col("_known").cast("double"), F.col("_n").cast("double")), F.lit(0.0)).alias(
            "known_xi_ratio"
        ),
    )


# Integer form of 1 + 1/rank for ranks 1..5, scaled by 60 so sums compare exactly.
RECENCY_WEIGHTS_60 = (120, 90, 80, 75, 72)
LINEUP_MEMORY = 5
PROBABLE_XI = 11


def lineup_states(history_matches: DataFrame, lineups: DataFrame) -> DataFrame:
    """Per team and history match: the refs of its last five lineups overall and in the season."""
    s = history_matches.select("league_id", "match_id", "date", "season", "team_a", "team_b")
    per_team = s.select(
        "league_id", "match_id", "date", "season", F.explode(F.array("team_a", "team_b")).alias("team")
    ).join(lineups.select("league_id", "match_id", "team").distinct(), ["league_id", "match_id", "team"], "left_semi")

    def last5(*extra: str) -> Window:
        return Window.partitionBy("league_id", "team", *extra).orderBy(*ORDER).rowsBetween(-(LAST - 1), 0)

    ref = F.struct("date", "match_id")
    return per_team.select(
        "league_id", "team", "match_id", "date", "season",
        F.collect_list(ref).over(last5()).alias("recent"),
        F.collect_list(ref).over(last5("season")).alias("recent_in_season"),
    )


def probable_lineup(fixtures: DataFrame, states: DataFrame, lineups: DataFrame, k: int = PROBABLE_XI) -> DataFrame:
    """The ``k`` most likely players of each fixture side from its five newest earlier lineups.

    Lineups dated strictly before the fixture count; those of the fixture's
    season are preferred when there are any.
    """
    sides = fixtures.select(
        "league_id", "match_id", F.col("match_date").alias("date"), "season",
        F.explode(F.array("team_a", "team_b")).alias("team"),
    ).dropDuplicates(["league_id", "match_id", "team"]).withColumn("_fx", F.lit(-1))
    attached = asof_attach(
        sides,
        [(states, [([], "_all", ["recent"]), (["season"], "_season", ["recent_in_season"])])],
        by=["league_id", "team"],
    )
    chosen = attached.select(
        "league_id", "match_id", "team",
        F.coalesce(F.col("_season.recent_in_season"), F.col("_all.recent")).alias("refs"),
    ).where(F.col("refs").isNotNull())
    ranked = chosen.select(
        "league_id", "match_id", "team",
        F.posexplode(F.reverse(F.col("refs"))).alias("pos", "ref"),
    ).select(
        "league_id", F.col("match_id").alias("fixture_id"), "team",
        (F.col("pos") + 1).alias("recency"), F.col("ref.match_id").alias("match_id"),
    )
    weights = F.element_at(F.array(*[F.lit(x) for x in RECENCY_WEIGHTS_60]), F.col("recency").cast("int"))
    # A lineup that lists a player twice counts once, at the first slot.
    listed = lineups.groupBy("league_id", "match_id", "team", "player_id").agg(F.min("slot").alias("slot"))
    players = ranked.join(listed, ["league_id", "match_id", "team"])
    per_player = players.groupBy("league_id", "fixture_id", "team", "player_id").agg(
        F.sum(weights).alias("_score60"),
        F.min(F.struct("recency", "slot")).alias("_newest"),
    )
    w = Window.partitionBy("league_id", "fixture_id", "team").orderBy(
        F.col("_score60").desc(), F.col("_newest.recency").asc(), F.col("_newest.slot").asc()
    )
    return per_player.select(
        "league_id", F.col("fixture_id").alias("match_id"), "team",
        F.row_number().over(w).cast("int").alias("rank"), "player_id",
        (F.col("_score60") / 60.0).alias("score"),
        F.col("_newest.slot").alias("newest_slot"),
    ).where(F.col("rank") <= k)
