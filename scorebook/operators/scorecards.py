"""From nested match documents to headers, lineups, deliveries and scorecards.

All operators here work per match.  Deliveries, by far the most rows, are summed
within each task before anything is shuffled: groupings use only fixed-width
aggregates, which need no sort, and innings are chosen after they are summed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.columns import (
    BOWLER_CREDITED_KINDS,
    POWERPLAY_OVERS,
    lookup_id,
    lookup_id_in,
    overs_notation,
    parse_loose_date,
    phase,
    ratio_or_zero,
    registry_map,
)

MATCH_KEY = ["league_id", "match_id"]
UNKNOWN_VENUE = "Unknown Venue"


def canonicalize(df: DataFrame, columns: Iterable[str], aliases: DataFrame) -> DataFrame:
    """Replace each listed column by its canonical spelling, exactly and in one hop.

    ``aliases`` holds ``alias, canonical``; names without an alias pass through.
    Each column is one broadcast left join against the (size-checked) alias table.
    """
    for c in columns:
        a = aliases.select(F.col("alias").alias(f"_alias_{c}"), F.col("canonical").alias(f"_canon_{c}"))
        df = (
            df.join(a, F.col(c) == F.col(f"_alias_{c}"), "left")
            .withColumn(c, F.coalesce(F.col(f"_canon_{c}"), F.col(c)))
            .drop(f"_alias_{c}", f"_canon_{c}")
        )
    return df


def raw_headers(store: DataFrame) -> DataFrame:
    """Header fields as written in each document, before canonical names."""
    info = F.col("info")
    match_date = parse_loose_date(F.get(info["dates"], 0))
    return store.select(
        "league_id",
        "match_id",
        match_date.alias("date"),
        F.year(match_date).cast("int").alias("season"),
        F.get(info["teams"], 0).alias("team_a"),
        F.get(info["teams"], 1).alias("team_b"),
        info["venue"].alias("venue"),
        info["city"].alias("city"),
        info["toss"]["winner"].alias("toss_winner"),
        info["toss"]["decision"].alias("toss_decision"),
        info["outcome"]["winner"].alias("winner"),
        info["outcome"]["result"].alias("result"),
        info["event"]["stage"].alias("stage"),
        info["event"]["match_number"].cast("int").alias("match_number"),
        F.get(info["player_of_match"], 0).alias("player_of_match"),
    )


def match_headers(store: DataFrame, aliases: DataFrame) -> DataFrame:
    """One header per match: date, season, canonical teams and venue, toss, winner, result type."""
    h = canonicalize(raw_headers(store), ["team_a", "team_b", "venue", "toss_winner", "winner"], aliases)
    return h.select(
        "league_id",
        "match_id",
        "date",
        "season",
        "team_a",
        "team_b",
        F.coalesce(F.col("venue"), F.lit(UNKNOWN_VENUE)).alias("venue"),
        "city",
        "toss_winner",
        "toss_decision",
        "winner",
        F.when(F.col("result") == "no result", F.lit("no_result"))
        .when(F.col("winner").isNull(), F.lit("tie"))
        .otherwise(F.lit("completed"))
        .alias("result_type"),
        F.coalesce(F.length("stage") > 0, F.lit(False)).alias("is_playoff"),
        "match_number",
        "player_of_match",
    )


def canonical_names(store: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every raw team, winner, toss-winner and venue spelling with its canonical name."""
    h = raw_headers(store)
    named = h.select(
        *MATCH_KEY,
        F.explode(
            F.array(
                F.struct(F.lit("team").alias("role"), F.col("team_a").alias("raw_name")),
                F.struct(F.lit("team").alias("role"), F.col("team_b").alias("raw_name")),
                F.struct(F.lit("winner").alias("role"), F.col("winner").alias("raw_name")),
                F.struct(F.lit("toss_winner").alias("role"), F.col("toss_winner").alias("raw_name")),
                F.struct(F.lit("venue").alias("role"), F.col("venue").alias("raw_name")),
            )
        ).alias("n"),
    ).select(*MATCH_KEY, "n.role", "n.raw_name")
    named = named.where(F.col("raw_name").isNotNull()).dropDuplicates([*MATCH_KEY, "role", "raw_name"])
    named = named.withColumn("canonical", F.col("raw_name"))
    named = canonicalize(named, ["canonical"], aliases)
    return named.withColumn("changed", F.col("canonical") != F.col("raw_name"))


def lineups(store: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per listed player: canonical team, 0-based slot, name as written, registry id."""
    people = F.coalesce(F.col("info.registry.people"), F.array())
    sheets = store.select(*MATCH_KEY, people.alias("people"), F.explode("info.players").alias("sheet"))
    rows = sheets.select(
        *MATCH_KEY,
        "people",
        F.col("sheet.team").alias("team"),
        F.posexplode("sheet.names").alias("slot", "player_name"),
    )
    rows = rows.select(
        *MATCH_KEY,
        "team",
        F.col("slot").cast("int").alias("slot"),
        lookup_id(F.col("people"), F.col("player_name")).alias("player_id"),
        "player_name",
    )
    return canonicalize(rows, ["team"], aliases)


def innings_list(store: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every innings of every document, including innings without deliveries."""
    rows = store.select(*MATCH_KEY, F.posexplode("innings").alias("pos", "inn")).select(
        *MATCH_KEY,
        (F.col("pos") + 1).cast("int").alias("innings_no"),
        F.col("inn.team").alias("batting_team"),
    )
    return canonicalize(rows, ["batting_team"], aliases)


def deliveries(store: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every delivery in document order with resolved ids and classification.

    ``seq`` numbers deliveries within an innings across overs.  Besides the
    published columns, the frame keeps names as written, every wicket entry
    (``out_ids``, ``out_names``, ``out_credited``) and the per-ball labels of
    :func:`classify` so scorecards need no second pass over documents.
    """
    # Each value is computed before the explode that would repeat it for every row.
    people = F.coalesce(F.col("info.registry.people"), F.array())
    inn = store.select(*MATCH_KEY, registry_map(people).alias("people"), "innings").select(
        *MATCH_KEY, "people", F.posexplode("innings").alias("pos", "inn"))
    inn = inn.select(
        *MATCH_KEY,
        "people",
        (F.col("pos") + 1).cast("int").alias("innings_no"),
        F.col("inn.team").alias("batting_team"),
        F.col("inn.overs").alias("overs"),
        F.transform("inn.overs", lambda o: F.size(F.coalesce(o["deliveries"], F.array()))).alias("sizes"),
    )
    innings = [*MATCH_KEY, "people", "innings_no", "batting_team"]
    overs = inn.select(*innings, "sizes", F.posexplode("overs").alias("pos", "o")).select(
        *innings,
        F.coalesce(F.col("o.over"), F.lit(0)).alias("over"),
        F.aggregate(F.slice("sizes", F.lit(1), F.col("pos")), F.lit(0), lambda n, size: n + size).alias("before"),
        F.col("o.deliveries").alias("deliveries"),
    )
    rows = overs.select(*innings, "over", "before", F.posexplode("deliveries").alias("pos", "d"))
    d = F.col("d")
    extras = d["extras"]
    wickets = F.coalesce(d["wickets"], F.array())
    people_c = F.col("people")

    def of_wickets(value: Callable[[Column], Column], kind: str) -> Column:
        # Few deliveries have a wicket; the others skip the slower list functions.
        return F.when(F.size(wickets) > 0, F.transform(wickets, value)).otherwise(F.array().cast(f"array<{kind}>"))

    out = rows.select(
        *MATCH_KEY,
        "innings_no",
        "batting_team",
        F.col("over").cast("int").alias("over"),
        (F.col("before") + F.col("pos") + 1).cast("int").alias("seq"),
        lookup_id_in(people_c, d["batter"]).alias("batter_id"),
        lookup_id_in(people_c, d["non_striker"]).alias("non_striker_id"),
        lookup_id_in(people_c, d["bowler"]).alias("bowler_id"),
        F.coalesce(d["runs"]["batter"], F.lit(0)).cast("int").alias("bat_runs"),
        F.coalesce(d["runs"]["total"], F.lit(0)).cast("int").alias("total_runs"),
        F.coalesce(extras["wides"], F.lit(0)).cast("int").alias("wides"),
        F.coalesce(extras["noballs"], F.lit(0)).cast("int").alias("noballs"),
        F.coalesce(extras["byes"], F.lit(0)).cast("int").alias("byes"),
        F.coalesce(extras["legbyes"], F.lit(0)).cast("int").alias("legbyes"),
        F.size(wickets).cast("int").alias("n_wickets"),
        lookup_id_in(people_c, F.get(wickets, 0)["player_out"]).alias("player_out_id"),
        F.get(wickets, 0)["kind"].alias("wicket_kind"),
        d["batter"].alias("batter_name"),
        d["non_striker"].alias("non_striker_name"),
        d["bowler"].alias("bowler_name"),
        of_wickets(lambda w: lookup_id_in(people_c, w["player_out"]), "string").alias("out_ids"),
        of_wickets(lambda w: w["player_out"], "string").alias("out_names"),
        of_wickets(lambda w: w["kind"].isin(*BOWLER_CREDITED_KINDS), "boolean").alias("out_credited"),
    )
    out = out.withColumn("credited_wickets", F.when(F.col("n_wickets") > 0, F.size(F.filter("out_credited", lambda c: c)))
                         .otherwise(0).cast("int"))
    return classify(canonicalize(out, ["batting_team"], aliases))


def classify(deliv: DataFrame) -> DataFrame:
    """Phase, faced, legal, conceded and dot labels per delivery."""
    legal = (F.col("wides") == 0) & (F.col("noballs") == 0)
    return deliv.withColumns(
        {
            "phase": phase(F.col("over")),
            "faced": F.col("wides") == 0,
            "legal": legal,
            "conceded": F.col("bat_runs") + F.col("wides") + F.col("noballs"),
            "dot": legal & (F.col("total_runs") == 0),
        }
    )


def innings_totals(innings: DataFrame, deliv: DataFrame) -> DataFrame:
    """Per match and batting team, the totals of the team's last innings.

    A later innings by the same team (a super over) replaces the main one; an
    innings without deliveries gives zeros.
    """
    pp = F.col("over") < POWERPLAY_OVERS
    agg = deliv.groupBy(*MATCH_KEY, "innings_no").agg(
        F.sum("total_runs").cast("bigint").alias("runs"),
        F.sum("n_wickets").cast("bigint").alias("wickets"),
        F.count_if("legal").cast("bigint").alias("balls"),
        F.sum(F.when(pp, F.col("total_runs")).otherwise(0)).cast("bigint").alias("powerplay_runs"),
        F.sum(F.when(pp, F.col("n_wickets")).otherwise(0)).cast("bigint").alias("powerplay_wickets"),
    )
    totals = innings.join(agg, [*MATCH_KEY, "innings_no"], "left").fillna(
        0, subset=["runs", "wickets", "balls", "powerplay_runs", "powerplay_wickets"]
    )
    last = Window.partitionBy(*MATCH_KEY, "batting_team").orderBy(F.col("innings_no").desc())
    kept = totals.withColumn("_rank", F.row_number().over(last)).where("_rank = 1").drop("_rank")
    return kept.select(
        *MATCH_KEY,
        "batting_team",
        "innings_no",
        "runs",
        "wickets",
        "balls",
        overs_notation(F.col("balls")).alias("overs"),
        "powerplay_runs",
        "powerplay_wickets",
    )


def kept_innings(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Rows of the innings that innings_totals keeps for each team.

    An innings is in ``totals`` once, so an inner join repeats nothing; a semi join would be
    moved below the sums, where it shuffles every delivery.
    """
    return rows.join(totals.select(*MATCH_KEY, "innings_no"), [*MATCH_KEY, "innings_no"])


def batting_cards(deliv: DataFrame, totals: DataFrame) -> DataFrame:
    """Per match, batting team and player: runs, balls, boundaries, dismissal, runs by phase."""
    key = [*MATCH_KEY, "batting_team"]
    innings = [*MATCH_KEY, "innings_no", "batting_team"]
    figures = ["runs", "balls", "fours", "sixes", "dismissed", "phase_runs_pp", "phase_runs_mid", "phase_runs_death"]
    by_phase = [
        F.sum(F.when(F.col("phase") == p, F.col("bat_runs")).otherwise(0)).alias(f"phase_runs_{p}")
        for p in ("pp", "mid", "death")
    ]
    strikes = deliv.groupBy(*innings, F.col("batter_id").alias("player_id"), F.col("batter_name").alias("player_name")).agg(
        F.sum("bat_runs").alias("runs"),
        F.count_if("faced").alias("balls"),
        F.count_if(F.col("bat_runs") == 4).alias("fours"),
        F.count_if(F.col("bat_runs") == 6).alias("sixes"),
        F.lit(0).alias("dismissed"),
        *by_phase,
    )
    outs = deliv.where("n_wickets > 0").select(*innings, F.explode(F.arrays_zip("out_ids", "out_names")).alias("o")).select(
        *innings,
        F.col("o.out_ids").alias("player_id"),
        F.col("o.out_names").alias("player_name"),
        *[F.lit(int(c == "dismissed")).alias(c) for c in figures],
    )
    rows = kept_innings(strikes.unionByName(outs), totals)
    return rows.groupBy(*key, "player_id").agg(
        F.min("player_name").alias("player_name"),
        *[F.max(c).cast("int").alias(c) if c == "dismissed" else F.sum(c).cast("bigint").alias(c) for c in figures],
    )


def bowling_cards(deliv: DataFrame, totals: DataFrame) -> DataFrame:
    """Per match, batting team and bowler: balls, conceded, credited wickets, dots, phases, rates."""
    key = [*MATCH_KEY, "batting_team"]
    aggs = [
        F.count_if("legal").cast("bigint").alias("balls"),
        F.sum("conceded").cast("bigint").alias("runs_conceded"),
        F.sum("credited_wickets").cast("bigint").alias("wickets"),
        F.count_if("dot").cast("bigint").alias("dot_balls"),
    ]
    for p in ("pp", "mid", "death"):
        aggs.append(F.sum(F.when(F.col("phase") == p, F.col("conceded")).otherwise(0)).cast("bigint").alias(f"phase_runs_{p}"))
    for p in ("pp", "mid", "death"):
        aggs.append(F.count_if((F.col("phase") == p) & F.col("legal")).cast("bigint").alias(f"phase_balls_{p}"))
    # A team keeps one innings, so its bowlers' sums over that innings are their cards.
    spells = deliv.groupBy(*MATCH_KEY, "innings_no", "batting_team", F.col("bowler_id").alias("player_id")).agg(*aggs)
    return kept_innings(spells, totals).drop("innings_no").withColumns(
        {
            "overs": overs_notation(F.col("balls")),
            "economy": ratio_or_zero(F.col("runs_conceded") * 6, F.col("balls")),
            "dot_ball_pct": ratio_or_zero(F.col("dot_balls"), F.col("balls")),
        }
    )


def batting_order(deliv: DataFrame, totals: DataFrame) -> DataFrame:
    """1-based order of first appearance as striker or non-striker (striker first on a ball)."""
    key = [*MATCH_KEY, "batting_team"]
    innings = [*MATCH_KEY, "innings_no", "batting_team"]
    # Even numbers are strikers, odd ones the non-strikers of the same ball.
    seen = deliv.select(
        *innings, "seq", F.posexplode(F.array("batter_id", "non_striker_id")).alias("end", "player_id")
    ).where(F.col("player_id").isNotNull())
    first = seen.groupBy(*innings, "player_id").agg(F.min(2 * F.col("seq") + F.col("end")).alias("first"))
    w = Window.partitionBy(*key).orderBy("first")
    return kept_innings(first, totals).select(*key, "player_id", F.row_number().over(w).cast("int").alias("position"))


def match_sides(headers: DataFrame, totals: DataFrame) -> DataFrame:
    """Headers with both sides' kept-innings figures attached (null when a side did not bat)."""
    out = headers
    for side in ("a", "b"):
        t = totals.select(
            F.col("league_id").alias("_lg"),
            F.col("match_id").alias("_mid"),
            F.col("batting_team").alias("_bt"),
            F.col("innings_no").alias(f"team_{side}_innings_no"),
            F.col("runs").alias(f"team_{side}_runs"),
            F.col("wickets").alias(f"team_{side}_wickets"),
            F.col("balls").alias(f"team_{side}_balls"),
            F.col("powerplay_runs").alias(f"team_{side}_powerplay_runs"),
            F.col("powerplay_wickets").alias(f"team_{side}_powerplay_wickets"),
        )
        cond = (
            (F.col("league_id") == F.col("_lg"))
            & (F.col("match_id") == F.col("_mid"))
            & (F.col(f"team_{side}") == F.col("_bt"))
        )
        out = out.join(t, cond, "left").drop("_lg", "_mid", "_bt")
    return out


MATCH_TABLE_COLUMNS = [
    "league_id", "match_id", "date", "season", "venue", "city", "team_a", "team_b", "winner",
    "result_type", "toss_winner", "toss_decision", "is_playoff",
    "team_a_runs", "team_a_wickets", "team_b_runs", "team_b_wickets",
]


def match_table(sides: DataFrame) -> DataFrame:
    """One flat row per match: header fields plus each side's runs and wickets."""
    return sides.select(*MATCH_TABLE_COLUMNS)
