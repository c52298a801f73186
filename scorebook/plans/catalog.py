"""Named jobs over a folder of landed tables.

Each job takes ``(spark, root)`` -- ``root`` holding ``match_docs.parquet``
and the other tables -- and returns a DataFrame.  Jobs share intermediate
tables through :func:`scorebook.plans.context.build_for`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.operators import history, scorecards, standings
from scorebook.plans.context import build_for
from scorebook.sources import match_store

# ---------------------------------------------------------------- store and scorecards


def ingest_match_docs(spark: SparkSession, root: str) -> DataFrame:
    """One current document per match with its landing time, date, size and copy count."""
    return match_store.document_summary(build_for(spark, root).written_store)


def match_headers(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).headers


def canonical_names(spark: SparkSession, root: str) -> DataFrame:
    b = build_for(spark, root)
    return scorecards.canonical_names(b.store, b.aliases)


def lineups(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).lineups


DELIVERY_COLUMNS = [
    "league_id", "match_id", "innings_no", "batting_team", "over", "seq", "batter_id", "non_striker_id",
    "bowler_id", "bat_runs", "total_runs", "wides", "noballs", "byes", "legbyes", "n_wickets",
    "player_out_id", "wicket_kind",
]


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).deliveries.select(*DELIVERY_COLUMNS)


def classify_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).deliveries.select(
        "league_id", "match_id", "innings_no", "seq", "phase", "faced", "legal", "conceded", "dot", "credited_wickets"
    )


def innings_totals(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).innings_totals


def batting_cards(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).batting_cards


def bowling_cards(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).bowling_cards


def batting_order(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).batting_order


def match_table(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).match_table


# ---------------------------------------------------------------- team history and form


def team_history(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).team_history


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    return history.recent_form(build_for(spark, root).team_history)


def season_form(spark: SparkSession, root: str) -> DataFrame:
    return history.season_form(build_for(spark, root).team_history)


def historical_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return history.historical_win_rates(build_for(spark, root).team_history)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return history.head_to_head(build_for(spark, root).team_history)


def streaks(spark: SparkSession, root: str) -> DataFrame:
    return history.streaks(build_for(spark, root).team_history)


def rest_days(spark: SparkSession, root: str) -> DataFrame:
    return history.rest_days(build_for(spark, root).team_history)


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).home


def venue_priors(spark: SparkSession, root: str) -> DataFrame:
    b = build_for(spark, root)
    return history.venue_priors(b.match_table.select("league_id", "match_id", "venue"), b.venue_profiles)


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).elo


def points_table(spark: SparkSession, root: str, season: int = standings.CURRENT_SEASON) -> DataFrame:
    return standings.points_table(build_for(spark, root).match_table, season)


def run_rate_table(spark: SparkSession, root: str, season: int = standings.CURRENT_SEASON) -> DataFrame:
    return standings.run_rate_table(build_for(spark, root).team_history, season)


# ---------------------------------------------------------------- feeds and info files


def ingest_schedule_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Current fixture row per match from the saved feeds; writes the schedule and the refused feeds."""
    from scorebook.session import new_output_dir
    from scorebook.sources import schedule

    b = build_for(spark, root)
    schedule.write_schedule(b.schedule, schedule.quarantined_feeds(b.table("schedule_feed")), new_output_dir(spark, "feeds"))
    return b.schedule


def upcoming_fixtures(spark: SparkSession, root: str, season: int = 2026, as_of: str = "2026-05-10") -> DataFrame:
    from scorebook.sources import schedule

    return schedule.upcoming_fixtures(build_for(spark, root).schedule, season, as_of)


def ingest_info_csv(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.sources import info_files

    return info_files.match_info(build_for(spark, root).table("info_csv"))


# ---------------------------------------------------------------- data quality


def season_quality(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import quality

    b = build_for(spark, root)
    return quality.season_quality(b.match_docs, b.aliases)


def missingness(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import quality

    return quality.missingness(build_for(spark, root).match_table)


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import quality

    b = build_for(spark, root)
    return quality.quality_summary(b.match_docs, b.match_table)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import quality

    return quality.late_arrivals(build_for(spark, root).store)


def schedule_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import quality

    b = build_for(spark, root)
    return quality.schedule_reconciliation(b.schedule, b.headers)


# ---------------------------------------------------------------- players


def _side_key(df: DataFrame, *extra: str) -> DataFrame:
    return df.dropDuplicates(["league_id", "match_id", "team", *extra])


def player_history(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import players

    return players.player_history(build_for(spark, root).career)


def batting_form(spark: SparkSession, root: str) -> DataFrame:
    f = build_for(spark, root).history_player_form
    return _side_key(f.select("league_id", "match_id", "team", "player_id", "batting_form", "batting_matchup"),
                     "player_id")


def bowling_form(spark: SparkSession, root: str) -> DataFrame:
    f = build_for(spark, root).history_player_form
    return _side_key(f.select("league_id", "match_id", "team", "player_id", "bowling_form", "bowling_matchup"),
                     "player_id")


def top_batters(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import players

    return players.top_batters(build_for(spark, root).history_player_form).select(
        "league_id", "match_id", "team", "rank", "player_id")


def top_bowlers(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import players

    return players.top_bowlers(build_for(spark, root).history_player_form).select(
        "league_id", "match_id", "team", "rank", "player_id")


def lineup_strength(spark: SparkSession, root: str) -> DataFrame:
    """Eight lineup values for both sides of every team-history match (defaults without a lineup)."""
    from scorebook.operators import players

    b = build_for(spark, root)
    return players.strength_for_sides(b.team_history, b.strength)


def probable_lineup(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).probable_lineups.select("league_id", "match_id", "team", "rank", "player_id", "score")


# ---------------------------------------------------------------- feature rows


def team_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).snapshots


def matchup_features(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).matchup_features


def training_set(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).training_set


def fixture_features(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).fixture_features


# ---------------------------------------------------------------- model preparation

ROW_KEY = ["league_id", "match_id", "team_a"]


def feature_audit(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import modeling

    return modeling.feature_audit(build_for(spark, root).feature_registry)


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import modeling

    return modeling.interaction_features(build_for(spark, root).training_set).select(
        *ROW_KEY, *modeling.INTERACTION_COLUMNS)


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).split.select(*ROW_KEY, "season", "role")


def recency_weights(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import modeling

    train = build_for(spark, root).split.where(F.col("role") == "train")
    return modeling.recency_weights(train).select(*ROW_KEY, "season", "weight")


def impute_standardize(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import modeling

    b = build_for(spark, root)
    cols = modeling.numeric_feature_columns(b.training_set)
    stats = modeling.scaling_stats(b.split.where(F.col("role") == "train"), cols)
    return modeling.impute_standardize_long(b.training_set, stats, cols)


# ---------------------------------------------------------------- evaluation


def baseline_predictions(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).baselines


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import evaluation

    return evaluation.classification_metrics(build_for(spark, root).baselines)


def probability_metrics(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import evaluation

    return evaluation.probability_metrics(build_for(spark, root).baselines)


def calibration_error(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import evaluation

    return evaluation.calibration_error(build_for(spark, root).baselines)


def fixture_accuracy(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import evaluation

    return evaluation.fixture_accuracy(build_for(spark, root).baselines)


def candidate_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import evaluation

    metrics = evaluation.season_metrics(build_for(spark, root).baselines)
    return evaluation.candidate_leaderboard(metrics)


def confidence_tiers(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import evaluation

    return evaluation.confidence_tiers(build_for(spark, root).baselines)


# ---------------------------------------------------------------- models


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Every position of every feature row's vector; null in a league without training rows."""
    from scorebook.operators import models

    b = build_for(spark, root)
    enc = b.encoding
    trained = enc.stats.select("league_id").distinct().withColumn("trained", F.lit(True))
    # Vectors are as wide as the widest league needs; a league's own positions have no gaps.
    w = Window.partitionBy("league_id").orderBy("position")
    names = models.position_names(enc, b.training_set.select("league_id").distinct()).where(F.col("name") != "intercept")
    names = names.withColumn("own", F.row_number().over(w) - 1).join(trained, "league_id", "left")
    long = b.encoded.select(*ROW_KEY, F.posexplode("x").alias("position", "value"))
    return long.join(names, ["league_id", "position"]).select(
        *ROW_KEY, F.col("own").cast("int").alias("position"), "name", F.when(F.col("trained"), F.col("value")).alias("value"))


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import models

    b = build_for(spark, root)
    return models.predict(b.logistic_model, b.encoded).select(*ROW_KEY, "p")


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """One forest for each league, scoring every feature row."""
    from scorebook.operators import trees

    b = build_for(spark, root)
    return trees.predict_trees(b.forest_model, b.encoded, "forest").select(*ROW_KEY, "p")


def fit_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees for each league, scoring every feature row."""
    from scorebook.operators import models, trees

    b = build_for(spark, root)
    x = models.encode(b.training_set, b.live_encoding)
    return trees.predict_trees(b.explainer_model, x, "boosted").select(*ROW_KEY, "p")


# ---------------------------------------------------------------- projection


def scenario_standings(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).scenarios


def playoff_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return build_for(spark, root).champions


def title_odds(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Top-four and title chances from simulated runs.

    A league of under four teams has no playoffs.  With ``strict`` it is an
    error that names the leagues; otherwise they are written to the table
    ``refused_leagues`` beside the result.
    """
    from scorebook.operators import projection
    from scorebook.session import new_output_dir, publish

    b = build_for(spark, root)
    refused = publish(projection.small_leagues(b.standings), new_output_dir(spark, "refused_leagues"))
    if strict and (leagues := sorted(r.league_id for r in refused.collect())):
        raise ValueError(f"leagues with under four teams: {leagues}")
    eligible = b.scenarios.join(refused, "league_id", "left_anti")
    return projection.title_odds(eligible, b.champions)


# ---------------------------------------------------------------- forecasts


def train_and_validate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the train window, score the validation season, refit live models and save them all."""
    from scorebook.operators import models
    from scorebook.session import new_output_dir, publish

    b = build_for(spark, root)
    out = out_dir or new_output_dir(spark, "models")
    valid = b.encoded.where(F.col("season") == 2025)
    pred = models.predict(b.logistic_model, valid).select(
        *ROW_KEY, "team_b", "season", "label", "p",
        (F.col("p") >= 0.5).cast("int").alias("predicted_label"))
    ranges = b.split.groupBy("league_id", "role").agg(F.min("season").alias("first_season"),
                                                      F.max("season").alias("last_season"))
    manifest = {
        "numeric_features": b.numeric_features,
        "categorical_features": ["venue", "team_a", "team_b"],
        "primary": {"model": "logistic", "penalty": "l1", "C": 0.1, "role": "train"},
        "live": {"model": "logistic", "penalty": "l1", "C": 0.1, "role": "live"},
        "explainer": {"model": "boosted", "rounds": 180, "depth": 4, "rate": 0.05, "sample": 0.9, "role": "live"},
        "training_seasons": {  # one entry for each league and role
            f"{r.league_id}/{r.role}": [r.first_season, r.last_season] for r in ranges.collect()},
    }
    models.save_models(out, {"live_logistic": b.live_logistic_model, "primary_logistic": b.logistic_model}, manifest)
    publish(b.explainer_model, f"{out}/explainer")
    return publish(pred, f"{out}/validation_predictions")


def score_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Live-model win probabilities, predicted winner, confidence and tier per upcoming fixture."""
    from scorebook.operators.evaluation import confidence_tier
    from scorebook.session import new_output_dir, publish

    b = build_for(spark, root)
    p = b.fixture_predictions
    conf = F.greatest(F.col("p"), 1 - F.col("p"))
    scored = p.select(
        "league_id", "match_id", "date", "team_a", "team_b", "venue",
        F.col("p").alias("p_a"), (1 - F.col("p")).alias("p_b"),
        F.when(F.col("p") >= 0.5, F.col("team_a")).otherwise(F.col("team_b")).alias("predicted_winner"),
        conf.alias("confidence"), confidence_tier(conf).alias("tier"),
    )
    return publish(scored, new_output_dir(spark, "fixture_predictions"))


def save_live_models(spark: SparkSession, root: str, out_dir: str | None = None) -> str:
    """Fit each league's live model, save it with its encoding and training seasons, and return the folder."""
    from scorebook.operators import models
    from scorebook.session import new_output_dir

    b = build_for(spark, root)
    out = out_dir or new_output_dir(spark, "live_models")
    models.save_scorer(out, b.live_logistic_model, b.live_encoding, b.live_seasons, {"model": "logistic", "penalty": "l1", "C": 0.1})
    return out


def score_with_saved_models(spark: SparkSession, root: str, models_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the upcoming fixtures of ``root`` with models from :func:`save_live_models`, training nothing.

    Leagues without a model get 0.5 and no training seasons.
    """
    from scorebook.operators import models
    from scorebook.session import new_output_dir, publish

    p = models.Scorer.load(spark, models_dir).score(build_for(spark, root).fixture_features)
    scored = p.select("league_id", "match_id", "date", "team_a", "team_b", F.col("p").alias("p_a"),
                      F.when(F.col("p") >= 0.5, F.col("team_a")).otherwise(F.col("team_b")).alias("predicted_winner"),
                      F.col("first_season").alias("train_start_season"), F.col("last_season").alias("train_end_season"))
    return publish(scored, out_dir or new_output_dir(spark, "fixture_predictions"))


def score_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Save the live models, then forecast the upcoming fixtures from what was saved."""
    return score_with_saved_models(spark, root, save_live_models(spark, root))


def linear_contributions(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import explain, models

    b = build_for(spark, root)
    enc = b.live_encoding
    x = models.encode(b.fixture_features, enc)
    coef = models.block_coefficients(b.live_logistic_model, enc.width).select(
        F.col("_block").cast("bigint").alias("league_id"), "position", "coefficient")
    return explain.linear_contributions(x, coef, models.position_names(enc))


# ---------------------------------------------------------------- backtests


def benchmark_walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """Per league, candidate and holdout season from 2016: models trained on the preceding seasons
    and one-feature baselines, with accuracy, AUC, Brier, log loss and fixture accuracy."""
    return build_for(spark, root).walk_forward


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    from scorebook.operators import evaluation

    return evaluation.candidate_leaderboard(build_for(spark, root).walk_forward, candidate="candidate")


def quality_gate(spark: SparkSession, root: str, target: float = 0.97) -> DataFrame:
    from scorebook.operators import backtest, evaluation

    b = build_for(spark, root)
    board = evaluation.candidate_leaderboard(b.walk_forward, candidate="candidate")
    return backtest.quality_gate(b.walk_forward, board, "logistic_l1_prematch", 2025, target)


def grid_search(spark: SparkSession, root: str, holdout: int = 2025, feature_set: str = "toss_confirmed_xi") -> DataFrame:
    """Configurations over training windows of 2 to 6 seasons, ranked by holdout accuracy per league.

    Features are the chosen set's numeric columns plus the interaction columns.
    """
    from scorebook.operators import backtest, modeling

    b = build_for(spark, root)
    feats = modeling.interaction_features(b.training_set)
    cols = tuple(b.feature_set_columns(feature_set)) + tuple(modeling.INTERACTION_COLUMNS)
    C = backtest.Candidate
    grid = [
        C("logistic_l1_c0.1", "logistic", 0, cols, "l1", 0.1),
        C("logistic_l1_c0.05", "logistic", 0, cols, "l1", 0.05),
        C("logistic_l1_c0.2", "logistic", 0, cols, "l1", 0.2),
        C("logistic_l2_c0.5", "logistic", 0, cols, "l2", 0.5),
        C("forest_300_d4_l8", "forest", 0, cols, params={"trees": 300, "depth": 4, "min_leaf": 8}),
        C("forest_500_d3_l12", "forest", 0, cols, params={"trees": 500, "depth": 3, "min_leaf": 12}),
        C("extra_forest_400_d3_l10", "forest", 0, cols,
          params={"trees": 400, "depth": 3, "min_leaf": 10, "bootstrap": False}),
        C("boosted_150_d2_r0.03", "boosted", 0, cols,
          params={"rounds": 150, "depth": 2, "rate": 0.03, "sample": 0.8, "min_leaf": 10}),
        C("boosted_200_d3_r0.03", "boosted", 0, cols,
          params={"rounds": 200, "depth": 3, "rate": 0.03, "min_leaf": 15}),
    ]
    return backtest.grid_search(feats, grid, holdout, windows=range(2, 7))


# ---------------------------------------------------------------- matchups and whole runs

# Venue of the season's final: the fixed fallback ground for a team without a listed home ground.
FINAL_VENUE = "Narendra Modi Stadium"
# Day on which the matchup matrix builds its feature rows: the first playoff day.
PLAYOFF_DATE = "2026-05-26"


def matchup_matrix(spark: SparkSession, root: str, season: int = standings.CURRENT_SEASON,
                   on: str = PLAYOFF_DATE, final_venue: str = FINAL_VENUE) -> DataFrame:
    """Live-model probability that ``team_a`` beats ``team_b`` at ``team_a``'s first home ground.

    Every ordered pair of a league's standings teams becomes a one-off
    fixture on ``on``; its probable lineups and feature row are built as for
    any fixture and scored by the live model.  Pairs without a feature row
    get 0.5.  Pairs are an equi-join on league, so the work per league grows
    with its number of teams squared, a small fixed number.
    """
    from scorebook.operators import models, players

    b = build_for(spark, root)
    teams = standings.points_table(b.match_table, season).select("league_id", "team")
    home = b.home_grounds.groupBy("team").agg(F.min("venue").alias("home"))
    a = teams.join(home, "team", "left").select(
        "league_id", F.col("team").alias("team_a"), F.coalesce("home", F.lit(final_venue)).alias("venue"))
    pairs = a.join(teams.withColumnRenamed("team", "team_b"), "league_id").where(F.col("team_a") != F.col("team_b"))
    fx = pairs.select(
        "league_id", F.concat_ws("|", F.lit("matrix"), "team_a", "team_b").alias("match_id"),
        F.to_date(F.lit(on)).alias("match_date"), F.lit(season).alias("season"), "team_a", "team_b", "venue",
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("double").alias("match_number"))
    probable = players.probable_lineup(fx, b.lineup_states, b.lineups)
    rows = b.fixture_rows(fx, probable)
    scored = models.predict(b.live_logistic_model, models.encode(rows, b.live_encoding)).select(
        "league_id", "match_id", "p")
    return fx.join(scored, ["league_id", "match_id"], "left").select(
        F.col("league_id").cast("bigint").alias("league_id"), "team_a", "team_b", "venue",
        F.coalesce(F.col("p"), F.lit(0.5)).alias("p"))


def validation_predictions(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    """Primary-model probabilities for the validation season's feature rows."""
    from scorebook.operators import models

    b = build_for(spark, root)
    valid = b.encoded.where(F.col("season") == season)
    return models.predict(b.logistic_model, valid).select(*ROW_KEY, "team_b", "season", "label", "p")


def build_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Documents to published tables: the mirrored training feature table, the match table
    and the data-quality reports, each partitioned by league.  Returns one summary row per league."""
    from scorebook.operators import quality
    from scorebook.session import new_output_dir, publish

    b = build_for(spark, root)
    out = out_dir or new_output_dir(spark, "dataset")
    features = publish(b.training_set, f"{out}/training_set", ["league_id"])
    table = publish(b.match_table, f"{out}/match_table", ["league_id"])
    summary = publish(quality.quality_summary(b.match_docs, b.match_table), f"{out}/quality_summary")
    missing = publish(quality.missingness(b.match_table), f"{out}/missingness")
    feature_cols = [c for c in features.columns if c not in ("league_id",)]
    per_league = features.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_distinct("match_id").alias("labelled_matches"),
        F.sum(sum((F.col(c).isNull().cast("int") for c in feature_cols), F.lit(0))).alias("missing_feature_values"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
    )
    matches = table.groupBy("league_id").agg(F.count(F.lit(1)).alias("matches"))
    worst = missing.groupBy("league_id").agg(F.max("missing_rate").alias("max_missing_rate"))
    return (summary.join(matches, "league_id", "left").join(per_league, "league_id", "left")
            .join(worst, "league_id", "left").withColumn("output_dir", F.lit(out)))


def predict_upcoming(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train on history, featurise and score upcoming fixtures, explain them, and publish
    standings and title odds.  Returns one summary row per league."""
    from scorebook.session import new_output_dir, publish

    b = build_for(spark, root)
    out = out_dir or new_output_dir(spark, "forecast")
    models_run = train_and_validate(spark, root, f"{out}/models")
    preds = publish(score_fixtures(spark, root), f"{out}/fixture_predictions", ["league_id"])
    reasons = publish(linear_contributions(spark, root), f"{out}/explanations", ["league_id"])
    table = publish(b.standings, f"{out}/standings", ["league_id"])
    odds = publish(title_odds(spark, root), f"{out}/title_odds", ["league_id"])
    valid = models_run.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("validation_rows"),
        F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("validation_accuracy"))
    fx = preds.groupBy("league_id").agg(F.count(F.lit(1)).alias("fixtures_scored"),
                                         F.avg("confidence").alias("mean_confidence"))
    explained = reasons.groupBy("league_id").agg(F.count_distinct("match_id").alias("fixtures_explained"))
    teams = table.groupBy("league_id").agg(F.count(F.lit(1)).alias("standings_teams"))
    fav = odds.groupBy("league_id").agg(
        F.max_by("team", F.struct("champion_probability", F.col("team"))).alias("favourite"),
        F.max("champion_probability").alias("favourite_title_odds"))
    return (teams.join(valid, "league_id", "full").join(fx, "league_id", "full")
            .join(explained, "league_id", "full").join(fav, "league_id", "full")
            .withColumn("output_dir", F.lit(out)))


def forecast_digest(spark: SparkSession, root: str, next_fixtures: int = 10, top_teams: int = 10) -> DataFrame:
    """One report row per league: validation metrics, the next fixtures with their forecasts
    and the highest title odds (both lists bounded by their parameters)."""
    from scorebook.operators import evaluation

    vp = validation_predictions(spark, root).where(F.col("p").isNotNull())
    by = ("league_id",)
    metrics = (evaluation.classification_metrics(vp, by).join(evaluation.probability_metrics(vp, by), list(by))
               .join(evaluation.fixture_accuracy(vp, by), list(by), "left"))
    mcols = [c for c in metrics.columns if c != "league_id"]
    metrics = metrics.select("league_id", F.struct(*mcols).alias("validation"))
    b = build_for(spark, root)
    p = b.fixture_predictions
    wf = Window.partitionBy("league_id").orderBy("date", "match_id")
    nxt = (p.withColumn("_n", F.row_number().over(wf)).where(F.col("_n") <= next_fixtures)
           .groupBy("league_id").agg(F.sort_array(F.collect_list(F.struct(
               F.col("_n").alias("order"), "date", "match_id", "team_a", "team_b", "venue",
               F.col("p").alias("p_a"),
               F.when(F.col("p") >= 0.5, F.col("team_a")).otherwise(F.col("team_b")).alias("predicted_winner"),
           ))).alias("next_fixtures")))
    odds = title_odds(spark, root)
    wo = Window.partitionBy("league_id").orderBy(F.col("champion_probability").desc(), F.col("team"))
    top = (odds.withColumn("_n", F.row_number().over(wo)).where(F.col("_n") <= top_teams)
           .groupBy("league_id").agg(F.sort_array(F.collect_list(F.struct(
               F.col("_n").alias("rank"), "team", "top4_probability", "champion_probability"))).alias("title_odds")))
    leagues = b.standings.select("league_id").distinct()
    return (leagues.join(metrics, "league_id", "left").join(nxt, "league_id", "left")
            .join(top, "league_id", "left").select(F.col("league_id").cast("bigint").alias("league_id"),
                                                   "validation", "next_fixtures", "title_odds"))


def tree_contributions(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Top Shapley contributions of each league's boosted explainer model for every upcoming fixture.

    Contributions are in log-odds of side A winning: ``base + sum(contributions) = logit(p)``.
    """
    from scorebook.operators import models, shapley

    b = build_for(spark, root)
    rows = models.encode(b.fixture_features, b.live_encoding)
    explained = shapley.explain_rows(rows, b.explainer_model, ("league_id", "match_id", "team_a", "team_b"), top=top)
    names = models.position_names(b.live_encoding).select(
        F.col("league_id").cast(rows.schema["league_id"].dataType).alias("league_id"), "position", "name")
    return shapley.named_contributions(explained, names, ("league_id", "match_id", "team_a", "team_b"))


def fit_stacked(spark: SparkSession, root: str) -> DataFrame:
    """Stacked model fitted on the training window, scoring every feature row."""
    from scorebook.operators import models, stacking

    b = build_for(spark, root)
    train = models.encode(b.weighted_role("train"), b.encoding)
    return stacking.fit_stacked(train, b.encoded).select(*ROW_KEY, "p")


def store_report(spark: SparkSession, root: str) -> DataFrame:
    """Per league: landed rows, kept matches, and rows dropped as exact copies or superseded versions."""
    b = build_for(spark, root)
    return match_store.store_report(b.match_docs, b.store)


def toss_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per league and season: toss winners' win rate, overall and after choosing to bat or field."""
    from scorebook.operators import tendencies

    return tendencies.toss_effect(build_for(spark, root).match_table)


def venue_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Per league, venue and season: mean first-innings and powerplay totals and chase success."""
    from scorebook.operators import tendencies

    b = build_for(spark, root)
    return tendencies.venue_scoring(b.deliveries, b.headers)


def player_of_match_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Per league, season and player: player-of-the-match awards, appearances and award rate, ranked."""
    from scorebook.operators import tendencies

    b = build_for(spark, root)
    return tendencies.player_of_match_leaders(b.store, b.headers, b.lineups)


def batting_leaders(spark: SparkSession, root: str, season: int = standings.CURRENT_SEASON) -> DataFrame:
    """Every batter of the season in each league, ranked by runs."""
    from scorebook.operators import leaders

    b = build_for(spark, root)
    return leaders.batting_leaders(b.batting_cards, b.lineups, b.headers, season)


def bowling_leaders(spark: SparkSession, root: str, season: int = standings.CURRENT_SEASON) -> DataFrame:
    """Every bowler of the season in each league, ranked by wickets and economy."""
    from scorebook.operators import leaders

    b = build_for(spark, root)
    return leaders.bowling_leaders(b.bowling_cards, b.deliveries, b.lineups, b.headers, season)


# ---------------------------------------------------------------- players across leagues


def player_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every listed name with its known id, kept apart where several players share it."""
    from scorebook.operators import register

    b = build_for(spark, root)
    return register.player_registry(b.store, b.lineups)


def batter_bowler_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Every batter's record against every bowler."""
    from scorebook.operators import register

    return register.batter_bowler_matchups(build_for(spark, root).deliveries)


def player_of_match_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each player of the match did in the match of the award."""
    from scorebook.operators import register

    b = build_for(spark, root)
    return register.player_of_match_lines(b.store, b.headers, b.lineups, b.batting_cards, b.bowling_cards)


# ---------------------------------------------------------------- trust in the forecasts


def fixture_confidence_bands(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Win probability of every upcoming fixture with a 95 % band over resampled training matches."""
    from scorebook.operators import resampling
    from scorebook.session import new_output_dir, publish

    b = build_for(spark, root)
    bands = resampling.confidence_bands(b.weighted_role("live"), b.fixture_features, b.numeric_features)
    p = b.fixture_predictions.select(*ROW_KEY, "team_b", F.col("p").alias("p_a")).join(bands, ROW_KEY, "left")
    low, high = F.coalesce("p_low", "p_a"), F.coalesce("p_high", "p_a")  # no training rows: always 0.5
    rows = p.select("league_id", "match_id", "team_a", "team_b", "p_a", low.alias("p_low"), high.alias("p_high"), ((low < 0.5) & (high > 0.5)).alias("undecided"))
    return publish(rows, out_dir or new_output_dir(spark, "confidence_bands"))


def failure_slices(spark: SparkSession, root: str) -> DataFrame:
    """Hit rate of walk-forward forecasts by season, venue, team, toss and margin."""
    from scorebook.operators import diagnostics

    b = build_for(spark, root)
    return diagnostics.failure_slices(b.season_forecasts, b.training_set, b.match_table)


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    """What each feature family adds to walk-forward accuracy."""
    from scorebook.operators import diagnostics

    b = build_for(spark, root)
    family = {r["column"]: r["family"] for r in b.feature_registry.collect()}  # one row for each named column
    families: dict[str, list[str]] = {}
    for column in b.toss_numeric_features:
        families.setdefault(family[column], []).append(column)
    return diagnostics.feature_ablation(b.training_set, families)
