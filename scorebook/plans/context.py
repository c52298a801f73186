"""The build context: landed tables in, shared intermediate tables out.

Every job reads the same few intermediate tables -- the match store,
deliveries, the match table, team history, ratings and player states.
:class:`LeagueBuild` derives each once per input folder and cuts its lineage
by writing it to the cluster's shared checkpoint folder, so a lost executor
recomputes at most one stage and later jobs start from the written table
instead of re-reading documents.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import history, ratings, scorecards
from scorebook.session import cut_lineage, new_output_dir
from scorebook.sources import match_store
from scorebook.sources.tables import bounded_broadcast, read_table

_BUILDS: dict[tuple, "LeagueBuild"] = {}
_LOCK = threading.Lock()


def _signature(spark: SparkSession, root: str) -> tuple:
    """Identity of an input folder: names, sizes and modification times of its files, on any file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    items = []
    while files.hasNext():
        f = files.next()
        items.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(items))


def build_for(spark: SparkSession, root: str) -> "LeagueBuild":
    """The shared build for ``root`` in this session, created on first use."""
    key = (id(spark), spark.sparkContext.applicationId, root.rstrip("/"), _signature(spark, root))
    with _LOCK:
        b = _BUILDS.get(key)
        if b is None:
            b = LeagueBuild(spark, root)
            _BUILDS[key] = b
        return b


class LeagueBuild:
    """Lazily derived, checkpointed intermediate tables for one input folder.

    ``store`` may stand in for the folder's match documents.  With ``since``, a day for
    each league, feature rows are derived only for matches from that day on.
    """

    def __init__(self, spark: SparkSession, root: str, store: DataFrame | None = None, since: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.since = since
        if store is not None:
            self.store = store

    def wanted(self, matches: DataFrame) -> DataFrame:
        """Dated matches that are to get feature rows."""
        from pyspark.sql import functions as F

        dated = matches.where(F.col("date").isNotNull())
        if self.since is None:
            return dated
        return dated.join(self.since, "league_id").where(F.col("date") >= F.col("since")).drop("since")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # Reference tables: fixed size, broadcast after a size check.
    @cached_property
    def aliases(self) -> DataFrame:
        return bounded_broadcast(self.table("team_aliases").select("alias", "canonical"))

    @cached_property
    def home_grounds(self) -> DataFrame:
        return bounded_broadcast(self.table("home_grounds").select("team", "venue"))

    @cached_property
    def venue_profiles(self) -> DataFrame:
        return bounded_broadcast(self.table("venue_profiles"))

    @cached_property
    def feature_registry(self) -> DataFrame:
        return self.table("feature_registry")

    @cached_property
    def match_docs(self) -> DataFrame:
        return self.table("match_docs")

    # Match store and per-match tables.
    @cached_property
    def store(self) -> DataFrame:
        """The current documents, read where they landed."""
        return match_store.current_documents(self.match_docs)

    @cached_property
    def written_store(self) -> DataFrame:
        return match_store.write_store(self.store, new_output_dir(self.spark, "match_store"))

    @cached_property
    def headers(self) -> DataFrame:
        return scorecards.match_headers(self.store, self.aliases)

    @cached_property
    def lineups(self) -> DataFrame:
        return cut_lineage(scorecards.lineups(self.store, self.aliases))

    @cached_property
    def innings(self) -> DataFrame:
        return scorecards.innings_list(self.store, self.aliases)

    @cached_property
    def deliveries(self) -> DataFrame:
        return cut_lineage(scorecards.deliveries(self.store, self.aliases))

    @cached_property
    def innings_totals(self) -> DataFrame:
        return cut_lineage(scorecards.innings_totals(self.innings, self.deliveries))

    @cached_property
    def batting_cards(self) -> DataFrame:
        return cut_lineage(scorecards.batting_cards(self.deliveries, self.innings_totals))

    @cached_property
    def bowling_cards(self) -> DataFrame:
        return cut_lineage(scorecards.bowling_cards(self.deliveries, self.innings_totals))

    @cached_property
    def batting_order(self) -> DataFrame:
        return cut_lineage(scorecards.batting_order(self.deliveries, self.innings_totals))

    @cached_property
    def sides(self) -> DataFrame:
        return cut_lineage(scorecards.match_sides(self.headers, self.innings_totals))

    @cached_property
    def match_table(self) -> DataFrame:
        return scorecards.match_table(self.sides)

    # Team level.
    @cached_property
    def team_history(self) -> DataFrame:
        return cut_lineage(history.team_history(self.sides).repartition("league_id", "team"))

    @cached_property
    def history_matches(self) -> DataFrame:
        """Match rows of the matches that enter team history."""
        from pyspark.sql import functions as F

        return self.sides.where(
            F.col("date").isNotNull()
            & F.col("team_a_innings_no").isNotNull()
            & F.col("team_b_innings_no").isNotNull()
        )

    @cached_property
    def home(self) -> DataFrame:
        return cut_lineage(history.home_advantage(self.sides, self.home_grounds))

    @cached_property
    def elo(self) -> DataFrame:
        rated = ratings.elo_inputs(self.history_matches, self.home)
        return cut_lineage(ratings.elo_ratings(rated))

    # Schedule feeds.
    @cached_property
    def schedule(self) -> DataFrame:
        from scorebook.sources import schedule

        records = schedule.schedule_records(self.table("schedule_feed"), self.aliases)
        return cut_lineage(schedule.current_schedule(records))

    @cached_property
    def fixtures(self) -> DataFrame:
        from scorebook.sources import schedule

        return schedule.upcoming_fixtures(self.schedule)

    # Player level.
    @cached_property
    def dated_matches(self) -> DataFrame:
        """Dated matches with both lineups listed: the matches that can get feature rows."""
        from pyspark.sql import functions as F

        teams = self.lineups.select("league_id", "match_id", "team").distinct()
        ta = teams.select("league_id", "match_id", F.col("team").alias("team_a"))
        tb = teams.select("league_id", "match_id", F.col("team").alias("team_b"))
        return (
            self.wanted(self.sides)
            .join(ta, ["league_id", "match_id", "team_a"], "left_semi")
            .join(tb, ["league_id", "match_id", "team_b"], "left_semi")
        )

    @cached_property
    def career(self) -> DataFrame:
        from scorebook.operators import players

        return cut_lineage(players.career_events(
            self.history_matches, self.lineups, self.batting_cards, self.bowling_cards, self.batting_order))

    @cached_property
    def batting_states(self) -> DataFrame:
        from scorebook.operators import players

        return cut_lineage(players.batting_states(self.history_matches, self.batting_cards))

    @cached_property
    def bowling_states(self) -> DataFrame:
        from scorebook.operators import players

        return cut_lineage(players.bowling_states(self.history_matches, self.bowling_cards))

    @cached_property
    def player_form(self) -> DataFrame:
        """Form of every lineup player of every dated match, before that match."""
        from scorebook.operators import players

        probes = players.match_probes(self.wanted(self.sides), self.lineups)
        return cut_lineage(players.player_form(probes, self.career, self.batting_states, self.bowling_states))

    @cached_property
    def history_player_form(self) -> DataFrame:
        return self.player_form.join(
            self.history_matches.select("league_id", "match_id"), ["league_id", "match_id"], "left_semi")

    @cached_property
    def strength(self) -> DataFrame:
        from scorebook.operators import players

        return cut_lineage(players.lineup_strength(self.player_form))

    # Feature rows.
    @cached_property
    def team_states(self) -> DataFrame:
        from scorebook.operators import features

        return cut_lineage(features.team_states(self.team_history, self.elo))

    @cached_property
    def snapshots(self) -> DataFrame:
        from scorebook.operators import features

        probes = features.side_probes(self.dated_matches)
        return cut_lineage(features.team_snapshots(probes, self.team_states, self.strength, self.home_grounds))

    @cached_property
    def matchup_features(self) -> DataFrame:
        from scorebook.operators import features

        pairs = features.mirrored_pairs(self.dated_matches)
        return cut_lineage(features.matchup_rows(pairs, self.snapshots, self.venue_profiles))

    @cached_property
    def training_set(self) -> DataFrame:
        return self.matchup_features.where("label IS NOT NULL")

    # Fixtures.
    @cached_property
    def lineup_states(self) -> DataFrame:
        from scorebook.operators import players

        return players.lineup_states(self.history_matches, self.lineups)

    @cached_property
    def probable_lineups(self) -> DataFrame:
        from scorebook.operators import players

        return cut_lineage(players.probable_lineup(self.fixtures, self.lineup_states, self.lineups))

    def fixture_rows(self, fixtures: DataFrame, probable: DataFrame) -> DataFrame:
        """41-column rows for fixtures whose sides both have a probable lineup."""
        from pyspark.sql import functions as F

        from scorebook.operators import features, players

        fx = fixtures.select(
            "league_id", "match_id", F.col("match_date").alias("date"), "season", "venue", "team_a", "team_b")
        have = probable.select("league_id", "match_id", "team").distinct()
        fx = fx.join(have.withColumnRenamed("team", "team_a"), ["league_id", "match_id", "team_a"], "left_semi").join(
            have.withColumnRenamed("team", "team_b"), ["league_id", "match_id", "team_b"], "left_semi")
        sides = features.side_probes(fx, fx=1)
        pprobes = sides.join(
            probable.select("league_id", "match_id", "team", (F.col("rank") - 1).alias("slot"), "player_id"),
            ["league_id", "match_id", "team"],
        ).select("league_id", "match_id", "date", "venue", "team", "opponent", "slot", "player_id", "_fx")
        form = players.player_form(pprobes, self.career, self.batting_states, self.bowling_states)
        strength = players.lineup_strength(form)
        snaps = features.team_snapshots(sides, self.team_states, strength, self.home_grounds)
        pairs = fx.select(
            "league_id", "match_id", "date", "season", "venue", "team_a", "team_b",
            F.lit(0).alias("is_playoff"), F.lit(None).cast("int").alias("label"))
        return features.matchup_rows(pairs, snaps, self.venue_profiles)

    @cached_property
    def fixture_features(self) -> DataFrame:
        return cut_lineage(self.fixture_rows(self.fixtures, self.probable_lineups))

    # Model preparation.
    @cached_property
    def split(self) -> DataFrame:
        from scorebook.operators import modeling

        return cut_lineage(modeling.temporal_split(self.training_set))

    @cached_property
    def baselines(self) -> DataFrame:
        from scorebook.operators import evaluation

        return cut_lineage(evaluation.baseline_predictions(self.training_set))

    # Models.
    @cached_property
    def numeric_features(self) -> list[str]:
        """Numeric columns admitted by the pre-match feature set, in registry order."""
        return self.feature_set_columns("prematch_core")

    @cached_property
    def toss_numeric_features(self) -> list[str]:
        """Numeric columns admitted once the toss and lineups are known."""
        return self.feature_set_columns("toss_confirmed_xi")

    def feature_set_columns(self, feature_set: str) -> list[str]:
        from pyspark.sql import functions as F

        from scorebook.operators import modeling

        audit = modeling.feature_audit(self.feature_registry, [feature_set])
        order = [r["column"] for r in self.feature_registry.select("column").collect()]
        allowed = {r["column"] for r in audit.where(F.col("allowed")).select("column").collect()}
        dtypes = dict(self.training_set.dtypes)
        return [c for c in order if c in allowed and dtypes.get(c) in ("double", "int", "bigint", "float")]

    def weighted_role(self, role: str) -> DataFrame:
        from pyspark.sql import functions as F

        from scorebook.operators import modeling

        return modeling.recency_weights(self.split.where(F.col("role") == role))

    @cached_property
    def encoding(self):
        from pyspark.sql import functions as F

        from scorebook.operators import models

        return models.fit_encoding(self.split.where(F.col("role") == "train"), self.numeric_features)

    @cached_property
    def live_seasons(self) -> DataFrame:
        """First and last season of each league's live window."""
        from pyspark.sql import functions as F

        return self.split.where(F.col("role") == "live").groupBy("league_id").agg(
            F.min("season").alias("first_season"), F.max("season").alias("last_season"))

    @cached_property
    def live_encoding(self):
        from pyspark.sql import functions as F

        from scorebook.operators import models

        return models.fit_encoding(self.split.where(F.col("role") == "live"), self.numeric_features)

    @cached_property
    def encoded(self) -> DataFrame:
        """Every training-set row encoded with the train-window statistics."""
        from scorebook.operators import models

        return cut_lineage(models.encode(self.training_set, self.encoding))

    @cached_property
    def logistic_model(self):
        from scorebook.operators import models

        train = models.encode(self.weighted_role("train"), self.encoding)
        return models.fit_block_logistic(train, penalty="l1", c=0.1)

    @cached_property
    def live_logistic_model(self):
        from scorebook.operators import models

        live = models.encode(self.weighted_role("live"), self.live_encoding)
        return models.fit_block_logistic(live, penalty="l1", c=0.1)

    @cached_property
    def forest_model(self):
        from scorebook.operators import models, trees

        train = models.encode(self.weighted_role("train"), self.encoding)
        return cut_lineage(trees.fit_trees(train, "forest", trees=300, depth=2, min_leaf=8))

    @cached_property
    def explainer_model(self):
        from scorebook.operators import models, trees

        live = models.encode(self.weighted_role("live"), self.live_encoding)
        return cut_lineage(trees.fit_trees(live, "boosted", rounds=180, depth=4, rate=0.05, sample=0.9))

    @cached_property
    def fixture_predictions(self) -> DataFrame:
        """Live-model probabilities for every fixture with features."""
        from scorebook.operators import models

        x = models.encode(self.fixture_features, self.live_encoding)
        return cut_lineage(models.predict(self.live_logistic_model, x))

    # Projection.
    @cached_property
    def ratings(self) -> DataFrame:
        from scorebook.operators import projection

        return cut_lineage(projection.final_ratings(self.elo, self.team_history))

    @cached_property
    def standings(self) -> DataFrame:
        from scorebook.operators import standings

        return cut_lineage(standings.points_table(self.match_table))

    @cached_property
    def scenarios(self) -> DataFrame:
        from scorebook.operators import projection

        preds = projection.rating_predictions(self.fixtures, self.ratings)
        return cut_lineage(projection.scenario_standings(self.standings, preds))

    @cached_property
    def champions(self) -> DataFrame:
        from scorebook.operators import projection

        return cut_lineage(projection.playoff_outcomes(self.scenarios, self.ratings))

    # Backtests.
    def candidates(self):
        from scorebook.operators.backtest import Candidate
        from scorebook.operators.modeling import CATEGORICAL_COLUMNS

        out = []
        for tag, cols in (("prematch", self.numeric_features), ("toss", self.toss_numeric_features)):
            out.append(Candidate(f"logistic_l1_{tag}", "logistic", 2, tuple(cols), "l1", 0.1))
            out.append(Candidate(f"logistic_l2_{tag}", "logistic", 5, tuple(cols), "l2", 0.05))
            out.append(Candidate(f"logistic_l2_identity_{tag}", "logistic", 5, tuple(cols), "l2", 0.03,
                                 categorical=CATEGORICAL_COLUMNS))
            out.append(Candidate(f"forest_{tag}", "forest", 2, tuple(cols),
                                 params={"trees": 300, "depth": 2, "min_leaf": 8}))
        return out

    @cached_property
    def primary(self):
        """The model whose forecasts are examined: logistic, on numeric columns, over two seasons."""
        from scorebook.operators.backtest import Candidate

        return Candidate("logistic_numeric", "logistic", 2, tuple(self.numeric_features))

    @cached_property
    def season_forecasts(self) -> DataFrame:
        """The primary model's forecast of every training-set row, from the seasons before it."""
        from scorebook.operators import backtest

        return backtest.score_candidate(self.primary, *backtest.fold_rows(self.training_set, self.primary.window))

    @cached_property
    def walk_forward(self) -> DataFrame:
        from scorebook.operators import backtest

        return cut_lineage(backtest.walk_forward(self.training_set, self.candidates(), self.baselines))
