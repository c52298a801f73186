"""Current documents are picked where they landed; scorecards sum deliveries before they are shuffled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scorebook.operators import scorecards
from scorebook.session import cut_lineage
from scorebook.sources import match_store

SCHEMA = ("file_name string, league_id bigint, landed_at timestamp_ntz, "
          "info struct<dates:array<string>, season:string>, innings array<struct<team:string>>")


def landed(spark, folder):
    """Made-up documents in several files: versions, exact copies, and one id in two leagues."""
    rows = [(f"{i % 700}.json", i % 2, dt.datetime(2025, 4, 1 + i % 5), (["2025-03-30"], str(i % 5)), [(f"T{i % 5}",)])
            for i in range(3000)]
    spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


def test_positions_give_the_same_documents_as_grouping(spark, tmp_path):
    docs = landed(spark, str(tmp_path / "docs"))
    loose = spark.createDataFrame(docs.collect(), docs.schema)  # in no file, so grouped whole
    assert match_store.in_files(docs) and not match_store.in_files(loose)
    by_place, grouped = (sorted(map(str, match_store.current_documents(d).collect())) for d in (docs, loose))
    assert by_place == grouped


def test_documents_in_files_are_not_shuffled(spark, tmp_path):
    store = match_store.current_documents(landed(spark, str(tmp_path / "docs")))
    plan = store._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan


def test_cut_lineage_writes_columns(spark):
    table = cut_lineage(spark.range(10).withColumn("name", F.lit("x")))
    assert table.inputFiles() and table.count() == 10


def test_scorecards_sum_deliveries_without_sorting_them(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/match_docs.parquet")
    aliases = spark.read.parquet(f"{sf001}/team_aliases.parquet")
    store = match_store.current_documents(docs)
    balls = cut_lineage(scorecards.deliveries(store, aliases))
    totals = cut_lineage(scorecards.innings_totals(scorecards.innings_list(store, aliases), balls))
    for cards in (scorecards.batting_cards, scorecards.bowling_cards, scorecards.batting_order):
        plan = cards(balls, totals)._jdf.queryExecution().optimizedPlan().toString()
        # The join that picks innings lies above the sums, not below them.
        assert "LeftSemi" not in plan
        assert "Aggregate" in plan[plan.index("Join Inner"):]
