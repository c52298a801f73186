"""The updatable match store: latest version per match, idempotent and order-free merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scorebook.sources import match_store

SCHEMA = ("file_name string, league_id bigint, landed_at timestamp_ntz, "
          "info struct<dates:array<string>, season:string>, innings array<struct<team:string>>")


def ts(day, hour=0):
    return dt.datetime(2025, 4, day, hour)


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def state(store):
    return sorted(tuple(r) for r in match_store.store_state(store).collect())


def test_merges_are_idempotent_and_commutative(spark, tmp_path):
    first = rows(spark, [
        ("100.json", 1, ts(1), (["2025-03-30"], "2025"), [("A",)]),
        ("100.json", 1, ts(1), (["2025-03-30"], "2025"), [("A",)]),  # exact copy
        ("200.json", 1, ts(2), (["2025/03/31"], None), None),
        ("100.json", 2, ts(3), (["2024-05-01"], "2024"), []),  # same id in another league
        ("300.json", 2, ts(3), (None, None), None),  # no date at all
    ])
    second = rows(spark, [
        ("100.json", 1, ts(9), (["2025-03-30"], "2025"), [("B",)]),  # re-landed later
        ("400.json", 1, ts(9), (["2025-04-08", "2025-04-09"], "2025"), None),
        ("300.json", 2, ts(2), (None, None), None),  # an older version landing late
    ])
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    match_store.upsert_store(spark, a, first, "first")
    once = state(match_store.upsert_store(spark, a, second, "second"))
    twice = state(match_store.upsert_store(spark, a, second, "second"))
    match_store.upsert_store(spark, b, second, "second")
    reordered = state(match_store.upsert_store(spark, b, first, "first"))
    assert once == twice == reordered
    got = {(r[0], r[1]): r[2:] for r in once}
    assert got[(1, "100")] == (ts(9), 2, 3)
    assert got[(2, "300")] == (ts(3), 2, 2)
    assert got[(1, "400")] == (ts(9), 1, 1)
    latest = match_store.upsert_store(spark, a, second, "second").where("match_id = '100' AND league_id = 1")
    assert latest.select(F.col("innings")[0]["team"]).first()[0] == "B"


def test_store_agrees_with_one_pass_reduction(spark, tmp_path):
    docs = rows(spark, [
        (f"{i % 7}.json", i % 2, ts(1 + i % 5), ([f"2025-03-{10 + i % 7}"], "2025"), None) for i in range(40)
    ])
    early, late = docs.where(F.col("landed_at") < ts(3)), docs.where(F.col("landed_at") >= ts(3))
    path = str(tmp_path / "s")
    match_store.upsert_store(spark, path, early, "early")
    store = match_store.upsert_store(spark, path, late, "late")
    one_pass = match_store.current_documents(docs).select("league_id", "match_id", "landed_at", "copies")
    merged = match_store.store_state(store).select("league_id", "match_id", "landed_at", "copies")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, one_pass.collect()))


def test_relanded_version_with_another_year_stays_single(spark, tmp_path):
    path = str(tmp_path / "moved")
    match_store.upsert_store(spark, path, rows(spark, [
        ("500.json", 3, ts(1), (["2024-12-31"], "2024"), None),
        ("501.json", 3, ts(1), (["2024-06-01"], "2024"), None),
    ]), "first")
    store = match_store.upsert_store(spark, path, rows(spark, [
        ("500.json", 3, ts(5), (["2025-01-01"], "2025"), [("X",)]),  # corrected date, next year
    ]), "second")
    got = store.where("match_id = '500'").select("landed_at", "match_year", "info.dates").collect()
    assert len(got) == 1
    assert got[0]["landed_at"] == ts(5) and got[0]["dates"] == ["2025-01-01"]
    assert got[0]["match_year"] == 2024  # a match keeps the partition it was first stored in
    assert store.count() == 2


def test_documents_are_written_where_they_are_read(spark, tmp_path):
    docs = spark.range(0, 600, 1, 3).select(
        (F.col("id") % 2).alias("league_id"), F.col("id").cast("string").alias("match_id"),
        F.spark_partition_id().alias("task"))
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    store = match_store.write_store(docs, str(tmp_path / "store"))
    assert spark.conf.get(setting, None) == before
    assert sorted(map(tuple, store.collect())) == sorted(map(tuple, docs.collect()))
    files = store.groupBy(F.input_file_name()).agg(F.count_distinct("task").alias("tasks"), F.count_distinct("league_id").alias("leagues"))
    assert [(r.tasks, r.leagues) for r in files.collect()] == [(1, 1)] * 6
