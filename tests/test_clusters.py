"""Cluster queries: laws of k-means and relabelling, worked examples, store merges."""

import numpy as np
from dwellwise.plans import clusters as q
from tests.support import assert_same


def test_stable_ids_are_one_to_one(spark, medium):
    rows = q.stable_cluster_ids(spark, medium).collect()
    pairs = {(r.raw, r.cluster) for r in rows}
    assert len({r for r, _ in pairs}) == len({c for _, c in pairs})


def test_item_score_upsert_matches_sql_and_is_idempotent(spark, medium):
    assert_same(q.item_score_upsert(spark, medium), medium, q.ITEM_SCORE_UPSERT_SQL)


def test_interest_map_patch_matches_sql(spark, medium):
    assert_same(q.interest_map_patch(spark, medium), medium, q.INTEREST_MAP_PATCH_SQL)


def test_refresh_job_runs(spark, small):
    counts = {r.store: r.rows for r in q.cluster_score_refresh(spark, small).collect()}
    assert counts["clusters"] >= 0 and counts["dwell_scores"] >= 0


def test_upsert_is_idempotent_and_keeps_creation_time(spark, tmp_path):
    from dwellwise.sources import sinks

    schema = "hashId string, pairs long, createdAt string, updatedAt string"
    current = spark.createDataFrame([("a", 1, "d1", "d1"), ("b", 2, "d1", "d1")], schema)
    updates = spark.createDataFrame([("b", 5, "d2", "d2"), ("c", 7, "d2", "d2")], schema)
    once = sinks.upsert(current, updates, ["hashId"], set_cols=["pairs", "updatedAt"], insert_only=["createdAt"])
    twice = sinks.upsert(once, updates, ["hashId"], set_cols=["pairs", "updatedAt"], insert_only=["createdAt"])
    rows = sorted(map(tuple, once.collect()))
    assert rows == [("a", 1, "d1", "d1"), ("b", 5, "d1", "d2"), ("c", 7, "d2", "d2")]
    assert rows == sorted(map(tuple, twice.collect()))
    store = str(tmp_path / "store")
    first = sinks.write_snapshot(spark, once, store)
    second = sinks.write_snapshot(spark, twice, store)
    assert sinks.current_snapshot(spark, store) == second != first
