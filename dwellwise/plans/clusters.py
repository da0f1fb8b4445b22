"""Cluster queries, keyed store merges and the cluster score refresh job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.operators import clusters as cl
from dwellwise.operators import interactions as inter
from dwellwise.operators import segments as seg
from dwellwise.plans.interactions import content_roots, dwell_interactions_sql
from dwellwise.plans.segments import decile_panel_for, decile_panel_sql, RUN_TIME
from dwellwise.plans.vectors import idf_user_vectors
from dwellwise.session import fresh_dir
from dwellwise.sources import sinks
from dwellwise.sources.tables import read_table

AS_OF = "2026-11-01 00:00:00"
OLD_CLUSTERS = 1000


def user_vectors_for_clustering(spark: SparkSession, root: str) -> DataFrame:
    vectors = idf_user_vectors(spark, root).select("deviceId", F.col("topic_avg_embedding").alias("vector"))
    return vectors.filter(~F.exists("vector", lambda x: x.isNull() | F.isnan(x)))


def user_clusters(spark: SparkSession, root: str, k: int = 1000, seed: int = 1) -> DataFrame:
    """Users grouped into k clusters of similar interest vectors."""
    return cl.cluster_users(user_vectors_for_clustering(spark, root), k, seed)


def stand_in_old_clusters(spark: SparkSession, root: str, k_old: int = OLD_CLUSTERS) -> DataFrame:
    """The previous run's assignment, derived from the users' group code (mod k_old)."""
    return read_table(spark, root, "users").filter(F.col("devicehashcode").isNotNull()).select(
        F.col("deviceid").alias("deviceId"), F.pmod("devicehashcode", F.lit(k_old)).cast("int").alias("cluster")
    )


def _stable(spark: SparkSession, root: str) -> DataFrame:
    new = user_clusters(spark, root)
    path = fresh_dir(spark, "stable_clusters")
    cl.stabilize_clusters(spark, new, stand_in_old_clusters(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stable_cluster_ids(spark: SparkSession, root: str) -> DataFrame:
    """New clusters relabelled so each takes the old id it overlaps most."""
    return _stable(spark, root)


def changed_cluster_rows(spark: SparkSession, root: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Users whose stable cluster is new or changed, written into the cluster store by _id."""
    rows = cl.changed_rows(_stable(spark, root), stand_in_old_clusters(spark, root), as_of)
    path = fresh_dir(spark, "changed_clusters")
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    sinks.publish(spark, rows, store or fresh_dir(spark, "cluster_store"))
    return rows


def cluster_dwell_scores(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per item, cluster -> mean engaged dwell for clusters with more than one pair; upserted per item."""
    engaged = inter.engaged_views(inter.dwell_interactions(read_table(spark, root, "front_events")))
    scores = cl.cluster_dwell_scores(engaged, _stable(spark, root))
    docs = scores.select(F.col("hashId").alias("_id"), "scores")
    sinks.publish(spark, docs, store or fresh_dir(spark, "cluster_dwell_store"))
    return scores


def cluster_open_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per item and cluster, notification open rate where more than one was shown."""
    notes = inter.notification_interactions(read_table(spark, root, "other_events"))
    return cl.cluster_open_scores(notes, _stable(spark, root))


def _popularity(spark: SparkSession, root: str, end: str | None) -> DataFrame:
    pairs = inter.dwell_interactions(read_table(spark, root, "front_events"), None, end)
    return inter.item_popularity(pairs, content_roots(spark, root)).select("hashId", "pairs", "dwell_sum", "mean_dwell")


def item_score_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Yesterday's item popularity store merged with today's by key, written as a new snapshot."""
    store = store or fresh_dir(spark, "item_score_store")
    current = _popularity(spark, root, "2026-10-30").withColumns({
        "createdAt": F.lit("2026-10-31 00:00:00").cast("timestamp"), "updatedAt": F.lit("2026-10-31 00:00:00").cast("timestamp"),
    })
    sinks.write_snapshot(spark, current, store)
    updates = _popularity(spark, root, None).withColumns({
        "createdAt": F.lit(AS_OF).cast("timestamp"), "updatedAt": F.lit(AS_OF).cast("timestamp"),
    })
    merged = sinks.upsert(sinks.read_store(spark, store), updates, ["hashId"],
                          set_cols=["pairs", "dwell_sum", "mean_dwell", "updatedAt"], insert_only=["createdAt"])
    path = sinks.write_snapshot(spark, merged, store)
    return spark.read.parquet(path)


def interest_map_patch(spark: SparkSession, root: str) -> DataFrame:
    """Stored interest maps (label month 2026-09) patched with labels of 2026-10 and 2026-11;
    users whose updated labels are all negative get their map cleared."""
    panel = decile_panel_for(spark, root, ("2026-08", "2026-09", "2026-10"))
    panel_path = fresh_dir(spark, "patch_panel")
    panel.write.mode("overwrite").parquet(panel_path)
    panel = spark.read.parquet(panel_path)
    current = seg.interest_documents(seg.stability_labels(seg.panel_stats(panel, end="2026-09")), RUN_TIME)
    update_docs = seg.interest_documents(seg.stability_labels(seg.panel_stats(panel, begin="2026-10", end="2026-11")), RUN_TIME)
    cleared = update_docs.filter(F.col("all_negative")).select("_id")
    return cl.patch_maps(current.select("_id", "categoryGroup"), update_docs.select("_id", "categoryGroup"), cleared)


def cluster_score_refresh(spark: SparkSession, root: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Job: cluster user vectors, stabilise ids against the stored run (the stand-in assignment
    when the store is empty), write changed users, and upsert per-item cluster dwell and open
    scores. Returns the row counts written."""
    out = out or fresh_dir(spark, "cluster_refresh")
    store = f"{out}/clusters"
    stored = sinks.read_store(spark, store)
    old = stored.select(F.col("_id").alias("deviceId"), "cluster") if stored is not None else stand_in_old_clusters(spark, root)
    stable = cl.stabilize_clusters(spark, user_clusters(spark, root), old)
    stable.write.mode("overwrite").parquet(f"{out}/stable")
    stable = spark.read.parquet(f"{out}/stable")
    if stored is None:  # users who keep their cluster aren't among the changed rows, so the store starts with the old run
        sinks.publish(spark, old.select(F.col("deviceId").alias("_id"), "cluster", F.lit(None).cast("timestamp").alias("updatedAt")), store)
    changed = cl.changed_rows(stable, old, as_of)
    sinks.publish(spark, changed, store)
    engaged = inter.engaged_views(inter.dwell_interactions(read_table(spark, root, "front_events")))
    dwell_docs = cl.cluster_dwell_scores(engaged, stable).select(F.col("hashId").alias("_id"), "scores")
    sinks.publish(spark, dwell_docs, f"{out}/dwell_scores")
    opens = cl.cluster_open_scores(inter.notification_interactions(read_table(spark, root, "other_events")), stable)
    open_docs = opens.groupBy("hashId").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "rate"))).alias("rates")
    ).select(F.col("hashId").alias("_id"), "rates")
    sinks.publish(spark, open_docs, f"{out}/open_scores")
    counts = [(name, spark.read.parquet(sinks.current_snapshot(spark, f"{out}/{name}")).count())
              for name in ("clusters", "dwell_scores", "open_scores")]
    return spark.createDataFrame(counts, "store string, rows long")


# SQL statements of the same results.

def _popularity_sql(end: str | None) -> str:
    return f"""
WITH i AS ({dwell_interactions_sql(None, end)}),
s AS (SELECT hashId, count(*) AS pairs, sum(overallTimeSpent) AS dwell_sum FROM i GROUP BY 1),
c AS (SELECT DISTINCT split_part(_id, '-', 1) AS hashId FROM content)
SELECT coalesce(s.hashId, c.hashId) AS hashId, coalesce(pairs, 0) AS pairs, coalesce(dwell_sum, 0.0) AS dwell_sum,
       (7.0 + coalesce(dwell_sum, 0.0)) / (1.0 + coalesce(pairs, 0)) AS mean_dwell
FROM s FULL JOIN c ON s.hashId = c.hashId
"""


ITEM_SCORE_UPSERT_SQL = f"""
WITH cur AS ({_popularity_sql('2026-10-30')}), upd AS ({_popularity_sql(None)})
SELECT coalesce(u.hashId, c.hashId) AS hashId,
       CASE WHEN u.hashId IS NOT NULL THEN u.pairs ELSE c.pairs END AS pairs,
       CASE WHEN u.hashId IS NOT NULL THEN u.dwell_sum ELSE c.dwell_sum END AS dwell_sum,
       CASE WHEN u.hashId IS NOT NULL THEN u.mean_dwell ELSE c.mean_dwell END AS mean_dwell,
       CASE WHEN c.hashId IS NOT NULL THEN TIMESTAMP '2026-10-31 00:00:00' ELSE TIMESTAMP '{AS_OF}' END AS createdAt,
       CASE WHEN u.hashId IS NOT NULL THEN TIMESTAMP '{AS_OF}' ELSE TIMESTAMP '2026-10-31 00:00:00' END AS updatedAt
FROM cur c FULL JOIN upd u ON u.hashId = c.hashId
"""


def _labels_sql(months_filter: str) -> str:
    return f"""
SELECT deviceid AS _id, map_from_entries(list({{'k': category, 'v': label}})) AS categoryGroup, max(label) < 0 AS all_negative
FROM (
  SELECT deviceid, category, CAST(CASE
    WHEN mean >= 8 THEN CASE WHEN std < 1 THEN 3 ELSE 2 END
    WHEN mean <= 3 THEN CASE WHEN std < 1 THEN -2 ELSE -1 END
    ELSE CASE WHEN std < 1 THEN 1 ELSE 0 END END AS INTEGER) AS label
  FROM (SELECT deviceid, category, coalesce(avg(decile), 0.0) AS mean, coalesce(stddev_samp(decile), 0.0) AS std
        FROM panel WHERE {months_filter} GROUP BY 1, 2) s
) l GROUP BY deviceid
"""


INTEREST_MAP_PATCH_SQL = f"""
WITH panel AS ({decile_panel_sql()}),
cur AS ({_labels_sql("label_month <= '2026-09'")}),
upd AS ({_labels_sql("label_month BETWEEN '2026-10' AND '2026-11'")})
SELECT c._id, CASE WHEN u.all_negative THEN NULL WHEN u._id IS NULL THEN c.categoryGroup
                   ELSE map_concat(c.categoryGroup, u.categoryGroup) END AS categoryGroup
FROM cur c LEFT JOIN upd u ON u._id = c._id
"""
