"""Lists of items to show: personal feeds, and how well they predict what users read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellwise.functions.columns import root_id, shift_day
from dwellwise.operators import vectors as vec
from dwellwise.operators.recommend import best_unseen_items
from dwellwise.plans.similarity import ELIGIBLE_ITEMS_SQL, eligible_items
from dwellwise.plans.vectors import IDF_USER_VECTORS_SQL, VALID_ITEM_VECTORS_SQL, idf_user_vectors, item_vectors
from dwellwise.session import fresh_dir, stored
from dwellwise.sources import sinks
from dwellwise.sources.tables import read_table


def _interested_users(spark: SparkSession, root: str, anchor: str) -> DataFrame:
    users = idf_user_vectors(spark, root, anchor).select("deviceId", F.col("topic_avg_embedding").alias("vector"))
    return users.filter(F.col("vector").isNotNull() & ~vec.has_broken_element("vector"))


def feed_recommendations(spark: SparkSession, root: str, as_of: str = "2026-11-01", n: int = 20, store: str | None = None) -> DataFrame:
    """The ``n`` items of the last seven days that best match each user's interests and are new to them.

    Publishes one document per user to ``store``, which replaces the user's previous one.
    """
    fresh = eligible_items(spark, root, f"{shift_day(as_of, -7)} 00:00:00", f"{as_of} 00:00:00")
    items = item_vectors(spark, root).select(F.col("hid").alias("hashId"), "vector").join(fresh, "hashId", "left_semi")
    seen = read_table(spark, root, "front_events").select("deviceId", root_id("hashId").alias("hashId"))
    feed = stored(best_unseen_items(_interested_users(spark, root, shift_day(as_of, -1)), items, seen, n), "feed")
    entry = F.sort_array(F.collect_list(F.struct("rank", "hashId", "score"))).alias("items")
    documents = feed.groupBy(F.col("deviceId").alias("_id")).agg(entry).withColumn("updatedAt", F.lit(as_of).cast("timestamp"))
    sinks.publish(spark, documents, store or fresh_dir(spark, "feed-documents"))
    return feed


def cold_start_feed(spark: SparkSession, root: str, as_of: str = "2026-11-01", n: int = 20, store: str | None = None) -> DataFrame:
    """Per state, and for 'all', the ``n`` items of the last seven days that most people there read.

    For users without an interest vector. Publishes one document per state to ``store``.
    """
    fresh = eligible_items(spark, root, f"{shift_day(as_of, -7)} 00:00:00", f"{as_of} 00:00:00")
    districts = read_table(spark, root, "districts")
    views = read_table(spark, root, "front_events").filter((F.col("eventName") == "TimeSpent-Front") & F.col("deviceId").isNotNull())
    views = views.select("deviceId", root_id("hashId").alias("hashId"), "districtCode").join(fresh, "hashId", "left_semi").distinct()
    placed = views.join(districts.select("districtCode", F.col("state_name").alias("state")), "districtCode", "left")
    readers = placed.select("deviceId", "hashId", F.explode(F.array(F.col("state"), F.lit("all"))).alias("state")).filter("state is not null").distinct()
    readers = stored(readers.groupBy("state", "hashId").agg(F.count(F.lit(1)).alias("readers")), "readers-by-state")
    states = ["all", *sorted(r.state_name for r in districts.select("state_name").distinct().collect())]  # a short fixed list
    everywhere = fresh.join(readers.filter("state = 'all'").select("hashId", F.col("readers").alias("total_readers")), "hashId", "left").fillna(0, ["total_readers"])
    grid = everywhere.withColumn("state", F.explode(F.array(*map(F.lit, states)))).join(readers, ["state", "hashId"], "left").fillna(0, ["readers"])
    rank = F.row_number().over(Window.partitionBy("state").orderBy(F.desc("readers"), F.desc("total_readers"), "hashId"))
    feed = stored(grid.withColumn("rank", rank).filter(F.col("rank") <= n).select("state", "rank", "hashId", "readers", "total_readers"), "cold-start-feed")
    documents = feed.groupBy(F.col("state").alias("_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "hashId"))).alias("items"))
    sinks.publish(spark, documents.withColumn("updatedAt", F.lit(as_of).cast("timestamp")), store or fresh_dir(spark, "cold-start-documents"))
    return feed


def recommendation_backtest(spark: SparkSession, root: str, anchors: Sequence[str] = ("2026-10-10", "2026-10-17", "2026-10-24"), n: int = 20) -> DataFrame:
    """Per anchor date, how often users then read what their interests, or mere popularity, would have recommended.

    Only users who read something new in the following seven days count. ``hit_rate`` is the share
    of them with such an item in their list of ``n``, ``recall`` the mean share of such items in it.
    """
    items = stored(item_vectors(spark, root).select(F.col("hid").alias("hashId"), "vector"), "backtest-items")
    views = read_table(spark, root, "front_events").select("deviceId", root_id("hashId").alias("hashId"), "event_date").filter("deviceId is not null")
    days = views.join(items, "hashId", "left_semi").groupBy("deviceId", "hashId").agg(F.min("event_date").alias("first"))
    days = stored(days, "first-views")
    out = None
    for anchor in anchors:
        seen = days.filter(F.col("first") <= anchor)
        later = days.filter((F.col("first") > anchor) & (F.col("first") <= shift_day(anchor, 7)))
        users = _interested_users(spark, root, anchor).join(later.select("deviceId").distinct(), "deviceId", "left_semi")
        users = stored(users, "backtest-users")
        readers = items.select("hashId").join(seen.groupBy("hashId").agg(F.count(F.lit(1)).alias("readers")), "hashId", "left")
        readers = readers.select("hashId", F.array(F.coalesce("readers", F.lit(0)).cast("double")).alias("vector"))
        relevant = later.join(users, "deviceId", "left_semi").select("deviceId", "hashId")
        lists = {"vector": (users, items), "popular": (users.select("deviceId", F.array(F.lit(1.0)).alias("vector")), readers)}
        for method, (who, what) in lists.items():
            listed = best_unseen_items(who, what, seen, n).select("deviceId", "hashId", F.lit(1).alias("hit"))
            found = relevant.join(listed, ["deviceId", "hashId"], "left").groupBy("deviceId").agg(F.count("hit").alias("hits"), F.count(F.lit(1)).alias("all"))
            rates = found.agg(F.count(F.lit(1)).alias("users"), F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"), F.avg(F.col("hits") / F.col("all")).alias("recall"))
            row = rates.filter("users > 0").select(F.lit(anchor).cast("date").alias("anchor"), F.lit(method).alias("method"), "users", "hit_rate", "recall")
            out = row if out is None else out.unionByName(row)
    return out


FEED_RECOMMENDATIONS_SQL = f"""
WITH u AS (SELECT * FROM ({IDF_USER_VECTORS_SQL}) WHERE len(list_filter(topic_avg_embedding, lambda x: x IS NULL)) = 0),
i AS (SELECT hid AS hashId, vector FROM ({VALID_ITEM_VECTORS_SQL}) WHERE hid IN (SELECT hashId FROM ({ELIGIBLE_ITEMS_SQL}))),
seen AS (SELECT DISTINCT deviceId, split_part(hashId, '-', 1) AS hashId FROM front_events),
s AS (
  SELECT u.deviceId, i.hashId, list_sum(list_transform(range(1, len(i.vector) + 1), lambda k: u.topic_avg_embedding[k] * i.vector[k])) AS score
  FROM u, i WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.deviceId = u.deviceId AND seen.hashId = i.hashId)
),
r AS (SELECT deviceId, CAST(row_number() OVER (PARTITION BY deviceId ORDER BY score DESC, hashId) AS INT) AS rank, hashId, score FROM s)
SELECT * FROM r WHERE rank <= 20
"""

COLD_START_FEED_SQL = f"""
WITH i AS ({ELIGIBLE_ITEMS_SQL}),
v AS (SELECT DISTINCT deviceId, split_part(hashId, '-', 1) AS hashId, state_name AS state FROM front_events LEFT JOIN districts USING (districtCode)
      WHERE eventName = 'TimeSpent-Front' AND deviceId IS NOT NULL),
s AS (SELECT DISTINCT state_name AS state FROM districts UNION ALL SELECT 'all'),
t AS (SELECT hashId, count(DISTINCT deviceId) AS total_readers FROM v GROUP BY 1),
l AS (SELECT state, hashId, count(*) AS readers FROM v WHERE state IS NOT NULL GROUP BY 1, 2 UNION ALL SELECT 'all', * FROM t),
r AS (SELECT s.state, i.hashId, coalesce(readers, 0) AS readers, coalesce(total_readers, 0) AS total_readers
      FROM s CROSS JOIN i LEFT JOIN l ON l.state = s.state AND l.hashId = i.hashId LEFT JOIN t ON t.hashId = i.hashId),
k AS (SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY readers DESC, total_readers DESC, hashId) AS INTEGER) AS rank, hashId, readers, total_readers FROM r)
SELECT * FROM k WHERE rank <= 20
"""
