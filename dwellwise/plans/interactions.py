"""Queries over the interaction tables: each takes ``(spark, root)`` and reads ``root``'s tables.

The ``*_SQL`` constants state the same results in plain SQL over the tables registered as
views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.functions.columns import root_id
from dwellwise.operators import interactions as ops
from dwellwise.sources import raw_logs
from dwellwise.sources.tables import read_table
from dwellwise.session import fresh_dir


def _front(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "front_events")


def dwell_interactions(spark: SparkSession, root: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Maximum dwell per user and root item over English main-app card views."""
    return ops.dwell_interactions(_front(spark, root), begin, end)


def clean_view_events(spark: SparkSession, root: str) -> DataFrame:
    """Card views with known event, sane dwell and position, categories and a real user."""
    return ops.clean_view_events(_front(spark, root))


def interaction_detail(spark: SparkSession, root: str) -> DataFrame:
    """Per user, root item and category: max dwell, best position and last view time."""
    return ops.interaction_detail(ops.clean_view_events(_front(spark, root)))


def notification_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Per user and root item: notifications shown and opened, and max dwell."""
    return ops.notification_interactions(read_table(spark, root, "other_events"))


def content_roots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "content").select(root_id("_id").alias("hashId")).distinct()


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed mean dwell per root item (prior 7 s from one pseudo view), content items included."""
    inter = ops.dwell_interactions(_front(spark, root))
    return ops.item_popularity(inter, content_roots(spark, root)).select(
        "hashId", "pairs", "dwell_sum", "mean_dwell"
    )


def engaged_views(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose dwell is more than 2.5 times the item's smoothed mean dwell."""
    return ops.engaged_views(ops.dwell_interactions(_front(spark, root)))


def item_idf(spark: SparkSession, root: str) -> DataFrame:
    """ln(distinct engaged items / the item's distinct engaged users) per engaged item."""
    return ops.item_idf(ops.engaged_views(ops.dwell_interactions(_front(spark, root))))


def active_users(spark: SparkSession, root: str, lo: int = 144, hi: int = 9630) -> DataFrame:
    """Users whose count of distinct viewed root items lies strictly between lo and hi."""
    return ops.active_users(ops.dwell_interactions(_front(spark, root)), lo, hi)


def user_item_activity(spark: SparkSession, root: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Notification shown/opened counts beside view count and dwell per user and item."""
    return ops.user_item_activity(_front(spark, root), read_table(spark, root, "other_events"), begin, end)


def _write_bad_count(spark: SparkSession, name: str, count: int) -> None:
    spark.createDataFrame([(name, count)], "stream string, bad_lines long").coalesce(1).write.mode(
        "overwrite"
    ).json(fresh_dir(spark, f"bad_lines/{name}"))


def raw_view_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Max dwell per user and root item from raw batched view lines; bad lines are counted."""
    lines = read_table(spark, root, "raw_lines").filter(F.col("stream") == "views")
    parsed = raw_logs.parse_view_lines(lines)
    _write_bad_count(spark, "views", raw_logs.bad_line_count(parsed))
    recs = raw_logs.view_records(parsed)
    return recs.groupBy("deviceId", "hashId").agg(F.max("timeSpent").alias("timeSpent"))


def raw_notification_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Shown and opened counts and max dwell per user and root item from raw notification lines."""
    lines = read_table(spark, root, "raw_lines").filter(F.col("stream") == "notifications")
    parsed = raw_logs.parse_notification_lines(lines)
    _write_bad_count(spark, "notifications", raw_logs.bad_line_count(parsed))
    return raw_logs.notification_interactions_from_records(raw_logs.notification_records(parsed))


# English main-app card views, the view filter several queries share.
ENGLISH_VIEWS_SQL = """
SELECT * FROM front_events
WHERE eventName = 'TimeSpent-Front'
  AND appName IS NOT NULL AND appName NOT IN ('lite', 'clip')
  AND tenant IS NOT NULL AND tenant NOT IN ('hi', 'HINDI', 'Hindi', 'hindi')
  AND deviceId IS NOT NULL
"""



def date_range_sql(begin: str | None = None, end: str | None = None, column: str = "event_date") -> str:
    """A SQL condition for ``column`` in [begin, end] (TRUE when unbounded)."""
    terms = ["TRUE"]
    if begin is not None:
        terms.append(f"{column} >= DATE '{begin}'")
    if end is not None:
        terms.append(f"{column} <= DATE '{end}'")
    return " AND ".join(terms)


def dwell_interactions_sql(begin: str | None = None, end: str | None = None) -> str:
    return f"""
SELECT deviceId, split_part(hashId, '-', 1) AS hashId, max(overallTimeSpent) AS overallTimeSpent
FROM ({ENGLISH_VIEWS_SQL}) v
WHERE hashId IS NOT NULL AND {date_range_sql(begin, end)}
GROUP BY 1, 2
HAVING max(overallTimeSpent) IS NOT NULL
"""


DWELL_INTERACTIONS_SQL = dwell_interactions_sql()

CLEAN_VIEW_EVENTS_SQL = """
SELECT deviceId, hashId, eventTimestamp, overallTimeSpent, cardViewPosition, categories, event_date
FROM front_events
WHERE eventName = 'TimeSpent-Front' AND overallTimeSpent IS NOT NULL AND overallTimeSpent < 100
  AND cardViewPosition BETWEEN 0 AND 200 AND categories IS NOT NULL
  AND deviceId IS NOT NULL
  AND deviceId NOT IN ('', '000000000000000', '00000000', '00000000-0000-0000-0000-000000000000')
"""

INTERACTION_DETAIL_SQL = f"""
WITH p AS (
  SELECT deviceId, split_part(hashId, '-', 1) AS hashId,
         max(overallTimeSpent) AS dwell, min(cardViewPosition) AS position,
         max(CASE WHEN eventTimestamp < 15000000000 THEN eventTimestamp * 1000 ELSE eventTimestamp END) AS last_ts,
         list_distinct(flatten(list(list_transform(categories, lambda x: lower(x))))) AS cats
  FROM ({CLEAN_VIEW_EVENTS_SQL}) c
  GROUP BY 1, 2
)
SELECT deviceId, hashId, unnest(CASE WHEN len(cats) > 0 THEN cats ELSE [''] END) AS category,
       dwell, position, last_ts
FROM p
"""

NOTIFICATION_INTERACTIONS_SQL = """
WITH a AS (
  SELECT deviceId, split_part(hashId, '-', 1) AS hashId, max(overallTimeSpent) AS timeSpent,
         sum(coalesce(notificationShown, 0)) AS s, sum(coalesce(notificationOpened, 0)) AS o
  FROM other_events
  WHERE eventName IN ('Notification Shown', 'Notification Opened')
    AND appName IS NOT NULL AND appName NOT IN ('lite', 'clip')
    AND tenant IS NOT NULL AND tenant NOT IN ('hi', 'HINDI', 'Hindi', 'hindi')
    AND deviceId IS NOT NULL AND hashId IS NOT NULL
  GROUP BY 1, 2
)
SELECT deviceId, hashId, timeSpent, CAST(greatest(s, o) AS BIGINT) AS notiShown, CAST(o AS BIGINT) AS notiOpened
FROM a
"""

ITEM_POPULARITY_SQL = f"""
WITH i AS ({DWELL_INTERACTIONS_SQL}),
s AS (SELECT hashId, count(*) AS pairs, sum(overallTimeSpent) AS dwell_sum FROM i GROUP BY 1),
c AS (SELECT DISTINCT split_part(_id, '-', 1) AS hashId FROM content)
SELECT coalesce(s.hashId, c.hashId) AS hashId, coalesce(pairs, 0) AS pairs,
       coalesce(dwell_sum, 0.0) AS dwell_sum,
       (7.0 + coalesce(dwell_sum, 0.0)) / (1.0 + coalesce(pairs, 0)) AS mean_dwell
FROM s FULL JOIN c ON s.hashId = c.hashId
"""



def engaged_views_sql(begin: str | None = None, end: str | None = None) -> str:
    return f"""
WITH i AS ({dwell_interactions_sql(begin, end)}),
m AS (SELECT hashId, (7.0 + sum(overallTimeSpent)) / (1.0 + count(*)) AS mean_dwell FROM i GROUP BY 1)
SELECT i.deviceId, i.hashId, i.overallTimeSpent
FROM i JOIN m USING (hashId)
WHERE i.overallTimeSpent > 2.5 * m.mean_dwell
"""


ENGAGED_VIEWS_SQL = engaged_views_sql()

ITEM_IDF_SQL = f"""
WITH e AS ({ENGAGED_VIEWS_SQL})
SELECT hashId, count(DISTINCT deviceId) AS users,
       ln((SELECT count(DISTINCT hashId) FROM e) / count(DISTINCT deviceId)) AS idf
FROM e GROUP BY 1
"""

ACTIVE_USERS_SQL = f"""
SELECT deviceId, count(DISTINCT hashId) AS items
FROM ({DWELL_INTERACTIONS_SQL}) i
GROUP BY 1
HAVING count(DISTINCT hashId) > 144 AND count(DISTINCT hashId) < 9630
"""

USER_ITEM_ACTIVITY_SQL = """
WITH n AS (
  SELECT deviceId, hashId,
         count(*) FILTER (WHERE eventName = 'Notification Shown') AS shown,
         count(*) FILTER (WHERE eventName = 'Notification Opened') AS opened
  FROM other_events
  WHERE eventName IN ('Notification Shown', 'Notification Opened')
    AND upper(coalesce(appName, '')) IN ('', 'UNKNOWN', 'TIDINGS')
    AND deviceId IS NOT NULL AND hashId IS NOT NULL
  GROUP BY 1, 2
), v AS (
  SELECT deviceId, hashId, count(*) AS views, sum(overallTimeSpent) AS dwell
  FROM front_events
  WHERE eventName = 'TimeSpent-Front'
    AND upper(coalesce(appName, '')) IN ('', 'UNKNOWN', 'TIDINGS')
    AND deviceId IS NOT NULL AND hashId IS NOT NULL
  GROUP BY 1, 2
)
SELECT coalesce(n.deviceId, v.deviceId) AS deviceId, coalesce(n.hashId, v.hashId) AS hashId,
       shown, opened, views, dwell
FROM n FULL JOIN v ON n.deviceId = v.deviceId AND n.hashId = v.hashId
"""

RAW_VIEW_INTERACTIONS_SQL = """
WITH l AS (
  SELECT json_extract(line, '$.batch') AS b FROM raw_lines
  WHERE stream = 'views' AND json_valid(line)
), e AS (
  SELECT unnest(from_json(b, '["json"]')) AS e FROM l WHERE json_type(b) = 'ARRAY'
), r AS (
  SELECT json_extract_string(e, '$.properties.deviceId') AS deviceId,
         split_part(json_extract_string(e, '$.properties.hashId'), '-', 1) AS hashId,
         json_extract_string(e, '$.properties.timeSpent') AS t,
         lower(json_extract_string(e, '$.event')) AS ev
  FROM e
)
SELECT deviceId, hashId, max(TRY_CAST(t AS BIGINT)) AS timeSpent
FROM r
WHERE ev = 'timespent-front' AND deviceId IS NOT NULL AND deviceId <> ''
  AND regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) BETWEEN 0 AND 100
GROUP BY 1, 2
"""

RAW_NOTIFICATION_INTERACTIONS_SQL = """
WITH r AS (
  SELECT json_extract_string(line, '$.device_id') AS deviceId,
         split_part(json_extract_string(line, '$.hashId'), '-', 1) AS hashId,
         json_extract_string(line, '$.event_name') AS ev,
         TRY_CAST(json_extract_string(line, '$.short_time') AS DOUBLE) AS st
  FROM raw_lines WHERE stream = 'notifications' AND json_valid(line)
), a AS (
  SELECT deviceId, hashId, max(st) AS timeSpent,
         sum(CASE WHEN ev = 'Notification Opened' THEN 1 ELSE 0 END) AS o,
         sum(CASE WHEN ev = 'Notification Shown' THEN 1 ELSE 0 END) AS s
  FROM r
  WHERE lower(ev) IN ('notification opened', 'notification shown') AND deviceId IS NOT NULL AND deviceId <> ''
  GROUP BY 1, 2
)
SELECT deviceId, hashId, timeSpent, CAST(o AS BIGINT) AS notiOpened, CAST(greatest(s, o) AS BIGINT) AS notiShown
FROM a
"""
