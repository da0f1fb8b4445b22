"""Queries about when users come: retention, visits and the best time to notify them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.functions.columns import not_placeholder_user, row_digest
from dwellwise.operators import notifications as noti
from dwellwise.operators import visits
from dwellwise.sources.tables import EVENT_FAMILIES, read_table


def notification_send_times(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Per local hour of sending: notifications shown, share opened and median time to open."""
    return noti.send_time_report(read_table(spark, root, "other_events"), hours)


def install_retention(spark: SparkSession, root: str, begin: str = "2026-08-01", as_of: str = "2026-11-01") -> DataFrame:
    """Weekly retention of new users by the month they joined and their platform."""
    views = read_table(spark, root, "front_events").filter(F.col("eventName") == "TimeSpent-Front")
    return visits.weekly_retention(read_table(spark, root, "users"), views, begin, as_of)


def user_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Visits built from all event families: when, how long, what was read, and whether a notification brought the user.

    Shown notifications aren't visits; rows repeated within a family count once.
    """
    events, used = None, ["deviceId", "hashId", "eventName", "eventTimestamp"]
    for name in EVENT_FAMILIES:
        rows = read_table(spark, root, name).filter(F.lower("eventName") != "notification shown").filter(not_placeholder_user("deviceId") & F.col("eventTimestamp").isNotNull())
        rows = rows.select(*used, row_digest(rows, [c for c in rows.columns if c not in used]).alias("rest")).distinct().select(*used)
        events = rows if events is None else events.unionByName(rows)
    return visits.visits(events, gap_minutes)


_MS = "CASE WHEN eventTimestamp < 15000000000 THEN eventTimestamp * 1000 ELSE eventTimestamp END"

NOTIFICATION_SEND_TIMES_SQL = f"""
WITH e AS (
  SELECT DISTINCT deviceId, hashId, eventName, {_MS} AS t FROM other_events
  WHERE eventName IN ('Notification Shown', 'Notification Opened') AND deviceId IS NOT NULL AND hashId IS NOT NULL AND eventTimestamp IS NOT NULL
),
s AS (SELECT * FROM e WHERE eventName = 'Notification Shown'),
o AS (SELECT * FROM e WHERE eventName = 'Notification Opened'),
m AS (SELECT o.deviceId, o.hashId, s.t AS shown_at, min(o.t) AS opened_at FROM o ASOF JOIN s ON o.deviceId = s.deviceId AND o.hashId = s.hashId AND o.t >= s.t
      WHERE o.t - s.t <= 86400000 GROUP BY 1, 2, 3)
SELECT CAST(hour(epoch_ms(s.t) + INTERVAL 330 MINUTE) AS INTEGER) AS hour, count(*) AS shown, count(opened_at) AS opened,
       count(opened_at) / count(*) AS open_rate, median((opened_at - s.t) / 1000) AS median_delay
FROM s LEFT JOIN m ON m.deviceId = s.deviceId AND m.hashId = s.hashId AND m.shown_at = s.t GROUP BY 1
"""

INSTALL_RETENTION_SQL = f"""
WITH u AS (
  SELECT deviceid, epoch_ms(created_datetime) AS born, strftime(created_datetime, '%Y-%m') AS cohort, coalesce(lower(platform), 'unknown') AS platform,
         (epoch_ms(TIMESTAMP '2026-11-01') - epoch_ms(created_datetime)) // 604800000 AS weeks
  FROM users WHERE created_datetime >= TIMESTAMP '2026-08-01' AND created_datetime < TIMESTAMP '2026-11-01'
),
b AS (SELECT deviceid, born, cohort, platform, unnest(range(weeks)) AS week FROM u),
a AS (SELECT DISTINCT b.deviceid, b.week FROM b JOIN front_events f ON f.deviceId = b.deviceid
      WHERE eventName = 'TimeSpent-Front' AND {_MS} >= born + week * 604800000 AND {_MS} < born + (week + 1) * 604800000)
SELECT cohort, platform, CAST(b.week AS INTEGER) AS week, count(*) AS users, count(a.deviceid) AS active, count(a.deviceid) / count(*) AS retention
FROM b LEFT JOIN a ON a.deviceid = b.deviceid AND a.week = b.week GROUP BY 1, 2, 3
"""

_VISIT_EVENTS = " UNION ALL ".join(f"""SELECT deviceId, hashId, eventName, {_MS} AS t FROM (SELECT DISTINCT * FROM {f}_events)
WHERE lower(eventName) <> 'notification shown' AND deviceId IS NOT NULL AND eventTimestamp IS NOT NULL
  AND deviceId NOT IN ('', '000000000000000', '00000000', '00000000-0000-0000-0000-000000000000')""" for f in ("front", "deck", "other", "search"))

USER_SESSIONS_SQL = f"""
WITH e AS ({_VISIT_EVENTS}),
p AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY deviceId ORDER BY t) > 1800000, true) AS begins FROM e),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY deviceId ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM p),
f AS (SELECT *, min(t) OVER (PARTITION BY deviceId, visit) AS start FROM n)
SELECT deviceId, epoch_ms(start) AS session_start, epoch_ms(max(t)) AS session_end, count(*) AS events,
       count(DISTINCT split_part(hashId, '-', 1)) AS items, bool_or(t = start AND lower(eventName) = 'notification opened') AS from_notification
FROM f GROUP BY deviceId, visit, start
"""
