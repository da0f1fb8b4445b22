"""Profiling queries over the event log and daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.operators import interactions as inter
from dwellwise.operators import profiling as prof
from dwellwise.plans.interactions import CLEAN_VIEW_EVENTS_SQL
from dwellwise.session import fresh_dir
from dwellwise.sources.tables import EVENT_FAMILIES, read_table


def event_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct users per event family and event name over the whole log."""
    parts = [
        read_table(spark, root, name).select(F.lit(name.removesuffix("_events")).alias("family"), "eventName", "deviceId")
        for name in EVENT_FAMILIES
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return prof.value_counts(rows, ["family", "eventName"], distinct="deviceId")


def event_quality_report(spark: SparkSession, root: str, begin: str | None = None, end: str | None = None, out: str | None = None) -> DataFrame:
    """Daily health of the event log: volumes, repeated rows, missing users and times, late arrivals.

    Written to ``out`` by day; a later run replaces only the days from ``begin`` to ``end``.
    """
    report = None
    for name in EVENT_FAMILIES:
        part = prof.event_quality(inter.in_date_range(read_table(spark, root, name), begin, end)).select(F.lit(name.removesuffix("_events")).alias("family"), "*")
        report = part if report is None else report.unionByName(part)
    out = out or fresh_dir(spark, "event-quality")
    report.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(out)
    return spark.read.schema(report.schema).parquet(out).select(report.columns)


def dwell_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Summary statistics, a 30-bin density histogram and the mode of card-view dwell."""
    clean = inter.clean_view_events(read_table(spark, root, "front_events"))
    return prof.histogram(spark, clean, "overallTimeSpent", bins)


def row_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many daily-activity rows have each number of null fields."""
    return prof.row_null_counts(read_table(spark, root, "daily_category"))


def event_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per view and content category of the view's item."""
    views = read_table(spark, root, "front_events").select("deviceId", "hashId", "eventTimestamp", "overallTimeSpent")
    content = read_table(spark, root, "content").select(F.col("_id").alias("hashId"), F.col("categories").alias("content_categories"))
    return views.join(content, "hashId").select(
        "deviceId", "hashId", "eventTimestamp", "overallTimeSpent", F.explode("content_categories").alias("category")
    )


def view_completion_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per deck card view, time over card duration z-scored within the user, with the user's
    mean and spread of view time and a recency rank."""
    deck = read_table(spark, root, "deck_events").filter(
        (F.col("eventName") == "Deck Card View") & F.col("deviceId").isNotNull() & F.col("hashId").isNotNull()
        & F.col("timespent").isNotNull()
    ).select("deviceId", "hashId", "eventTimestamp", F.col("timespent").alias("time"))
    return prof.view_completion_scores(deck)


# SQL statements of the same results.

EVENT_NAME_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t.removesuffix('_events')}' AS family, eventName, count(*) AS rows, count(DISTINCT deviceId) AS users FROM {t} GROUP BY 2"
    for t in EVENT_FAMILIES
)

DWELL_HISTOGRAM_SQL = f"""
WITH v AS (SELECT overallTimeSpent AS v FROM ({CLEAN_VIEW_EVENTS_SQL}) c WHERE overallTimeSpent IS NOT NULL),
s AS (SELECT count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn, max(v) AS mx, (max(v) - min(v)) / 30 AS w FROM v),
m AS (SELECT v AS mode FROM v GROUP BY v ORDER BY count(*) DESC, v ASC LIMIT 1),
b AS (SELECT least(CAST(floor((v - s.mn) / s.w) AS INTEGER) + 1, 30) AS bin, count(*) AS c FROM v, s GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, s.mn + (g.bin - 1) * s.w AS lo, s.mn + g.bin * s.w AS hi, coalesce(b.c, 0) AS count,
       coalesce(b.c, 0) / (s.n * s.w) AS density, s.n, s.mean, s.std, s.mn AS min, s.mx AS max, m.mode
FROM g LEFT JOIN b USING (bin), s, m
"""

_DAILY_COLUMNS = ("deviceid", "category", "event_date", "appname", "short_views", "time_spent", "Time_Spent_on_Full_Story",
                  "notif_shown", "notif_open", "bookmarked", "shared", "back_views")

ROW_NULL_COUNTS_SQL = f"""
SELECT CAST({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in _DAILY_COLUMNS)} AS INTEGER) AS nulls, count(*) AS rows
FROM daily_category GROUP BY 1
"""

EVENT_CATEGORIES_SQL = """
SELECT f.deviceId, f.hashId, f.eventTimestamp, f.overallTimeSpent, unnest(c.categories) AS category
FROM front_events f JOIN content c ON c._id = f.hashId
"""

_LATE = """greatest(date_diff('day', CAST(epoch_ms(CASE WHEN eventTimestamp < 15000000000 THEN eventTimestamp * 1000 ELSE eventTimestamp END)
  + INTERVAL 330 MINUTE AS DATE), event_date), 0)"""

EVENT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS family, a.*, CAST(a.rows_ - d.n AS BIGINT) AS repeated FROM (
  SELECT event_date, count(*) AS rows_,
    count(*) FILTER (deviceId IS NULL OR deviceId IN ('', '000000000000000', '00000000', '00000000-0000-0000-0000-000000000000')) AS no_user,
    count(*) FILTER (eventTimestamp IS NULL) AS no_time, count(*) FILTER (eventTimestamp < 15000000000) AS in_seconds,
    count(*) FILTER ({_LATE} > 0) AS late, CAST(coalesce(max({_LATE}), 0) AS INTEGER) AS max_late_days
  FROM {f}_events GROUP BY 1) a JOIN (SELECT event_date, count(*) AS n FROM (SELECT DISTINCT * FROM {f}_events) GROUP BY 1) d USING (event_date)"""
    for f in ("front", "deck", "other", "search")
)
EVENT_QUALITY_REPORT_SQL = f"SELECT family, event_date, rows_ AS rows, repeated, no_user, no_time, in_seconds, late, max_late_days FROM ({EVENT_QUALITY_REPORT_SQL})"
