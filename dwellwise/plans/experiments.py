"""Reports for editors and experimenters: search coverage and experiment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.functions.columns import month_bounds
from dwellwise.operators import affinity as aff
from dwellwise.operators import interactions as inter
from dwellwise.operators.experiments import compare_groups, split_by_hash
from dwellwise.operators.search import content_gaps
from dwellwise.plans.affinity import days_active_sql
from dwellwise.sources.tables import read_table

METRICS = ("shown", "opened", "views", "dwell", "open_rate")


def search_content_gaps(spark: SparkSession, root: str) -> DataFrame:
    """What users search for, and how many articles there are on it. Repeated log rows count once."""
    searches = read_table(spark, root, "search_events").filter(F.col("eventName") == "Search").distinct()
    return content_gaps(searches, read_table(spark, root, "content"))


def experiment_readout(spark: SparkSession, root: str, groups: DataFrame | None = None, begin: str = "2026-10-01", end: str = "2026-10-31") -> DataFrame:
    """Compare the groups A and B (deviceid, group) on notifications opened and reading in [begin, end].

    Without ``groups``, the users active in September are halved by hash.
    """
    if groups is None:
        groups = split_by_hash(aff.days_active(read_table(spark, root, "daily_category"), *month_bounds("2026-09")).filter("deviceid is not null"))
    activity = inter.user_item_activity(read_table(spark, root, "front_events"), read_table(spark, root, "other_events"), begin, end)
    sums = activity.groupBy(F.col("deviceId").alias("deviceid")).agg(*(F.sum(c).alias(c) for c in METRICS[:4]))
    outcomes = groups.join(sums, "deviceid", "left").fillna(0, list(METRICS[:4]))
    return compare_groups(outcomes.withColumn("open_rate", F.try_divide("opened", "shown")), METRICS)


SEARCH_CONTENT_GAPS_SQL = r"""
WITH s AS (SELECT deviceId, nullif(trim(regexp_replace(lower(searchTerm), '\s+', ' ', 'g')), '') AS term FROM (SELECT DISTINCT * FROM search_events) WHERE eventName = 'Search'),
t AS (SELECT term, count(*) AS searches, count(DISTINCT deviceId) AS users FROM s WHERE term IS NOT NULL GROUP BY 1),
c AS (SELECT createdAt, string_split(trim(regexp_replace(lower(title), '\s+', ' ', 'g')), ' ') AS words FROM content WHERE NOT coalesce(deleted, false))
SELECT term, searches, users, count(c.words) AS articles, max(createdAt) AS newest
FROM t LEFT JOIN c ON list_has_all(c.words, string_split(term, ' ')) GROUP BY 1, 2, 3
"""

_OUTCOMES = """
SELECT deviceId, sum(shown) AS shown, sum(opened) AS opened, sum(views) AS views, sum(dwell) AS dwell FROM (
  SELECT deviceId, count(*) FILTER (eventName = 'Notification Shown') AS shown, count(*) FILTER (eventName = 'Notification Opened') AS opened, 0 AS views, 0.0 AS dwell
  FROM other_events WHERE upper(coalesce(appName, '')) IN ('', 'UNKNOWN', 'TIDINGS') AND hashId IS NOT NULL AND event_date BETWEEN '2026-10-01' AND '2026-10-31' GROUP BY 1
  UNION ALL
  SELECT deviceId, 0, 0, count(*), coalesce(sum(overallTimeSpent), 0) FROM front_events
  WHERE eventName = 'TimeSpent-Front' AND upper(coalesce(appName, '')) IN ('', 'UNKNOWN', 'TIDINGS') AND hashId IS NOT NULL AND event_date BETWEEN '2026-10-01' AND '2026-10-31' GROUP BY 1)
GROUP BY 1
"""

EXPERIMENT_READOUT_SQL = f"""
WITH g AS (SELECT deviceid, CASE WHEN md5('42' || deviceid)[1] < '8' THEN 'A' ELSE 'B' END AS grp FROM ({days_active_sql(*month_bounds("2026-09"))}) WHERE deviceid IS NOT NULL),
o AS (SELECT grp, coalesce(shown, 0)::DOUBLE AS shown, coalesce(opened, 0)::DOUBLE AS opened, coalesce(views, 0)::DOUBLE AS views, coalesce(dwell, 0)::DOUBLE AS dwell,
             CASE WHEN shown > 0 THEN opened / shown END AS open_rate FROM g LEFT JOIN ({_OUTCOMES}) x ON x.deviceId = g.deviceid),
m AS ({" UNION ALL ".join(f"SELECT grp, '{m}' AS metric, {m} AS v FROM o" for m in METRICS)}),
a AS (SELECT metric, count(v) FILTER (grp = 'A') AS users_a, count(v) FILTER (grp = 'B') AS users_b, avg(v) FILTER (grp = 'A') AS mean_a, avg(v) FILTER (grp = 'B') AS mean_b,
             1.96 * sqrt(var_samp(v) FILTER (grp = 'A') / count(v) FILTER (grp = 'A') + var_samp(v) FILTER (grp = 'B') / count(v) FILTER (grp = 'B')) AS w FROM m GROUP BY 1)
SELECT metric, users_a, users_b, mean_a, mean_b, mean_a - mean_b AS diff, mean_a - mean_b - w AS low, mean_a - mean_b + w AS high FROM a
"""
