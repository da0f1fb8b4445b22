"""Affinity queries: monthly category profiles, depth-band scores, composite scores, deciles.

Monthly queries take ``month`` ('yyyy-MM'); affinity features take ``as_of`` and cover the 31
days that end the day before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dwellwise.functions.columns import CATEGORY_ALIASES, month_bounds, shift_day
from dwellwise.operators import affinity as aff
from dwellwise.session import fresh_dir, stored
from dwellwise.sources.tables import read_table

DEFAULT_MONTH = "2026-10"
DEFAULT_AS_OF = "2026-11-01"

RATIO_COLUMNS = (
    "deviceid", "category", "total_views", "total_time_spent", "notif_open_to_shown", "back_to_short",
    "avg_time_spent", "percent_time_spent_per_category",
)
PROFILE_COLUMNS = ("deviceid", "category", "cohort", "days_active", "ts_percentile", "rank_ts", "rank_views", "color")


def feature_window(as_of: str) -> tuple[str, str]:
    """The 31 days ending the day before ``as_of``."""
    return shift_day(as_of, -31), shift_day(as_of, -1)


def category_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Canonical lower-case category names for each distinct raw category and piece."""
    return aff.category_cleaning(read_table(spark, root, "daily_category"))


def category_totals(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Summed daily activity counters per user and cleaned category for one month."""
    return aff.category_totals(read_table(spark, root, "daily_category"), *month_bounds(month))


def days_active(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Active days per user in a month, in its last week, and their global percentile."""
    return aff.days_active(read_table(spark, root, "daily_category"), *month_bounds(month))


def engagement_ratios(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """User totals, open rate, back-view rate and dwell shares per user and category."""
    totals = aff.category_totals(read_table(spark, root, "daily_category"), *month_bounds(month))
    return aff.engagement_ratios(totals).select(*RATIO_COLUMNS)


def modal_relevancy_colour(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per user and topic, the relevancy colour chosen most often in a local month."""
    return aff.modal_relevancy_colour(read_table(spark, root, "other_events"), *month_bounds(month))


def profile_between(spark: SparkSession, root: str, begin: str, end: str) -> DataFrame:
    """The category profile over event days [begin, end] (all columns, unwritten)."""
    daily = read_table(spark, root, "daily_category")
    ratios = aff.engagement_ratios(aff.category_totals(daily, begin, end))
    active = aff.days_active(daily, begin, end)
    colours = aff.modal_relevancy_colour(read_table(spark, root, "other_events"), begin, end)
    return aff.category_profile(ratios, read_table(spark, root, "users"), active, colours)


def category_profile(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, out: str | None = None) -> DataFrame:
    """Monthly category profile, written over the previous profile table and read back."""
    out = out or fresh_dir(spark, "category_profile")
    profile_between(spark, root, *month_bounds(month)).select(*PROFILE_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def session_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each view's position in its session by time, and the user's deepest position."""
    columns = ["deviceId", "sessionids", "eventTimestamp", "hashId", "pos"]
    numbered = stored(aff.session_positions(read_table(spark, root, "front_events")).select(columns), "numbered-views")
    return aff.with_session_depth(numbered).select(*columns, "depth")


def depth_band_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user and category, a score from band ranks of average clipped dwell by session depth."""
    return aff.depth_band_scores(
        read_table(spark, root, "front_events"), read_table(spark, root, "content"), *feature_window(as_of)
    )


def composite_for(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    begin, end = feature_window(as_of)
    ratios = aff.engagement_ratios(aff.category_totals(read_table(spark, root, "daily_category"), begin, end))
    depth = aff.depth_band_scores(
        read_table(spark, root, "front_events"), read_table(spark, root, "content"), begin, end, with_depth=False
    )
    return aff.composite_scores(aff.affinity_ranks(ratios, read_table(spark, root, "users")), depth)


def composite_for_windows(spark: SparkSession, root: str, labelled_as_ofs: Sequence[tuple[str, str]]) -> DataFrame:
    """Composite scores for several as_of dates in one plan, keyed by ``period`` (the label).

    Each daily and view row is tagged with the feature windows it falls in, and
    every aggregation, window and join carries ``period`` in its key.
    """
    windows = [(label, *feature_window(as_of)) for label, as_of in labelled_as_ofs]
    by = ("period",)
    daily = aff.tag_windows(read_table(spark, root, "daily_category"), "event_date", windows)
    ratios = aff.engagement_ratios(aff.category_totals(daily, None, None, by=by), by=by)
    ranks = aff.affinity_ranks(ratios, read_table(spark, root, "users"), by=by)
    front = aff.tag_windows(read_table(spark, root, "front_events"), "event_date", windows)
    depth = aff.depth_band_scores(front, read_table(spark, root, "content"), None, None, by=by, with_depth=False)
    return aff.composite_scores(ranks, depth, by=by)


def composite_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user and category, Mean, Product and RMS of the dwell and view affinity ranks."""
    return composite_for(spark, root, as_of)


def affinity_deciles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user, a 1-10 decile of each of ten categories from summed score deciles."""
    return aff.affinity_deciles(composite_for(spark, root, as_of))


def like_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user, categories in the top two deciles and in the bottom ones."""
    return aff.like_counts(aff.affinity_deciles(composite_for(spark, root, as_of)))


# SQL statements of the same results.

def clean_category_sql(expr: str) -> str:
    """SQL for the cleaned pieces of raw category text."""
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CATEGORY_ALIASES.items())
    return (
        f"list_transform(string_split(replace(replace({expr}, ' ', ''), '-', '_'), ','), "
        f"lambda p: CASE lower(p) {cases} ELSE lower(p) END)"
    )


def _daily_rows_sql(begin: str, end: str) -> str:
    return f"""
SELECT * FROM daily_category
WHERE event_date BETWEEN DATE '{begin}' AND DATE '{end}'
  AND upper(coalesce(appname, '')) IN ('', 'UNKNOWN', 'TIDINGS')
"""


CATEGORY_CLEANING_SQL = f"""
WITH r AS (SELECT DISTINCT category AS raw_category FROM daily_category WHERE category IS NOT NULL),
p AS (SELECT raw_category, {clean_category_sql('raw_category')} AS pieces FROM r)
SELECT raw_category, CAST(unnest(range(1, len(pieces) + 1)) AS INTEGER) AS pos, unnest(pieces) AS category FROM p
"""


def category_totals_sql(begin: str, end: str) -> str:
    return f"""
WITH p AS (
  SELECT deviceid, unnest({clean_category_sql('category')}) AS category, short_views, time_spent,
         Time_Spent_on_Full_Story AS full_story_time, notif_open, notif_shown, bookmarked, shared, back_views
  FROM ({_daily_rows_sql(begin, end)}) r
)
SELECT deviceid, category, sum(short_views) AS short_views, sum(time_spent) AS time_spent,
       sum(full_story_time) AS full_story_time, sum(notif_open) AS notif_open, sum(notif_shown) AS notif_shown,
       sum(bookmarked) AS bookmarked, sum(shared) AS shared, sum(back_views) AS back_views
FROM p GROUP BY 1, 2
"""


def days_active_sql(begin: str, end: str) -> str:
    return f"""
WITH a AS (SELECT DISTINCT deviceid, event_date FROM ({_daily_rows_sql(begin, end)}) r WHERE short_views >= 1),
u AS (
  SELECT deviceid, count(*) AS days_active,
         count(*) FILTER (WHERE event_date >= DATE '{shift_day(end, -6)}') AS rd
  FROM a GROUP BY 1
)
SELECT deviceid, days_active, CASE WHEN rd > 0 THEN rd END AS recent_days,
       round(100 * percent_rank() OVER (ORDER BY days_active), 5) AS days_active_percentile
FROM u
"""


def engagement_ratios_sql(begin: str, end: str) -> str:
    return f"""
WITH t AS ({category_totals_sql(begin, end)}),
a AS (SELECT *, CASE WHEN short_views <> 0 THEN time_spent / short_views END AS avg_time_spent FROM t)
SELECT deviceid, category, short_views,
       sum(short_views) OVER w AS total_views, sum(time_spent) OVER w AS total_time_spent,
       CASE WHEN notif_shown <> 0 THEN round(100.0 * notif_open / notif_shown, 5) END AS notif_open_to_shown,
       CASE WHEN short_views <> 0 THEN round(100.0 * back_views / short_views, 5) END AS back_to_short,
       avg_time_spent,
       CASE WHEN sum(avg_time_spent) OVER w <> 0 THEN round(avg_time_spent / sum(avg_time_spent) OVER w, 5) END
         AS percent_time_spent_per_category
FROM a WINDOW w AS (PARTITION BY deviceid)
"""


def modal_relevancy_colour_sql(begin: str, end: str) -> str:
    return f"""
WITH r AS (
  SELECT deviceId, lower(tag) AS category, color FROM other_events
  WHERE upper(eventName) = 'RELEVANCY OPTION SELECTED' AND eventTimestamp IS NOT NULL
    AND CAST(epoch_ms(eventTimestamp) + INTERVAL 330 MINUTE AS DATE) BETWEEN DATE '{begin}' AND DATE '{end}'
), c AS (
  SELECT deviceId, category, color, count(*) AS n FROM r
  WHERE category IS NOT NULL AND color IS NOT NULL GROUP BY 1, 2, 3
), k AS (
  SELECT *, row_number() OVER (PARTITION BY deviceId, category ORDER BY n DESC, color ASC) AS rn FROM c
)
SELECT deviceId, category, color FROM k WHERE rn = 1
"""


def category_profile_sql(begin: str, end: str) -> str:
    cats = ", ".join(f"'{c}'" for c in aff.PROFILE_CATEGORIES)
    return f"""
WITH er AS ({engagement_ratios_sql(begin, end)}),
j AS (
  SELECT er.*, CASE WHEN u.created_datetime < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'before_cutoff'
                    ELSE u.power_user_flg END AS cohort
  FROM er JOIN users u USING (deviceid) WHERE category IN ({cats})
), k AS (
  SELECT *, round(100 * percent_rank() OVER (
           PARTITION BY cohort, category, CASE WHEN total_views > 50 THEN 1 WHEN total_views <= 50 THEN 2 END
           ORDER BY avg_time_spent ASC NULLS FIRST), 5) AS ts_percentile
  FROM j
), r AS (
  SELECT *,
    percent_rank() OVER (PARTITION BY deviceid, CASE WHEN short_views >= 1 THEN 1 END ORDER BY ts_percentile ASC NULLS FIRST) AS rank_ts,
    percent_rank() OVER (PARTITION BY deviceid, CASE WHEN short_views >= 1 THEN 1 END ORDER BY short_views ASC NULLS FIRST) AS rank_views
  FROM k
)
SELECT r.deviceid, r.category, r.cohort, d.days_active, r.ts_percentile, r.rank_ts, r.rank_views, c.color
FROM r
LEFT JOIN ({days_active_sql(begin, end)}) d ON d.deviceid = r.deviceid
LEFT JOIN ({modal_relevancy_colour_sql(begin, end)}) c ON c.deviceId = r.deviceid AND c.category = r.category
"""


SESSION_POSITIONS_BODY_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY sessionids ORDER BY eventTimestamp ASC NULLS FIRST,
          hashId ASC NULLS FIRST, overallTimeSpent ASC NULLS FIRST, deviceId ASC NULLS FIRST) AS INTEGER) AS pos
FROM {source} WHERE sessionids IS NOT NULL AND eventTimestamp IS NOT NULL
"""

SESSION_POSITIONS_SQL = f"""
WITH n AS ({SESSION_POSITIONS_BODY_SQL.format(source='front_events')})
SELECT deviceId, sessionids, eventTimestamp, hashId, pos, CAST(max(pos) OVER (PARTITION BY deviceId) AS INTEGER) AS depth
FROM n
"""


def depth_band_scores_sql(begin: str, end: str) -> str:
    views = f"""(SELECT * FROM front_events WHERE event_date BETWEEN DATE '{begin}' AND DATE '{end}'
      AND upper(coalesce(appName, '')) IN ('', 'UNKNOWN', 'TIDINGS'))"""
    return f"""
WITH n AS ({SESSION_POSITIONS_BODY_SQL.format(source=views)}),
d AS (SELECT deviceId, max(pos) AS depth FROM n GROUP BY 1),
c AS (
  SELECT n.deviceId, n.pos, CASE WHEN overallTimeSpent IS NULL THEN NULL ELSE least(overallTimeSpent, 100.0) END AS dwell,
         unnest(list_transform(ct.categories, lambda x: replace(replace(x, ' ', ''), '-', '_'))) AS category
  FROM n JOIN content ct ON ct._id = n.hashId WHERE len(ct.categories) > 0
),
b AS (SELECT *, CASE WHEN pos <= 5 THEN 1 WHEN pos <= 17 THEN 2 WHEN pos <= 78 THEN 3 ELSE 4 END AS band FROM c),
p AS (
  SELECT deviceId, category,
         avg(dwell) FILTER (WHERE band = 1) AS b1, avg(dwell) FILTER (WHERE band = 2) AS b2,
         avg(dwell) FILTER (WHERE band = 3) AS b3, avg(dwell) FILTER (WHERE band = 4) AS b4,
         count(DISTINCT band) AS bands
  FROM b GROUP BY 1, 2
),
r AS (
  SELECT *,
    percent_rank() OVER (PARTITION BY deviceId ORDER BY b1 ASC NULLS FIRST) AS r1,
    percent_rank() OVER (PARTITION BY deviceId ORDER BY b2 ASC NULLS FIRST) AS r2,
    percent_rank() OVER (PARTITION BY deviceId ORDER BY b3 ASC NULLS FIRST) AS r3,
    percent_rank() OVER (PARTITION BY deviceId ORDER BY b4 ASC NULLS FIRST) AS r4
  FROM p
)
SELECT r.deviceId, r.category, CAST(d.depth AS INTEGER) AS depth, CAST(r.bands AS INTEGER) AS bands,
       round((r1 + r2 + r3 + r4) / bands, 5) AS score
FROM r JOIN d USING (deviceId)
"""


def composite_scores_sql(as_of: str) -> str:
    begin, end = feature_window(as_of)
    return f"""
WITH f AS (
  SELECT DISTINCT p.deviceid, p.category, p.cohort, p.rank_ts, p.rank_views, s.score
  FROM ({category_profile_sql(begin, end)}) p
  LEFT JOIN ({depth_band_scores_sql(begin, end)}) s ON s.deviceId = p.deviceid AND s.category = p.category
  WHERE p.deviceid NOT IN ('000000000000000', '00000000')
), ab AS (SELECT deviceid, category, cohort, (score + rank_ts) / 2 AS a, rank_views AS b FROM f)
SELECT deviceid, category, cohort, (a + b) / 2 AS Mean, a * b AS Product, sqrt((a * a + b * b) / 2) AS RMS FROM ab
"""


def affinity_deciles_sql(as_of: str) -> str:
    cols = ",\n       ".join(
        f"CAST(coalesce(max(qranksum) FILTER (WHERE category = '{c}'), 0) AS INTEGER) AS {c}"
        for c in aff.DECILE_CATEGORIES
    )
    cats = ", ".join(f"'{c}'" for c in aff.DECILE_CATEGORIES)
    return f"""
WITH c AS ({composite_scores_sql(as_of)}),
f AS (SELECT * FROM c WHERE Mean IS NOT NULL AND Product IS NOT NULL AND RMS IS NOT NULL),
n AS (
  SELECT deviceid, category,
         ntile(10) OVER (PARTITION BY deviceid ORDER BY Mean, category)
       + ntile(10) OVER (PARTITION BY deviceid ORDER BY Product, category)
       + ntile(10) OVER (PARTITION BY deviceid ORDER BY RMS, category) AS ranksum
  FROM f
),
q AS (SELECT deviceid, category, ntile(10) OVER (PARTITION BY deviceid ORDER BY ranksum, category) AS qranksum FROM n)
SELECT deviceid,
       {cols}
FROM q WHERE category IN ({cats}) GROUP BY deviceid
"""


def like_counts_sql(as_of: str) -> str:
    fav = " + ".join(f"CAST({c} IN (9, 10) AS INTEGER)" for c in aff.DECILE_CATEGORIES)
    dis = " + ".join(f"CAST({c} IN (0, 1, 2) AS INTEGER)" for c in aff.DECILE_CATEGORIES)
    return f"""
SELECT deviceid, CAST({fav} AS INTEGER) AS favourite_count, CAST({dis} AS INTEGER) AS dislike_count
FROM ({affinity_deciles_sql(as_of)}) d
"""


_MONTH = month_bounds(DEFAULT_MONTH)
_WINDOW = feature_window(DEFAULT_AS_OF)

CATEGORY_TOTALS_SQL = category_totals_sql(*_MONTH)
DAYS_ACTIVE_SQL = days_active_sql(*_MONTH)
ENGAGEMENT_RATIOS_SQL = f"SELECT {', '.join(RATIO_COLUMNS)} FROM ({engagement_ratios_sql(*_MONTH)}) e"
MODAL_RELEVANCY_COLOUR_SQL = modal_relevancy_colour_sql(*_MONTH)
CATEGORY_PROFILE_SQL = category_profile_sql(*_MONTH)
DEPTH_BAND_SCORES_SQL = depth_band_scores_sql(*_WINDOW)
COMPOSITE_SCORES_SQL = composite_scores_sql(DEFAULT_AS_OF)
AFFINITY_DECILES_SQL = affinity_deciles_sql(DEFAULT_AS_OF)
LIKE_COUNTS_SQL = like_counts_sql(DEFAULT_AS_OF)
