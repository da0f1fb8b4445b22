"""Segmentation queries: monthly decile panel, stability labels, interest documents, groups,
overlaps, samples and cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.functions.columns import month_bounds, next_month
from dwellwise.operators import affinity as aff
from dwellwise.operators import segments as seg
from dwellwise.operators.common import filter_cohort
from dwellwise.plans.affinity import (
    DEFAULT_AS_OF,
    DEFAULT_MONTH,
    affinity_deciles_sql,
    category_totals_sql,
    clean_category_sql,
    composite_for,
    composite_for_windows,
    composite_scores_sql,
    days_active_sql,
    engagement_ratios_sql,
    feature_window,
)
from dwellwise.session import fresh_dir
from dwellwise.sources import sinks
from dwellwise.sources.tables import read_table

PANEL_MONTHS = ("2026-08", "2026-09", "2026-10")
RUN_TIME = "2026-11-01 00:00:00"


def decile_panel_for(spark: SparkSession, root: str, months: Sequence[str]) -> DataFrame:
    """Each month's deciles (as_of = the first day of the next month), labelled by that month,
    computed for all months in one plan keyed by the label."""
    labelled = [(next_month(m), f"{next_month(m)}-01") for m in months]
    by = ("period",)
    deciles = aff.affinity_deciles(composite_for_windows(spark, root, labelled), by=by)
    return aff.deciles_long(deciles, by=by).select(
        "deviceid", F.col("period").alias("label_month"), "category", F.col("decile").cast("int")
    )


def monthly_decile_panel(spark: SparkSession, root: str, months: Sequence[str] = PANEL_MONTHS) -> DataFrame:
    """Per user, label month and category, the decile of the month before the label month."""
    return decile_panel_for(spark, root, months)


def panel_stats(spark: SparkSession, root: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Mean and sample standard deviation of monthly deciles per user and category."""
    return seg.panel_stats(decile_panel_for(spark, root, PANEL_MONTHS), begin, end)


def stability_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stably or volatilely liked, neutral or disliked, from decile mean and spread."""
    return seg.stability_labels(seg.panel_stats(decile_panel_for(spark, root, PANEL_MONTHS)))


def population_stability_labels(spark: SparkSession, root: str) -> DataFrame:
    """Liked or disliked, steady or not, judged by the quantiles of each category over all users."""
    return seg.population_labels(seg.panel_stats(decile_panel_for(spark, root, PANEL_MONTHS)))


def interest_profiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per user, aligned lists of categories from most to least liked, their deciles and shares of the month's views."""
    totals = aff.category_totals(read_table(spark, root, "daily_category"), *month_bounds(month))
    return seg.interest_profiles(aff.deciles_long(deciles_for(spark, root, as_of)), totals)


def interest_documents(spark: SparkSession, root: str, run_time: str = RUN_TIME, store: str | None = None) -> DataFrame:
    """Per-user category -> stability label documents, published by _id; all-negative users listed."""
    docs = seg.interest_documents(seg.stability_labels(seg.panel_stats(decile_panel_for(spark, root, PANEL_MONTHS))), run_time)
    path = fresh_dir(spark, "interest_documents_run")
    docs.write.mode("overwrite").parquet(path)
    docs = spark.read.parquet(path)
    sinks.publish(spark, docs.drop("all_negative"), store or fresh_dir(spark, "interest_store"))
    docs.filter(F.col("all_negative")).select("_id").write.mode("overwrite").parquet(fresh_dir(spark, "all_negative_users"))
    return docs


def decile_drift(spark: SparkSession, root: str, months: Sequence[str] = PANEL_MONTHS) -> DataFrame:
    """Month-over-month change of each user's category decile across the panel months."""
    return seg.decile_drift(decile_panel_for(spark, root, months))


def consistent_interests(spark: SparkSession, root: str, months: Sequence[str] = PANEL_MONTHS) -> DataFrame:
    """User-category pairs whose views in three consecutive months are consistent by relative gaps."""
    return seg.consistent_interests(seg.monthly_view_sums(read_table(spark, root, "daily_category"), months))


def deciles_for(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return aff.affinity_deciles(composite_for(spark, root, as_of))


def category_groups(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Per user, the sorted signature of top-decile categories and users per signature."""
    return seg.category_groups(deciles_for(spark, root), threshold)


def category_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Users in both top-decile groups for every ordered pair of the ten categories."""
    return seg.category_overlap(spark, deciles_for(spark, root))


def overlap_regions(spark: SparkSession, root: str, chosen: Sequence[str] = ("sports", "politics", "business")) -> DataFrame:
    """Users in each exact combination of the chosen categories' top-decile groups."""
    return seg.overlap_regions(spark, deciles_for(spark, root), chosen)


def interest_breadth(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Users by activity level, power cohort and number of top-decile categories."""
    groups = seg.category_groups(deciles_for(spark, root))
    active = aff.days_active(read_table(spark, root, "daily_category"), *month_bounds(month))
    return seg.interest_breadth(groups, active, read_table(spark, root, "users"))


def user_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per user and composite score, approximate 40th, 70th and 90th percentiles."""
    return seg.score_quantiles(composite_for(spark, root, DEFAULT_AS_OF))


def impute_group_mean(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Missing composite scores filled with their (cohort, category) mean; active rows kept."""
    comp = composite_for(spark, root, as_of)
    ratios = aff.engagement_ratios(aff.category_totals(read_table(spark, root, "daily_category"), *feature_window(as_of)))
    rows = comp.join(ratios.select("deviceid", "category", "total_views"), ["deviceid", "category"], "left")
    return seg.impute_group_mean(rows)


def top_categories_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top two categories by composite Mean, ties kept."""
    return seg.top_categories(composite_for(spark, root, DEFAULT_AS_OF))


def user_sample(spark: SparkSession, root: str, n: int = 100_000, seed: str = "42", month: str = DEFAULT_MONTH,
                exclude: DataFrame | None = None, forced: DataFrame | None = None) -> DataFrame:
    """Exactly n active users (more than 20 active days) not sampled before, plus forced users."""
    users = read_table(spark, root, "users")
    active = aff.days_active(read_table(spark, root, "daily_category"), *month_bounds(month))
    candidates = filter_cohort(active, min_days=20).join(users.select("deviceid"), "deviceid")
    return seg.sample_users(candidates, users, n, seed, exclude=exclude, forced=forced)


def cohort_split(spark: SparkSession, root: str) -> DataFrame:
    """Cohort A (sampled) or B (the rest of the users), with the overlap count."""
    users = read_table(spark, root, "users")
    return seg.split_cohorts(users, user_sample(spark, root))


# SQL statements of the same results.

def _long_deciles_sql(deciles_sql: str, label: str) -> str:
    structs = ", ".join(f"{{'category': '{c}', 'decile': {c}}}" for c in aff.DECILE_CATEGORIES)
    return f"SELECT deviceid, '{label}' AS label_month, unnest([{structs}], recursive := true) FROM ({deciles_sql}) d"


def decile_panel_sql(months: Sequence[str] = PANEL_MONTHS) -> str:
    parts = [_long_deciles_sql(affinity_deciles_sql(f"{next_month(m)}-01"), next_month(m)) for m in months]
    return "\nUNION ALL\n".join(f"({p})" for p in parts)


MONTHLY_DECILE_PANEL_SQL = decile_panel_sql()

DECILE_DRIFT_SQL = f"""
SELECT deviceid, category, label_month, decile,
       lag(decile) OVER (PARTITION BY deviceid, category ORDER BY label_month) AS previous,
       decile - lag(decile) OVER (PARTITION BY deviceid, category ORDER BY label_month) AS change
FROM ({MONTHLY_DECILE_PANEL_SQL}) p
"""

PANEL_STATS_SQL = f"""
SELECT deviceid, category, coalesce(avg(decile), 0.0) AS mean, coalesce(stddev_samp(decile), 0.0) AS std
FROM ({MONTHLY_DECILE_PANEL_SQL}) p GROUP BY 1, 2
"""

POPULATION_STABILITY_LABELS_SQL = f"""
WITH s AS ({PANEL_STATS_SQL}),
q AS (SELECT category, quantile_cont(mean, 0.8) AS high, quantile_cont(mean, 0.3) AS low, quantile_cont(std, 0.1) AS steady FROM s GROUP BY 1)
SELECT s.deviceid, category, CAST(CASE
  WHEN mean >= high - 1e-9 THEN CASE WHEN std < steady - 1e-9 THEN 2 ELSE 1 END
  WHEN mean <= low + 1e-9 THEN CASE WHEN std < steady - 1e-9 THEN -2 ELSE -1 END
  WHEN std < steady - 1e-9 THEN 0 END AS INTEGER) AS label, high, low, steady
FROM s JOIN q USING (category)
"""

INTEREST_PROFILES_SQL = f"""
WITH d AS (UNPIVOT ({affinity_deciles_sql(DEFAULT_AS_OF)}) ON COLUMNS(* EXCLUDE deviceid) INTO NAME category VALUE decile),
r AS (
  SELECT d.deviceid, d.category, d.decile, coalesce(t.short_views, 0) AS views
  FROM d LEFT JOIN ({category_totals_sql(*month_bounds(DEFAULT_MONTH))}) t ON t.deviceid = d.deviceid AND t.category = d.category
),
l AS (
  SELECT deviceid, coalesce(list(category ORDER BY decile DESC, category) FILTER (decile >= 1), []) AS categories,
         coalesce(list(decile ORDER BY decile DESC, category) FILTER (decile >= 1), []) AS deciles,
         coalesce(list(views ORDER BY decile DESC, category) FILTER (decile >= 1), []) AS v
  FROM r GROUP BY 1
)
SELECT deviceid, categories, deciles, list_transform(v, lambda x: CASE WHEN list_sum(v) > 0 THEN x / list_sum(v) ELSE 0.0 END) AS view_shares FROM l
"""

STABILITY_LABELS_SQL = f"""
SELECT deviceid, category, CAST(CASE
  WHEN mean >= 8 THEN CASE WHEN std < 1 THEN 3 ELSE 2 END
  WHEN mean <= 3 THEN CASE WHEN std < 1 THEN -2 ELSE -1 END
  ELSE CASE WHEN std < 1 THEN 1 ELSE 0 END END AS INTEGER) AS label
FROM ({PANEL_STATS_SQL}) s
"""

INTEREST_DOCUMENTS_SQL = f"""
SELECT deviceid AS _id, map_from_entries(list({{'k': category, 'v': label}})) AS categoryGroup,
       TIMESTAMP '{RUN_TIME}' AS createdAt, TIMESTAMP '{RUN_TIME}' AS updatedAt, 'active' AS status,
       max(label) < 0 AS all_negative
FROM ({STABILITY_LABELS_SQL}) l GROUP BY deviceid
"""

CONSISTENT_INTERESTS_SQL = f"""
WITH r AS (
  SELECT deviceid, unnest({clean_category_sql('category')}) AS category, strftime(event_date, '%Y-%m') AS m, short_views
  FROM daily_category
  WHERE event_date BETWEEN DATE '2026-08-01' AND DATE '2026-10-31'
    AND upper(coalesce(appname, '')) IN ('', 'UNKNOWN', 'TIDINGS')
), s AS (
  SELECT deviceid, category,
         CAST(coalesce(sum(short_views) FILTER (WHERE m = '2026-08'), 0) AS BIGINT) AS b1,
         CAST(coalesce(sum(short_views) FILTER (WHERE m = '2026-09'), 0) AS BIGINT) AS b2,
         CAST(coalesce(sum(short_views) FILTER (WHERE m = '2026-10'), 0) AS BIGINT) AS b3
  FROM r GROUP BY 1, 2
), g AS (
  SELECT *, CASE WHEN b1 <> 0 THEN abs(b1 - b2) / b1 END AS g12, CASE WHEN b1 <> 0 THEN abs(b1 - b3) / b1 END AS g13,
         CASE WHEN b2 <> 0 THEN abs(b3 - b2) / b2 END AS g23
  FROM s
)
SELECT * FROM g
WHERE g12 IS NOT NULL AND g13 IS NOT NULL AND g23 IS NOT NULL AND g12 <= 0.6 AND g13 <= 0.6 AND g23 <= 0.6
  AND (g12 <= 0.3 OR g13 <= 0.3 OR g23 <= 0.3)
"""

_DECILES_SQL = affinity_deciles_sql(DEFAULT_AS_OF)
_MEMBER_LIST_SQL = "[" + ", ".join(f"CASE WHEN {c} >= 10 THEN '{c}' END" for c in aff.DECILE_CATEGORIES) + "]"

CATEGORY_GROUPS_SQL = f"""
WITH m AS (SELECT deviceid, list_sort(list_filter({_MEMBER_LIST_SQL}, lambda x: x IS NOT NULL)) AS m FROM ({_DECILES_SQL}) d),
g AS (SELECT deviceid, CASE WHEN len(m) > 0 THEN array_to_string(m, '_') || '_' ELSE 'not_interested_' END AS signature,
             CAST(len(m) AS INTEGER) AS size FROM m)
SELECT deviceid, signature, size, count(*) OVER (PARTITION BY signature) AS users_in_signature FROM g
"""

_CATEGORY_VALUES_SQL = "(VALUES " + ", ".join(f"('{c}')" for c in aff.DECILE_CATEGORIES) + ")"

CATEGORY_OVERLAP_SQL = f"""
WITH l AS (
  SELECT deviceid, unnest([{", ".join(f"{{'category': '{c}', 'decile': {c}}}" for c in aff.DECILE_CATEGORIES)}], recursive := true)
  FROM ({_DECILES_SQL}) d
), m AS (SELECT deviceid, category FROM l WHERE decile >= 10),
s AS (SELECT x.category AS a, y.category AS b, count(DISTINCT x.deviceid) AS n FROM m x JOIN m y USING (deviceid) GROUP BY 1, 2),
grid AS (SELECT x.c AS cat_a, y.c AS cat_b FROM {_CATEGORY_VALUES_SQL} x(c), {_CATEGORY_VALUES_SQL} y(c))
SELECT cat_a, cat_b, coalesce(n, 0) AS shared FROM grid LEFT JOIN s ON s.a = grid.cat_a AND s.b = grid.cat_b
"""

OVERLAP_REGIONS_SQL = f"""
WITH u AS (
  SELECT (CASE WHEN sports >= 10 THEN 1 ELSE 0 END) + (CASE WHEN politics >= 10 THEN 2 ELSE 0 END)
       + (CASE WHEN business >= 10 THEN 4 ELSE 0 END) AS mask
  FROM ({_DECILES_SQL}) d
), c AS (SELECT mask, count(*) AS users FROM u WHERE mask > 0 GROUP BY 1),
grid AS (SELECT * FROM (VALUES (1, 'sports'), (2, 'politics'), (3, 'politics&sports'), (4, 'business'),
         (5, 'business&sports'), (6, 'business&politics'), (7, 'business&politics&sports')) t(mask, region))
SELECT region, coalesce(users, 0) AS users FROM grid LEFT JOIN c USING (mask)
"""

INTEREST_BREADTH_SQL = f"""
WITH g AS ({CATEGORY_GROUPS_SQL}), a AS ({days_active_sql(*month_bounds(DEFAULT_MONTH))})
SELECT CASE WHEN a.days_active > 20 THEN 'high' ELSE 'low' END AS activity, u.power_user_flg AS cohort, g.size,
       count(*) AS users
FROM g LEFT JOIN a ON a.deviceid = g.deviceid LEFT JOIN users u ON u.deviceid = g.deviceid
GROUP BY 1, 2, 3
"""

IMPUTE_GROUP_MEAN_SQL = f"""
WITH c AS ({composite_scores_sql(DEFAULT_AS_OF)}),
r AS ({engagement_ratios_sql(*feature_window(DEFAULT_AS_OF))}),
j AS (SELECT c.*, r.total_views FROM c LEFT JOIN r ON r.deviceid = c.deviceid AND r.category = c.category),
f AS (
  SELECT deviceid, category, total_views, CAST(CASE WHEN cohort IN ('Y', 'y') THEN 1 ELSE 0 END AS INTEGER) AS power,
         coalesce(Mean, avg(Mean) OVER w) AS Mean, coalesce(Product, avg(Product) OVER w) AS Product,
         coalesce(RMS, avg(RMS) OVER w) AS RMS
  FROM j WINDOW w AS (PARTITION BY cohort, category)
)
SELECT deviceid, category, power, Mean, Product, RMS FROM f WHERE total_views > 10
"""

TOP_CATEGORIES_PER_USER_SQL = f"""
WITH r AS (
  SELECT deviceid, category, Mean, CAST(rank() OVER (PARTITION BY deviceid ORDER BY Mean DESC) AS INTEGER) AS rank
  FROM ({composite_scores_sql(DEFAULT_AS_OF)}) c WHERE Mean IS NOT NULL
)
SELECT * FROM r WHERE rank <= 2
"""

USER_SAMPLE_SQL = f"""
WITH a AS ({days_active_sql(*month_bounds(DEFAULT_MONTH))}),
c AS (SELECT DISTINCT a.deviceid FROM a JOIN users u ON u.deviceid = a.deviceid WHERE a.days_active > 20)
SELECT deviceid, false AS forced FROM c ORDER BY md5('42' || deviceid), deviceid LIMIT 100000
"""

COHORT_SPLIT_SQL = f"""
WITH s AS ({USER_SAMPLE_SQL}), p AS (SELECT DISTINCT deviceid FROM users),
t AS (SELECT p.deviceid, s.deviceid IS NOT NULL AS a FROM p LEFT JOIN s USING (deviceid))
SELECT deviceid, CASE WHEN a THEN 'A' ELSE 'B' END AS cohort, (SELECT count(*) FROM t WHERE a) AS overlap FROM t
"""


def interest_segmentation(spark: SparkSession, root: str, months: Sequence[str] = PANEL_MONTHS, run_time: str = RUN_TIME,
                          out: str | None = None) -> DataFrame:
    """Monthly job: affinity features and deciles per month, the stacked panel, its statistics
    and stability labels, and the published interest documents with the all-negative list.
    Every stage is written under ``out``; returns the row count of each."""
    out = out or fresh_dir(spark, "interest_segmentation")
    decile_panel_for(spark, root, months).write.mode("overwrite").parquet(f"{out}/panel")
    panel = spark.read.parquet(f"{out}/panel")
    seg.panel_stats(panel).write.mode("overwrite").parquet(f"{out}/panel_stats")
    stats = spark.read.parquet(f"{out}/panel_stats")
    seg.stability_labels(stats).write.mode("overwrite").parquet(f"{out}/labels")
    docs = seg.interest_documents(spark.read.parquet(f"{out}/labels"), run_time)
    docs.write.mode("overwrite").parquet(f"{out}/documents_run")
    docs = spark.read.parquet(f"{out}/documents_run")
    sinks.publish(spark, docs.drop("all_negative"), f"{out}/documents")
    docs.filter(F.col("all_negative")).select("_id").write.mode("overwrite").parquet(f"{out}/all_negative")
    names = ["panel", "panel_stats", "labels", "documents_run", "all_negative"]
    return spark.createDataFrame([(n, spark.read.parquet(f"{out}/{n}").count()) for n in names], "table string, rows long")
