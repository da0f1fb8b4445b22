"""Interest segmentation built on the affinity deciles.

The category set is fixed and small, so pairwise overlaps and Venn regions are computed as
conditional counts in one aggregation over the per-user rows: no self-join, no per-user
pair lists, and the result grid is generated from the category list.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellwise.functions.columns import app_allowed, clean_category_pieces, month_bounds
from dwellwise.functions.ranking import grouped_quantiles, positions
from dwellwise.operators.affinity import DECILE_CATEGORIES
from dwellwise.operators.interactions import in_date_range
from dwellwise.session import stored


def panel_stats(panel: DataFrame, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Mean and sample standard deviation of monthly deciles per (user, category); nulls -> 0."""
    rows = panel
    if begin is not None:
        rows = rows.filter(F.col("label_month") >= begin)
    if end is not None:
        rows = rows.filter(F.col("label_month") <= end)
    return rows.groupBy("deviceid", "category").agg(
        F.coalesce(F.avg("decile"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.stddev_samp("decile"), F.lit(0.0)).alias("std"),
    )


def stability_labels(stats: DataFrame, hi: float = 8, lo: float = 3, sd: float = 1) -> DataFrame:
    """3/2 liked (stable/volatile), -2/-1 disliked, 1/0 in between, from mean and spread."""
    stable = F.col("std") < sd
    label = (
        F.when(F.col("mean") >= hi, F.when(stable, 3).otherwise(2))
        .when(F.col("mean") <= lo, F.when(stable, -2).otherwise(-1))
        .otherwise(F.when(stable, 1).otherwise(0))
    )
    return stats.select("deviceid", "category", label.cast("int").alias("label"))


def population_labels(stats: DataFrame, hi: float = 0.8, lo: float = 0.3, sd: float = 0.1, tolerance: float = 1e-9) -> DataFrame:
    """Labels of (deviceid, category, mean, std) against all other users of the category.

    Liked from the category's ``hi`` quantile of means on, disliked up to its ``lo`` quantile,
    steady below its ``sd`` quantile of deviations: 2 steadily liked, 1 liked, -2 steadily
    disliked, -1 disliked, 0 steady in between, otherwise null. Each row has its thresholds.
    """
    stats = stored(stats, "panel-stats")
    means = grouped_quantiles(stats, ["category"], "mean", {"high": hi, "low": lo})
    limits = means.join(grouped_quantiles(stats, ["category"], "std", {"steady": sd}), "category")
    steady = F.col("std") < F.col("steady") - tolerance
    label = (
        F.when(F.col("mean") >= F.col("high") - tolerance, F.when(steady, 2).otherwise(1))
        .when(F.col("mean") <= F.col("low") + tolerance, F.when(steady, -2).otherwise(-1))
        .when(steady, 0)
    )
    return stats.join(limits, "category").select("deviceid", "category", label.cast("int").alias("label"), "high", "low", "steady")


def interest_profiles(deciles: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per user with aligned lists: liked categories, most liked first, their deciles and shares of views.

    ``deciles`` is (deviceid, category, decile), 0 for a category without interest, and ``totals``
    (deviceid, category, short_views). Users without a liked category have empty lists.
    """
    rows = deciles.join(totals.select("deviceid", "category", "short_views"), ["deviceid", "category"], "left")
    entry = F.struct((-F.col("decile")).alias("order"), "category", F.coalesce("short_views", F.lit(0)).alias("views"))
    listed = rows.groupBy("deviceid").agg(F.sort_array(F.collect_list(F.when(F.col("decile") >= 1, entry))).alias("e"))
    total = F.aggregate("e.views", F.lit(0).cast("long"), lambda a, x: a + x)
    share = F.transform("e.views", lambda v: F.when(F.col("total") > 0, v / F.col("total")).otherwise(0.0))
    return listed.withColumn("total", total).select(
        "deviceid", F.col("e.category").alias("categories"), F.transform("e.order", lambda d: -d).alias("deciles"), share.alias("view_shares")
    )


def interest_documents(labels: DataFrame, run_time: str) -> DataFrame:
    """One serving document per user: category -> label map, times, status, all-negative flag."""
    ts = F.lit(run_time).cast("timestamp")
    docs = labels.groupBy("deviceid").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "label"))).alias("categoryGroup"),
        (F.max("label") < 0).alias("all_negative"),
    )
    return docs.select(
        F.col("deviceid").alias("_id"), "categoryGroup", ts.alias("createdAt"), ts.alias("updatedAt"),
        F.lit("active").alias("status"), "all_negative",
    )


def monthly_view_sums(daily: DataFrame, months: Sequence[str]) -> DataFrame:
    """Summed short views per (user, cleaned category) for each month, as columns b1..bn."""
    begin, end = month_bounds(months[0])[0], month_bounds(months[-1])[1]
    rows = in_date_range(daily, begin, end).filter(app_allowed("appname")).select(
        "deviceid", F.explode(clean_category_pieces("category")).alias("category"),
        F.date_format("event_date", "yyyy-MM").alias("m"), "short_views",
    )
    return rows.groupBy("deviceid", "category").agg(*[
        F.coalesce(F.sum(F.when(F.col("m") == m, F.col("short_views"))), F.lit(0)).cast("long").alias(f"b{i + 1}")
        for i, m in enumerate(months)
    ])


def consistent_interests(sums: DataFrame, all_max: float = 0.6, any_max: float = 0.3) -> DataFrame:
    """Pairs whose three monthly view sums have relative gaps all <= all_max, one <= any_max."""
    def gap(x: str, y: str, base: str):
        return F.try_divide(F.abs(F.col(x) - F.col(y)).cast("double"), F.col(base).cast("double"))

    rows = sums.select(
        "deviceid", "category", "b1", "b2", "b3",
        gap("b1", "b2", "b1").alias("g12"), gap("b1", "b3", "b1").alias("g13"), gap("b3", "b2", "b2").alias("g23"),
    )
    gaps = [F.col("g12"), F.col("g13"), F.col("g23")]
    cond = gaps[0].isNotNull() & gaps[1].isNotNull() & gaps[2].isNotNull()
    for g in gaps:
        cond = cond & (g <= all_max)
    return rows.filter(cond & ((gaps[0] <= any_max) | (gaps[1] <= any_max) | (gaps[2] <= any_max)))


def top_group_members(deciles: DataFrame, threshold: int = 10, categories: Sequence[str] = DECILE_CATEGORIES):
    """Array column of the user's categories with decile >= threshold, sorted."""
    picked = F.array(*[F.when(F.col(c) >= threshold, F.lit(c)) for c in categories])
    return F.array_sort(F.filter(picked, lambda x: x.isNotNull()))


def category_groups(deciles: DataFrame, threshold: int = 10, categories: Sequence[str] = DECILE_CATEGORIES) -> DataFrame:
    """Per user: sorted signature of top-decile categories, its size, and users sharing it.

    The signature count table has at most 2^len(categories) rows, so it is broadcast.
    """
    members = deciles.select("deviceid", top_group_members(deciles, threshold, categories).alias("m"))
    groups = members.select(
        "deviceid",
        F.when(F.size("m") > 0, F.concat(F.array_join("m", "_"), F.lit("_"))).otherwise(F.lit("not_interested_")).alias("signature"),
        F.size("m").cast("int").alias("size"),
    )
    counts = groups.groupBy("signature").agg(F.count(F.lit(1)).alias("users_in_signature"))
    return groups.join(F.broadcast(counts), "signature").select("deviceid", "signature", "size", "users_in_signature")


def category_overlap(spark: SparkSession, deciles: DataFrame, threshold: int = 10,
                     categories: Sequence[str] = DECILE_CATEGORIES) -> DataFrame:
    """Users in both top-decile groups for each ordered category pair (diagonal and zeros kept)."""
    def member(c: str):
        return F.col(c) >= threshold

    pairs = list(itertools.product(categories, categories))
    counts = deciles.agg(*[
        F.count_if(member(a) & member(b)).alias(f"{i}") for i, (a, b) in enumerate(pairs)
    ])
    grid = F.array(*[
        F.struct(F.lit(a).alias("cat_a"), F.lit(b).alias("cat_b"), F.col(f"{i}").alias("shared"))
        for i, (a, b) in enumerate(pairs)
    ])
    return counts.select(F.inline(grid))


def overlap_regions(spark: SparkSession, deciles: DataFrame, chosen: Sequence[str] = ("sports", "politics", "business"),
                    threshold: int = 10) -> DataFrame:
    """Users whose memberships within ``chosen`` are exactly each non-empty subset."""
    if len(chosen) not in (3, 4):
        raise ValueError("overlap regions take 3 or 4 categories")
    mask = sum((F.when(F.col(c) >= threshold, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(chosen)), F.lit(0))
    counts = deciles.select(mask.alias("mask")).filter(F.col("mask") > 0).groupBy("mask").agg(F.count(F.lit(1)).alias("users"))
    subsets = []
    for m in range(1, 1 << len(chosen)):
        members = sorted(c for i, c in enumerate(chosen) if m & (1 << i))
        subsets.append((m, "&".join(members)))
    grid = spark.createDataFrame(subsets, "mask int, region string")
    return grid.join(counts, "mask", "left").select("region", F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def interest_breadth(groups: DataFrame, active: DataFrame, users: DataFrame, high_days: int = 20) -> DataFrame:
    """Users per (activity level, power cohort, number of top-decile categories)."""
    rows = (
        groups.select("deviceid", "size")
        .join(active.select("deviceid", "days_active"), "deviceid", "left")
        .join(users.select("deviceid", F.col("power_user_flg").alias("cohort")), "deviceid", "left")
    )
    activity = F.when(F.col("days_active") > high_days, F.lit("high")).otherwise(F.lit("low"))
    return rows.groupBy(activity.alias("activity"), "cohort", "size").agg(F.count(F.lit(1)).alias("users"))


def score_quantiles(composite: DataFrame, probs: Sequence[float] = (0.4, 0.7, 0.9)) -> DataFrame:
    """Per (user, score name), approximate quantiles of the score over the user's categories."""
    long = composite.select(
        "deviceid",
        F.inline(F.array(*[F.struct(F.lit(s).alias("score"), F.col(s).cast("double").alias("value"))
                           for s in ("Mean", "Product", "RMS")])),
    ).filter(F.col("value").isNotNull())
    q = long.groupBy("deviceid", "score").agg(F.percentile_approx("value", list(probs)).alias("q"))
    return q.select("deviceid", "score", *[F.col("q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)])


def impute_group_mean(rows: DataFrame, keys: Sequence[str] = ("cohort", "category"),
                      cols: Sequence[str] = ("Mean", "Product", "RMS"), min_views: int = 10) -> DataFrame:
    """Fill nulls with the mean of the peer group (nulls forming their own group), encode the
    power flag and keep rows with total_views > min_views."""
    keys = list(keys)
    means = rows.groupBy(*keys).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    renamed = means.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[f"_m_{c}" for c in cols])
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = rows.join(renamed, cond, "left")
    power = F.when(F.col("cohort").isin("Y", "y"), 1).otherwise(0).cast("int")
    return joined.filter(F.col("total_views") > min_views).select(
        "deviceid", "category", power.alias("power"),
        *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) for c in cols],
    )


def top_categories(composite: DataFrame, k: int = 2, score: str = "Mean") -> DataFrame:
    """Each user's top-k categories by ``score`` (descending, ties sharing a rank)."""
    w = Window.partitionBy("deviceid").orderBy(F.col(score).desc())
    return (
        composite.filter(F.col(score).isNotNull())
        .select("deviceid", "category", score, F.rank().over(w).cast("int").alias("rank"))
        .filter(F.col("rank") <= k)
    )


def sample_users(candidates: DataFrame, users: DataFrame, n: int | None = None, seed: str = "42", fraction: float | None = None,
                 exclude: DataFrame | None = None, forced: DataFrame | None = None) -> DataFrame:
    """A sample of the candidates (deviceid) by md5(seed + id): exactly ``n`` of them, or all if
    fewer, or about a ``fraction``. Users in ``exclude`` are never drawn; those in ``forced`` that
    exist in ``users`` are added, marked as such. The same seed draws the same users.
    """
    pool, key = candidates.select("deviceid").distinct(), F.md5(F.concat(F.lit(seed), F.col("deviceid")))
    if exclude is not None:
        pool = pool.join(exclude.select("deviceid"), "deviceid", "left_anti")
    if fraction is not None:
        pool = pool.filter(F.conv(F.substring(key, 1, 8), 16, 10).cast("long") < fraction * 2**32)
    if n is not None:
        pool = positions(pool.withColumn("_key", key), [], [F.col("_key"), F.col("deviceid")]).filter(F.col("pos") <= n)
    drawn = pool.select("deviceid", F.lit(False).alias("forced"))
    if forced is None:
        return drawn
    drawn = stored(drawn, "drawn-users")
    extra = users.select("deviceid").distinct().join(forced.select("deviceid"), "deviceid", "left_semi").join(drawn, "deviceid", "left_anti")
    return drawn.unionByName(extra.withColumn("forced", F.lit(True)))


def split_cohorts(population: DataFrame, sample: DataFrame) -> DataFrame:
    """Cohort 'A' for sampled users, 'B' for the rest, with the overlap count on every row."""
    pop = population.select("deviceid").distinct()
    a = sample.select("deviceid").distinct().withColumn("_a", F.lit(True))
    tagged = pop.join(a, "deviceid", "left")
    overlap = tagged.filter(F.col("_a")).count()
    return tagged.select(
        "deviceid", F.when(F.col("_a"), F.lit("A")).otherwise(F.lit("B")).alias("cohort"),
        F.lit(overlap).cast("long").alias("overlap"),
    )


def decile_drift(panel: DataFrame) -> DataFrame:
    """Per (user, category, label month): the decile, the previous label month's decile and the
    change between them (null for a user's first month in the panel)."""
    w = Window.partitionBy("deviceid", "category").orderBy("label_month")
    prev = F.lag("decile").over(w)
    return panel.select(
        "deviceid", "category", "label_month", "decile", prev.alias("previous"), (F.col("decile") - prev).alias("change")
    )
