"""Category affinity: activity totals, ratios, percentile profiles, depth bands, composite
scores and per-user deciles.

Per-user windows (ratios, within-user ranks, deciles) partition by the user, so a task holds
at most one user's categories. Ranks over coarse keys (all users, or a cohort and category)
go through ``grouped_percent_rank``, which sorts distinct values rather than rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwise.functions.columns import (
    LOCAL_ZONE,
    MAIN_APP_NAMES,
    app_allowed,
    clean_category_pieces,
    local_date,
    squeeze_category,
)
from dwellwise.functions.ranking import grouped_percent_rank, percent_rank_over
from dwellwise.operators.interactions import in_date_range
from dwellwise.session import stored

# Categories kept in the monthly profile.
PROFILE_CATEGORIES = (
    "miscellaneous", "national", "world", "entertainment", "politics", "sports", "startup",
    "technology", "business", "science", "automobile", "education", "travel", "fashion",
)

# Categories that get a decile column.
DECILE_CATEGORIES = (
    "business", "entertainment", "miscellaneous", "national", "politics", "science", "sports",
    "startup", "technology", "world",
)

# Placeholder devices left out of affinity features.
AFFINITY_EXCLUDED_USERS = ("000000000000000", "00000000")

# Session-position bands: 1-5, 6-17, 18-78 and 79 onwards.
DEPTH_BAND_EDGES = (5, 17, 78)

COUNTERS = (
    ("short_views", "short_views"), ("time_spent", "time_spent"),
    ("Time_Spent_on_Full_Story", "full_story_time"), ("notif_open", "notif_open"),
    ("notif_shown", "notif_shown"), ("bookmarked", "bookmarked"), ("shared", "shared"),
    ("back_views", "back_views"),
)


def tag_windows(df: DataFrame, day: str | Column, windows: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rows tagged with every (label, begin, end) window whose days contain ``day``.

    Adds ``period`` (the label) and ``_end`` (the window's last day). Overlapping windows copy
    a row once per window it falls in, so several periods come out of one scan and one plan.
    """
    d = F.col(day) if isinstance(day, str) else day
    lo = min(w[1] for w in windows)
    hi = max(w[2] for w in windows)
    specs = F.array(*[F.struct(F.lit(label).alias("period"), F.lit(b).cast("date").alias("b"), F.lit(e).cast("date").alias("e"))
                      for label, b, e in windows])
    rows = df.filter(d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    tagged = rows.select("*", F.explode(specs).alias("_w")).filter(d.between(F.col("_w.b"), F.col("_w.e")))
    return tagged.select(*df.columns, F.col("_w.period").alias("period"), F.col("_w.e").alias("_end"))


def category_cleaning(daily: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Per distinct raw category and 1-based piece position, the cleaned category name."""
    raw = daily.select(F.col("category").alias("raw_category")).filter(F.col("raw_category").isNotNull()).distinct()
    return raw.select(
        "raw_category", F.posexplode(clean_category_pieces("raw_category", aliases)).alias("pos", "category")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def category_totals(
    daily: DataFrame, begin: str | None, end: str | None, aliases: Mapping[str, str] | None = None,
    apps: Sequence[str] = MAIN_APP_NAMES, by: Sequence[str] = (),
) -> DataFrame:
    """Summed daily counters per (by..., user, cleaned category) over event_date in [begin, end]
    (rows already tagged with ``by`` keys need no bounds)."""
    rows = in_date_range(daily, begin, end).filter(app_allowed("appname", apps))
    pieces = rows.select(
        *by, "deviceid", F.explode(clean_category_pieces("category", aliases)).alias("category"),
        *[F.col(src).alias(dst) for src, dst in COUNTERS],
    )
    return pieces.groupBy(*by, "deviceid", "category").agg(*[F.sum(dst).alias(dst) for _, dst in COUNTERS])


def days_active(daily: DataFrame, begin: str | None, end: str | None, recent: int = 7, apps: Sequence[str] = MAIN_APP_NAMES,
                by: Sequence[str] = ()) -> DataFrame:
    """Distinct active days per user in [begin, end], those in the last ``recent`` days, and
    the global percentile of active days. With ``by``, rows are tagged and carry ``_end``."""
    last = F.col("_end") if by else F.lit(end).cast("date")
    active = (
        in_date_range(daily, begin, end)
        .filter(app_allowed("appname", apps) & (F.col("short_views") >= 1))
        .select(*by, "deviceid", "event_date", F.date_sub(last, recent - 1).alias("_recent"))
        .distinct()
    )
    per_user = active.groupBy(*by, "deviceid").agg(
        F.count(F.lit(1)).alias("days_active"),
        F.count(F.when(F.col("event_date") >= F.col("_recent"), 1)).alias("recent_days"),
    ).withColumn("recent_days", F.when(F.col("recent_days") > 0, F.col("recent_days")))
    keys = list(by) if by else ["_all"]
    # active-day counts take at most as many distinct values as the window has days
    ranked = grouped_percent_rank(per_user if by else per_user.withColumn("_all", F.lit(1)), keys, "days_active", "_pr",
                                  spread=False)
    return ranked.select(
        *by, "deviceid", "days_active", "recent_days",
        F.round(F.col("_pr") * 100, 5).alias("days_active_percentile"),
    )


def engagement_ratios(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """User totals, open and back-view rates, average dwell and its share of the user's averages."""
    user = Window.partitionBy(*by, "deviceid")
    avg_ts = F.try_divide(F.col("time_spent"), F.col("short_views"))
    with_avg = totals.withColumn("avg_time_spent", avg_ts)
    return with_avg.select(
        "*",
        F.sum("short_views").over(user).alias("total_views"),
        F.sum("time_spent").over(user).alias("total_time_spent"),
        F.round(F.try_divide(F.col("notif_open") * 100, F.col("notif_shown")), 5).alias("notif_open_to_shown"),
        F.round(F.try_divide(F.col("back_views") * 100, F.col("short_views")), 5).alias("back_to_short"),
        F.round(F.try_divide(F.col("avg_time_spent"), F.sum("avg_time_spent").over(user)), 5).alias(
            "percent_time_spent_per_category"
        ),
    )


def modal_relevancy_colour(other: DataFrame, begin: str | None, end: str | None, zone: str = LOCAL_ZONE,
                           windows: Sequence[tuple[str, str, str]] | None = None) -> DataFrame:
    """Per (user, lower-cased topic), the colour chosen most often on local days in [begin, end],
    or per window of ``windows`` (adding ``period``)."""
    rows = other.filter(
        (F.upper("eventName") == "RELEVANCY OPTION SELECTED") & F.col("eventTimestamp").isNotNull()
    ).withColumn("day", local_date(F.timestamp_millis("eventTimestamp"), zone))
    by: tuple[str, ...] = ()
    if windows:
        rows, by = tag_windows(rows, "day", windows), ("period",)
    else:
        rows = rows.filter(F.col("day").between(F.lit(begin).cast("date"), F.lit(end).cast("date")))
    counts = (
        rows.select(*by, "deviceId", F.lower("tag").alias("category"), "color")
        .filter(F.col("category").isNotNull() & F.col("color").isNotNull())
        .groupBy(*by, "deviceId", "category", "color")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy(*by, "deviceId", "category").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("color"))).alias("b")
    )
    return best.select(*by, "deviceId", "category", F.col("b.color").alias("color"))


def cohort_column(created: str = "created_datetime", flag: str = "power_user_flg", cutoff: str = "2025-01-01"):
    return F.when(F.col(created) < F.lit(cutoff).cast("timestamp"), F.lit("before_cutoff")).otherwise(F.col(flag))


def affinity_ranks(ratios: DataFrame, users: DataFrame, categories: Sequence[str] = PROFILE_CATEGORIES,
                   cutoff: str = "2025-01-01", by: Sequence[str] = ()) -> DataFrame:
    """Per (user, listed category): cohort, dwell percentile within the cohort, and percent ranks
    within the user."""
    by = list(by)
    cohorts = users.select("deviceid", cohort_column(cutoff=cutoff).alias("cohort"))
    rows = ratios.join(cohorts, "deviceid").filter(F.col("category").isin(*categories)).withColumns({
        "_tv": F.when(F.col("total_views") > 50, F.lit(1)).when(F.col("total_views") <= 50, F.lit(2)),
        "_sv": F.when(F.col("short_views") >= 1, F.lit(1)),
    })
    rows = grouped_percent_rank(rows, [*by, "cohort", "category", "_tv"], "avg_time_spent", "_pr")
    rows = rows.withColumn("ts_percentile", F.round(F.col("_pr") * 100, 5))
    return rows.withColumns({
        "rank_ts": percent_rank_over([*by, "deviceid", "_sv"], "ts_percentile"),
        "rank_views": percent_rank_over([*by, "deviceid", "_sv"], "short_views"),
    })


def category_profile(ratios: DataFrame, users: DataFrame, active: DataFrame, colours: DataFrame,
                     categories: Sequence[str] = PROFILE_CATEGORIES, cutoff: str = "2025-01-01") -> DataFrame:
    """The affinity ranks of each user and category, with active days and the preferred colour."""
    rows = affinity_ranks(ratios, users, categories, cutoff)
    rows = rows.join(active.select("deviceid", "days_active"), "deviceid", "left").join(
        colours.select(F.col("deviceId").alias("deviceid"), "category", "color"), ["deviceid", "category"], "left"
    )
    return rows.select(
        "deviceid", "category", "cohort", "days_active", "ts_percentile", "rank_ts", "rank_views", "color",
        "short_views", "total_views",
    )


def session_positions(front: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Position ``pos`` of each view within its session by time."""
    rows = front.filter(F.col("sessionids").isNotNull() & F.col("eventTimestamp").isNotNull())
    order = Window.partitionBy(*by, "sessionids").orderBy(
        F.col("eventTimestamp").asc_nulls_first(), F.col("hashId").asc_nulls_first(),
        F.col("overallTimeSpent").asc_nulls_first(), F.col("deviceId").asc_nulls_first(),
    )
    return rows.withColumn("pos", F.row_number().over(order).cast("int"))


def with_session_depth(numbered: DataFrame) -> DataFrame:
    """Adds ``depth``, the user's deepest position, by aggregation: one placeholder user can hold many views."""
    depth = numbered.groupBy(F.col("deviceId").alias("_user")).agg(F.max("pos").alias("depth"))
    return numbered.join(depth, F.col("deviceId").eqNullSafe(F.col("_user"))).drop("_user")


def depth_band(pos: str = "pos", edges: Sequence[int] = DEPTH_BAND_EDGES):
    band = F.when(F.col(pos) <= edges[0], F.lit(1))
    for i, e in enumerate(edges[1:], start=2):
        band = band.when(F.col(pos) <= e, F.lit(i))
    return band.otherwise(F.lit(len(edges) + 1))


def depth_band_scores(front: DataFrame, content: DataFrame, begin: str | None, end: str | None,
                      edges: Sequence[int] = DEPTH_BAND_EDGES, apps: Sequence[str] = MAIN_APP_NAMES,
                      by: Sequence[str] = (), with_depth: bool = True) -> DataFrame:
    """Per (user, content category): sum of the four band ranks of average clipped dwell / bands present.

    The user's deepest position reads the numbered views again, so they are stored for it;
    ``with_depth=False`` leaves it out.
    """
    by = list(by)
    views = in_date_range(front, begin, end).filter(app_allowed("appName", apps))
    numbered = session_positions(views, by)
    if with_depth:
        numbered = stored(numbered.select(*by, "deviceId", "hashId", "overallTimeSpent", "pos"), "numbered-views")
    cats = content.select(F.col("_id").alias("hashId"), F.col("categories").alias("content_categories")).filter(
        F.size("content_categories") > 0
    )
    rows = numbered.select(*by, "deviceId", "hashId", "overallTimeSpent", "pos").join(cats, "hashId").select(
        *by, "deviceId", F.explode(F.transform("content_categories", lambda c: squeeze_category(c))).alias("category"),
        depth_band("pos", edges).alias("band"),
        F.when(F.col("overallTimeSpent").isNull(), F.lit(None)).otherwise(F.least("overallTimeSpent", F.lit(100.0))).alias("dwell"),
    )
    n_bands = len(edges) + 1
    per_pair = rows.groupBy(*by, "deviceId", "category").agg(
        *[F.avg(F.when(F.col("band") == b, F.col("dwell"))).alias(f"b{b}") for b in range(1, n_bands + 1)],
        F.countDistinct("band").alias("bands"),
    )
    ranked = per_pair.withColumns({
        f"r{b}": percent_rank_over([*by, "deviceId"], f"b{b}") for b in range(1, n_bands + 1)
    })
    total = sum((F.col(f"r{b}") for b in range(2, n_bands + 1)), F.col("r1"))
    scores = ranked.select(*by, "deviceId", "category", F.col("bands").cast("int"), F.round(total / F.col("bands"), 5).alias("score"))
    if not with_depth:
        return scores
    depth = numbered.groupBy(*by, "deviceId").agg(F.max("pos").alias("depth"))
    return scores.join(depth, [*by, "deviceId"]).select(*by, "deviceId", "category", "depth", "bands", "score")


def composite_scores(ranks: DataFrame, depth: DataFrame, excluded: Sequence[str] = AFFINITY_EXCLUDED_USERS,
                     by: Sequence[str] = ()) -> DataFrame:
    """Mean, Product and RMS of a = (depth score + rank_ts) / 2 and b = rank_views."""
    by = list(by)
    feats = ranks.select(*by, "deviceid", "category", "cohort", "rank_ts", "rank_views").filter(~F.col("deviceid").isin(*excluded)).join(
        depth.select(*by, F.col("deviceId").alias("deviceid"), "category", "score"), [*by, "deviceid", "category"], "left"
    ).dropDuplicates()
    a = (F.col("score") + F.col("rank_ts")) / 2
    b = F.col("rank_views")
    return feats.select(
        *by, "deviceid", "category", "cohort",
        ((a + b) / 2).alias("Mean"), (a * b).alias("Product"), F.sqrt((a * a + b * b) / 2).alias("RMS"),
    )


def decile_ranks(composite: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per user: ntile(10) of each score, their sum, and ``qranksum`` = ntile(10) of the sum."""
    rows = composite.dropna(subset=["Mean", "Product", "RMS"])

    def order(c: str) -> Window:
        return Window.partitionBy(*by, "deviceid").orderBy(F.col(c).asc(), F.col("category").asc())

    rows = rows.select(
        *by, "deviceid", "category",
        (F.ntile(10).over(order("Mean")) + F.ntile(10).over(order("Product")) + F.ntile(10).over(order("RMS"))).alias("ranksum"),
    )
    return rows.withColumn("qranksum", F.ntile(10).over(order("ranksum")).cast("int"))


def affinity_deciles(composite: DataFrame, categories: Sequence[str] = DECILE_CATEGORIES, by: Sequence[str] = ()) -> DataFrame:
    """One row per user with a 1-10 decile per listed category (0 when absent)."""
    ranks = decile_ranks(composite, by).filter(F.col("category").isin(*categories))
    wide = ranks.groupBy(*by, "deviceid").pivot("category", list(categories)).agg(F.first("qranksum"))
    return wide.select(*by, "deviceid", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in categories])


def deciles_long(deciles: DataFrame, categories: Sequence[str] = DECILE_CATEGORIES, by: Sequence[str] = ()) -> DataFrame:
    """(deviceid, category, decile) rows of the wide decile table, absent categories as 0."""
    pairs = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("decile")) for c in categories])
    return deciles.select(*by, "deviceid", F.inline(pairs))


def like_counts(deciles: DataFrame, categories: Sequence[str] = DECILE_CATEGORIES) -> DataFrame:
    """Per user: categories at decile 9-10 and categories at 0-2."""
    fav = sum((F.col(c).isin(9, 10).cast("int") for c in categories[1:]), F.col(categories[0]).isin(9, 10).cast("int"))
    dis = sum((F.col(c).isin(0, 1, 2).cast("int") for c in categories[1:]), F.col(categories[0]).isin(0, 1, 2).cast("int"))
    return deciles.select("deviceid", fav.cast("int").alias("favourite_count"), dis.cast("int").alias("dislike_count"))
