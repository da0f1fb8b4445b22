"""User-item interaction tables built from the event logs.

All of them are partial + final aggregations keyed by (user, item); the busiest item only
ever contributes one row per user after the first aggregation, so later joins on the item
key stay bounded by its user count and AQE can split the one skewed partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.functions.columns import (
    PLACEHOLDER_USERS,
    app_allowed,
    app_excluding_siblings,
    epoch_ms,
    is_english,
    not_placeholder_user,
    root_id,
)
from dwellwise.session import stored


def in_date_range(df: DataFrame, begin: str | None = None, end: str | None = None, column: str = "event_date") -> DataFrame:
    """Rows whose ``column`` lies in [begin, end]; either bound may be omitted."""
    if begin is not None:
        df = df.filter(F.col(column) >= F.lit(begin).cast("date"))
    if end is not None:
        df = df.filter(F.col(column) <= F.lit(end).cast("date"))
    return df


def english_main_app_views(front: DataFrame) -> DataFrame:
    """Card views of English-tenant users of the main app (sibling apps excluded)."""
    return front.filter(
        (F.col("eventName") == "TimeSpent-Front")
        & app_excluding_siblings("appName")
        & is_english("tenant")
        & F.col("deviceId").isNotNull()
    )


def dwell_interactions(front: DataFrame, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Maximum dwell per (user, root item) over English main-app card views.

    No dwell cap is applied; pairs whose dwell is always null are dropped.
    """
    views = english_main_app_views(in_date_range(front, begin, end)).filter(F.col("hashId").isNotNull())
    return (
        views.select("deviceId", root_id("hashId").alias("hashId"), "overallTimeSpent")
        .groupBy("deviceId", "hashId")
        .agg(F.max("overallTimeSpent").alias("overallTimeSpent"))
        .filter(F.col("overallTimeSpent").isNotNull())
    )


def clean_view_events(front: DataFrame, placeholders: Iterable[str] = PLACEHOLDER_USERS) -> DataFrame:
    """Card views fit for modelling: known event, dwell < 100, position 0-200, categories, real user."""
    return front.filter(
        (F.col("eventName") == "TimeSpent-Front")
        & F.col("overallTimeSpent").isNotNull()
        & (F.col("overallTimeSpent") < 100)
        & F.col("cardViewPosition").between(0, 200)
        & F.col("categories").isNotNull()
        & not_placeholder_user("deviceId", tuple(placeholders))
    ).select(
        "deviceId", "hashId", "eventTimestamp", "overallTimeSpent", "cardViewPosition",
        "categories", "event_date",
    )


def interaction_detail(clean: DataFrame) -> DataFrame:
    """Per (user, root item, lower-cased category): max dwell, best position, last view time.

    A pair whose category lists hold no entries gets one row with category ''.
    """
    pairs = (
        clean.select(
            "deviceId", root_id("hashId").alias("hashId"), "overallTimeSpent", "cardViewPosition",
            epoch_ms("eventTimestamp").alias("ts_ms"),
            F.transform("categories", lambda c: F.lower(c)).alias("cats"),
        )
        .groupBy("deviceId", "hashId")
        .agg(
            F.max("overallTimeSpent").alias("dwell"),
            F.min("cardViewPosition").alias("position"),
            F.max("ts_ms").alias("last_ts"),
            F.array_compact(F.array_distinct(F.flatten(F.collect_set("cats")))).alias("cats"),
        )
    )
    return pairs.select(
        "deviceId", "hashId",
        F.explode(F.when(F.size("cats") > 0, F.col("cats")).otherwise(F.array(F.lit("")))).alias("category"),
        "dwell", "position", "last_ts",
    )


def notification_interactions(other: DataFrame) -> DataFrame:
    """Per (user, root item): notifications shown and opened and max dwell, English main app.

    Shown is raised to opened where it is smaller.
    """
    rows = other.filter(
        F.col("eventName").isin("Notification Shown", "Notification Opened")
        & app_excluding_siblings("appName")
        & is_english("tenant")
        & F.col("deviceId").isNotNull()
        & F.col("hashId").isNotNull()
    )
    agg = (
        rows.select(
            "deviceId", root_id("hashId").alias("hashId"), "overallTimeSpent",
            "notificationShown", "notificationOpened",
        )
        .groupBy("deviceId", "hashId")
        .agg(
            F.max("overallTimeSpent").alias("timeSpent"),
            F.sum(F.coalesce(F.col("notificationShown"), F.lit(0))).cast("long").alias("notiShown"),
            F.sum(F.coalesce(F.col("notificationOpened"), F.lit(0))).cast("long").alias("notiOpened"),
        )
    )
    return agg.select(
        "deviceId", "hashId", "timeSpent",
        F.greatest("notiShown", "notiOpened").alias("notiShown"),
        "notiOpened",
    )


def item_popularity(
    interactions: DataFrame,
    items: DataFrame | None = None,
    prior: tuple[float, float] = (7.0, 1.0),
    dwell: str = "overallTimeSpent",
) -> DataFrame:
    """Smoothed mean dwell per root item: (a + sum of dwells) / (b + pairs).

    ``items`` (a frame with a ``hashId`` column of roots) adds items with no interaction,
    which get pairs 0, dwell_sum 0 and mean a / b.
    """
    a, b = prior
    stats = interactions.groupBy("hashId").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(dwell).cast("double").alias("dwell_sum")
    )
    if items is not None:
        stats = stats.join(items.select("hashId").distinct(), "hashId", "full").select(
            "hashId",
            F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
            F.coalesce("dwell_sum", F.lit(0.0)).alias("dwell_sum"),
        )
    return stats.withColumn(
        "mean_dwell", F.try_divide(F.lit(float(a)) + F.col("dwell_sum"), F.lit(float(b)) + F.col("pairs"))
    )


def engaged_views(
    interactions: DataFrame, factor: float = 2.5, prior: tuple[float, float] = (7.0, 1.0),
    dwell: str = "overallTimeSpent",
) -> DataFrame:
    """Pairs whose dwell exceeds ``factor`` times the item's smoothed mean dwell (strict)."""
    pop = item_popularity(interactions, prior=prior, dwell=dwell).select("hashId", "mean_dwell")
    return (
        interactions.join(pop, "hashId")
        .filter(F.col(dwell) > F.lit(factor) * F.col("mean_dwell"))
        .select("deviceId", "hashId", dwell)
    )


def item_idf(engaged: DataFrame, n_items: int | None = None) -> DataFrame:
    """ln(N / users) per engaged item, N = distinct engaged items (the table's own count)."""
    per_item = engaged.groupBy("hashId").agg(F.countDistinct("deviceId").alias("users"))
    if n_items is None:
        per_item = stored(per_item, "item-users")
        n_items = per_item.count()
    return per_item.withColumn("idf", F.log(F.lit(float(n_items)) / F.col("users")))


def active_users(interactions: DataFrame, lo: int = 144, hi: int = 9630) -> DataFrame:
    """Users whose number of distinct items n satisfies lo < n < hi."""
    return (
        interactions.groupBy("deviceId")
        .agg(F.countDistinct("hashId").alias("items"))
        .filter((F.col("items") > lo) & (F.col("items") < hi))
    )


def user_item_activity(front: DataFrame, other: DataFrame, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Notification counts beside view count and dwell per (user, item as written); full outer."""
    def base(df: DataFrame) -> DataFrame:
        return in_date_range(df, begin, end).filter(
            app_allowed("appName") & F.col("deviceId").isNotNull() & F.col("hashId").isNotNull()
        )

    notes = (
        base(other)
        .filter(F.col("eventName").isin("Notification Shown", "Notification Opened"))
        .groupBy("deviceId", "hashId")
        .agg(
            F.count_if(F.col("eventName") == "Notification Shown").alias("shown"),
            F.count_if(F.col("eventName") == "Notification Opened").alias("opened"),
        )
    )
    views = (
        base(front)
        .filter(F.col("eventName") == "TimeSpent-Front")
        .groupBy("deviceId", "hashId")
        .agg(F.count(F.lit(1)).alias("views"), F.sum("overallTimeSpent").alias("dwell"))
    )
    return notes.join(views, ["deviceId", "hashId"], "full").select(
        "deviceId", "hashId", "shown", "opened", "views", "dwell"
    )
