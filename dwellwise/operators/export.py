"""Daily export: unified enriched events, content snapshot, user snapshot, topic preferences.

Each export is a pure function of its inputs and the day, so re-running a day rewrites the
same rows. Dimension joins use the district table (fixed size, broadcast) and content (joined
on its id; AQE turns it into a broadcast only when its runtime size allows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwise.functions.columns import (
    LOCAL_ZONE,
    app_allowed,
    blank_to_null,
    duration_seconds,
    feed_label,
    local_date,
    local_midnight_utc,
    root_id,
    shift_day,
)

OTHER_EXPORT_EVENTS = ("News Bookmarked", "News Unbookmarked", "News Shared", "TimeSpent-Back", "Video Ended")

EVENT_EXPORT_COLUMNS = (
    "deviceId", "event_type", "eventTimestamp", "hashId", "categoryWhenEventHappened", "cardViewPosition",
    "overallTimeSpent", "author", "searchTerm", "platform", "appVersion", "model", "osVersion", "networkType",
    "country", "state", "locality", "district", "traffic_source", "video_watch_duration", "video_duration",
)


def day_increment(df: DataFrame, prev: DataFrame, day: str, start: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Rows of local ``day``: partition ``day`` rows after ``start`` (UTC date) and before the end
    of the local day (late arrivals kept), plus partition ``day - 1`` rows inside the local day.

    ``eventTimestamp`` is read as milliseconds. Both inputs should already be pruned to their
    partition, so each scan reads one day.
    """
    ts = F.timestamp_millis("eventTimestamp")
    lo = local_midnight_utc(day, zone)
    hi = local_midnight_utc(shift_day(day, 1), zone)
    this_day = df.filter((F.col("event_date") == F.lit(day).cast("date")) & (F.to_date(ts) > F.lit(start).cast("date")) & (ts < hi))
    before = prev.filter((F.col("event_date") == F.lit(shift_day(day, -1)).cast("date")) & (ts >= lo) & (ts < hi))
    return this_day.unionByName(before)


def _event_projection(df: DataFrame, event_type: Column, position: Column, dwell: Column, search: Column,
                      locality: Column, district: Column, watch: Column) -> DataFrame:
    return df.select(
        "deviceId", event_type.alias("event_type"), "eventTimestamp", "hashId",
        feed_label("eventName", "categoryWhenEventHappened").alias("categoryWhenEventHappened"),
        position.cast("int").alias("cardViewPosition"), dwell.cast("double").alias("overallTimeSpent"),
        search.cast("string").alias("searchTerm"), "platform", "appVersion", "model", "osVersion", "networkType",
        locality.cast("string").alias("locality"), district.cast("string").alias("districtCode"),
        F.coalesce(F.col("feedtype"), F.lit("")).alias("traffic_source"), watch.cast("double").alias("video_watch_duration"),
    )


def unify_events(front: DataFrame, deck: DataFrame, other: DataFrame, search: DataFrame) -> DataFrame:
    """The four event families in one schema; deck content views become front views (ms -> s)."""
    null = F.lit(None)
    f = _event_projection(
        front.filter((F.col("eventName") == "TimeSpent-Front") & app_allowed("appName")),
        F.col("eventName"), F.col("cardViewPosition"), F.col("overallTimeSpent"), null, F.col("locality"),
        F.col("districtCode"), null,
    )
    d = _event_projection(
        deck.filter((F.col("eventName") == "Deck Card View") & (F.col("type") == "DECK_CONTENT")),
        F.lit("TimeSpent-Front"), F.col("position"), F.col("timespent") / 1000, null, F.col("locality"),
        F.col("districtCode"), null,
    )
    o = _event_projection(
        other.filter(F.col("eventName").isin(*OTHER_EXPORT_EVENTS) & app_allowed("appName")),
        F.col("eventName"), F.col("cardViewPosition"), F.col("overallTimeSpent"), null, F.col("locality"),
        F.col("districtCode"), F.col("customfield3").try_cast("double"),
    )
    s = _event_projection(
        search.filter(F.col("eventName") == "Search"),
        F.col("eventName"), null, null, F.col("searchTerm"), null, null, null,
    )
    return f.unionByName(d).unionByName(o).unionByName(s)


def enrich_events(events: DataFrame, content: DataFrame, districts: DataFrame) -> DataFrame:
    """Canonical item (similar group), video duration, author, country, district and state."""
    canon = content.filter(~F.coalesce(F.col("isAutoGen"), F.lit(False))).select(
        F.col("_id").alias("hashId"), blank_to_null("similarGroupId").alias("_group"),
        duration_seconds("videoLength").alias("video_duration"),
    )
    people = content.select(F.col("_id").alias("_final"), "author", F.col("countryCode").alias("country"))
    places = F.broadcast(districts.select("districtCode", F.col("district_name").alias("district"), F.col("state_name").alias("state")))
    rows = events.join(canon, "hashId", "left").withColumn("hashId", F.coalesce("_group", "hashId"))
    rows = rows.join(people, rows["hashId"] == people["_final"], "left").join(places, "districtCode", "left")
    return rows.select(*EVENT_EXPORT_COLUMNS)


def content_boundary(day: str, zone: str = LOCAL_ZONE) -> Column:
    """Local midnight ending ``day``, as a UTC timestamp."""
    return local_midnight_utc(shift_day(day, 1), zone)


def content_snapshot(content: DataFrame, day: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Derived flags and fields of content created before the boundary, newest per similar group."""
    rows = content.filter(~F.coalesce(F.col("isAutoGen"), F.lit(False)) & (F.col("createdAt") < content_boundary(day, zone)))
    sponsored = F.coalesce(F.trim("sponsoredBy") != "", F.lit(False))
    not_house = F.coalesce(F.col("publisherUserType") != "HOUSE", F.lit(True))
    blocked = (
        F.coalesce(F.col("LimitToSpecificAudience"), F.lit(False)) | F.coalesce(F.col("deleted"), F.lit(False))
        | sponsored | (not_house & F.coalesce(F.col("newsType") == "VIDEO_NEWS", F.lit(False)))
    )
    level = F.col("newslocationlevel")
    location = (
        F.when(level == "SUB_DISTRICT", F.col("newsSubDistrict"))
        .when(level.isNull() | (level == "DISTRICT"), F.col("newsDistrict"))
        .when(level == "STATE", F.col("newsState"))
    )
    cats = F.coalesce(F.col("categories"), F.array().cast("array<string>"))
    categories = (
        F.when(F.col("publisherUserType") == "CREATOR", F.array_append(cats, F.lit("creator")))
        .when(F.col("publisherUserType") == "VENDOR", F.array_append(cats, F.lit("vendor")))
    )
    derived = rows.select(
        F.coalesce(blank_to_null("similarGroupId"), F.col("_id")).alias("gid"),
        F.col("createdAt").alias("_created"), F.col("_id").alias("_raw_id"),
        F.when(blocked, 0).otherwise(1).cast("int").alias("is_recommendable"),
        "title", "content", "newsType", "author", categories.alias("categories"), "hashtags", "imageUrl", "videoUrl",
        location.alias("available_location"), F.unix_millis("createdAt").alias("createdAt"),
        F.unix_millis("updatedAt").alias("updatedAt"), "newsLanguage", "sourceName",
        F.when(F.coalesce(F.trim("videoUrl") != "", F.lit(False)), 1).otherwise(0).cast("int").alias("with_video"),
        F.when(sponsored, 1).otherwise(0).cast("int").alias("is_ad"),
    )
    fields = [c for c in derived.columns if c not in ("gid", "_created", "_raw_id")]
    newest = derived.groupBy("gid").agg(F.max(F.struct("_created", "_raw_id", *fields)).alias("b"))
    return newest.select(F.col("gid").alias("_id"), *[F.col(f"b.{c}").alias(c) for c in fields])


def archive_categories(content: DataFrame, cutover: str, house: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """All hand-made content with ``day`` and with ``categories`` marked by the kind of publisher.

    From the local date ``cutover`` on, the publisher's type decides: creators and vendors are
    marked, items of others have no categories. Before it, or without a date, items of any vendor
    but the ``house`` are marked; an item's vendor is the source of its first variant.
    """
    vendors = content.groupBy(root_id("_id").alias("_root")).agg(F.min(F.struct("_id", "sourceName"))["sourceName"].alias("_vendor"))
    rows = content.filter(~F.coalesce(F.col("isAutoGen"), F.lit(False))).withColumn("day", local_date("createdAt", zone))
    listed = F.coalesce("categories", F.array().cast("array<string>"))
    kind, outside = F.col("publisherUserType"), F.col("_vendor").isNotNull() & (F.col("_vendor") != house)
    by_type = F.when(kind == "CREATOR", F.array_append(listed, F.lit("creator"))).when(kind == "VENDOR", F.array_append(listed, F.lit("vendor")))
    by_vendor = F.when(outside, F.array_append(listed, F.lit("vendor"))).otherwise(F.col("categories"))
    marked = F.when(F.col("day") >= F.lit(cutover).cast("date"), by_type).otherwise(by_vendor)
    joined = rows.join(vendors, root_id("_id") == F.col("_root"), "left").withColumn("categories", marked)
    return joined.select("day", *content.columns)


def topic_preferences(tags: DataFrame, colours: Sequence[str] = ("RED", "GREEN", "YELLOW")) -> DataFrame:
    """Per user, the topics whose newest mark is each colour, newest first."""
    entries = tags.select("_id", F.explode("enRelevancy.list").alias("e")).select(
        "_id", F.lower("e.element.tagid").alias("topic"), F.upper("e.element.relevancyenum").alias("colour"),
        F.col("e.element.synctime").alias("synctime"),
    ).filter(F.col("topic").isNotNull())
    newest_first = -F.coalesce("synctime", F.lit(-(2 ** 62)))
    latest = entries.groupBy("_id", "topic").agg(
        F.min(F.struct(newest_first.alias("k"), F.col("colour"))).alias("b")
    ).select("_id", "topic", F.col("b.colour").alias("colour"), F.col("b.k").alias("k"))
    per_user = latest.groupBy("_id").agg(*[
        F.collect_list(F.when(F.col("colour") == c, F.struct("k", "topic"))).alias(c) for c in colours
    ])
    return per_user.select("_id", *[
        F.when(F.size(c) > 0, F.transform(F.array_sort(c), lambda x: x["topic"])).alias(c) for c in colours
    ])


def user_snapshot(users: DataFrame, preferences: DataFrame, day: str, zone: str = LOCAL_ZONE, app: str = "TIDINGS") -> DataFrame:
    """Main-app devices created before the boundary, with topic preferences and district."""
    rows = users.filter((F.col("app_name") == app) & (F.col("created_datetime") < content_boundary(day, zone)))
    prefs = preferences.select(
        F.col("_id").alias("deviceid"), F.struct("RED", "GREEN", "YELLOW").alias("relevancy")
    )
    return rows.join(prefs, "deviceid", "left").select(
        "deviceid", "lastknownsubadminarea", F.col("device_name").alias("model"), "district", "tenant",
        F.unix_millis("last_active_at").alias("last_active_at"), "networkType", "platform", "os_version",
        F.unix_millis("created_datetime").alias("created_datetime"),
        F.unix_millis(F.try_to_timestamp("app_updated_at")).alias("app_updatedat"),
        F.col("devicehashcode").alias("group_code"), "relevancy",
    )
