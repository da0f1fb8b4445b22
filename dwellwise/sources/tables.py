"""Declared schemas of the input tables and readers that apply them.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reading with a declared schema
avoids inference and keeps column pruning and filter push-down at the scan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()

_COMMON = [
    ("deviceId", S), ("hashId", S), ("eventName", S), ("eventTimestamp", L), ("appName", S),
    ("tenant", S), ("platform", S), ("appVersion", S), ("osVersion", S), ("model", S),
    ("networkType", S), ("locality", S), ("districtCode", S), ("categoryWhenEventHappened", S),
    ("feedtype", S),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "front_events": _struct(_COMMON + [
        ("overallTimeSpent", D), ("cardViewPosition", I), ("categories", T.ArrayType(S)),
        ("color", S), ("sessionids", S), ("event_date", DATE),
    ]),
    "deck_events": _struct(_COMMON + [
        ("type", S), ("position", I), ("timespent", L), ("event_date", DATE),
    ]),
    "other_events": _struct(_COMMON + [
        ("overallTimeSpent", D), ("cardViewPosition", I), ("notificationShown", I),
        ("notificationOpened", I), ("notificationType", S), ("customfield2", S),
        ("customfield3", S), ("tag", S), ("color", S), ("event_date", DATE),
    ]),
    "search_events": _struct(
        [f for f in _COMMON if f[0] not in ("locality", "districtCode")]
        + [("searchTerm", S), ("event_date", DATE)]
    ),
    "raw_lines": _struct([("stream", S), ("day", S), ("hour", S), ("line", S)]),
    "content": _struct([
        ("_id", S), ("title", S), ("content", S), ("createdAt", TS), ("updatedAt", TS),
        ("newsLanguage", S),
        ("publishGroupList", T.ArrayType(T.StructType([T.StructField("countryCode", S)]))),
        ("countryCode", S), ("author", S), ("newsType", S), ("categories", T.ArrayType(S)),
        ("hashtags", T.ArrayType(S)), ("imageUrl", S), ("videoUrl", S), ("videoLength", S),
        ("sourceName", S), ("similarGroupId", S), ("sponsoredBy", S), ("publisherUserType", S),
        ("LimitToSpecificAudience", B), ("deleted", B), ("isAutoGen", B),
        ("newslocationlevel", S), ("newsSubDistrict", S), ("newsDistrict", S), ("newsState", S),
    ]),
    "users": _struct([
        ("deviceid", S), ("app_name", S), ("platform", S), ("tenant", S), ("power_user_flg", S),
        ("created_datetime", TS), ("last_active_at", TS), ("app_updated_at", S),
        ("device_name", S), ("os_version", S), ("networkType", S), ("district", S),
        ("lastknownsubadminarea", S), ("devicehashcode", I),
    ]),
    "user_tags": _struct([
        ("_id", S),
        ("enRelevancy", T.StructType([T.StructField("list", T.ArrayType(T.StructType([
            T.StructField("element", T.StructType([
                T.StructField("tagid", S), T.StructField("relevancyenum", S),
                T.StructField("synctime", L),
            ]))
        ])))])),
    ]),
    "districts": _struct([("districtCode", S), ("district_name", S), ("state_name", S)]),
    "daily_category": _struct([
        ("deviceid", S), ("category", S), ("event_date", DATE), ("appname", S),
        ("short_views", L), ("time_spent", D), ("Time_Spent_on_Full_Story", D),
        ("notif_shown", L), ("notif_open", L), ("bookmarked", L), ("shared", L),
        ("back_views", L),
    ]),
    "item_vectors": _struct([(f"e{i}", D) for i in range(50)] + [("hid", S), ("embed_date", DATE)]),
    "levels": _struct([("deviceid", S), ("hashid", S), ("level", S), ("eventtimestamp", L)]),
}

EVENT_FAMILIES = ("front_events", "deck_events", "other_events", "search_events")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Day boundaries, labels and epochs here are defined in UTC; pin the session zone to it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        log.warning("setting spark.sql.session.timeZone to UTC")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    ensure_utc(spark)
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def require_columns(spark: SparkSession, path: str, required: Iterable[str]) -> None:
    """Fail when the dataset at ``path`` lacks any of ``required`` (a metadata read only)."""
    present = set(spark.read.parquet(path).schema.fieldNames())
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")


def vector_columns(df: DataFrame, prefix: str = "e") -> list[str]:
    """Numbered vector columns ``<prefix><n>`` in the order of n."""
    cols = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    return sorted(cols, key=lambda c: int(c[len(prefix):]))
