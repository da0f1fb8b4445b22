"""Parsers for raw JSON log lines (batched view events and flat notification events).

Lines are parsed with declared schemas by ``from_json``; malformed lines never fail a job.
Leaf fields are declared as strings, which Spark fills with the text of any JSON scalar, and
are then converted with ``try_cast`` so a number written as text and a number written as a
number parse alike.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellwise.functions.columns import root_id

log = logging.getLogger(__name__)

VIEW_LINE_SCHEMA = T.StructType([
    T.StructField("batch", T.ArrayType(T.StructType([
        T.StructField("event", T.StringType()),
        T.StructField("properties", T.StructType([
            T.StructField("deviceId", T.StringType()),
            T.StructField("hashId", T.StringType()),
            T.StructField("timeSpent", T.StringType()),
        ])),
    ]))),
])

NOTIFICATION_LINE_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("device_id", "hashId", "event_name", "short_time", "noti_opened", "noti_shown", "at")
])

_INTEGER_TEXT = r"^-?[0-9]+$"


def valid_json(line: Column) -> Column:
    return F.try_parse_json(line).isNotNull()


def parse_view_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``batch`` (the parsed array, null for a malformed or batch-less line) and ``bad``."""
    parsed = F.from_json(F.col(line_col), VIEW_LINE_SCHEMA)
    return lines.withColumn("batch", F.when(valid_json(F.col(line_col)), parsed.getField("batch"))).withColumn(
        "bad", F.col("batch").isNull()
    )


def view_records(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid front-view records of parsed view lines: (keep..., deviceId, hashId root, timeSpent)."""
    rows = parsed.filter(~F.col("bad")).select(*keep, F.explode("batch").alias("e"))
    t_text = F.col("e.properties.timeSpent")
    t = F.when(t_text.rlike(_INTEGER_TEXT), t_text.try_cast("long"))
    return rows.select(
        *keep,
        F.col("e.properties.deviceId").alias("deviceId"),
        root_id(F.col("e.properties.hashId")).alias("hashId"),
        t.alias("timeSpent"),
        F.lower(F.col("e.event")).alias("event"),
    ).filter(
        (F.col("event") == "timespent-front")
        & F.col("deviceId").isNotNull() & (F.col("deviceId") != "")
        & F.col("timeSpent").between(0, 100)
    ).drop("event")


def view_interactions_from_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Max dwell per (keep..., user, root item) from raw batched view lines."""
    recs = view_records(parse_view_lines(lines), keep)
    return recs.groupBy(*keep, "deviceId", "hashId").agg(F.max("timeSpent").alias("timeSpent"))


def parse_notification_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``n`` (the parsed record, null for invalid JSON) and ``bad``."""
    parsed = F.from_json(F.col(line_col), NOTIFICATION_LINE_SCHEMA)
    return lines.withColumn("n", F.when(valid_json(F.col(line_col)), parsed)).withColumn("bad", F.col("n").isNull())


def notification_records(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shown/opened records with 0/1 flags from the event name, event time ``at_ms``."""
    name = F.col("n.event_name")
    rows = parsed.filter(~F.col("bad")).select(
        *keep,
        F.col("n.device_id").alias("deviceId"),
        root_id(F.col("n.hashId")).alias("hashId"),
        name.alias("event_name"),
        F.col("n.short_time").try_cast("double").alias("short_time"),
        F.col("n.at").try_cast("long").alias("at_ms"),
    )
    return rows.filter(
        F.lower("event_name").isin("notification opened", "notification shown")
        & F.col("deviceId").isNotNull() & (F.col("deviceId") != "")
    ).select(
        *keep, "deviceId", "hashId", "short_time", "at_ms",
        (F.col("event_name") == "Notification Opened").cast("long").alias("opened"),
        (F.col("event_name") == "Notification Shown").cast("long").alias("shown"),
    )


def notification_interactions_from_records(records: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    agg = records.groupBy(*keys, "deviceId", "hashId").agg(
        F.max("short_time").alias("timeSpent"),
        F.sum("opened").alias("notiOpened"),
        F.sum("shown").alias("notiShown"),
    )
    return agg.select(
        *keys, "deviceId", "hashId", "timeSpent", "notiOpened",
        F.greatest("notiShown", "notiOpened").alias("notiShown"),
    )


def notification_interactions_from_lines(lines: DataFrame) -> DataFrame:
    return notification_interactions_from_records(notification_records(parse_notification_lines(lines)))


_NUMBER_TEXT = r"^-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?$"


def typed_events(lines: DataFrame) -> DataFrame:
    """Adds ``events`` to raw lines (stream, day, hour, line): what each line tells, unfiltered.

    A 'views' line holds a batch of events, any other line one. ``events`` is null for a bad line:
    one that isn't a JSON object, or a 'views' line without a batch array. Texts stay as written;
    a dwell time may be a number or a text holding one, anything else gives null.
    """
    record = F.when(F.col("line").rlike(r"^\s*[{]"), F.try_parse_json("line"))

    def event(v: Column, name: str, user: str, item: str, dwell: str, *counts: str | None) -> Column:
        def text(path: str) -> Column:
            return F.try_variant_get(v, f"$.{path}", "string")

        seconds = F.when(text(dwell).rlike(_NUMBER_TEXT), text(dwell).try_cast("double"))
        rest = [(text(c) if c else F.lit(None)).try_cast(kind) for c, kind in zip(counts, ("int", "int", "bigint"), strict=True)]
        names = ("event", "deviceId", "hashId", "timeSpent", "notiShown", "notiOpened", "at")
        return F.struct(*(x.alias(n) for x, n in zip((text(name), text(user), text(item), seconds, *rest), names, strict=True)))

    batch = F.try_variant_get("_record", "$.batch", "array<variant>")
    views = F.transform(batch, lambda v: event(v, "event", "properties.deviceId", "properties.hashId", "properties.timeSpent", None, None, None))
    flat = F.array(event(F.col("_record"), "event_name", "device_id", "hashId", "short_time", "noti_shown", "noti_opened", "at"))
    read = lines.withColumn("_record", record)
    return read.withColumn("events", F.when(F.col("stream") == "views", views).when(F.col("_record").isNotNull(), flat)).drop("_record")


def bad_line_count(parsed: DataFrame) -> int:
    """Number of malformed lines in a parsed frame; also logged."""
    n = parsed.filter(F.col("bad")).count()
    log.warning("skipped %d malformed raw log lines", n)
    return n
