"""Jobs that bring delivered files into tables: raw logs, event history, item vectors.

Each can be run again: hours, days or rows that are already there are replaced or left out.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dwellwise.functions.columns import epoch_ts, local_date
from dwellwise.operators import vectors as vec
from dwellwise.session import stored
from dwellwise.sources import folders, raw_logs, sinks
from dwellwise.sources.tables import EVENT_FAMILIES, SCHEMAS, ensure_utc

log = logging.getLogger(__name__)

LOG_HOUR = ("stream", "day", "hour")
DAY_PARTS = 8


def ingest_raw_logs(spark: SparkSession, source: str, table: str, rejected: str, streams: tuple[str, ...] = ("views", "notifications"),
                    days: list[str] | None = None, hours: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Load hourly folders of raw log lines into the named ``table``, one row per event.

    Reads only the chosen days and hours and replaces only their partitions. Bad lines go to the
    folder ``rejected`` with the hour they came from, and are counted. ``path`` says where the
    files of a new table lie.
    """
    counts = Observation()
    lines = raw_logs.typed_events(folders.scan_log_hours(spark, source, streams, days, hours)).observe(
        counts, F.count(F.lit(1)).alias("read"), F.count("events").alias("loaded")
    )
    # Parsed once for both outputs.
    parsed = stored(lines.withColumn("line", F.when(F.col("events").isNull(), F.col("line"))), "parsed-lines")
    log.warning("%(read)d lines read, %(loaded)d of them good", counts.get)
    bad = parsed.filter(F.col("events").isNull()).drop("events")
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LOG_HOUR).parquet(rejected)
    read = [tuple(r) for r in parsed.select(*LOG_HOUR).distinct().collect()]  # one row for each folder
    events = parsed.select(F.inline("events"), *LOG_HOUR)
    loaded = sinks.replace_partitions(events, table, LOG_HOUR, read, path)
    return loaded.select(*LOG_HOUR, *(c for c in loaded.columns if c not in LOG_HOUR))


def rebuild_event_history(spark: SparkSession, old_root: str, root: str, table: str, cutover: str = "2026-09-15", path: str | None = None) -> DataFrame:
    """Merge the event folders of two storage roots into the named ``table``.

    Days before ``cutover`` come from the old root, others from the current one. Rows of a family
    that are equal in every column count once. ``day`` is an event's true local day, also when it
    arrived late; the folder's day stands in for a missing time. The table is replaced as a whole.
    """
    ensure_utc(spark)
    history = None
    for name in EVENT_FAMILIES:
        family = name.removesuffix("_events")
        parts = [folders.scan_days(spark, old_root, family, SCHEMAS[name], before=cutover), folders.scan_days(spark, root, family, SCHEMAS[name], begin=cutover)]
        day = F.coalesce(local_date(epoch_ts("eventTimestamp")), F.col("event_date"))
        rows = parts[0].unionByName(parts[1]).withColumn("day", day)
        # Equal rows meet in one part of their day, so a single shuffle serves both to drop repeats and to write
        # few files for each folder; a large day is still written by several tasks.
        rows = rows.withColumn("_part", F.pmod(F.xxhash64("deviceId", "eventTimestamp"), F.lit(DAY_PARTS)))
        rows = rows.repartition("day", "_part").distinct().drop("_part").withColumn("family", F.lit(family))
        history = rows if history is None else history.unionByName(rows, allowMissingColumns=True)
    return sinks.save_table(history, table, "overwrite", ("family", "day"), path)


def import_vectors(spark: SparkSession, delivery: str, store: str, rejected: str) -> DataFrame:
    """Append delivered item vectors (header CSV, elements in columns 0, 1, ...) to ``store``.

    Rows with an element that is empty, NaN or not a number go to the folder ``rejected`` and are
    counted. Rows that the store has already are left out, so importing the same files again adds
    nothing. The store is partitioned by ``embed_date``.
    """
    wide = folders.read_delivered_csv(spark, delivery, ("hid", "embed_date"))
    numbered = sorted((c for c in wide.columns if c.isdigit()), key=int)
    number = [F.when(F.col(f"`{c}`").rlike("^[-+0-9.eE]+$"), F.col(f"`{c}`").try_cast("double")) for c in numbered]
    rows = stored(wide.select("hid", F.col("embed_date").try_cast("date").alias("embed_date"), F.array(*number).alias("vector")), "delivered-vectors")
    bad = rows.filter(vec.has_broken_element("vector"))
    bad.write.mode("append").parquet(rejected)
    log.warning("%d delivered vectors rejected", bad.count())
    new = rows.filter(~vec.has_broken_element("vector")).distinct()
    if sinks.path_exists(spark, store):
        known = spark.read.schema(new.schema).parquet(store).select(new.columns)
        dates = new.select(F.col("embed_date").alias("_date")).distinct()
        new = new.subtract(known.join(dates, F.col("embed_date").eqNullSafe(F.col("_date")), "left_semi"))
    stored(new, "new-vectors").write.mode("append").partitionBy("embed_date").parquet(store)
    return spark.read.schema(new.schema).parquet(store).select(new.columns)
