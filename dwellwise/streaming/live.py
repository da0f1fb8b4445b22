"""Structured Streaming versions of the live jobs.

Each micro-batch is aggregated on its own and written to a folder named by its batch id, so a
replayed batch overwrites its own output and a restart from the checkpoint neither loses nor
double-counts input. Reading combines the batches: maxima of maxima, sums of counts. The stream
itself keeps no state, so a row counts however late it lands, and nothing grows but the output.

Malformed raw lines are set aside by a second query on the same source into a file sink,
which Spark writes exactly once per batch; ``malformed_counts`` counts them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.functions.columns import LOCAL_ZONE, epoch_ts
from dwellwise.operators import interactions as inter
from dwellwise.sources import raw_logs, sinks
from dwellwise.sources.tables import SCHEMAS, ensure_utc

RAW_LINES_SCHEMA = SCHEMAS["raw_lines"]


def aggregate_batches(rows: DataFrame, keys: Sequence[str], values: Sequence[Column], out: str, checkpoint: str) -> None:
    """Run the stream ``rows`` over all input that has landed, writing the aggregate of each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(*values).write.mode("overwrite").parquet(f"{out}/batch={batch_id:09d}")

    _run(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def combine_batches(spark: SparkSession, out: str, schema: str, keys: Sequence[str], values: Sequence[Column]) -> DataFrame:
    """The final table of a job: the aggregates of all its micro-batches, aggregated again."""
    rows = spark.read.schema(schema).parquet(out) if sinks.path_exists(spark, out) else spark.createDataFrame([], schema)
    return rows.groupBy(*keys).agg(*values)


def _run(query) -> None:
    query.awaitTermination()


def quarantine_malformed(parsed: DataFrame, out: str, checkpoint: str) -> None:
    """Append the malformed lines of ``parsed`` to ``out`` (exactly once per batch)."""
    bad = parsed.filter(F.col("bad")).select("stream", "day", "hour", "line")
    _run(bad.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def malformed_counts(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines per stream and folder hour that the job writing to ``out`` has set aside."""
    path, schema = f"{out}/malformed", "stream string, day string, hour string, line string"
    rows = spark.read.schema(schema).parquet(path) if sinks.path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.groupBy("stream", "day", "hour").agg(F.count("*").alias("lines"))


def raw_line_stream(spark: SparkSession, landing: str, stream: str, max_files: int = 8) -> DataFrame:
    """Raw log lines of one stream as they land, with a declared schema."""
    ensure_utc(spark)
    return (spark.readStream.schema(RAW_LINES_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(landing)
            .filter(F.col("stream") == stream))


def live_view_interactions(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int = 8) -> DataFrame:
    """Per UTC folder day, user and root item, the maximum valid dwell of raw view lines as they land."""
    parsed = raw_logs.parse_view_lines(raw_line_stream(spark, landing, "views", max_files))
    quarantine_malformed(parsed, f"{out}/malformed", f"{checkpoint}/malformed")
    keys, values = ["day", "deviceId", "hashId"], [F.max("timeSpent").alias("timeSpent")]
    aggregate_batches(raw_logs.view_records(parsed, keep=("day",)), keys, values, f"{out}/partials", f"{checkpoint}/views")
    return combine_batches(spark, f"{out}/partials", "day string, deviceId string, hashId string, timeSpent long", keys, values)


def live_notification_interactions(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int = 8) -> DataFrame:
    """Per UTC day of 'at', user and root item: shown and opened counts and maximum dwell of raw
    notification lines as they land (repeated lines count again). Records without a time have a
    null day."""
    parsed = raw_logs.parse_notification_lines(raw_line_stream(spark, landing, "notifications", max_files))
    quarantine_malformed(parsed, f"{out}/malformed", f"{checkpoint}/malformed")
    recs = raw_logs.notification_records(parsed).withColumn("day", F.to_date(F.timestamp_millis("at_ms")))
    keys, counts = ["day", "deviceId", "hashId"], [F.sum(c).alias(c) for c in ("opened", "shown")]
    aggregate_batches(recs, keys, [F.max("short_time").alias("timeSpent"), *counts], f"{out}/partials", f"{checkpoint}/notifications")
    schema = "day date, deviceId string, hashId string, timeSpent double, opened long, shown long"
    final = combine_batches(spark, f"{out}/partials", schema, keys, [F.max("timeSpent").alias("timeSpent"), *counts])
    return final.select(*keys, "timeSpent", F.col("opened").alias("notiOpened"), F.greatest("shown", "opened").alias("notiShown"))


def live_item_stats(spark: SparkSession, landing: str, history: DataFrame, items: DataFrame, out: str, checkpoint: str,
                    max_files: int = 8) -> DataFrame:
    """Merge each micro-batch of live view interactions into the stored interactions (the pair's
    live maximum so far replaces its stored dwell) and refresh item smoothed mean dwell.

    ``history`` (deviceId, hashId, overallTimeSpent) fills the store before the first batch. Every
    batch writes a new snapshot from the last one. The store marks live pairs, whose dwell only
    rises, so a replayed batch changes nothing.
    """
    store, keys = f"{out}/store", ["deviceId", "hashId"]
    if sinks.read_store(spark, store) is None:
        sinks.write_snapshot(spark, history.select(*keys, "overallTimeSpent", F.lit(False).alias("live")), store)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = sinks.read_store(spark, store)
        seen = batch.select(*keys, F.col("timeSpent").cast("double").alias("overallTimeSpent"), F.lit(True).alias("live"))
        # Any live value beats the stored one, then the greatest counts.
        best = F.max(F.struct("live", "overallTimeSpent")).alias("best")
        merged = current.unionByName(seen).groupBy(*keys).agg(best).select(*keys, "best.overallTimeSpent", "best.live")
        sinks.write_snapshot(spark, merged, store)

    recs = raw_logs.view_records(raw_logs.parse_view_lines(raw_line_stream(spark, landing, "views", max_files)))
    _run(recs.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint}/stats").trigger(availableNow=True).start())
    return inter.item_popularity(sinks.read_store(spark, store), items).select("hashId", "pairs", "dwell_sum", "mean_dwell")


def event_stream(spark: SparkSession, landing: str, family: str, max_files: int = 8) -> DataFrame:
    """One event family as it lands, with its declared schema."""
    ensure_utc(spark)
    name = f"{family}_events"
    rows = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files).parquet(f"{landing}/{name}")
    return rows.select(F.lit(family).alias("family"), "eventName", "eventTimestamp")


def live_event_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      families: Sequence[str] = ("front", "deck", "other", "search"),
                      zone: str = LOCAL_ZONE, max_files: int = 8) -> DataFrame:
    """Streaming count of events per local day, family and event name across event families.

    Rows count however late they land; rows without a time are dropped.
    """
    rows = None
    for fam in families:
        s = event_stream(spark, landing, fam, max_files)
        rows = s if rows is None else rows.unionByName(s)
    timed = rows.filter(F.col("eventTimestamp").isNotNull()).withColumn(
        "day", F.to_date(F.from_utc_timestamp(epoch_ts("eventTimestamp"), zone))
    )
    keys = ["day", "family", "eventName"]
    aggregate_batches(timed, keys, [F.count("*").alias("events")], f"{out}/partials", f"{checkpoint}/events")
    return combine_batches(spark, f"{out}/partials", "day date, family string, eventName string, events long", keys,
                           [F.sum("events").alias("events")])
