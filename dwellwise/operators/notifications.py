"""Which notification an open answers, and what that says about the hour of sending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellwise.functions.columns import epoch_ms, local_time
from dwellwise.functions.ranking import grouped_quantiles
from dwellwise.session import stored

HOUR_MS = 3_600_000


def match_latest(asked: DataFrame, given: DataFrame, keys: Sequence[str], time: str, within: int, slot: int = HOUR_MS) -> DataFrame:
    """Distinct rows (keys, time) of ``asked`` with the latest time in ``given`` at or before theirs.

    ``matched`` is at most ``within`` earlier; other rows of ``asked`` are left out. Times are
    numbers of one unit. The rows of a key are split into slots of time, and each slot is told the
    last time before it, so a key that holds a large part of all rows is spread over many tasks.
    """
    keys, place = list(keys), F.floor(F.col(time) / slot).alias("_slot")
    rows = asked.select(*keys, time, place, F.lit(0).alias("_given")).unionByName(given.select(*keys, time, place, F.lit(1).alias("_given"))).distinct()
    slots = rows.groupBy(*keys, "_slot").agg(F.max(F.when(F.col("_given") == 1, F.col(time))).alias("_last"), F.min("_given").alias("_given"))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    told = slots.withColumn(time, F.max("_last").over(earlier)).filter((F.col("_given") == 0) & F.col(time).isNotNull())
    told = told.select(*keys, time, "_slot", F.lit(1).alias("_given"))
    so_far = Window.partitionBy(*keys, "_slot").orderBy(time, F.desc("_given")).rowsBetween(Window.unboundedPreceding, 0)
    matched = rows.unionByName(told).withColumn("matched", F.max(F.when(F.col("_given") == 1, F.col(time))).over(so_far))
    return matched.filter((F.col("_given") == 0) & (F.col(time) - F.col("matched") <= within)).select(*keys, time, "matched")


def send_time_report(events: DataFrame, hours: int = 24) -> DataFrame:
    """Per local hour of sending: notifications shown, share opened and median seconds to the first open.

    An open answers the latest show of its user and item, up to ``hours`` earlier. Repeated events,
    and events without user, item or time, don't count.
    """
    names = F.col("eventName").isin("Notification Shown", "Notification Opened")
    rows = events.filter(names & F.col("deviceId").isNotNull() & F.col("hashId").isNotNull() & F.col("eventTimestamp").isNotNull())
    rows = stored(rows.select("deviceId", "hashId", epoch_ms("eventTimestamp").alias("t"), (F.col("eventName") == "Notification Opened").alias("open")).distinct(), "notifications")
    shows = rows.filter(~F.col("open"))
    answered = match_latest(rows.filter("open"), shows, ("deviceId", "hashId"), "t", hours * HOUR_MS)

    def hour(ms: str):
        return F.hour(local_time(F.timestamp_millis(ms))).cast("int").alias("hour")

    first = answered.groupBy("deviceId", "hashId", "matched").agg(F.min("t").alias("t"))
    delays = stored(first.select(hour("matched"), ((F.col("t") - F.col("matched")) / 1000).alias("delay")), "open-delays")
    medians = grouped_quantiles(delays, ["hour"], "delay", {"median_delay": 0.5})
    shown = shows.groupBy(hour("t")).agg(F.count(F.lit(1)).alias("shown"))
    report = shown.join(delays.groupBy("hour").agg(F.count(F.lit(1)).alias("opened")), "hour", "left").join(medians, "hour", "left").fillna(0, ["opened"])
    return report.select("hour", "shown", "opened", (F.col("opened") / F.col("shown")).alias("open_rate"), "median_delay")
