"""When users come back: weekly retention and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellwise.functions.columns import epoch_ms, epoch_ts, root_id
from dwellwise.operators.notifications import HOUR_MS
from dwellwise.session import stored

MINUTE_MS = 60_000
_WEEK_MS = 7 * 24 * 60 * MINUTE_MS


def weekly_retention(users: DataFrame, views: DataFrame, begin: str, as_of: str) -> DataFrame:
    """Per cohort month, platform and week since joining: users whose week is over, and those active in it.

    ``users`` (deviceid, created_datetime, platform) count when created in [begin, as_of). Weeks
    run from each user's own start, so the unfinished last one is left out.
    """
    end = F.lit(as_of).cast("timestamp")
    joined = users.filter((F.col("created_datetime") >= F.lit(begin).cast("timestamp")) & (F.col("created_datetime") < end))
    born = F.unix_millis("created_datetime")
    joined = joined.select(
        "deviceid", born.alias("born"), F.date_format("created_datetime", "yyyy-MM").alias("cohort"),
        F.coalesce(F.lower("platform"), F.lit("unknown")).alias("platform"), F.floor((F.unix_millis(end) - born) / _WEEK_MS).cast("int").alias("weeks"),
    ).filter("weeks > 0")
    keys = ("cohort", "platform", "week")
    base = joined.groupBy("cohort", "platform", "weeks").agg(F.count(F.lit(1)).alias("users"))
    base = base.select("cohort", "platform", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week"), "users").groupBy(*keys).agg(F.sum("users").alias("users"))
    times = views.select(F.col("deviceId").alias("deviceid"), epoch_ms("eventTimestamp").alias("t")).filter("t is not null")
    week = F.floor((F.col("t") - F.col("born")) / _WEEK_MS).cast("int")
    seen = times.join(joined, "deviceid").withColumn("week", week).filter("week >= 0 and week < weeks").select("deviceid", *keys).distinct()
    active = seen.groupBy(*keys).agg(F.count(F.lit(1)).alias("active"))
    return base.join(active, list(keys), "left").fillna(0, ["active"]).select(*keys, "users", "active", (F.col("active") / F.col("users")).alias("retention"))


def visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user, from events (deviceId, hashId, eventName, eventTimestamp) without nulls in user and time.

    A visit ends when the next event comes more than ``gap_minutes`` later. Events are first joined to
    runs within each hour, then the runs of a user to visits, so a very busy user is spread over many tasks.
    """
    gap = gap_minutes * MINUTE_MS
    rows = events.select("deviceId", epoch_ms("eventTimestamp").alias("t"), root_id("hashId").alias("item"), (F.lower("eventName") == "notification opened").alias("opened"))
    hour = Window.partitionBy("deviceId", "hour").orderBy("t")
    rows = rows.withColumn("hour", F.floor(F.col("t") / HOUR_MS)).withColumn("before", F.lag("t").over(hour))
    begins = F.col("before").isNull() | (F.col("t") - F.col("before") > gap)
    rows = rows.withColumn("run", F.max(F.when(begins, F.col("t"))).over(hour.rowsBetween(Window.unboundedPreceding, 0)))
    parts = stored(rows.groupBy("deviceId", "hour", "run", "item").agg(
        F.max("t").alias("end"), F.count(F.lit(1)).alias("events"), F.max(F.col("opened") & (F.col("t") == F.col("run"))).alias("opened")
    ).drop("hour"), "visit-parts")
    # A user's runs are bounded by the hours and the gaps, however many events they hold.
    user = Window.partitionBy("deviceId").orderBy("run")
    runs = parts.groupBy("deviceId", "run").agg(F.max("end").alias("end")).withColumn("before", F.lag("end").over(user))
    begins = F.col("before").isNull() | (F.col("run") - F.col("before") > gap)
    runs = runs.select("deviceId", "run", F.max(F.when(begins, F.col("run"))).over(user.rowsBetween(Window.unboundedPreceding, 0)).alias("start"))
    by_item = parts.join(runs, ["deviceId", "run"]).groupBy("deviceId", "start", "item").agg(
        F.max("end").alias("end"), F.sum("events").alias("events"), F.max(F.col("opened") & (F.col("run") == F.col("start"))).alias("opened")
    )
    return by_item.groupBy("deviceId", "start").agg(
        F.max("end").alias("end"), F.sum("events").alias("events"), F.count("item").alias("items"), F.coalesce(F.max("opened"), F.lit(False)).alias("opened")
    ).select("deviceId", F.timestamp_millis("start").alias("session_start"), F.timestamp_millis("end").alias("session_end"), "events", "items", F.col("opened").alias("from_notification"))
