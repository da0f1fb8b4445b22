"""Data profiling: counts per label, summary statistics, histograms, null counts.

Global statistics are single aggregations (partial + final); a histogram's bins come from
one pass computing min and max and a second counting rows per bin, so no value list is ever
gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellwise.functions.columns import EPOCH_SECONDS_LIMIT, PLACEHOLDER_USERS, day_diff, epoch_ts, local_date, not_placeholder_user, null_count
from dwellwise.functions.ranking import grouped_quantiles


def value_counts(df: DataFrame, keys: Sequence[str], distinct: str | None = None) -> DataFrame:
    """Rows per key, and distinct non-null values of ``distinct`` per key."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if distinct:
        aggs.append(F.countDistinct(distinct).alias("users"))
    return df.groupBy(*keys).agg(*aggs)


def histogram(spark: SparkSession, values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width density histogram of ``col`` with summary statistics and mode on every row.

    Bins are closed on the left, the last also on the right. When all values are equal a single
    bin of width 0 holds them and its density is null.
    """
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = v.agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    ).first()
    mode_row = v.groupBy("v").agg(F.count(F.lit(1)).alias("c")).agg(F.min(F.struct((-F.col("c")).alias("nc"), "v")).alias("b")).first()
    n, lo, hi = stats["n"], stats["min"], stats["max"]
    schema = "bin int, lo double, hi double, count long, density double, n long, mean double, std double, min double, max double, mode double"
    if not n:
        return spark.createDataFrame([], schema)
    mode = mode_row["b"]["v"]
    extra = [F.lit(n).cast("long").alias("n"), F.lit(stats["mean"]).cast("double").alias("mean"),
             F.lit(stats["std"]).cast("double").alias("std"), F.lit(lo).alias("min"), F.lit(hi).alias("max"),
             F.lit(mode).cast("double").alias("mode")]
    if hi == lo:
        return spark.createDataFrame([(1, lo, hi, n, None)], "bin int, lo double, hi double, count long, density double").select(
            "*", *extra
        )
    width = (hi - lo) / bins
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    rows = grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"), (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )
    return rows.select("*", (F.col("count") / F.lit(n * width)).alias("density"), *extra)


def event_quality(events: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_USERS) -> DataFrame:
    """Per ``event_date``: rows, repeated rows, rows without user or time, times in seconds, and late rows.

    Equal rows, nulls included, are counted first, so one pass tells repeats and all other figures.
    """
    copies = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_n"))
    late = F.greatest(day_diff("event_date", local_date(epoch_ts("eventTimestamp"))), F.lit(0))

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return copies.withColumn("_late", F.coalesce(late, F.lit(0))).groupBy("event_date").agg(
        F.sum("_n").alias("rows"), (F.sum("_n") - F.count(F.lit(1))).alias("repeated"), rows(~not_placeholder_user("deviceId", placeholders)).alias("no_user"),
        rows(F.col("eventTimestamp").isNull()).alias("no_time"), rows(F.col("eventTimestamp") < EPOCH_SECONDS_LIMIT).alias("in_seconds"),
        rows(F.col("_late") > 0).alias("late"), F.max("_late").alias("max_late_days"),
    )


def row_null_counts(df: DataFrame) -> DataFrame:
    """Distribution of the number of null fields per row."""
    return df.select(null_count(df.columns).cast("int").alias("nulls")).groupBy("nulls").agg(F.count(F.lit(1)).alias("rows"))


def view_completion_scores(views: DataFrame, min_duration: int = 5000, max_time: int = 600000, recent_share: float = 0.15) -> DataFrame:
    """Per card view: time / card duration, z-scored within the user (population deviation; the
    score is the user's mean ratio when the deviation is 0), the user's mean and deviation of time,
    and a recency rank with a flag for the user's newest share of views.

    The card duration is the median view time of the card over all users, derived here from the
    views themselves.
    """
    durations = grouped_quantiles(views, ["hashId"], "time", {"duration": 0.5})
    rows = views.join(durations, "hashId").filter((F.col("duration") >= min_duration) & (F.col("time") <= max_time))
    rows = rows.withColumn("ratio", F.col("time") / F.col("duration"))
    user = Window.partitionBy("deviceId")
    mean_r = F.avg("ratio").over(user)
    std_r = F.stddev_pop("ratio").over(user)
    recency = Window.partitionBy("deviceId").orderBy(F.col("eventTimestamp").desc(), F.col("hashId"))
    scored = rows.select(
        "deviceId", "hashId", "eventTimestamp", "time", "duration", "ratio",
        F.when(std_r == 0, mean_r).otherwise((F.col("ratio") - mean_r) / F.nullif(std_r, F.lit(0.0))).alias("z_score"),
        F.avg("time").over(user).alias("user_mean_time"), F.stddev_pop("time").over(user).alias("user_std_time"),
        F.row_number().over(recency).alias("recency_rank"), F.count(F.lit(1)).over(user).alias("_n"),
    )
    return scored.withColumn("recent", F.col("recency_rank") / F.col("_n") <= recent_share).drop("_n")
