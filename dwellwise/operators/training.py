"""Training sets: backtest periods, feature rows, splits, rebalancing, weights, encodings.

Random decisions are hashes of the row key and a seed, so a split or sample is the same for
the same seed and input however the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwise.functions.columns import shift_day
from dwellwise.functions.ranking import positions
from dwellwise.operators.vectors import has_broken_element

_UNIT = 1 << 53


def uniform(seed: int, *cols: str | Column) -> Column:
    """A deterministic pseudo-random number in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_UNIT)).cast("double") / float(_UNIT)


def period_bounds(anchor: str, embed: int = 30, train: int = 10, test: int = 7) -> dict[str, tuple[str, str]]:
    """Consecutive embed, train (train + 1 days, ending on the anchor) and test periods."""
    train_start = shift_day(anchor, -train)
    return {
        "embed": (shift_day(train_start, -embed), shift_day(train_start, -1)),
        "train": (train_start, anchor),
        "test": (shift_day(anchor, 1), shift_day(anchor, test)),
    }


def backtest_periods(events: DataFrame, anchors: Sequence[str], embed: int = 30, train: int = 10, test: int = 7) -> DataFrame:
    """One row per (event row, anchor) whose event_date falls in one of the anchor's periods."""
    specs = []
    for a in anchors:
        for name, (lo, hi) in period_bounds(a, embed, train, test).items():
            specs.append(F.struct(F.lit(a).cast("date").alias("anchor"), F.lit(name).alias("period"),
                                  F.lit(lo).cast("date").alias("lo"), F.lit(hi).cast("date").alias("hi")))
    lo_all = min(period_bounds(a, embed, train, test)["embed"][0] for a in anchors)
    hi_all = max(period_bounds(a, embed, train, test)["test"][1] for a in anchors)
    rows = events.filter(F.col("event_date").between(F.lit(lo_all).cast("date"), F.lit(hi_all).cast("date")))
    tagged = rows.select("*", F.explode(F.array(*specs)).alias("_p")).filter(
        F.col("event_date").between(F.col("_p.lo"), F.col("_p.hi"))
    )
    return tagged.select(*events.columns, F.col("_p.anchor").alias("anchor"), F.col("_p.period").alias("period"))


def training_set(pairs: DataFrame, users: DataFrame, items: DataFrame, label: Column,
                 user_vec: str = "topic_avg_embedding", extra: Sequence[Column] = ()) -> DataFrame:
    """(deviceId, hashId, features, label): user vector then item vector (then ``extra``)."""
    j = (
        pairs.join(users.select("deviceId", F.col(user_vec).alias("_u")).hint("merge"), "deviceId")
        .join(items.select(F.col("hid").alias("hashId"), F.col("vector").alias("_i")).hint("merge"), "hashId")
        .filter(F.col("_u").isNotNull() & ~has_broken_element("_u"))
    )
    feats = F.concat("_u", "_i", *([F.array(*[e.cast("double") for e in extra])] if extra else []))
    return j.select("deviceId", "hashId", feats.alias("features"), label.cast("int").alias("label"))


def random_split(df: DataFrame, keys: Sequence[str], train: float = 0.7, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'train' for a seeded share of rows, else 'test'."""
    return df.withColumn("split", F.when(uniform(seed, *keys) < train, F.lit("train")).otherwise(F.lit("test")))


def temporal_split(df: DataFrame, shard: str, order: Sequence[Column], train: float = 0.7) -> DataFrame:
    """Per shard, the earliest floor(train x n) rows are 'train' and the rest 'valid'."""
    numbered = positions(df, [shard], order, "_pos")
    sizes = numbered.groupBy(F.col(shard).alias("_shard")).agg(F.count(F.lit(1)).alias("_n"))
    j = numbered.join(F.broadcast(sizes), F.col(shard).eqNullSafe(F.col("_shard")))
    split = F.when(F.col("_pos") <= F.floor(F.col("_n") * round(train * 1000) / 1000), F.lit("train")).otherwise(F.lit("valid"))
    return j.withColumn("split", split).drop("_pos", "_n", "_shard")


def undersample(df: DataFrame, label: str = "label", seed: int = 42, keys: Sequence[str] = ("deviceId", "hashId")) -> DataFrame:
    """All positives, and negatives kept with probability 1 / max(1, floor(negatives / positives))."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    ratio = max(1, neg // pos) if pos else 1
    keep = (F.col(label) == 1) | (uniform(seed, *keys) < 1.0 / ratio)
    return df.filter(keep)


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """weight = total rows / (distinct labels x rows with this label)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    total = df.count()
    n_labels = counts.count()
    weighted = df.join(F.broadcast(counts), label).withColumn("weight", F.lit(float(total)) / (F.lit(n_labels) * F.col("_c")))
    return weighted.select(*df.columns, "weight")


def one_hot(col: str | Column, vocabulary: Sequence[str]) -> Column:
    """Indicator array over a sorted vocabulary; values outside it give all zeros."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array(*[F.coalesce((c == v).cast("int"), F.lit(0)) for v in sorted(vocabulary)])
