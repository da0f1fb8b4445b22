"""Comparing two groups of an experiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_hash(users: DataFrame, seed: str = "42") -> DataFrame:
    """Halves of the users (deviceid) as ``group`` A and B, by md5(seed + id)."""
    first = F.substring(F.md5(F.concat(F.lit(seed), F.col("deviceid"))), 1, 1)
    return users.select("deviceid", F.when(first < "8", "A").otherwise("B").alias("group"))


def compare_groups(outcomes: DataFrame, metrics: Sequence[str], z: float = 1.96) -> DataFrame:
    """Per metric: users with a value and mean in each ``group``, their difference and its confidence interval."""
    values = outcomes.select("group", F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))))

    def of(group: str):
        return F.when(F.col("group") == group, F.col("value"))

    sides = [f(of(g)).alias(f"{name}_{g.lower()}") for g in "AB" for name, f in (("users", F.count), ("mean", F.avg), ("var", F.var_samp))]
    stats = values.groupBy("metric").agg(*sides).withColumn("diff", F.col("mean_a") - F.col("mean_b"))
    spread = z * F.sqrt(F.try_divide("var_a", "users_a") + F.try_divide("var_b", "users_b"))
    return stats.select("metric", "users_a", "users_b", "mean_a", "mean_b", "diff", (F.col("diff") - spread).alias("low"), (F.col("diff") + spread).alias("high"))
