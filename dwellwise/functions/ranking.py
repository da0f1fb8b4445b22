"""Ranking helpers that avoid sorting a large group inside one task.

``percent_rank`` over a coarse key (a whole table, or a cohort and category) would sort every
row of a group in a single task. ``grouped_percent_rank`` ranks the group's distinct values
instead: rows are first counted per (key, value) with a partial aggregation, the cumulative
counts are taken over those distinct values, and the ranks are joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwise.session import stored


def _range_checkpoint(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` range-partitioned on (group, order) and checkpointed, with its partition id in ``_pid``."""
    from dwellwise.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    return df.repartitionByRange(spark.sparkContext.defaultParallelism, *[F.col(g) for g in group], *order).withColumn(
        "_pid", F.spark_partition_id()
    ).checkpoint(eager=True)


def _partition_offsets(ranged: DataFrame, group: Sequence[str], weight: Column) -> DataFrame:
    """Per (partition, group): the weight of the group in earlier partitions and in total."""
    part = ranged.groupBy("_pid", *group).agg(F.sum(weight).alias("_pc"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return part.select(
        F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group],
        F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(*group)).alias("_total"),
    )


def _join_offsets(rows: DataFrame, offsets: DataFrame, group: Sequence[str]) -> DataFrame:
    cond = [F.col("_pid") == F.col("_o_pid")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    return rows.join(offsets, cond).drop("_o_pid", *[f"_o_{g}" for g in group])


def grouped_percent_rank(df: DataFrame, keys: Sequence[str], value: str, out: str, spread: bool = True) -> DataFrame:
    """Adds ``out`` = percent_rank of ``value`` within ``keys``, nulls sorting first.

    percent_rank = (rank - 1) / (n - 1), equal values share the lowest rank, and a group of
    one row gets 0. Equal to ``F.percent_rank().over(partitionBy(keys).orderBy(value))``.

    Rows are counted per (key, value) first; the distinct values are then range-partitioned
    on (key, value), so a key holding a large share of the rows is spread over consecutive
    partitions. Each value's rank is the count below it within its partition plus the key's
    count in earlier partitions.

    With ``spread=False`` the distinct values of each key are ranked in one window; callers
    use it when the number of distinct values has a small bound (such as days in a month).
    """
    keys = list(keys)
    order = [F.col(value).asc_nulls_first()]
    if spread:
        df = stored(df, "ranked")  # read twice: to count its values and to take their ranks
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    if spread:
        ranged = _range_checkpoint(counts, keys, order)
        within = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        local = ranged.withColumn("_lb", F.coalesce(F.sum("_c").over(within), F.lit(0)))
        ranked = _join_offsets(local, _partition_offsets(ranged, keys, F.col("_c")), keys)
    else:
        below = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.select(
            "*", F.coalesce(F.sum("_c").over(below), F.lit(0)).alias("_lb"), F.lit(0).alias("_off"),
            F.sum("_c").over(Window.partitionBy(*keys)).alias("_total"),
        )
    ranked = ranked.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(value).alias("_v"),
        F.when(F.col("_total") > 1, (F.col("_lb") + F.col("_off")) / (F.col("_total") - 1)).otherwise(F.lit(0.0)).alias(out),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col(value).eqNullSafe(F.col("_v"))]
    joined = df.join(ranked, cond, "inner")
    return joined.drop(*[f"_k{i}" for i in range(len(keys))], "_v")


def sums_before(df: DataFrame, order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """Adds ``<value>_before``, the sum of each value over all rows that come earlier in ``order``.

    Rows are spread by range, so the whole table is never in one task; ``order`` has no ties.
    """
    ranged = _range_checkpoint(df, [], order)
    earlier = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    totals = ranged.groupBy(F.col("_pid").alias("_part")).agg(*(F.sum(v).alias(v) for v in values))
    totals = totals.select("_part", *(F.coalesce(F.sum(v).over(parts), F.lit(0)).alias(f"_{v}") for v in values))
    own = ranged.withColumns({f"{v}_before": F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v in values})
    joined = own.join(totals, F.col("_pid") == F.col("_part"))
    return joined.select(*df.columns, *((F.col(f"{v}_before") + F.col(f"_{v}")).alias(f"{v}_before") for v in values))


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """One row per ``keys`` with exact quantiles of ``value``, one column for each name in ``probs``.

    The p quantile of n sorted values lies at position p * (n - 1) from 0, interpolated linearly;
    nulls don't count, and groups without other values have no row. Distinct values are counted
    first and then spread over partitions by range, so a group of any size is never in one task.
    """
    keys, order = list(keys), [F.col(value).asc()]
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = _range_checkpoint(counts, keys, order)
    within = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    below = _join_offsets(ranged.withColumn("_lb", F.coalesce(F.sum("_c").over(within), F.lit(0))), _partition_offsets(ranged, keys, F.col("_c")), keys)
    first = F.col("_lb") + F.col("_off")

    def at(position: Column) -> Column:
        return F.max(F.when((first <= position) & (position < first + F.col("_c")), F.col(value)))

    place = {name: F.lit(float(p)) * (F.col("_total") - 1) for name, p in probs.items()}
    picked = below.groupBy(*keys).agg(
        F.max("_total").alias("_total"), *(at(F.floor(x)).alias(f"_low_{name}") for name, x in place.items()), *(at(F.ceil(x)).alias(f"_high_{name}") for name, x in place.items())
    )
    between = {name: F.col(f"_low_{name}") + (x - F.floor(x)) * (F.col(f"_high_{name}") - F.col(f"_low_{name}")) for name, x in place.items()}
    return picked.select(*keys, *(x.alias(name) for name, x in between.items()))


def percent_rank_over(partition: Sequence[str | Column], order: str | Column) -> Column:
    """percent_rank within a bounded partition (such as one user), nulls first."""
    o = F.col(order) if isinstance(order, str) else order
    return F.percent_rank().over(Window.partitionBy(*partition).orderBy(o.asc_nulls_first()))


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "pos") -> DataFrame:
    """Adds ``out`` = 1-based row number within ``group`` by ``order`` (ascending, nulls first),
    for groups of any size.

    Rows are range-partitioned on (group, order) and checkpointed, which fixes each row's
    partition; rows are numbered within (partition, group), and each partition's offset is the
    count of the group's rows in earlier partitions, taken from a table of partitions x groups.
    A group larger than a task is thus spread over consecutive partitions instead of one sort.
    """
    ranged = _range_checkpoint(df, group, order)
    numbered = ranged.withColumn("_within", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order)))
    joined = _join_offsets(numbered, _partition_offsets(ranged, group, F.lit(1)), group)
    return joined.withColumn(out, (F.col("_within") + F.col("_off")).cast("long")).drop("_pid", "_within", "_off", "_total")
