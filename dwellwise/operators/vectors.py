"""Item and user vectors.

Vectors are ``array<double>`` columns. Per-user element-wise sums and means use MLlib's
``Summarizer``, a JVM aggregate with map-side partial aggregation, so a user's items are never
gathered into one list and no row is multiplied by the dimension. Joins for training rows hint at a
merge, since a broadcast would send all vectors through the driver, each time the rows are read.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellwise.functions.columns import epoch_ms, root_id
from dwellwise.sources.tables import vector_columns

log = logging.getLogger(__name__)


def has_broken_element(v: str | Column) -> Column:
    """True when the array holds a null or NaN element."""
    return F.exists(F.col(v) if isinstance(v, str) else v, lambda x: x.isNull() | F.isnan(x))


def valid_vectors(df: DataFrame, col: str = "vector", dim: int | None = None) -> DataFrame:
    """Rows whose vector is present, of length ``dim`` (if given) and free of null or NaN."""
    cond = F.col(col).isNotNull() & ~has_broken_element(col)
    if dim is not None:
        cond = cond & (F.size(col) == dim)
    return df.filter(cond)


def pack_vectors(wide: DataFrame, prefix: str = "e", keep: tuple[str, ...] = ("hid", "embed_date")) -> DataFrame:
    """Numbered columns ``<prefix>0 .. <prefix>{d-1}`` packed into one ``vector`` array."""
    cols = vector_columns(wide, prefix)
    return wide.select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias("vector"))


def valid_item_vectors(wide: DataFrame, prefix: str = "e") -> tuple[DataFrame, DataFrame]:
    """One clean vector per root item, and the rows rejected as invalid.

    Exact repeated rows count once (the minimum below ignores repeats, and rejected rows are
    de-duplicated before counting); the latest valid embedding wins, ties going to the
    lexicographically smallest vector.
    """
    packed = pack_vectors(wide, prefix)
    broken = F.col("vector").isNull() | has_broken_element("vector")
    rejected = packed.filter(broken).distinct()
    ok = packed.filter(~broken)
    best = ok.groupBy("hid").agg(
        F.min(F.struct(F.datediff(F.lit("9999-12-31").cast("date"), "embed_date").alias("age"), "vector",
                       "embed_date")).alias("b")
    )
    return best.select("hid", F.col("b.embed_date").alias("embed_date"), F.col("b.vector").alias("vector")), rejected


def scale(v: str | Column, w: str | Column) -> Column:
    vc = F.col(v) if isinstance(v, str) else v
    wc = F.col(w) if isinstance(w, str) else w
    return F.transform(vc, lambda x: x * wc)


def grouped_vector_mean(df: DataFrame, key: str, vector: str = "v") -> DataFrame:
    """Element-wise mean of ``vector`` per ``key`` (rows with a null vector skipped)."""
    rows = df.filter(F.col(vector).isNotNull()).select(key, array_to_vector(vector).alias("_v"))
    return rows.groupBy(key).agg(vector_to_array(Summarizer.mean(F.col("_v"))).alias(vector))


def grouped_vector_sum(df: DataFrame, key: str, vector: str = "v") -> DataFrame:
    """Element-wise sum of ``vector`` per ``key``, with the number of rows."""
    rows = df.filter(F.col(vector).isNotNull()).select(key, array_to_vector(vector).alias("_v"))
    return rows.groupBy(key).agg(
        vector_to_array(Summarizer.sum(F.col("_v"))).alias(vector), F.count(F.lit(1)).alias("rows")
    )


def null_vector(dim: int) -> Column:
    return F.array_repeat(F.lit(None).cast("double"), dim)


def idf_user_vectors(engaged: DataFrame, idf: DataFrame, items: DataFrame, dim: int) -> DataFrame:
    """Per user, the mean over engaged items that have a vector of idf x item vector.

    The divisor is the number of vectored items, not the idf sum. Users whose engaged items
    all lack vectors get a vector of ``dim`` nulls.
    """
    weighted = (
        engaged.select("deviceId", "hashId")
        .join(idf.select("hashId", "idf"), "hashId")
        .join(items.select(F.col("hid").alias("hashId"), "vector").hint("merge"), "hashId")
        .select("deviceId", scale("vector", "idf").alias("v"))
    )
    means = grouped_vector_mean(weighted, "deviceId")
    users = engaged.select("deviceId").distinct()
    return users.join(means.hint("merge"), "deviceId", "left").select(
        "deviceId", F.coalesce(F.col("v"), null_vector(dim)).alias("topic_avg_embedding")
    )


def weighted_user_vectors(pairs: DataFrame, items: DataFrame, weight: str) -> DataFrame:
    """Per user: element-wise sum of weight x item vector, the weight sum and the sum of absolute weights, over vectored pairs."""
    rows = pairs.filter(F.col(weight).isNotNull()).join(
        items.select(F.col("hid").alias("hashId"), "vector"), "hashId"
    ).select("deviceId", F.col(weight).alias("w"), scale("vector", weight).alias("v"))
    sums = grouped_vector_sum(rows, "deviceId")
    weights = rows.groupBy("deviceId").agg(F.sum("w").alias("total_weight"), F.sum(F.abs("w")).alias("weight_size"))
    return sums.join(weights, "deviceId").drop("rows")


def decayed_user_vectors(clean: DataFrame, items: DataFrame, tau_ms: float = 864_000_000.0) -> DataFrame:
    """User vectors weighted by dwell deviation from the user's median and recency decay.

    dev = pair dwell - the user's exact median pair dwell; decay = exp(-(t_max - t) / tau);
    t_max is the newest pair time of the whole input. Weights that cancel out give a null vector;
    what rounding leaves of them is far below their size and counts as zero.
    """
    pairs = clean.select("deviceId", root_id("hashId").alias("hashId"), "overallTimeSpent",
                         epoch_ms("eventTimestamp").alias("t")).groupBy("deviceId", "hashId").agg(
        F.max("overallTimeSpent").alias("dwell"), F.max("t").alias("t")
    )
    medians = pairs.groupBy("deviceId").agg(F.median("dwell").alias("med"))
    t_max = pairs.agg(F.max("t")).first()[0]
    weighted = pairs.join(medians, "deviceId").select(
        "deviceId", "hashId",
        ((F.col("dwell") - F.col("med")) * F.exp(-(F.lit(t_max) - F.col("t")) / F.lit(tau_ms))).alias("w"),
    )
    sums = weighted_user_vectors(weighted, items, "w")
    vectored = weighted.join(items.select(F.col("hid").alias("hashId")), "hashId").select("deviceId").distinct()
    return vectored.join(sums, "deviceId", "left").select(
        "deviceId",
        F.when(F.abs("total_weight") > 1e-12 * F.col("weight_size"), F.transform("v", lambda x: x / F.col("total_weight"))).alias("vector"),
    )


def deviation_user_vectors(pairs: DataFrame, items: DataFrame, medians: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """User vectors weighted by w = ts - the user's median ``m``; divided by the weight sum S,
    or by 1 when S = 0. Adds ``total_weight`` and the user's ``group_code``.

    Signed weights around a median often cancel exactly (two pairs, for one), so S is summed
    in decimal: an exact zero stays zero instead of becoming rounding noise that would blow
    the vector up.
    """
    exact = T.DecimalType(38, 12)
    weighted = pairs.join(medians.select("deviceId", "m"), "deviceId").select(
        "deviceId", "hashId", (F.col("ts").cast(exact) - F.col("m").cast(exact)).alias("w_exact")
    ).withColumn("w", F.col("w_exact").cast("double"))
    vectored = weighted.join(items.select(F.col("hid").alias("hashId")), "hashId")
    exact_sum = vectored.groupBy("deviceId").agg(F.sum("w_exact").alias("s_exact"))
    sums = weighted_user_vectors(weighted, items, "w").join(exact_sum, "deviceId")
    divisor = F.when(F.col("s_exact") == 0, F.lit(1.0)).otherwise(F.col("s_exact").cast("double"))
    out = sums.select(
        "deviceId",
        F.transform("v", lambda x: x / divisor).alias("vector"),
        F.col("s_exact").cast("double").alias("total_weight"),
    )
    if users is None:
        return out.withColumn("group_code", F.lit(None).cast("int"))
    codes = users.filter(F.col("app_name") == "TIDINGS").select(
        F.col("deviceid").alias("deviceId"), F.col("devicehashcode").alias("group_code")
    ).dropDuplicates(["deviceId"])
    return out.join(codes, "deviceId", "left")


def dot_scores(pairs: DataFrame, users: DataFrame, items: DataFrame, user_vec: str = "topic_avg_embedding") -> DataFrame:
    """User . item dot product and the item's squared norm for each pair with both vectors."""
    j = (
        pairs.join(users.select("deviceId", F.col(user_vec).alias("u")), "deviceId")
        .join(items.select(F.col("hid").alias("hashId"), F.col("vector").alias("i")), "hashId")
        .filter(~has_broken_element("u"))
    )
    return j.select(
        "deviceId", "hashId",
        F.aggregate(F.zip_with("u", "i", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x).alias("dot"),
        F.aggregate(F.transform("i", lambda x: x * x), F.lit(0.0), lambda acc, x: acc + x).alias("item_sq_norm"),
    )
