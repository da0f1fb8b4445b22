"""Item-to-item similarity.

All-pairs cosine is quadratic by definition, and the item set is bounded by a publication
window. Items are hashed into blocks of at most ``block_size``; each (block a, block b) pair is
a cogroup whose two sides are multiplied as Arrow batches with NumPy, so no task ever holds
more than two blocks and no Spark cross join is planned. Row sums of cosines need no pairs:
they are u_a . sum_b u_b over unit vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.functions.columns import root_id, variant_id

PAIR_SCHEMA = "src string, dst string, cosine double"
SCORE_SCHEMA = "src string, dst string, score double"


def eligible_rows(content: DataFrame, begin: str, end: str, language: str = "english", country: str = "IN") -> DataFrame:
    """Content rows created strictly inside (begin, end), in ``language``, whose first publish
    group is ``country`` (null or empty lists fail)."""
    first_group = F.get(F.col("publishGroupList"), 0).getField("countryCode")
    return content.filter(
        (F.col("createdAt") > F.lit(begin).cast("timestamp")) & (F.col("createdAt") < F.lit(end).cast("timestamp"))
        & (F.col("newsLanguage") == language) & F.coalesce(first_group == country, F.lit(False))
    )


def eligible_items(content: DataFrame, begin: str, end: str, language: str = "english", country: str = "IN") -> DataFrame:
    """Distinct root ids of the eligible content rows."""
    return eligible_rows(content, begin, end, language, country).select(root_id("_id").alias("hashId")).distinct()


def unit_vectors(items: DataFrame) -> DataFrame:
    """(hashId, u): each vector scaled to unit length; a zero vector gives null."""
    norm = F.sqrt(F.aggregate(F.transform("vector", lambda x: x * x), F.lit(0.0), lambda a, x: a + x))
    return items.select("hashId", F.when(norm > 0, F.transform("vector", lambda x: x / norm)).alias("u"))


def _blocks(units: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    n = units.count()
    blocks = max(1, math.ceil(n / block_size))
    return units.withColumn("blk", F.pmod(F.xxhash64("hashId"), F.lit(blocks)).cast("int")), blocks


def _pair_sides(units: DataFrame, blocks: int, extra_left: tuple[str, ...] = (), extra_right: tuple[str, ...] = ()):
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    fresh = [F.col(c).alias(c) for c in ("hashId", "u")]
    left = units.select(F.col("blk").alias("a"), F.explode(others).alias("b"), *fresh, *[F.col(c).alias(c) for c in extra_left])
    right = units.select(F.explode(others).alias("a"), F.col("blk").alias("b"), *fresh, *[F.col(c).alias(c) for c in extra_right])
    return left, right


def _matrix(series: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    ok = series.notna().to_numpy()
    dim = next((len(v) for v in series if v is not None), 0)
    m = np.zeros((len(series), dim))
    for i, v in enumerate(series):
        if v is not None:
            m[i] = v
    return m, ok


def _cosine_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    if left.empty or right.empty:
        return pd.DataFrame({"src": [], "dst": [], "cosine": []})
    a, ok_a = _matrix(left["u"])
    b, ok_b = _matrix(right["u"])
    cos = np.clip(a @ b.T, -1.0, 1.0)
    cos[left["hashId"].to_numpy()[:, None] == right["hashId"].to_numpy()[None, :]] = 1.0
    valid = np.outer(ok_a, ok_b)
    return pd.DataFrame({
        "src": np.repeat(left["hashId"].to_numpy(), len(right)),
        "dst": np.tile(right["hashId"].to_numpy(), len(left)),
        "cosine": np.where(valid, cos, np.nan).ravel(),
    }).astype({"cosine": "float64"}).replace({"cosine": {np.nan: None}})


def item_cosine(items: DataFrame, block_size: int = 512) -> DataFrame:
    """Cosine similarity for every ordered pair of items (diagonal included); zero vectors give null."""
    units, blocks = _blocks(unit_vectors(items), block_size)
    left, right = _pair_sides(units, blocks)
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(_cosine_block, PAIR_SCHEMA)


def _score_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    if left.empty or right.empty:
        return pd.DataFrame({"src": [], "dst": [], "score": []})
    a, ok_a = _matrix(left["u"])
    b, ok_b = _matrix(right["u"])
    cos = np.clip(a @ b.T, -1.0, 1.0)
    r = left["r"].to_numpy(dtype="float64", na_value=np.nan)
    factor = right["factor"].to_numpy(dtype="float64")
    with np.errstate(divide="ignore", invalid="ignore"):
        score = cos / r[:, None] * factor[None, :]
    valid = np.outer(ok_a & np.isfinite(r) & (r != 0), ok_b)
    out = pd.DataFrame({
        "src": np.repeat(left["hashId"].to_numpy(), len(right)),
        "dst": np.tile(right["hashId"].to_numpy(), len(left)),
        "score": np.where(valid, score, np.nan).ravel(),
    })
    return out.astype({"score": "float64"}).replace({"score": {np.nan: None}})


def dwell_weighted_scores(items: DataFrame, mean_dwell: DataFrame, block_size: int = 512) -> DataFrame:
    """score(a, b) = cosine(a, b) / sum_b' cosine(a, b') x mean dwell of b (1 when b has none).

    A zero row sum gives null scores. ``mean_dwell`` is (hashId, mean_dwell).
    """
    units = unit_vectors(items)
    total = units.filter(F.col("u").isNotNull()).select(array_to_vector("u").alias("v")).agg(
        vector_to_array(Summarizer.sum(F.col("v"))).alias("t")
    ).first()
    t = list(total["t"]) if total is not None and total["t"] is not None else None
    if t is None:
        row_sum = F.lit(None).cast("double")
    else:
        row_sum = F.aggregate(F.zip_with("u", F.array(*[F.lit(x) for x in t]), lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    units = units.withColumn("r", row_sum).join(mean_dwell.select("hashId", "mean_dwell"), "hashId", "left").withColumn(
        "factor", F.coalesce("mean_dwell", F.lit(1.0))
    )
    units, blocks = _blocks(units, block_size)
    left, right = _pair_sides(units, blocks, extra_left=("r",), extra_right=("factor",))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(_score_block, SCORE_SCHEMA)


def plain_mean_dwell(interactions: DataFrame, cap: float = 100.0, dwell: str = "overallTimeSpent") -> DataFrame:
    """Mean dwell per root over interaction rows with dwell < cap (rows taken as a bag)."""
    return interactions.filter(F.col(dwell) < cap).groupBy("hashId").agg(F.avg(dwell).alias("mean_dwell"))


def similarity_documents(scores: DataFrame, as_of: str) -> DataFrame:
    """One document per source item: a JSON object of target -> score and the update time.

    Ids are written as variant ids (root + '-1'). A source row holds one entry per item of the
    window, which the publication window bounds.
    """
    rows = scores.select(variant_id("src").alias("src"), variant_id("dst").alias("dst"), "score")
    return rows.groupBy("src").agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("dst", "score")))).alias("scores")).select(
        F.col("src").alias("_id"), "scores", F.lit(as_of).cast("timestamp").alias("lastUpdatedAt")
    )


def pending_items(content: DataFrame, eligible_rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Eligible roots with no stored vector, with the lowest variant's text (title + '.' + content)."""
    stored = vectors.select(F.col("hid").alias("hashId")).distinct()
    rows = eligible_rows.select(root_id("_id").alias("hashId"), "_id", "title", "content").join(stored, "hashId", "left_anti")
    first = rows.groupBy("hashId").agg(F.min(F.struct("_id", "title", "content")).alias("b"))
    text = F.concat(F.coalesce(F.col("b.title"), F.lit("")), F.lit("."), F.coalesce(F.col("b.content"), F.lit("")))
    return first.select("hashId", text.alias("text"))
