"""Lists of items for users: best matches they haven't seen."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellwise.session import stored

_AT_ONCE = 1024  # users scored together in a task


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _best_in_block(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(users: pa.Table, items: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(users) and len(items):
            u, v, ids = _matrix(users.column("vector")), _matrix(items.column("vector")), items.column("hashId").to_pylist()
            column = {item: i for i, item in enumerate(ids)}
            for begin in range(0, len(u), _AT_ONCE):
                part = u[begin : begin + _AT_ONCE]
                scores = part @ v.T
                for row, seen in enumerate(users.column("seen").slice(begin, len(part)).to_pylist()):
                    scores[row, [column[s] for s in seen or []]] = -np.inf
                last = np.partition(scores, -min(n, len(ids)), axis=1)[:, -min(n, len(ids)), None]
                # Matrix products round differently from block to block; near ties are settled by plain sums.
                slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0)))
                row, item = np.nonzero((scores >= last - slack) & np.isfinite(scores))
                exact = np.zeros(len(row))
                for d in range(u.shape[1]):
                    exact += part[row, d] * v[item, d]
                out.append((row + begin, item, exact))
        row, item, score = (np.concatenate([o[i] for o in out]) if out else np.zeros(0, np.int64) for i in range(3))
        return pa.table({"deviceId": users.column("deviceId").take(pa.array(row)), "hashId": items.column("hashId").take(pa.array(item)), "score": pa.array(score, pa.float64())})

    return best


def best_unseen_items(users: DataFrame, items: DataFrame, seen: DataFrame, n: int = 20, user_block: int = 50_000, item_block: int = 4096) -> DataFrame:
    """The ``n`` items of highest score for each user that ``seen`` (deviceId, hashId) doesn't list for them.

    A score is the inner product of user (deviceId, vector) and item (hashId, vector); ties rank by
    hashId. Users and items meet in pairs of blocks, each of which returns the best ``n`` of its
    items for its users, so the scores of all pairs are never written. Vectors hold no nulls.
    """
    users, items = stored(users.select("deviceId", "vector"), "feed-users"), stored(items.select("hashId", "vector"), "feed-items")
    user_blocks, item_blocks = max(1, math.ceil(users.count() / user_block)), max(1, math.ceil(items.count() / item_block))
    place = F.pmod(F.xxhash64("hashId"), F.lit(item_blocks)).cast("int").alias("b")
    known = seen.select("deviceId", "hashId").join(items.select("hashId"), "hashId", "left_semi").distinct()
    lists = known.select("deviceId", place, "hashId").groupBy("deviceId", "b").agg(F.collect_list("hashId").alias("seen"))
    left = users.select("*", F.pmod(F.xxhash64("deviceId"), F.lit(user_blocks)).cast("int").alias("a"), F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("b")).join(lists, ["deviceId", "b"], "left")
    right = items.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("a"))
    scored = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(_best_in_block(n), "deviceId string, hashId string, score double")
    rank = F.row_number().over(Window.partitionBy("deviceId").orderBy(F.desc("score"), "hashId"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= n).select("deviceId", "rank", "hashId", "score")
