"""Near-duplicate vectors by product quantisation.

Vectors go to the inverted list of their nearest coarse centroid, with a code for each subspace
of what the centroid leaves. A vector is looked up in every list that can hold one near enough: its
distance to each coded vector sorts most out, and the cosine in double precision decides on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.llm.components import connected_components, stored

#: Vectors of a list, and vectors looked up there, that one group holds; and how many are looked up at once.
BLOCK, AT_ONCE = 10_000, 1000


class Quantizer(NamedTuple):
    centroids: np.ndarray  # list x dimension
    codebooks: np.ndarray  # subspace x code x its dimensions


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The nearest centre of each row."""
    return ((centers**2).sum(axis=1) - 2 * (x @ centers.T)).argmin(axis=1)


def _reachable(x: np.ndarray, home: np.ndarray, centers: np.ndarray, radius: float) -> np.ndarray:
    """Row x centre: whether a point within ``radius`` of the row can have that centre as its nearest.

    Such a point lies beyond the plane halfway between the centre and the row's own, so the row is
    no farther than ``radius`` from that plane.
    """
    d = (centers**2).sum(axis=1) - 2 * (x @ centers.T)
    apart = np.linalg.norm(centers[:, None] - centers, axis=2)
    return d - d[np.arange(len(x)), home][:, None] <= 2 * radius * apart[home] + 1e-6


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator, turns: int = 8) -> np.ndarray:
    centers = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(turns):
        near = _nearest(x, centers)
        size = np.bincount(near, minlength=len(centers))
        sums = np.stack([np.bincount(near, column, len(centers)) for column in x.T], axis=1)
        centers[size > 0] = sums[size > 0] / size[size > 0, None]
    return centers


def fit_quantizer(sample: np.ndarray, lists: int, subspaces: int = 16, codes: int = 64, seed: int = 3) -> Quantizer:
    """Coarse centroids and subspace codebooks from unit vectors (k-means)."""
    rng = np.random.default_rng(seed)
    width = -(-sample.shape[1] // subspaces)
    sample = np.pad(sample, ((0, 0), (0, width * subspaces - sample.shape[1])))
    centroids = _kmeans(sample, lists, rng)
    rest = sample - centroids[_nearest(sample, centroids)]
    books = [_kmeans(rest[:, i * width : (i + 1) * width], codes, rng) for i in range(subspaces)]
    return Quantizer(centroids, np.stack(books))


def _decode(quantizer: Quantizer, codes: np.ndarray) -> np.ndarray:
    return np.concatenate([book[codes[:, i]] for i, book in enumerate(quantizer.codebooks)], axis=1)


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _labels(link: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column of a link matrix reaches within it."""
    while True:
        new_rows = np.minimum(rows, np.where(link, columns, np.iinfo(np.int64).max).min(axis=1))
        new_columns = np.minimum(columns, np.where(link, new_rows[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _compare(quantizer: Quantizer, threshold: float):
    """Look up a block of vectors in a block of one inverted list."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks, found = group["asks"].to_numpy(), [pd.DataFrame({"id": [], "n": [], "root": []})]
        q, x = group[asks], group[~asks]
        if not len(q) or not len(x):
            return found[0]
        vectors, ids, copies = ([f(g) for g in (q, x)] for f in (lambda g: np.stack(g["unit"].to_numpy()), lambda g: g["id"].to_numpy(), lambda g: g["copies"].to_numpy()))
        codes, centroid = np.frombuffer(b"".join(x["codes"]), np.uint8).reshape(len(x), -1), quantizer.centroids[int(group["list"].iloc[0])]
        coded = (centroid + _decode(quantizer, codes))[:, : vectors[1].shape[1]].astype(np.float32)
        # A code is off by its stored error at most, so no link is lost to coding.
        most = (np.sqrt(2 - 2 * threshold) + x["error"].to_numpy() + 1e-3) ** 2
        least = ((1 + (coded.astype(np.float64) ** 2).sum(axis=1) - most) / 2).astype(np.float32)
        guest = (q["home"] != q["list"]).to_numpy()
        for at in range(0, len(q), AT_ONCE):
            part = slice(at, at + AT_ONCE)
            near = vectors[0][part].astype(np.float32) @ coded.T >= least
            rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            own = ids[0][part][rows], ids[1][columns]
            link = near[np.ix_(rows, columns)] & (vectors[0][part][rows] @ vectors[1][columns].T >= threshold) & (own[0][:, None] != own[1])
            # Vectors of one list look each other up; of two lists, only one looks up the other and counts for both.
            counts = link @ copies[1][columns], (copies[0][part] * guest[part])[rows] @ link
            linked = np.concatenate([link.any(axis=1), link.any(axis=0)])
            if linked.any():
                found.append(pd.DataFrame({"id": np.concatenate(own), "n": np.concatenate(counts), "root": np.concatenate(_labels(link, *own))})[linked])
        return pd.concat(found[1:] or found)

    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.9, sample: int = 20_000) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding).

    Vectors with a cosine of ``threshold`` or more are linked; n_links counts a vector's partners,
    component_id is the smallest id it reaches. Null and zero vectors and those with null or
    non-finite parts link with nothing; a shorter vector is read as if it ended in zeros. Equal
    vectors are compared once, and rows that repeat a vec_id with its vector aren't their own partners. The quantiser is fitted on
    ``sample`` vectors at most, drawn by hash; all vectors are listed and looked up, and no link is
    missed. Vectors without clusters can have partners in any list: that takes time by the square of
    their number, so lists are few and large, to send each vector to few of them.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = rows.withColumn("embedding", F.concat("embedding", F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), longest - F.size("embedding")))))
    fine = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    groups = stored(rows.filter(fine).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "vectors")
    total = groups.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    drawn = groups.orderBy(F.xxhash64("id")).limit(sample).select("embedding").toArrow()
    quantizer = fit_quantizer(_unit(drawn.column(0).combine_chunks()), lists=int(min(4096, max(1, total**0.5 / 16))))
    names = np.arange(len(quantizer.centroids))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subspaces, _, width = quantizer.codebooks.shape
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch.column("embedding"))
            wide = np.pad(unit, ((0, 0), (0, subspaces * width - unit.shape[1])))
            home = _nearest(wide, quantizer.centroids)
            rest = wide - quantizer.centroids[home]
            codes = np.stack([_nearest(rest[:, i * width : (i + 1) * width], book) for i, book in enumerate(quantizer.codebooks)], axis=1)
            # Of two lists, one is looked up from the other: the later one if their numbers add up to an odd one.
            turn = (names > home[:, None]) == ((names + home[:, None]) % 2 == 1)
            looks = _reachable(wide, home, quantizer.centroids, np.sqrt(2 - 2 * threshold)) & turn | (names == home[:, None])
            arrays = [batch.column("id"), batch.column("copies"), pa.array(list(unit), pa.list_(pa.float64())), pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())]
            arrays += [pa.array(np.linalg.norm(rest - _decode(quantizer, codes), axis=1)), pa.array(home), pa.array([names[x] for x in looks], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "copies", "unit", "codes", "error", "home", "probes"])

    coded = stored(groups.mapInArrow(code, "id long, copies long, unit array<double>, codes binary, error double, home long, probes array<long>"), "codes")
    asking = coded.withColumn("list", F.explode("probes"))
    # A list's members and its askers are cut into blocks; every pair of blocks is one group of bounded size.
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = blocks(coded.withColumn("list", F.col("home")), "held").join(blocks(asking, "asked"), "list")
    cut = lambda own, other: [F.pmod(F.xxhash64("id"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)]
    columns = ["id", "copies", "unit", "codes", "error", "home", "list"]
    held = coded.withColumn("list", F.col("home")).join(sizes, "list").select(*columns, *cut("held", "asked"), F.lit(False).alias("asks"))
    asked = asking.join(sizes, "list").select(*columns, *cut("asked", "held"), F.lit(True).alias("asks"))
    found = stored(held.unionByName(asked).groupBy("list", "held", "asked").applyInPandas(_compare(quantizer, threshold), "id long, n long, root long"), "links")

    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = groups.join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left").select(F.col("embedding").alias("_same"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.join(known, rows["embedding"] == known["_same"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
