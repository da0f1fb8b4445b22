"""Text embeddings, whitening and principal components for item vectors.

Whitening needs the mean and covariance: each partition reduces its rows to a d x d Gram
matrix, a sum vector and a count (one row per partition), Spark sums those rows, and only
the d x d result reaches the driver for the eigendecomposition. Applying the transform and
encoding text run as Arrow batches (``mapInPandas``) with the small model shipped to tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(r"\w+", re.UNICODE)


def _gram_rows(dim: int):
    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = np.zeros((dim, dim))
        s = np.zeros(dim)
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["vector"].to_numpy()).astype("float64")
            g += x.T @ x
            s += x.sum(axis=0)
            n += len(x)
        yield pd.DataFrame({"gram": [g.ravel()], "total": [s], "n": [n]})
    return gram


def fit_whitening(vectors: DataFrame, k: int, dim: int, eps: float = 1e-10) -> dict:
    """Mean, eigenvalues and kernel (the leading k columns of U S^-1/2) of the sample covariance.

    Eigenvector signs are fixed so each column's largest-magnitude entry is positive, and
    components with eigenvalue <= eps are dropped, so k may shrink to the covariance rank.
    """
    partial = vectors.select("vector").mapInPandas(_gram_rows(dim), "gram array<double>, total array<double>, n long")
    sums = partial.select(array_to_vector("gram").alias("g"), array_to_vector("total").alias("t"), "n").agg(
        vector_to_array(Summarizer.sum(F.col("g"))).alias("g"), vector_to_array(Summarizer.sum(F.col("t"))).alias("t"),
        F.sum("n").alias("n"),
    ).first()
    n = int(sums["n"])
    if n < 2:
        raise ValueError("whitening needs at least two vectors")
    gram = np.array(sums["g"]).reshape(dim, dim)
    mu = np.array(sums["t"]) / n
    cov = (gram - n * np.outer(mu, mu)) / (n - 1)
    values, vecs = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vecs = values[order], vecs[:, order]
    keep = values > eps
    values, vecs = values[keep][:k], vecs[:, keep][:, :k]
    signs = np.sign(vecs[np.abs(vecs).argmax(axis=0), np.arange(vecs.shape[1])])
    vecs = vecs * signs
    kernel = vecs / np.sqrt(values)
    return {"mean": mu, "eigenvalues": values, "kernel": kernel}


def whitening_frame(spark: SparkSession, model: dict) -> DataFrame:
    """The transform as rows: (component, eigenvalue, kernel column, mean)."""
    kernel = model["kernel"]
    rows = [(j, float(model["eigenvalues"][j]), kernel[:, j].tolist(), model["mean"].tolist()) for j in range(kernel.shape[1])]
    return spark.createDataFrame(rows, "component int, eigenvalue double, kernel array<double>, mean array<double>")


def load_whitening(frame: DataFrame) -> dict:
    """The transform back from its rows (k rows, each of dimension d: model-sized)."""
    rows = sorted(frame.collect(), key=lambda r: r.component)
    kernel = np.array([r.kernel for r in rows]).T
    return {"mean": np.array(rows[0].mean), "eigenvalues": np.array([r.eigenvalue for r in rows]), "kernel": kernel}


def apply_whitening(vectors: DataFrame, model: dict, key: str = "hid", normalize: bool = True) -> DataFrame:
    """(x - mean) . kernel per row, scaled to unit length when ``normalize``."""
    mu, kernel = model["mean"], model["kernel"]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({key: [], "vector": []})
                continue
            x = np.stack(pdf["vector"].to_numpy()).astype("float64")
            y = (x - mu) @ kernel
            if normalize:
                norms = np.linalg.norm(y, axis=1, keepdims=True)
                y = np.divide(y, norms, out=np.zeros_like(y), where=norms > 0)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "vector": list(y)})

    return vectors.select(key, "vector").mapInPandas(project, f"{key} string, vector array<double>")


def hashing_encoder(dim: int = 50, layers: int = 2, seed: int = 7) -> Callable[[list[str]], list[np.ndarray]]:
    """A deterministic stand-in text encoder: per token, seeded pseudo-random layer vectors.

    It returns, per text, an array of shape (layers, tokens, dim). It does not reproduce a
    trained transformer; it lets the batch pipeline run and be tested without model weights.
    """
    def encode(texts: list[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            tokens = _TOKEN.findall((text or "").lower()) or [""]
            mats = np.empty((layers, len(tokens), dim))
            for t, tok in enumerate(tokens):
                rng = np.random.default_rng(xxhash.xxh64_intdigest(tok, seed=seed))
                base = rng.standard_normal(dim)
                for layer in range(layers):
                    mats[layer, t] = base * (1.0 + layer) + layer * np.sin(t + np.arange(dim))
            out.append(mats)
        return out
    return encode


def pool(states: np.ndarray, pooling: str, max_tokens: int = 64) -> np.ndarray:
    """Mean over tokens of the last layer ('mean'), or of first + last layers over the first
    ``max_tokens`` tokens ('first_last')."""
    if pooling == "mean":
        return states[-1].mean(axis=0)
    if pooling == "first_last":
        cut = states[:, :max_tokens]
        return (cut[0] + cut[-1]).mean(axis=0)
    raise ValueError(f"unknown pooling {pooling!r}")


def embed_texts(items: DataFrame, encoder: Callable[[list[str]], list[np.ndarray]], pooling: str = "mean",
                batch_size: int = 64, key: str = "hashId", text: str = "text") -> DataFrame:
    """Batch inference over a text table with a caller-supplied encoder, in Arrow batches."""
    if pooling not in ("mean", "first_last"):
        raise ValueError(f"unknown pooling {pooling!r}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size]
                states = encoder(part[text].fillna("").tolist())
                vecs = [pool(s, pooling).astype("float64") for s in states]
                yield pd.DataFrame({key: part[key].to_numpy(), "vector": vecs})

    return items.select(key, text).mapInPandas(run, f"{key} string, vector array<double>")


def pca_vectors(vectors: DataFrame, k: int, key: str = "hid") -> DataFrame:
    """Projection of each vector onto its first k principal components (MLlib PCA)."""
    rows = vectors.select(key, array_to_vector("vector").alias("features"))
    model = PCA(k=k, inputCol="features", outputCol="pca").fit(rows)
    return model.transform(rows).select(key, vector_to_array("pca").alias("pca"))
