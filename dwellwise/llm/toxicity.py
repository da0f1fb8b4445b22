"""Toxicity classifier: bags of subwords, averaged and put through a linear softmax.

A word's vector is the mean of the vectors of its character n-grams and of itself, so a spelling
never seen shares most of what its relatives have learned. A few insults in a long text would
vanish in one average; a text is therefore cut into short windows, and its most toxic one decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.llm.words import Texts, read_texts, run_hashes, slices, word_hashes

BUCKETS, WINDOW, GRAMS = 1 << 18, 8, (3, 4, 5, 6)


class ToxicityModel(NamedTuple):
    """All a score needs: since everything before the softmax is linear, each subword adds one number."""

    subwords: np.ndarray
    bias: float
    scale: float  # from a text's highest window to its log-odds
    shift: float


def _subwords(t: Texts, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word (place in ``which``) of every subword of the words ``which``, with edge marks."""
    size = t.ends[which] - t.starts[which]
    ends = np.cumsum(size + 2)
    starts = ends - size - 2
    owner = np.repeat(np.arange(len(which)), size + 2)
    inner = np.arange(ends[-1] if len(ends) else 0) - starts[owner] - 1
    text = np.where(inner < 0, 60, 62).astype(np.uint64)
    letters = (inner >= 0) & (inner < size[owner])
    text[letters] = t.data[(t.starts[which][owner] + inner)[letters]]
    text = (text + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    grams, words = [run_hashes(text, starts, ends)], [np.arange(len(which))]
    for n in GRAMS:
        at = np.arange(max(0, len(text) - n + 1))
        at = at[at + n <= ends[owner[at]]]
        grams.append(run_hashes(text, at, at + n))
        words.append(owner[at])
    return (np.concatenate(grams) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(words)


class _Windows(NamedTuple):
    grams: np.ndarray
    owner: np.ndarray  # distinct word of each subword
    per_word: np.ndarray
    word: np.ndarray  # distinct word of each token
    window: np.ndarray  # window of each token
    size: np.ndarray
    doc: np.ndarray  # text of each window


def _windows(column: pa.Array) -> _Windows:
    t = read_texts(column, lower=True)
    _, which, word = np.unique(word_hashes(t), return_index=True, return_inverse=True)
    grams, owner = _subwords(t, which)
    place = np.arange(len(t.doc)) - t.first[t.doc]
    begins = place % WINDOW == 0
    window = np.cumsum(begins) - 1
    size = np.full(int(begins.sum()), WINDOW)  # a short last window is filled up with nothing: its few words don't count more
    return _Windows(grams, owner, np.bincount(owner, minlength=len(which)), word, window, size, t.doc[begins])


def _logits(w: _Windows, subwords: np.ndarray, bias: float) -> np.ndarray:
    if not len(w.size):
        return np.zeros(0)
    words = np.bincount(w.owner, subwords[w.grams], len(w.per_word)) / w.per_word
    return np.bincount(w.window, words[w.word], len(w.size)) / w.size + bias


def _highest(w: _Windows, logits: np.ndarray, texts: int, bias: float) -> np.ndarray:
    """Highest window of each text; one without words has the bias alone."""
    top = np.full(texts, -np.inf)
    np.maximum.at(top, w.doc, logits)
    return np.where(np.isfinite(top), top, bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _log_odds(w: _Windows, toxic: np.ndarray, prior_texts: float = 10.0) -> np.ndarray:
    """For each subword, how much likelier a text that has it is to be toxic; rare subwords stay near 0."""
    order = np.argsort(w.owner, kind="stable")
    grams, first = w.grams[order], np.concatenate([[0], np.cumsum(w.per_word)]).astype(np.int64)
    texts, counts = w.doc[w.window], np.zeros((2, BUCKETS))
    for doc, (a, b) in enumerate(zip(*(np.searchsorted(texts, np.arange(len(toxic)), side) for side in ("left", "right")), strict=True)):
        words = np.unique(w.word[a:b])
        size = first[words + 1] - first[words]
        own = np.repeat(first[words] - np.cumsum(size) + size, size) + np.arange(size.sum())
        counts[int(toxic[doc]), np.unique(grams[own])] += 1
    share = toxic.mean()
    return np.log((counts[1] + prior_texts * share) / (counts[0] + prior_texts * (1 - share))) - np.log(share / (1 - share))


def train(texts: pa.Array, toxic: np.ndarray, dimensions: int = 8, steps: int = 60, rate: float = 0.2, seed: int = 5) -> ToxicityModel:
    """Fit subword vectors and softmax together (Adam, whole-batch), then the step from window to text.

    Vectors start at their subword's log-odds, along the softmax's direction.
    For the first third of the steps all windows of a toxic text count as toxic; after that only its
    highest one does, and the others count as unknown.
    """
    rng, w, toxic = np.random.default_rng(seed), _windows(texts), np.asarray(toxic, bool)
    if not toxic.any() or toxic.all() or not len(w.size):
        odds = (toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log(odds)))
    # Two classes need the difference of their softmax columns only: ``out``.
    vectors, out, bias = rng.normal(0, 0.01, (BUCKETS, dimensions)), rng.normal(0, 1, dimensions), 0.0
    vectors += np.outer(_log_odds(w, toxic), out) / (out @ out)
    params, means, squares = [vectors, out, np.zeros(1)], [0.0] * 3, [0.0] * 3
    label = toxic[w.doc]
    for step in range(1, steps + 1):
        vectors, out, bias = params[0], params[1], float(params[2][0])
        logits = _logits(w, vectors @ out, bias)
        use = np.ones(len(logits), bool)
        if step > steps // 3:
            top = _highest(w, logits, len(toxic), bias)
            use = ~label | (logits >= top[w.doc])
        weight = np.where(label, 0.5 / max(1, (label & use).sum()), 0.5 / max(1, (~label).sum())) * use
        error = (_sigmoid(logits) - label) * weight
        words = np.bincount(w.word, (error / w.size)[w.window], len(w.per_word)) / w.per_word
        slope = np.bincount(w.grams, words[w.owner], BUCKETS)
        for i, g in enumerate((slope[:, None] * out, slope @ vectors, np.array([error.sum()]))):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.98 * squares[i] + 0.02 * g * g
            params[i] = params[i] - rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.98**step)) + 1e-7)
    subwords, bias = params[0] @ params[1], float(params[2][0])
    top = _highest(w, _logits(w, subwords, bias), len(toxic), bias)
    middle, spread = top.mean(), top.std() + 1e-9
    x, a, b = (top - middle) / spread, 1.0, 0.0
    for _ in range(500):
        error = (_sigmoid(a * x + b) - toxic) * np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
        a, b = a - 2 * (error @ x), b - 2 * error.sum()
    return ToxicityModel(subwords.astype(np.float32), bias, float(a / spread), float(b - a * middle / spread))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Train on at most ``per_class`` documents of each label (doc_id, toxic), drawn by hash of their id.

    Null labels and labels without a document are left out.
    """
    known = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    drawn = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("doc_id", "text", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        texts = pa.concat_arrays([pa.array([], pa.string()), *(b.column("text").cast(pa.string()) for b in rows)])
        m = train(texts, np.concatenate([np.zeros(0, np.int32), *(b.column("toxic").to_numpy() for b in rows)]))
        yield pa.RecordBatch.from_pylist([{"subwords": m.subwords.tobytes(), "bias": float(m.bias), "scale": m.scale, "shift": m.shift}])

    # The sample is bounded, so one task can hold it; only the model comes back.
    m = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(fit, "subwords binary, bias double, scale double, shift double").first()
    return train(pa.array([], pa.string()), np.zeros(0)) if m is None else ToxicityModel(np.frombuffer(m.subwords, np.float32), m.bias, m.scale, m.shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) for every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(batches):
            w = _windows(batch.column("text"))
            top = _highest(w, _logits(w, m.subwords, m.bias), batch.num_rows, m.bias)
            p = _sigmoid(m.scale * top + m.shift)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")
