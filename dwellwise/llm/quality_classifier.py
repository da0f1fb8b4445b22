"""Quality classifier: a small convolutional network over the bytes of a text.

Learned filters slide over every byte. Overlapping chunks of 256 bytes each keep the strongest
response to each filter; a hidden layer reads those, so it also sees what a chunk lacks, such as
variety. The strongest hidden responses of all chunks of the text give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.llm.words import read_texts, slices

WIDTH, HALF = 6, 128  # bytes a filter reads; half a chunk
_PIECE = 4096  # halves of chunks held at once


class QualityModel(NamedTuple):
    filters: np.ndarray  # place within the filter, byte, filter
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


class _Halves(NamedTuple):
    """Where the half chunks of all texts lie."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray  # of the text a half belongs to
    doc: np.ndarray

    def read(self, which: slice) -> np.ndarray:
        """Bytes of some halves, each with those that follow it; 0 beyond the end of the text."""
        at = self.start[which, None] + np.arange(HALF + WIDTH - 1)
        inside = at < self.end[which, None]
        data = np.zeros(at.shape, np.uint8)
        data[inside] = self.text[at[inside]]
        return data


def _halves(column: pa.Array) -> _Halves:
    t = read_texts(column)
    count = np.maximum(1, -(-np.diff(t.offsets) // HALF))
    doc = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    return _Halves(t.data, t.offsets[doc] + place * HALF, t.offsets[doc + 1], doc)


def _responses(m: QualityModel, data: np.ndarray) -> np.ndarray:
    """Response to each filter at each byte."""
    out = m.filters[0].take(data[:, :HALF], axis=0)
    for i in range(1, WIDTH):
        out += m.filters[i].take(data[:, i : i + HALF], axis=0)
    return out


def _chunks(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second half of every chunk; a text of one half is one chunk."""
    first = np.flatnonzero(np.append(doc[1:] == doc[:-1], False))
    alone = np.flatnonzero(np.bincount(doc, minlength=1)[doc] == 1) if len(doc) else first
    first, second = np.concatenate([first, alone]), np.concatenate([first + 1, alone])
    order = np.argsort(first, kind="stable")
    return first[order], second[order]


def _combine(m: QualityModel, tops: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """From the strongest responses in each half to each text's log-odds, with all steps between."""
    first, second = _chunks(doc)
    chunk = np.maximum(np.maximum(tops[first], tops[second]) + m.filter_bias, 0)
    hidden = np.maximum(chunk @ m.hidden + m.hidden_bias, 0)
    begins = np.flatnonzero(np.append(True, doc[first][1:] != doc[first][:-1])) if len(first) else first
    best = np.maximum.reduceat(hidden, begins) if len(begins) else hidden
    return best @ m.out + m.out_bias[0], first, second, chunk, hidden, best


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _slopes(m: QualityModel, h: _Halves, good: np.ndarray) -> list[np.ndarray]:
    """Slope of the mean cross-entropy for each part of the model; only the strongest responses carry any."""
    data = h.read(slice(None))
    responses = _responses(m, data)
    place = responses.argmax(1)
    tops = np.take_along_axis(responses, place[:, None], 1)[:, 0]
    logits, first, second, chunk, hidden, best = _combine(m, tops, h.doc)
    error = (_sigmoid(logits) - good) / len(good)
    owner = h.doc[first]
    to_hidden = np.where((hidden == best[owner]) & (hidden > 0), error[owner][:, None] * m.out, 0)
    to_chunk = np.where(chunk > 0, to_hidden @ m.hidden.T, 0)
    to_half, later = np.zeros_like(tops), tops[second] > tops[first]
    np.add.at(to_half, first, np.where(later, 0, to_chunk))
    np.add.at(to_half, second, np.where(later, to_chunk, 0))
    units, cell = tops.shape[1], np.arange(tops.shape[1])
    filters = np.stack([np.bincount((np.take_along_axis(data, place + i, 1).astype(np.int64) * units + cell).ravel(), to_half.ravel(), 256 * units).reshape(256, units) for i in range(WIDTH)])
    return [filters, to_chunk.sum(0), chunk.T @ to_hidden, to_hidden.sum(0), best.T @ error, np.array([error.sum()])]


def train(texts: pa.Array, good: np.ndarray, units: int = 16, hidden: int = 16, steps: int = 600, batch: int = 48, rate: float = 0.01, seed: int = 11) -> QualityModel:
    """Fit all layers together with Adam on batches that hold as many good as bad texts.

    Hidden responses can only count against a text, so good chunks never make up for a bad one.
    With one class only, every text gets that class's smoothed share.
    """
    rng, good = np.random.default_rng(seed), np.asarray(good, bool)
    shapes = [(WIDTH, 256, units), (units,), (units, hidden), (hidden,), (hidden,), (1,)]
    scale = [0.1, 0.0, 0.3, 0.0, 0.3, 0.0]
    params = [rng.normal(0, s, shape).astype(np.float32) for s, shape in zip(scale, shapes, strict=True)]
    params[4] = -np.abs(params[4])
    share = (good.sum() + 0.5) / (len(good) + 1)
    if not 0 < good.sum() < len(good):
        return QualityModel(*params[:4], np.zeros(hidden, np.float32), np.array([np.log(share / (1 - share))], np.float32))
    means, squares, classes = [0.0] * 6, [0.0] * 6, [np.flatnonzero(~good), np.flatnonzero(good)]
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        slopes = _slopes(QualityModel(*params), _halves(texts.take(pa.array(drawn))), good[drawn])
        for i, g in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            change = (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-7)
            params[i] = (params[i] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
        params[4] = np.minimum(params[4], 0)
    return QualityModel(*params)


def probabilities(m: QualityModel, texts: pa.Array) -> np.ndarray:
    """Probability that each text is good; long texts are read in pieces."""
    h = _halves(texts)
    tops = [_responses(m, h.read(slice(a, a + _PIECE))).max(1) for a in range(0, len(h.doc), _PIECE)]
    return _sigmoid(_combine(m, np.concatenate([np.zeros((0, len(m.filter_bias)), np.float32), *tops]), h.doc)[0].astype(np.float64))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, longest: int = 16_384) -> QualityModel:
    """Train on at most ``per_class`` documents of each label (doc_id, quality), drawn by hash of their id.

    The sample fits in one task: texts of more than ``longest`` bytes aren't drawn, though they are
    scored. Documents with a null label, with both labels or without text are left out.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("_max")).filter("good = _max")
    drawn = [known.filter(F.col("good") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).select("doc_id", "good") for c in (0, 1)]
    short = docs.select("doc_id", "text").filter(F.octet_length("text") <= longest)
    sample = short.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").groupBy("doc_id", "good").agg(F.min("text").alias("text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        texts = pa.concat_arrays([pa.array([], pa.string()), *(b.column("text").cast(pa.string()) for b in rows)])
        m = train(texts, np.concatenate([np.zeros(0, np.int32), *(b.column("good").to_numpy() for b in rows)]))
        yield pa.RecordBatch.from_pylist([{"part": i, "shape": list(p.shape), "data": p.tobytes()} for i, p in enumerate(m)])

    parts = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(fit, "part long, shape array<long>, data binary").collect()
    return QualityModel(*(np.frombuffer(p.data, np.float32).reshape(p.shape) for p in sorted(parts))) if parts else train(pa.array([], pa.string()), np.zeros(0))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) for every whole text; null counts as empty.

    Repeated rows are scored one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = probabilities(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p), pa.array((p >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")
