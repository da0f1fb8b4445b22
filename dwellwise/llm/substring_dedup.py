"""Remove passages that an earlier document, or the same one earlier on, already has.

Every window of ``length`` words is looked up by its hash in all text before it. Neighbouring windows
found in one place there make a factor: a run of words copied from it.

The text before is far too large for one index. It is cut into blocks by content: each window
belongs to the smallest hash among its five-word runs, its anchor. Equal windows have equal anchors,
wherever they stand, and so meet in one block; neighbouring windows mostly share theirs, so that a
block gets short runs of windows, not single ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dwellwise.llm.blocks import planes, unplanes
from dwellwise.llm.words import ngrams, read_texts, run_hashes, slices, word_hashes

_ANCHOR = 5
_FIELDS = (("doc", "<i8"), ("start", "<i4"), ("count", "<u2"))
_FACTOR = "doc_id long, start int, length int, from_doc long, from_start int"
NULL_ID = -(2**63)


def _repeats(ids: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose id an earlier (doc, start) has as well, and the first entry with it for each."""
    ordered = np.sort(ids)
    values = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    some = np.flatnonzero(values[np.minimum(np.searchsorted(values, ids), len(values) - 1)] == ids)
    some = some[np.lexsort((starts[some], docs[some], ids[some]))]
    head = np.concatenate([[True], ids[some][1:] != ids[some][:-1]])
    first = some[np.flatnonzero(head)[np.cumsum(head) - 1]]
    later = (docs[some] != docs[first]) | (starts[some] != starts[first])
    return some[later], first[later]


def _factors(docs: np.ndarray, starts: np.ndarray, later: np.ndarray, first: np.ndarray, length: int) -> pa.RecordBatch:
    """Join neighbouring windows that continue in the same place into one factor."""
    order = np.lexsort((starts[later], docs[later]))
    doc, start, source, place = docs[later][order], starts[later][order], docs[first][order], starts[first][order]
    cut = np.ones(len(doc), bool)
    cut[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (source[1:] != source[:-1]) | (place[1:] != place[:-1] + 1)
    at = np.flatnonzero(cut)
    size = np.diff(np.append(at, len(doc))) + length - 1
    return pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(start[at].astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(source[at]), pa.array(place[at].astype(np.int32))], [f.split()[0] for f in _FACTOR.split(", ")])


def _factor_bytes(batch: pa.RecordBatch) -> bytes:
    return b"".join(c.to_numpy().astype("<i8").tobytes() for c in batch.columns)


def find_factors(docs: DataFrame, length: int = 20, blocks: int | None = None) -> DataFrame:
    """Factors of at least ``length`` words: doc_id, start and length in words, and where they were copied from.

    Earlier means a smaller doc_id, or the same and an earlier start. Null ids count as the smallest
    and are given as ``NULL_ID``. ``blocks`` (as many as shuffle partitions) bounds a task's memory.
    """
    blocks = blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            t = read_texts(batch.column("text"))
            hashes = word_hashes(t)
            starts, ids = ngrams(t, hashes, length)
            if not len(starts):
                continue
            keys = batch.column("doc_id").to_numpy(zero_copy_only=False)
            doc, start = keys[t.doc[starts]], (starts - t.first[t.doc[starts]]).astype(np.int32)
            later, first = _repeats(ids, doc, start)
            known = _factor_bytes(_factors(doc, start, later, first, length))
            new = np.ones(len(starts), bool)
            new[later] = False  # only the first in this piece has to meet the rest of the corpus
            starts, ids, doc, start = starts[new], ids[new], doc[new], start[new]

            runs = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
            at = np.arange(len(hashes) - _ANCHOR + 1)
            runs[at] = run_hashes(hashes, at, at + _ANCHOR)
            anchor = starts + np.lib.stride_tricks.sliding_window_view(runs, length - _ANCHOR + 1)[starts].argmin(axis=1)
            cut = np.ones(len(starts), bool)
            cut[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
            head = np.flatnonzero(cut)
            record = {"doc": doc[head], "start": start[head], "count": np.diff(np.append(head, len(starts)))}
            block = (runs[anchor[head]] % np.uint64(blocks)).astype(np.int16 if blocks < 1 << 15 else np.int64)
            order, owner = np.argsort(block, kind="stable"), np.cumsum(cut) - 1
            dealt = ids.astype("<u8")[np.argsort(block[owner], kind="stable")]
            edges = np.searchsorted(block[order], np.arange(blocks + 1))
            counted = np.concatenate([[0], np.cumsum(record["count"][order])])
            fields = [record[name].astype(dtype)[order] for name, dtype in _FIELDS]
            full = np.flatnonzero(np.diff(edges))
            rows = [b"".join(planes(f[a:b]) for f in fields) + dealt[counted[a] : counted[b]].tobytes() for a, b in zip(edges[full].tolist(), edges[full + 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(np.diff(edges)[full].astype(np.int64)), pa.array(rows, pa.binary())], ["block", "n", "data"])
            if known:
                yield pa.RecordBatch.from_arrays([pa.array([int(ids[0] % np.uint64(blocks)) if len(ids) else 0], pa.int32()), pa.array([-1]), pa.array([known], pa.binary())], ["block", "n", "data"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, windows = [], []
        for row in (r for b in batches for r in zip(b.column("n").to_pylist(), b.column("data").to_pylist(), strict=True)):
            n, raw = row
            if n < 0:
                columns = np.frombuffer(raw, "<i8").reshape(5, -1)
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64 if i in (0, 3) else np.int32)) for i, c in enumerate(columns)], [f.split()[0] for f in _FACTOR.split(", ")])
                continue
            at, fields = 0, []
            for _, dtype in _FIELDS:
                fields.append(unplanes(raw, at, n, dtype))
                at += n * np.dtype(dtype).itemsize
            parts.append(fields)
            windows.append(np.frombuffer(raw, "<u8", (len(raw) - at) // 8, at))
        if not parts:
            return
        doc, start, count = (np.concatenate(c) for c in zip(*parts, strict=True))
        ids = np.concatenate(windows)
        parts.clear()
        windows.clear()
        ordered = np.sort(ids)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        if not len(shared):
            return
        some = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, ids), len(shared) - 1)] == ids)
        ends = np.cumsum(count.astype(np.int64))
        owner = np.searchsorted(ends, some, "right")
        ids, docs_, starts_ = ids[some], doc[owner], start[owner] + (some - ends[owner] + count[owner]).astype(np.int32)
        later, first = _repeats(ids, docs_, starts_)
        if len(later):
            yield _factors(docs_, starts_, later, first, length)

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), "text")
    rows = texts.mapInArrow(index, "block int, n long, data binary")
    return rows.repartitionById(blocks, "block").mapInArrow(parse, _FACTOR)


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with n_words, n_removed and kept_text: its words outside repeated passages, joined by blanks.

    Null texts have no words. Rows that repeat a doc_id should repeat its text: they are one document,
    and lose the same words.
    """
    factors = find_factors(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("factors"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("key"))
    both = rows.join(factors.withColumnRenamed("doc_id", "key").hint("shuffle_hash"), "key", "left").select("row", "text", "factors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("factors").to_pylist(), strict=True):
                words = (text or "").encode().split()
                keep = bytearray(b"\1") * len(words)
                for f in found or ():
                    keep[f["start"] : f["start"] + f["length"]] = bytes(f["length"])
                left = keep.count(1)
                sizes.append(len(words))
                removed.append(len(words) - left)
                kept.append(b" ".join(compress(words, keep) if left < len(words) else words))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], ["row", "n_words", "n_removed", "kept_text"])

    return both.mapInArrow(cut, StructType([rows.schema["row"], *(StructField(n, LongType()) for n in ("n_words", "n_removed")), StructField("kept_text", StringType())]))
