"""Words, word hashes and word n-grams of many texts at once, as numpy arrays.

A word is a run of characters other than the six ASCII white-space characters. Arrow string
columns are read in place; hashes are 64-bit polynomials over bytes (words) or over word
hashes (n-grams), so any run of a text costs two array reads once its prefix sums are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES, SLICE_ROWS = 2 << 20, 2000

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Texts(NamedTuple):
    """Bytes of all texts on end, with the words found in them."""

    data: np.ndarray
    offsets: np.ndarray  # first byte of each text, and the end of the last
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    first: np.ndarray  # first word of each text, and the number of words
    doc: np.ndarray  # text of each word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(22, int(size).bit_length()))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds few rows and bytes of ``column``; a longer text stands alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.concatenate([[0], np.cumsum(size)]), 0
        while at < batch.num_rows:
            end = int(np.searchsorted(total, total[at] + SLICE_BYTES, "right")) - 1
            end = min(max(end, at + 1), at + SLICE_ROWS, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def read_texts(column: pa.Array, lower: bool = False, space: np.ndarray = SPACE) -> Texts:
    """Find the words of an Arrow string column; null counts as empty, ``lower`` folds A-Z only.

    ``space`` marks the bytes that stand between words.
    """
    column = pc.fill_null(column.cast(pa.string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    word = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    stops[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    return Texts(data, offsets, starts, ends, first, np.repeat(np.arange(len(column)), np.diff(first)))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each run; equal runs get equal hashes wherever they stand."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(t: Texts) -> np.ndarray:
    return run_hashes(_BYTE_VALUES[t.data], t.starts, t.ends)


def ngrams(t: Texts, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every run of ``n`` words within one text."""
    starts = np.arange(max(0, len(hashes) - n + 1))
    starts = starts[starts + n <= t.first[t.doc[starts] + 1]]
    return starts, run_hashes(hashes, starts, starts + n)


def shingle_sets(t: Texts, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``n``-word shingles as 52-bit hashes, ascending, and their text's number.

    A text of 1 to n-1 words has its whole sequence as its one shingle; one without words has none.
    At most 4,096 texts a call: text number and hash share one 64-bit sort key.
    """
    starts, values = ngrams(t, hashes, n)
    count = np.diff(t.first)
    short = np.flatnonzero((count > 0) & (count < n))
    docs = np.concatenate([t.doc[starts], short]).astype(np.uint64)
    values = np.concatenate([values, run_hashes(hashes, t.first[short], t.first[short + 1])])
    keys = np.sort(docs << np.uint64(52) | values >> np.uint64(12))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & np.uint64((1 << 52) - 1), (keys >> np.uint64(52)).astype(np.int64)
