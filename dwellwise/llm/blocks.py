"""Moving large arrays through a shuffle: counts by key as compact rows, one for each block of keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHUFFLED = "block int, n long, data binary"
_MERGE = 3_000_000


def planes(x: np.ndarray) -> bytes:
    """Bytes by place value, so that small steps and small numbers compress well in the shuffle."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes()


def unplanes(raw: bytes, at: int, n: int, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8, n * width, at).reshape(width, n).T).view(dtype).ravel()


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct keys with their summed counts."""
    order = np.argsort(keys)
    keys = keys[order]
    head = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[head], np.add.reduceat(counts[order], head) if len(head) else counts


def narrow(counts: np.ndarray) -> np.ndarray:
    """Counts as 32-bit numbers; one that doesn't fit is an error, never a smaller number."""
    if len(counts) and counts.max() >= 1 << 32:
        raise OverflowError("a count exceeds 32 bits")
    return counts.astype("<u4")


class Counts:
    """Adds up counts by key across the pieces of a partition and sends them off by block."""

    def __init__(self, blocks: int, block_of):
        self.blocks, self.block_of, self.parts, self.size = blocks, block_of, [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append(np.unique(keys, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > _MERGE:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            keys, counts = merged(*(np.concatenate(c) for c in zip(*self.parts, strict=True)))
            self.parts, self.size = [], 0
            yield send(keys, counts, self.block_of(keys), self.blocks)


def send(keys: np.ndarray, counts: np.ndarray, block: np.ndarray, blocks: int) -> pa.RecordBatch:
    """One row for each block: number of keys, keys and counts."""
    order = np.argsort(block.astype(np.int32), kind="stable")
    keys, counts = keys[order], narrow(counts[order])
    edges = np.searchsorted(block[order], np.arange(blocks + 1))
    full = np.flatnonzero(np.diff(edges))
    rows = [planes(keys[a:b]) + planes(counts[a:b]) for a, b in zip(edges[full].tolist(), edges[full + 1].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(np.diff(edges)[full].astype(np.int64)), pa.array(rows, pa.binary())], ["block", "n", "data"])


def receive(rows: list[tuple[int, bytes]], dtype: str) -> tuple[np.ndarray, np.ndarray]:
    width = np.dtype(dtype).itemsize
    keys = [np.zeros(0, dtype), *(unplanes(raw, 0, n, dtype) for n, raw in rows)]
    counts = [np.zeros(0, np.int64), *(unplanes(raw, n * width, n, "<u4") for n, raw in rows)]
    return merged(np.concatenate(keys), np.concatenate(counts).astype(np.int64))


def rows_by_block(batches: Iterator[pa.RecordBatch]) -> dict[int, list[tuple[int, bytes]]]:
    out: dict[int, list[tuple[int, bytes]]] = {}
    for b in batches:
        for block, n, raw in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True):
            out.setdefault(block, []).append((n, raw))
    return out
