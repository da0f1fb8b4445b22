"""Elias-Fano coding of ascending integers: near-minimal space, any entry readable on its own."""

from __future__ import annotations

import struct

import numpy as np

_SAMPLE = 256
_HEAD = struct.Struct("<QqBQQ")


class EliasFano:
    """``n`` ascending integers from ``base`` on: low bits packed, high parts as a bit vector in unary.

    ``select(i)`` starts at a sampled bit position and scans a few hundred bits from there.
    """

    def __init__(self, n: int, base: int, width: int, low: np.ndarray, high: np.ndarray):
        self.n, self.base, self.width, self.low, self.high = n, base, width, low, high
        self.samples = np.flatnonzero(np.unpackbits(high, bitorder="little"))[::_SAMPLE].astype(np.uint64)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, 0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        base = int(values[0])
        rest = (values - base).astype(np.uint64)
        width = max(0, (int(rest[-1]) // len(rest)).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        upper = (rest >> np.uint64(width)).astype(np.int64) + np.arange(len(rest))
        marks = np.zeros(int(upper[-1]) + 1, np.uint8)
        marks[upper] = 1
        return cls(len(rest), base, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(marks, bitorder="little"))

    def _low(self, i: int) -> int:
        first, shift = divmod(i * self.width, 8)
        last = (i * self.width + self.width + 7) // 8
        return int.from_bytes(self.low[first:last].tobytes(), "little") >> shift & ((1 << self.width) - 1)

    def select(self, i: int) -> int:
        """Entry ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // _SAMPLE]), i % _SAMPLE
        byte, found = at // 8, -bin(int(self.high[at // 8]) & ((1 << at % 8) - 1)).count("1")
        while found + (ones := int(self.high[byte]).bit_count()) <= left:
            found, byte = found + ones, byte + 1
        bit = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[left - found]
        return self.base + ((byte * 8 + int(bit) - i) << self.width | self._low(i))

    def decode(self) -> np.ndarray:
        """All entries."""
        upper = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little", count=self.n * self.width).reshape(self.n, self.width)
        low = (bits.astype(np.int64) << np.arange(self.width)).sum(axis=1)
        return self.base + (upper << self.width | low)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.n, self.base, self.width, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> tuple[EliasFano, int]:
        """The coded integers at the start of ``raw``, and the bytes they take."""
        n, base, width, lows, highs = _HEAD.unpack_from(raw)
        data = np.frombuffer(raw, np.uint8, lows + highs, _HEAD.size)
        return cls(n, base, width, data[:lows], data[lows:]), _HEAD.size + lows + highs
