"""Pack documents into as few fixed-size token sequences as possible.

Documents longer than a sequence are cut; everything else stays whole. Packing needs lengths
only: groups of pieces are packed by best-fit decreasing, and a lower bound from dual-feasible
functions certifies each group's number of sequences. Groups above their bound exchange the pieces of
their partly filled sequences and pack them anew.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.llm.encode import piece_encoder
from dwellwise.llm.words import slices
from dwellwise.session import fresh_dir

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_PIECES = 40_000
_ROUNDED = 50


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int) -> DataFrame:
    """Encode whole texts (null as empty), add ``end_id`` and cut what exceeds ``size``: the first piece takes the remainder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary, False)
        for batch in slices(batches):
            rows = []
            for key, raw in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist(), end_id), strict=True):
                ids = np.frombuffer(raw, encoder.dtype).astype("<u4")
                at = (len(ids) - 1) % size + 1
                edges = [0, *range(at, len(ids) + 1, size)]
                rows += [(key, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """No packing of ``lengths`` has fewer sequences.

    Dual-feasible functions weigh lengths so that no full sequence weighs more than 1; the largest
    sum is the bound. One family, for each k, counts lengths above size - k as a whole sequence,
    those below k as nothing and the rest as they are. The other rounds (k + 1) parts of a sequence
    down and counts each as 1 / k, which tells how many pieces of a little over a third fit.
    """
    count = np.bincount(lengths, minlength=size + 1)[: size + 1]
    number, total = np.cumsum(count), np.cumsum(count * np.arange(size + 1))
    k = np.arange(size // 2 + 1)
    below = np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    middle = total[size - k] - below
    bound = int((-(-(middle + size * (number[size] - number[size - k])) // size)).max())
    length = np.arange(size + 1)
    for k in range(1, _ROUNDED + 1):
        parts, uneven = np.divmod((k + 1) * length, size)
        whole, rounded = (int((count * x).sum()) for x in (np.where(uneven == 0, length, 0), np.where(uneven > 0, parts, 0)))
        bound = max(bound, -(-(whole * k + rounded * size) // (size * k)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each where the least room is left after it."""
    room: list[list[int]] = [[] for _ in range(size + 1)]  # sequences by the room they have
    free = 0  # bit r is set if some sequence has room r
    bins, offsets, n = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fits := free >> length:
            r = length + (fits & -fits).bit_length() - 1
            b = room[r].pop()
            if not room[r]:
                free ^= 1 << r
        else:
            r, b, n = size, n, n + 1
        bins[i], offsets[i] = b, size - r
        if left := r - length:
            room[left].append(b)
            free |= 1 << left
    return bins, offsets


def _pack(size: int, turn: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        """Pack a group; keep its earlier packing if the new one is no better. Open: to be packed with others."""
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, size)
        count, old = int(bins.max()) + 1, group["sequence_id"].to_numpy()
        if turn and count >= len(np.unique(old)):
            bins, offsets = np.unique(old, return_inverse=True)[1], group["offset"].to_numpy()
            count = int(bins.max()) + 1
            names = np.unique(old)
        else:
            names = (turn << 56) + (int(group["part"].iloc[0]) << 24) + np.arange(count)
        filled = np.bincount(bins, lengths)
        gap = count - lower_bound(lengths, size)
        return group.assign(sequence_id=names[bins], offset=offsets, open=(gap > 0) & (filled[bins] < size))

    return pack


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``size`` tokens; other columns stay.

    Groups that miss their bound give up the pieces of partly filled sequences. These are dealt
    anew to groups of some ``GROUP_PIECES`` pieces, turn by turn, until all meet their bound or a
    turn saves no sequence.
    """
    spark = pieces.sparkSession
    schema = f"{_PIECE}, part long, sequence_id long, offset long, open boolean"
    total = pieces.count()
    parts, done, turn, before = max(1, -(-total // GROUP_PIECES)), [], 0, None
    rest = pieces.withColumns({"part": F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)), "sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "open": F.lit(True)})
    while True:
        path = fresh_dir(spark, "packed")
        rest.groupBy("part").applyInPandas(_pack(size, turn), schema).write.parquet(path)
        packed = spark.read.schema(schema).parquet(path)
        used, left, missed = packed.agg(F.count_distinct("sequence_id"), F.count_if("open"), F.count_distinct(F.when(F.col("open"), F.col("sequence_id")))).first()
        last = parts == 1 or not left or (before is not None and used >= before)
        done.append(packed if last else packed.filter(~F.col("open")))
        if last:
            break
        parts, turn, before = max(1, -(-left // GROUP_PIECES)), turn + 1, missed
        rest = packed.filter("open").withColumn("part", F.pmod(F.xxhash64("sequence_id"), F.lit(parts)))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("part", "open")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Where each piece of each document lies: one row for each piece.

    Needs columns doc_id and text; others are ignored. Rows that repeat a document are packed as
    often as they occur; a null or empty text is a document of the end id alone.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    token_pieces(docs, vocabulary, end_id, size).write.parquet(path)
    return pack_pieces(spark.read.schema(_PIECE).parquet(path), size)
