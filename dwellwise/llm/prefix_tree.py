"""Conversations as a tree of shared beginnings: who shares what, and how much text that saves.

Conversations are sorted as sequences of turns and spread over tasks by range, so equal beginnings
stand side by side, a thousand copies of one conversation as well as a common first turn. A task knows how many turns
each conversation shares with the one before. Over these numbers it keeps minima of all runs whose
length is a power of two; with them each beginning finds the first and last conversation that has it
by bisection, independently of all others. Beginnings that go on in a neighbouring task are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellwise.llm.components import stored
from dwellwise.session import checkpoint_root

_DIGEST = 16
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NOBODY = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """conv_id and its turns in order, each as (digest of role and text, bytes of text).

    Takes one row per turn: conv_id, turn, role, text. Null turns come first, equal ones in order of
    their digest; repeated rows stay; null role and text count as empty. Rows without conv_id go.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turns = F.sort_array(F.collect_list(F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))))
    kept = rows.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    return kept.groupBy("conv_id").agg(turns.alias("turns")).withColumn("turns", F.transform("turns", lambda t: F.struct(t["digest"], t["bytes"])))


class _Sorted:
    """The sorted conversations of one task."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        self.rows = table.num_rows if table else 0
        if self.rows:
            keys, sizes = table.column("sequence").chunk(0), table.column("sizes").chunk(0)
            first = np.frombuffer(keys.buffers()[1], np.int32)[keys.offset : keys.offset + self.rows + 1].astype(np.int64)
            self.digests = np.frombuffer(keys.buffers()[2] or b"", np.uint8)[first[0] : first[-1]].view("S16" if first[-1] > first[0] else np.uint8)
            self.digests = self.digests.view(np.uint8).reshape(-1, _DIGEST).view("<u8")
            self.first = (first - first[0]) // _DIGEST
            self.depth = np.diff(self.first)
            self.conv = table.column("conv_id").to_numpy()
            self.total = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy(zero_copy_only=False))]).astype(np.int64)

    def bytes_to(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Bytes of the first ``depth`` turns."""
        return self.total[self.first[row] + depth] - self.total[self.first[row]]

    def shared(self) -> np.ndarray:
        """Turns that each conversation but the first shares with the one before."""
        room = np.minimum(self.depth[1:], self.depth[:-1])
        row = np.repeat(np.arange(len(room)), room)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(room) - room, room)
        differs = (self.digests[self.first[row] + turn] != self.digests[self.first[row + 1] + turn]).any(axis=1)
        out = room.copy()
        np.minimum.at(out, row[differs], turn[differs])
        return out

    def beginnings(self, row: int, deepest: int) -> list[bytes]:
        """A digest of each beginning of a conversation, up to ``deepest`` turns."""
        state, out = hashlib.sha256(), []
        for turn in range(deepest + 1):
            out.append(state.digest())
            if turn < deepest:
                state.update(self.digests[self.first[row] + turn].tobytes())
        return out


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Minimum of every run of 1, 2, 4, ... values."""
    levels = [values]
    while 2 * (step := 1 << (len(levels) - 1)) <= len(values):
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    return levels


def _last(levels: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Last conversation that shares ``depth`` turns with ``row``; levels[0][i] is what i and i + 1 share."""
    at = row.copy()
    for k in reversed(range(len(levels))):
        fits = at < len(levels[k])
        fits[fits] = levels[k][at[fits]] >= depth[fits]
        at[fits] += 1 << k
    return at


def _first(levels: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """First conversation that shares ``depth`` turns with ``row``."""
    at = row.copy()
    for k in reversed(range(len(levels))):
        fits = at >= 1 << k
        fits[fits] = levels[k][at[fits] - (1 << k)] >= depth[fits]
        at[fits] -= 1 << k
    return at


def _smallest(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum between ``first`` and ``last``, from two overlapping runs."""
    level, out = np.log2(last - first + 1).astype(int), np.empty(len(first), np.int64)
    for k in np.unique(level):
        own = np.flatnonzero(level == k)
        out[own] = np.minimum(levels[k][first[own]], levels[k][last[own] - (1 << k) + 1])
    return out


def _nodes(s: _Sorted, before: int, after: int) -> pa.RecordBatch:
    """All beginnings found in one task, which shares ``before`` and ``after`` turns with its neighbours (-1: has none)."""
    shared = np.concatenate([[before], s.shared(), [after]])
    own, levels = shared[:-1], _minima(shared[1:-1])
    low = np.maximum(own + 1, 0)
    low[0] = 0  # those that begin in an earlier task have a part here too
    count = s.depth - low + 1
    base = np.cumsum(count) - count
    row = np.repeat(np.arange(s.rows), count)
    depth = low[row] + np.arange(len(row)) - base[row]
    last = _last(levels, row, depth)
    above = np.maximum(depth - 1, 0)
    parent_row = _first(levels, row, above)
    parent = np.where(depth > 0, base[parent_row] + above - low[parent_row], -1)

    new = depth > own[row]
    children = np.bincount(parent[new & (depth > 0)], minlength=len(row))
    leaf = np.concatenate([[0], np.cumsum(shared[1:] < s.depth)])
    everyone = np.arange(s.rows)
    whole, known = s.bytes_to(everyone, s.depth), s.bytes_to(everyone, np.maximum(own, 0))
    text, once = (np.concatenate([[0], np.cumsum(x)]) for x in (whole, whole - known))
    skipped = s.bytes_to(row, above)
    saved = text[last + 1] - text[row] - (last - row + 1) * skipped - (once[last + 1] - once[row]) + np.maximum(0, skipped - known[row])
    conv = _smallest(_minima(s.conv), row, last)

    # Copies stand together, before anything longer; their ids ascend.
    heads = np.flatnonzero(np.append(True, (shared[1:-1] < s.depth[1:]) | (s.depth[1:] != s.depth[:-1])))
    tails, ends = np.append(heads[1:], s.rows), np.full(len(row), None, object)
    for at, a, b in zip((base + s.depth - low)[heads].tolist(), heads.tolist(), tails.tolist(), strict=True):
        ends[at] = ",".join(map(str, s.conv[a:b].tolist()))

    open_first, open_last = (row == 0) & (depth <= before), (last == s.rows - 1) & (depth <= after)
    keys = np.full(len(row) + 1, None, object)  # the last one is the root's missing parent
    for which, at, deepest in ((open_first, 0, before), (open_last, s.rows - 1, after)):
        names = s.beginnings(at, deepest) if deepest >= 0 else []
        for i in np.flatnonzero(which).tolist():
            keys[i] = names[depth[i]]
    spans = open_first | open_last
    hashes = [None if far else _NOBODY if e is None else hashlib.sha256(e.encode()).hexdigest() for far, e in zip(spans.tolist(), ends.tolist(), strict=True)]
    parent_spans = np.append(spans, True)[parent]
    return pa.RecordBatch.from_arrays([
        pa.array(conv), pa.array(depth), pa.array(conv[parent], mask=parent_spans), pa.array(last - row + 1), pa.array(children), pa.array(leaf[last + 1] - leaf[row]), pa.array(saved),
        pa.array(hashes, pa.string()), pa.array(keys[:-1].tolist(), pa.binary()), pa.array(keys[parent].tolist(), pa.binary()),
        pa.array(np.where(spans, ends, None).tolist(), pa.string()),
    ], ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "key", "parent_key", "ends"])


def _neighbours(ranged: DataFrame) -> dict[int, tuple[int, int]]:
    """For each task with rows, how many turns its first and last conversation share with the tasks beside it."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for b in (b for b in batches if b.num_rows):
            first, last = first if first is not None else b.column("sequence")[0].as_py(), b.column("sequence")[b.num_rows - 1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": first, "last": last}])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                if r["earlier"] is not None:
                    a, c = (np.frombuffer(r[k], np.uint8).reshape(-1, _DIGEST)[: min(len(r["earlier"]), len(r["first"])) // _DIGEST] for k in ("earlier", "first"))
                    r["common"] = int(np.append((a != c).any(axis=1), True).argmax())
                yield pa.RecordBatch.from_pylist([{"part": r["part"], "common": r.get("common", -1)}])

    found = ranged.select("sequence").mapInArrow(edges, "part long, first binary, last binary")
    beside = found.withColumn("earlier", F.lag("last").over(Window.orderBy("part"))).drop("last")  # one row for each task
    common = sorted(tuple(r) for r in beside.mapInArrow(compare, "part long, common long").collect())
    return {part: (before, after) for (part, before), (_, after) in zip(common, [*common[1:], (None, -1)], strict=False)}


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for the ids of copies that fill several tasks, read piece by piece."""
    key, state = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": state.hexdigest()}])

    for b in batches:
        for k, ends in zip(b.column("key"), b.column("ends"), strict=True):
            if k.as_py() != key:
                if key is not None:
                    yield done()
                key, state = k.as_py(), hashlib.sha256()
            else:
                state.update(b",")
            state.update(ends.as_buffer())
    if key is not None:
        yield done()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turns as from ``gather_turns``).

    ``conv_id`` is the smallest member, that is, conversation that begins this way, and ``depth`` the
    number of turns, 0 for the root, of which all are members. ``n_leaves`` counts the longest
    beginnings below, itself included; ``saved_tokens`` the text bytes saved if each turn below (and
    the last one here) is stored once instead of once a member; ``ends_sha256`` hashes the ascending,
    comma-joined ids of the members that end here. No conversations give no rows.

    A task holds its range of conversations, 24 bytes for each turn.
    """
    checkpoint_root(conversations.sparkSession)
    flat = conversations.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.digest", "")).alias("sequence"), F.col("turns.bytes").alias("sizes"))
    ranged = flat.repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id").checkpoint()
    beside = _neighbours(ranged)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = _Sorted(batches)
        if s.rows:
            part = TaskContext.get().partitionId()
            found = _nodes(s, *beside[part])
            yield found.append_column("part", pa.array(np.full(found.num_rows, part, np.int32)))

    nodes = stored(ranged.mapInArrow(find, f"{_NODE}, key binary, parent_key binary, ends string, part int"), "beginnings")
    columns = [f.split()[0] for f in _NODE.split(", ")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spread = nodes.filter("key is not null").groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.first("parent_key").alias("parent_key"))
    pieces = nodes.filter("key is not null and ends is not null").select("key", "part", "ends")
    hashed = pieces.repartition("key").sortWithinPartitions("key", "part").mapInArrow(_hash_ends, "key binary, ends_sha256 string")
    spread = stored(spread.join(hashed, "key", "left").fillna(_NOBODY, ["ends_sha256"]), "spread-beginnings")

    whole = nodes.filter("key is null")
    below = whole.filter("parent_key is not null").drop("parent_conv_id", "part", "ends").unionByName(spread)
    parents = spread.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return whole.filter("parent_key is null").select(columns).unionByName(below.join(parents, "parent_key", "left").select(columns))
