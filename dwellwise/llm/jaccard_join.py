"""Documents whose word shingles overlap by 80 % or more, as connected groups.

A size-aware join. A small set has few large subsets: each is enumerated, and sets that share a
subset large enough are linked at once. A large set goes into inverted lists, those of its rarest
shingles only: two similar sets must share one of them. Which sets count as small follows from
what both ways would cost for the sizes at hand.

Long lists come from groups of copies or from passages that many documents quote. One document stands
for all with the same set. Members are compared with one of them first; then only members of different
groups with each other, in pairs of blocks of bounded size, by bitmaps whose differences never exceed
those of the sets: first along a spanning tree of the most similar ones, then all that are still
apart. What remains is checked exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.llm.blocks import SHUFFLED, Counts, planes, receive, rows_by_block, unplanes
from dwellwise.llm.components import connected_components, stored
from dwellwise.llm.words import mix, read_texts, shingle_sets, slices, word_hashes

WORDS = 5
#: Sets are linked when 100 x intersection >= 80 x union.
PERCENT = 80
_FREQUENT, _MOST_FREQUENT = 16, 1 << 20
_LARGEST_SMALL, _SIZE = 16, np.uint64(1 << 62)
_SUBSET = np.uint64(1 << 63)
_SHORT_LIST, _BITS = 16, 2048
#: Members of a long list in one block, about.
BLOCK = 2000
#: Names of long lists that a member carries, so that few pairs are reported from several lists.
_LISTS, _FAR = 16, 1 << 30
_AT_ONCE = 1 << 16  # pairs compared at once
#: Cost of a set in one inverted list against that of one subset: it is read, compared and checked there.
_LIST_COST = 8


def _overlap(size: np.ndarray | int):
    """Shingles that a set of this size shares with any set it is linked to, at least."""
    return (PERCENT * size + 99) // 100


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All sets on end (52-bit hashes, ascending), the text of each entry, and the size of each set."""
    t = read_texts(column, lower=True)
    values, doc = shingle_sets(t, word_hashes(t), WORDS)
    return values, doc, np.bincount(doc, minlength=len(column))


def _leading(order: np.ndarray, doc: np.ndarray, size: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The first ``many`` entries of each set in the given order of all entries (sorted by set)."""
    place = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
    return order[place < many[doc]]


def _boundary(sizes: dict[int, int]) -> int:
    """Largest set that is enumerated: the cheapest choice for the numbers of sets by size."""
    subsets = lambda s: sum(comb(s, c) for c in range(_overlap(s), s + 1))
    listed = lambda s: _LIST_COST * (s - _overlap(s) + 1)
    cost = lambda b: sum(n * (subsets(s) * (s <= b) + listed(s) * (s >= _overlap(b + 1))) for s, n in sizes.items())
    return min(range(_LARGEST_SMALL + 1), key=cost)


@lru_cache(maxsize=64)
def _left_out(size: int) -> list[tuple[int, np.ndarray]]:
    """For each allowed subset size, the places that its subsets leave out."""
    return [(c, np.array(list(combinations(range(size), size - c)), np.int64).reshape(comb(size, c), size - c)) for c in range(_overlap(size), size + 1)]


def _subset_keys(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all subsets of a small set that a linked set could share whole, by subset size."""
    spread = mix(values)
    for c, out in _left_out(len(values)):
        yield c, mix(spread.sum() - spread[out].sum(axis=1, dtype=np.uint64) + np.uint64(c)) | _SUBSET


def _posted(docs: DataFrame, frequent: np.ndarray, boundary: int, blocks: int) -> DataFrame:
    """Subsets of small sets and rarest shingles of large ones, each with document and size, by block."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in slices(batches):
            values, doc, size = _sets(batch.column("text"))
            if not len(values):
                continue
            known = often[np.minimum(np.searchsorted(often, values), len(often) - 1)] == values if len(often) else np.zeros(len(values), bool)
            order = np.argsort(doc.astype(np.uint64) << np.uint64(53) | known.astype(np.uint64) << np.uint64(52) | values)
            at = _leading(order, doc, size, np.where(size >= _overlap(boundary + 1), size - _overlap(size) + 1, 0))
            keys, owner, extent = [values[at]], [doc[at]], [size[doc[at]]]
            first = np.cumsum(size) - size
            for d in np.flatnonzero((size > 0) & (size <= boundary)).tolist():
                for c, subsets in _subset_keys(values[first[d] : first[d] + size[d]]):
                    keys.append(subsets)
                    owner.append(np.full(len(subsets), d))
                    extent.append(np.full(len(subsets), c << 16 | int(size[d])))
            keys, extent = np.concatenate(keys), np.concatenate(extent).astype("<u4")
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[np.concatenate(owner)]
            block = (mix(keys) % np.uint64(blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            edges = np.searchsorted(block[order], np.arange(blocks + 1))
            full, fields = np.flatnonzero(np.diff(edges)), [x[order] for x in (keys, ids, extent)]
            rows = [b"".join(planes(f[a:b]) for f in fields) for a, b in zip(edges[full].tolist(), edges[full + 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(np.diff(edges)[full].astype(np.int64)), pa.array(rows, pa.binary())], ["block", "n", "data"])

    return docs.mapInArrow(post, SHUFFLED)


def _similar_size(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * np.minimum(a, b) >= PERCENT * np.maximum(a, b)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read a block's lists. kind 2: linked for certain; 1: to be checked; 0: document b of long list a."""
    rows = [r for own in rows_by_block(batches).values() for r in own]
    if not rows:
        return
    key, doc, size = (np.concatenate([unplanes(raw, at * n, n, t) for n, raw in rows]) for at, t in ((0, "<u8"), (8, "<i8"), (16, "<u4")))
    size = size.astype(np.int64)
    order = np.lexsort((doc, size, key))
    key, doc, size = key[order], doc[order], size[order]
    head = np.concatenate([[True], key[1:] != key[:-1]])
    start = np.flatnonzero(head)
    length = np.diff(np.append(start, len(key)))
    mine, many = np.cumsum(head) - 1, length[np.cumsum(head) - 1]
    first, subset = start[mine], key >= _SUBSET
    out = []

    def say(kind: int, a: np.ndarray, b: np.ndarray) -> None:
        out.append(np.stack([np.full(len(a), kind), a, b]))

    # All who hold a subset are linked with the smallest of them, if with anyone.
    common, own = size >> 16, size & 0xFFFF
    sure = subset & (100 * common >= PERCENT * (own + own[first] - common)) & (doc != doc[first])
    say(2, doc[first[sure]], doc[sure])
    for step in range(1, _SHORT_LIST):
        i = np.flatnonzero(~subset[step:] & (mine[step:] == mine[:-step]) & (many[step:] <= _SHORT_LIST))
        i = i[_similar_size(size[i], size[i + step])]
        say(1, doc[i], doc[i + step])
    long = ~subset & (many > _SHORT_LIST)
    middle = first + many // 2
    near = long & _similar_size(size, size[middle])
    say(1, doc[middle[near]], doc[near])
    if long.any():
        # Copies share many lists; one of each kind is enough.
        names = np.zeros(len(start), np.uint64)
        np.add.at(names, mine[long], mix(doc[long].astype(np.uint64)))
        kinds = np.unique(names[mine[long]], return_index=True)[1]
        chosen = np.zeros(len(start), bool)
        chosen[mine[long][kinds]] = True
        say(0, names.view(np.int64)[mine[long & chosen[mine]]], doc[long & chosen[mine]])
    kind, a, b = np.concatenate(out, axis=1)
    swap = (kind > 0) & (a > b)
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    rows_ = np.unique(np.stack([kind, a, b], axis=1)[(kind == 0) | (a != b)], axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(rows_[:, 0].astype(np.int32)), pa.array(rows_[:, 1]), pa.array(rows_[:, 2])], ["kind", "a", "b"])


def _with_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's set size, a hash of the set, and a bitmap: a bit is set if an odd number of its shingles fall on it."""
    for batch in slices(batches):
        values, doc, size = _sets(batch.column("text"))
        hits = np.bincount(doc * _BITS + (mix(values) % np.uint64(_BITS)).astype(np.int64), minlength=batch.num_rows * _BITS)
        bits = np.packbits((hits & 1).astype(np.uint8).reshape(-1, _BITS), axis=1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1 << 60)), dtype=np.uint64)])
        ends = np.cumsum(size)
        same = mix(total[ends] - total[ends - size]).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(size), pa.array(same), pa.array([b.tobytes() for b in bits], pa.binary())], ["doc_id", "text", "size", "same", "bits"])


def _close_enough(differ: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """False where bitmaps differ in more places than linked sets have different shingles."""
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (size_a + size_b)


def _words64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint64).reshape(len(values), -1)


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in (b for b in batches if b.num_rows):
        differ = np.bitwise_count(_words64(b.column("bits_a")) ^ _words64(b.column("bits_b"))).sum(axis=1, dtype=np.int64)
        yield b.select(["a", "b"]).filter(pa.array(_close_enough(differ, b.column("size_a").to_numpy(), b.column("size_b").to_numpy())))


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets are similar enough."""
    for batch in slices(batches, "text_a"):
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            keys = [v | d.astype(np.uint64) << np.uint64(52) for v, d, _ in (_sets(part.column(c)) for c in ("text_a", "text_b"))]
            both = np.sort(np.concatenate(keys))
            same = both[1:][both[1:] == both[:-1]]
            common = np.bincount((same >> np.uint64(52)).astype(np.int64), minlength=part.num_rows)
            sizes = sum(np.bincount((k >> np.uint64(52)).astype(np.int64), minlength=part.num_rows) for k in keys)
            yield part.select(["a", "b"]).filter(pa.array((common > 0) & (100 * common >= PERCENT * (sizes - common))))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Cut the members b of each list a into blocks: every two blocks, and each with itself, make a group (a, low, high)."""
    sizes = members.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = members.join(sizes, "a").withColumn("own", F.pmod(F.xxhash64("b"), "blocks"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return met.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "blocks")


class _Members(NamedTuple):
    """Two blocks of a long list, or one with itself."""

    name: int
    one: bool
    doc: np.ndarray
    own: np.ndarray
    part: np.ndarray
    size: np.ndarray
    bits: np.ndarray
    lists: np.ndarray

    def distances(self) -> np.ndarray:
        """Bits that differ between every two members; -1 within a group, and ``_FAR`` where no link is possible."""
        out = np.empty((len(self.doc), len(self.doc)), np.int32)
        step = max(1, _AT_ONCE // len(self.doc))
        for i in range(0, len(out), step):
            rows = slice(i, i + step)
            differ = np.bitwise_count(self.bits[rows, None] ^ self.bits).sum(axis=2, dtype=np.int32)
            sizes = self.size[rows, None], self.size
            can = _similar_size(*sizes) & _close_enough(differ, *sizes)
            if not self.one:
                can &= self.own[rows, None] != self.own
            out[rows] = np.where(self.part[rows, None] == self.part, -1, np.where(can, differ, _FAR))
        return out

    def pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs by document, without those known to meet in a list of smaller name as well."""
        again = np.zeros(len(a), bool)
        for i in range(_LISTS):
            name = self.lists[a, i]
            again |= (name < self.name) & (self.lists[b] == name[:, None]).any(axis=1)
        a, b = self.doc[a[~again]], self.doc[b[~again]]
        return np.minimum(a, b), np.maximum(a, b)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[_Members]:
    """Members by (a, low, high), which arrive in this order; a group may go over several batches."""

    def cut(rows: pa.Table, edges: list[int]) -> Iterator[_Members]:
        rows = rows.combine_chunks()
        a, low, high, *fields = (rows.column(c).to_numpy() for c in ("a", "low", "high", "b", "own", "component", "size"))
        fields += [_words64(rows.column("bits")), rows.column("lists").combine_chunks().flatten().to_numpy().reshape(-1, _LISTS)]
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            yield _Members(int(a[i]), bool(low[i] == high[i]), *(f[i:j] for f in fields))

    rest = None
    for batch in (b for b in batches if b.num_rows):
        new = pa.Table.from_batches([batch])
        rest = new if rest is None else pa.concat_tables([rest, new])
        keys = np.stack([rest.column(c).to_numpy() for c in ("a", "low", "high")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        if edges[-1]:
            yield from cut(rest.slice(0, edges[-1]), edges)
            rest = rest.slice(edges[-1])
    if rest is not None and len(rest):
        yield from cut(rest, [0, len(rest)])


def _paired(pairs_of: Callable[[_Members], tuple[np.ndarray, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _groups(batches):
            a, b = pairs_of(members)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _bridges(m: _Members) -> tuple[np.ndarray, np.ndarray]:
    """Fewest pairs that would join all members that could be linked, the most similar ones first: a spanning tree."""
    distances, edges = m.distances(), []
    if ((distances >= 0) & (distances < _FAR)).any():
        outside, nearest, source = np.ones(len(m.doc), bool), np.full(len(m.doc), _FAR), np.zeros(len(m.doc), np.int64)
        for _ in range(len(m.doc)):
            i = int(np.where(outside, nearest, _FAR + 1).argmin())
            outside[i] = False
            if 0 <= nearest[i] < _FAR:
                edges.append((source[i], i))
            closer = distances[i] < nearest
            nearest[closer], source[closer] = distances[i][closer], i
    return m.pairs(*np.array(edges, np.int64).reshape(-1, 2).T)


def _across(m: _Members) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members that belong to different groups so far and could be linked."""
    distances = m.distances()
    return m.pairs(*np.nonzero(np.triu((distances >= 0) & (distances < _FAR))))


def similar_documents(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that a document reaches by links.

    Words are compared with A-Z in lower case. A text of one to four words is one shingle; one
    without words, or null, has none and is linked with nothing. So is a row without doc_id, whose
    component is null. Rows that repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    known = rows.filter("doc_id is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many sets hold a shingle, for those among a set's smallest hashes; and how many small sets there are."""
        counts = Counts(blocks, lambda keys: (mix(keys) % np.uint64(blocks)).astype(np.int64))
        for batch in slices(batches):
            values, doc, size = _sets(batch.column("text"))
            at = _leading(np.arange(len(values)), doc, size, (size - _overlap(size)) * 5 // 4 + 2)
            small = size[(size > 0) & (size <= 2 * _LARGEST_SMALL)].astype(np.uint64)
            yield from counts.add(np.concatenate([values[at], _SIZE + small]))
        yield from counts.flush()

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in rows_by_block(batches).values():
            keys, n = receive(own, "<u8")
            keep = (n >= _FREQUENT) | (keys >= _SIZE)
            yield pa.RecordBatch.from_arrays([pa.array(keys[keep].view(np.int64)), pa.array(n[keep])], ["key", "n"])

    counts = stored(known.select("text").mapInArrow(count, SHUFFLED).repartitionById(blocks, "block").mapInArrow(often, "key long, n long"), "shingles")
    sizes = {r.key - int(_SIZE): r.n for r in counts.filter(F.col("key") >= int(_SIZE)).collect()}
    # Frequent shingles come last in a set's order. Leaving some out costs time, never a link, so their number is bounded.
    top = counts.filter(F.col("key") < int(_SIZE)).orderBy(F.desc("n"), "key").limit(_MOST_FREQUENT).select("key").toArrow()
    frequent = np.sort(top.column(0).to_numpy().astype(np.uint64))

    found = stored(_posted(known, frequent, _boundary(sizes), blocks).repartitionById(blocks, "block").mapInArrow(_scan, "kind int, a long, b long").distinct(), "found")
    wanted = found.select(F.explode(F.when(F.col("kind") == 1, F.array("a", "b")).otherwise(F.array("b"))).alias("doc_id")).distinct()
    texts = stored(known.join(wanted, "doc_id", "left_semi").mapInArrow(_with_bits, "doc_id long, text string, size long, same long, bits binary"), "texts")

    def side(name: str, *columns: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    def checked(pairs: DataFrame) -> DataFrame:
        return pairs.join(side("a", "text"), "a").join(side("b", "text"), "b").select("a", "b", "text_a", "text_b").mapInArrow(_check, "a long, b long")

    pairs = found.filter("kind = 1").select("a", "b")
    sifted = pairs.join(side("a", "bits", "size"), "a").join(side("b", "bits", "size"), "b").mapInArrow(_sift, "a long, b long")
    # Equal sets are in the same lists, so the first document with a set can stand for the others there.
    firsts = texts.groupBy("same", "size").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    copies = stored(texts.select("same", "size", F.col("doc_id").alias("b")).join(firsts, ["same", "size"]).filter("a <> b").select("a", "b"), "copies")
    links = stored(checked(sifted).unionByName(found.filter("kind = 2").select("a", "b")).unionByName(copies), "links")
    parts = stored(connected_components(links), "parts")

    listed = found.filter("kind = 0").select("a", "b").join(copies.select("b"), "b", "left_anti")
    names = F.slice(F.concat(F.sort_array(F.collect_list("a")), F.array_repeat(F.lit(2**63 - 1), _LISTS)), 1, _LISTS)
    about = listed.groupBy("b").agg(names.alias("lists")).join(side("b", "bits", "size"), "b").withColumnsRenamed({"bits_b": "bits", "size_b": "size"})
    about = stored(about, "list-members")
    # Bridges join what belongs together by few pairs; all pairs that still lie across groups are compared after that.
    for compare in (_bridges, _across):
        members = listed.join(parts.withColumnRenamed("node", "b"), "b", "left").withColumn("component", F.coalesce("component", "b"))
        split = members.groupBy("a").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("a")
        open_lists = _in_blocks(members.join(split, "a")).join(about, "b")
        groups = open_lists.repartition(blocks, "a", "low", "high").sortWithinPartitions("a", "low", "high")
        more = stored(checked(groups.mapInArrow(_paired(compare), "a long, b long").distinct()), "links")
        if not more.isEmpty():
            links = links.unionByName(more)
            parts = stored(connected_components(links), "parts")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_sets(batch.column("text"))[2])], ["doc_id", "n_shingles"])

    measured = rows.mapInArrow(measure, "doc_id long, n_shingles long")
    return measured.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
