"""A word bigram model with interpolated modified Kneser-Ney smoothing, for scoring texts.

Spark counts words, then word pairs. Each block of counts is stored as a sorted array of hashes or
keys beside an array of counts, in the folder shared by the cluster. Workers map these files into
memory and look words up by binary search, so a model may be larger than any worker's memory.

A word's number is its place in the order of all word hashes. Pairs lie in the block of their first
word; those of very frequent first words are spread over all blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwise.llm.blocks import Counts, SHUFFLED, narrow, receive, rows_by_block, send
from dwellwise.llm.words import mix, read_texts, slices, word_hashes
from dwellwise.session import fresh_dir

#: Hash of the token that ends a text; the first word of a text follows it too.
END = np.uint64(0x5DEECE66D1234567)


class Model(NamedTuple):
    folder: str
    blocks: int
    first: np.ndarray  # number of the first word of each block, and the number of all words
    tokens: int  # words and ends in the training texts
    frequent: np.ndarray  # ascending numbers of the words whose pairs are spread
    frequent_pairs: np.ndarray  # for each of them: different pairs that occur once, twice, more often
    pairs: int  # different pairs
    discounts: np.ndarray  # of pairs that occur once, twice, more often
    word_discounts: np.ndarray  # of words that follow one word, two, more
    leftover: float  # share of all pairs' continuation counts that unseen words get


def _local(folder: str) -> str:
    """``folder`` as a path; memory mapping needs a file system that every machine has mounted."""
    path = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"{folder}: the model needs a mounted shared folder, not an object store")
    return path


def _save(path: str, array: np.ndarray) -> None:
    """Write an array for good in one step; a repeated task writes an equal one."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    draft = f"{path}.{os.getpid()}.{np.random.default_rng().integers(1 << 60)}"
    with open(draft, "wb") as f:
        array.tofile(f)
    os.replace(draft, path)


@lru_cache(maxsize=4096)
def _mapped(path: str, dtype: str) -> np.ndarray:
    return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)


def _word_block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _pair_block(pairs: np.ndarray, first: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    word = (pairs >> np.uint64(32)).astype(np.int64)
    block = np.searchsorted(first, word, "right") - 1
    if len(frequent):
        spread = frequent[np.minimum(np.searchsorted(frequent, word), len(frequent) - 1)] == word
        block[spread] = (mix(pairs[spread]) % np.uint64(len(first) - 1)).astype(np.int64)
    return block


def _look_up(keys: np.ndarray, block: np.ndarray, folder: str, name: str, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in its block's file (-1: not there), and its count (0)."""
    place, count = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
    order = np.argsort(block, kind="stable")
    edges = np.searchsorted(block[order], np.arange(blocks + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        own = order[edges[b] : edges[b + 1]]
        held = _mapped(f"{folder}/{name}-{b}.keys", "<u8")
        if len(held):
            at = np.minimum(np.searchsorted(held, keys[own]), len(held) - 1)
            hit = held[at] == keys[own]
            place[own[hit]] = at[hit]
            count[own[hit]] = _mapped(f"{folder}/{name}-{b}.counts", "<u4")[at[hit]]
    return place, count


class _Tokens(NamedTuple):
    """The words of some texts, each text's end behind them."""

    doc: np.ndarray
    word: np.ndarray  # place among the distinct words
    before: np.ndarray  # the same of the token before; an end before the first word
    distinct: np.ndarray  # ascending hashes


def _tokens(column: pa.Array) -> _Tokens:
    t = read_texts(column, lower=True)
    texts = len(column)
    hashes = np.insert(word_hashes(t), t.first[1:], END)
    doc = np.repeat(np.arange(texts), np.diff(t.first) + 1)
    distinct, word = np.unique(hashes, return_inverse=True)
    before = np.roll(word, 1)
    starts = t.first[:-1] + np.arange(texts)
    before[starts] = np.searchsorted(distinct, END)
    return _Tokens(doc, word, before, distinct)


def _numbers(t: _Tokens, m: Model) -> tuple[np.ndarray, np.ndarray]:
    """Number (-1: unknown) and count of each distinct word."""
    block = _word_block(t.distinct, m.blocks)
    place, count = _look_up(t.distinct, block, m.folder, "words", m.blocks)
    return np.where(place >= 0, place + m.first[block], -1), count


def _discounts(counted: np.ndarray) -> np.ndarray:
    """What to take from counts of 1, 2 and more, from how many things occur 1 to 4 times."""
    n1, n2, n3, n4 = (float(x) for x in counted)
    if not (n1 and n2 and n3):
        return np.array([0.5, 0.5, 0.5])
    d = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * d * n2 / n1, 2 - 3 * d * n3 / n2, 3 - 4 * d * n4 / n3], 0.05, [0.95, 1.95, 2.95])


def _counted(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def train(docs: DataFrame, folder: str | None = None, blocks: int | None = None) -> Model:
    """Count the texts of ``docs`` (null as empty) and write a model below ``folder``, a new shared one by default."""
    spark = docs.sparkSession
    folder = _local(folder or fresh_dir(spark, "language-model"))
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(blocks, lambda keys: _word_block(keys, blocks))
        for batch in slices(batches):
            t = _tokens(batch.column("text"))
            yield from counts.add(t.distinct[t.word])
        yield from counts.flush()

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in rows_by_block(batches).items():
            keys, counts = receive(rows, "<u8")
            _save(f"{folder}/words-{block}.keys", keys)
            _save(f"{folder}/words-{block}.counts", narrow(counts))
            top = np.argsort(-counts, kind="stable")[:50]
            yield pa.RecordBatch.from_pylist([{"block": int(block), "words": len(keys), "tokens": int(counts.sum()), "top": top.tolist(), "often": counts[top].tolist()}])

    texts = docs.select("text")
    stored = {r.block: r for r in texts.mapInArrow(count_words, SHUFFLED).repartitionById(blocks, "block").mapInArrow(store_words, "block long, words long, tokens long, top array<long>, often array<long>").collect()}
    for b in set(range(blocks)) - stored.keys():
        for kind in ("keys", "counts"):
            _save(f"{folder}/words-{b}.{kind}", np.zeros(0, np.uint8))
    first = np.cumsum([0, *(stored[b].words if b in stored else 0 for b in range(blocks))])
    if first[-1] >= 1 << 32:
        raise OverflowError("more different words than 32-bit numbers")
    tokens = sum(r.tokens for r in stored.values())
    # A word with over a quarter of a block's even share is spread; no more than 4 x blocks words can have that.
    frequent = np.sort(np.array([first[r.block] + at for r in stored.values() for at, n in zip(r.top, r.often, strict=True) if 4 * blocks * n > tokens], np.int64))
    model = Model(folder, blocks, first, tokens, frequent, np.zeros((len(frequent), 3)), 0, np.zeros(3), np.zeros(3), 0.0)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(blocks, lambda keys: _pair_block(keys, first, frequent))
        for batch in slices(batches):
            t = _tokens(batch.column("text"))
            number = _numbers(t, model)[0].astype(np.uint64)
            yield from counts.add(number[t.before] << np.uint64(32) | number[t.word])
        yield from counts.flush()

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write pairs, and for each first word how many different pairs occur once, twice, more often."""
        for block, rows in rows_by_block(batches).items():
            keys, counts = receive(rows, "<u8")
            _save(f"{folder}/pairs-{block}.keys", keys)
            _save(f"{folder}/pairs-{block}.counts", narrow(counts))
            before, kind = (keys >> np.uint64(32)).astype(np.int64), np.minimum(counts, 3) - 1
            at = np.minimum(np.searchsorted(frequent, before), max(0, len(frequent) - 1))
            spread = frequent[at] == before if len(frequent) else np.zeros(len(keys), bool)
            own = np.bincount((before[~spread] - first[block]) * 3 + kind[~spread], minlength=3 * int(first[block + 1] - first[block]))
            _save(f"{folder}/follow-{block}.counts", narrow(own))
            far = np.bincount(at[spread] * 3 + kind[spread], minlength=3 * len(frequent))
            facts = np.concatenate([[len(keys)], _counted(counts), far]).astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([-1]), pa.array([facts], pa.binary())], ["block", "n", "data"])
            words, follows = np.unique((keys & np.uint64(0xFFFFFFFF)).astype("<u4"), return_counts=True)
            yield send(words, follows, np.searchsorted(first, words, "right") - 1, blocks)

    def store_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each word, write how many different words it follows."""
        for block, rows in rows_by_block(batches).items():
            facts = [raw for n, raw in rows if n < 0]
            words, counts = receive([r for r in rows if r[0] >= 0], "<u4")
            _save(f"{folder}/after-{block}.counts", np.bincount(words.astype(np.int64) - first[block], counts, int(first[block + 1] - first[block])).astype("<u4"))
            yield pa.RecordBatch.from_arrays([pa.array([*facts, None], pa.binary()), pa.array([None] * len(facts) + [_counted(counts).tolist()], pa.list_(pa.int64()))], ["facts", "counted"])

    pairs = texts.mapInArrow(count_pairs, SHUFFLED).repartitionById(blocks, "block").mapInArrow(store_pairs, SHUFFLED)
    said = pairs.repartitionById(blocks, "block").mapInArrow(store_followers, "facts binary, counted array<long>").collect()
    facts = np.sum([np.zeros(5 + 3 * len(frequent), np.int64), *(np.frombuffer(r.facts, "<i8") for r in said if r.facts is not None)], axis=0)
    after = np.sum([np.zeros(4, np.int64), *(np.array(r.counted) for r in said if r.counted is not None)], axis=0)
    for b in range(blocks):  # blocks that got no pair
        for name in (f"pairs-{b}.keys", f"pairs-{b}.counts", f"follow-{b}.counts", f"after-{b}.counts"):
            if not os.path.exists(f"{folder}/{name}"):
                size = {"follow": 3, "after": 1}.get(name.split("-")[0], 0) * int(first[b + 1] - first[b])
                _save(f"{folder}/{name}", np.zeros(size, "<u4"))
    words = _discounts(after)
    seen = np.array([after[0], after[1], first[-1] - after[0] - after[1]])
    leftover = float(words @ seen) / max(1, int(facts[0]))
    return model._replace(frequent_pairs=facts[5:].reshape(-1, 3), pairs=int(facts[0]), discounts=_discounts(facts[1:5]), word_discounts=words, leftover=leftover)


def _dense(numbers: np.ndarray, m: Model, name: str, width: int) -> np.ndarray:
    """Row of each known word in the arrays ``name``; zeros for unknown ones."""
    out = np.zeros((len(numbers), width), np.int64)
    block = np.searchsorted(m.first, numbers, "right") - 1
    for b in np.unique(block[numbers >= 0]).tolist():
        own = np.flatnonzero((block == b) & (numbers >= 0))
        out[own] = _mapped(f"{m.folder}/{name}-{b}.counts", "<u4").reshape(-1, width)[numbers[own] - m.first[b]]
    return out


def _less(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, counts - discounts[np.clip(counts, 1, 3) - 1], 0.0)


def text_scores(column: pa.Array, m: Model) -> list[np.ndarray]:
    """For each text: tokens, known tokens, base score and model score (log10 probabilities)."""
    t, texts = _tokens(column), len(column)
    number, count = _numbers(t, m)
    size = int(m.first[-1]) + 1  # all known words, and one for the unknown
    alone = (_less(_dense(number, m, "after", 1)[:, 0], m.word_discounts) / max(1, m.pairs)) + (m.leftover if m.pairs else 1.0) / size
    follow = _dense(number, m, "follow", 3)
    if len(m.frequent):
        at = np.minimum(np.searchsorted(m.frequent, number), len(m.frequent) - 1)
        follow = np.where((m.frequent[at] == number)[:, None], m.frequent_pairs[at], follow)
    kept_back = follow @ m.discounts

    probability = alone[t.word]
    known = np.flatnonzero(count[t.before] > 0)
    before, word = t.before[known], t.word[known]
    both = np.flatnonzero(number[word] >= 0)
    keys, back = np.unique(number[before[both]].astype(np.uint64) << np.uint64(32) | number[word[both]].astype(np.uint64), return_inverse=True)
    together = np.zeros(len(known), np.int64)
    together[both] = _look_up(keys, _pair_block(keys, m.first, m.frequent), m.folder, "pairs", m.blocks)[1][back]
    probability[known] = (_less(together, m.discounts) + kept_back[before] * alone[word]) / count[before]

    base = np.log10((count + 0.5) / (m.tokens + 0.5 * size))
    total = lambda x: np.bincount(t.doc, x, texts)
    return [np.bincount(t.doc, minlength=texts), total(count[t.word] > 0).astype(np.int64), total(base[t.word]), total(np.log10(probability))]


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row; a null text is its end alone."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, text_scores(batch.column("text"), model))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
