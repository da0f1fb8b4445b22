"""Quality rules: repetition counts, and how far a text's make-up lies from ordinary text.

The second part compares two histograms of a text with those of each language in the corpus: its
characters by class, and its most common words. The Jensen-Shannon distance (0 to 1) to the
nearest language tells running text from lists of symbols, shouting and random strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellwise.llm.blocks import merged
from dwellwise.llm.components import stored
from dwellwise.llm.words import SPACE, Texts, ngrams, read_texts, run_hashes, slices, word_hashes

#: Classes of bytes: 0 lower-case letters, 1 capitals, 2 digits, 3 sentence marks, 4 symbols, 5 white space, 6 parts of other characters, 7 control characters.
CLASSES = 8
_CLASS = np.full(256, 4, np.uint8)
_CLASS[:32] = _CLASS[127] = 7
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 6
_CLASS[[*b".,;:!?'\"()-"]] = 3
_CLASS[SPACE] = 5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_REPEAT_WINDOW = 8
#: Different words a task holds before it sends their counts.
_HELD = 1_000_000


class References(NamedTuple):
    """Histograms of each language: shares of character classes, and of common words and all others."""

    languages: list[str]
    chars: np.ndarray  # language x class
    words: np.ndarray  # ascending hashes of all common words
    shares: np.ndarray  # language x (common word, ..., other)


def _per_text(t: Texts, at: np.ndarray, texts: int) -> np.ndarray:
    """How many of the byte positions ``at`` lie in each text."""
    return np.diff(np.searchsorted(at, t.offsets)) if texts else np.zeros(0, np.int64)


def _repeated(groups: np.ndarray, values: np.ndarray, later_only: bool) -> np.ndarray:
    """Entries whose (group, value) occurs twice or more; with ``later_only``, not the first of them."""
    order = np.lexsort((values, groups))
    same = (groups[order][1:] == groups[order][:-1]) & (values[order][1:] == values[order][:-1])
    hit = np.zeros(len(order), bool)
    hit[1:] = same
    if not later_only:
        hit[:-1] |= same
    out = np.zeros(len(order), bool)
    out[order] = hit
    return out


def text_counts(t: Texts, hashes: np.ndarray) -> list[np.ndarray]:
    """The five counts of ``_COUNTS`` for each text."""
    texts = len(t.offsets) - 1
    heads = np.flatnonzero((t.data & 0xC0) != 0x80)  # first bytes of characters
    chars = _per_text(t, heads[~SPACE[t.data[heads]]], texts)
    symbols = _per_text(t, np.flatnonzero(_SYMBOL[t.data]), texts)

    edges = np.union1d(np.flatnonzero(t.data == 10) + 1, t.offsets)
    starts, ends = edges[:-1], edges[1:]
    owner = np.searchsorted(t.offsets, starts, "right") - 1
    filled = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, starts)
    starts, ends, owner = starts[filled], ends[filled], owner[filled]
    ends = ends - (t.data[ends - 1] == 10) if len(ends) else ends
    lines = run_hashes(t.data.astype(np.uint64) + np.uint64(1), starts, ends)
    copies = np.bincount(owner[_repeated(owner, lines, True)], minlength=texts)

    at, values = ngrams(t, hashes, _REPEAT_WINDOW)
    hit = at[_repeated(t.doc[at], values, False)]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + _REPEAT_WINDOW, -1)
    repeats = np.bincount(t.doc[np.cumsum(cover[:-1]) > 0], minlength=texts)
    return [np.diff(t.first), chars, symbols, copies, repeats]


def _class_counts(t: Texts) -> np.ndarray:
    """Text x class."""
    texts = len(t.offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(t.offsets))
    return np.bincount(owner * CLASSES + _CLASS[t.data], minlength=texts * CLASSES).reshape(texts, CLASSES)


def corpus_references(docs: DataFrame, common_words: int = 100, least_words: int = 1000) -> References:
    """Histograms of every language in column ``lang`` with ``least_words`` words or more, over all documents.

    Workers add up words and character classes of many texts before they send them; Spark sums
    them all. What reaches the caller is bounded by languages x common words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        classes_of: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for name, parts in held.items():
                words, counts = merged(*(np.concatenate(c) for c in zip(*parts, strict=True)))
                keys = np.concatenate([np.arange(CLASSES), [CLASSES], words.view(np.int64)])
                values = np.concatenate([classes_of[name], [counts.sum()], counts])
                kind = np.concatenate([np.zeros(CLASSES, np.int32), [1], np.full(len(words), 2, np.int32)])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(kind, pa.int32()), pa.array(keys), pa.array(values)], ["lang", "kind", "key", "n"])
            held.clear()

        for batch in slices(batches):
            t = read_texts(batch.column("text"))
            hashes, classes = word_hashes(t), _class_counts(t)
            names, which = np.unique(np.array([x or "" for x in batch.column("lang").to_pylist()]), return_inverse=True)
            for k, name in enumerate(names.tolist()):
                new = classes[which == k].sum(axis=0)
                classes_of[name] = classes_of[name] + new if name in held else new
                held.setdefault(name, []).append(np.unique(hashes[(which == k)[t.doc]], return_counts=True))
            if sum(len(words) for parts in held.values() for words, _ in parts) > _HELD:
                yield from flush()
        yield from flush()

    sums = docs.select("text", "lang").mapInArrow(count, "lang string, kind int, key long, n long").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    sums = stored(sums, "sums")
    sizes = sums.filter((F.col("kind") == 1) & (F.col("n") >= least_words)).orderBy(F.desc("n"), "lang").collect()
    names = [r.lang for r in sizes]
    place, chars, tops = {name: i for i, name in enumerate(names)}, np.zeros((len(names), CLASSES)), [{} for _ in names]
    enough = sums.join(sums.filter((F.col("kind") == 1) & (F.col("n") >= least_words)).select("lang"), "lang", "left_semi")
    for r in enough.filter("kind = 0").collect():
        chars[place[r.lang], r.key] = r.n
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    for r in enough.filter("kind = 2").withColumn("rank", rank).filter(F.col("rank") <= common_words).collect():
        tops[place[r.lang]][r.key] = r.n / sizes[place[r.lang]].n
    words = np.unique(np.array([k for top in tops for k in top], np.int64).view(np.uint64))
    shares = np.array([[top.get(int(k), 0.0) for k in words.view(np.int64)] for top in tops]).reshape(len(names), len(words))
    return References(names, chars / np.maximum(chars.sum(axis=1, keepdims=True), 1), words, np.column_stack([shares, 1 - shares.sum(axis=1)]))


def distances(text: np.ndarray, column: np.ndarray, share: np.ndarray, q: np.ndarray, texts: int) -> np.ndarray:
    """Jensen-Shannon distance, with logarithms to base 2, of each text's histogram to the histogram ``q``.

    The texts' histograms are given by their entries above zero; ``q`` counts in full where a text has none.
    """
    other = q[column]
    middle = (share + other) / 2
    terms = share * np.log2(share / middle) + other * np.log2(np.where(other > 0, other, middle) / middle) - other
    return np.sqrt(np.maximum((np.bincount(text, terms, texts) + q.sum()) / 2, 0))


class Limits(NamedTuple):
    """Greatest distances of ordinary text, and the lengths from which they can be told.

    In labelled samples, clean texts stay below 0.25 and 0.46; lists of symbols and word tables lie
    above 0.3 and 0.55.
    """

    char_distance: float = 0.29
    word_distance: float = 0.53
    chars: int = 200
    words: int = 80


def assess(column: pa.Array, lang: pa.Array, references: References, limits: Limits = Limits()) -> dict[str, np.ndarray]:
    """Counts, distances and verdict for each text."""
    t = read_texts(column)
    hashes, texts = word_hashes(t), len(column)
    counts = dict(zip((c.split()[0] for c in _COUNTS.split(", ")), text_counts(t, hashes), strict=True))
    known, bins = len(references.words), len(references.words) + 1
    place = np.searchsorted(references.words, hashes)
    if known:
        place[references.words[np.minimum(place, known - 1)] != hashes] = known
    words, often = np.unique(t.doc * bins + place, return_counts=True)
    classes = _class_counts(t)
    text, kind = np.nonzero(classes)

    def nearest(text: np.ndarray, column: np.ndarray, many: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        share, least = many / np.bincount(text, many, texts)[text], np.full(texts, np.inf if len(histograms) else 0.0)
        for h in histograms:
            least = np.minimum(least, distances(text, column, share, h, texts))
        return least

    by_char, by_word, n = nearest(text, kind, classes[text, kind], references.chars), nearest(words // bins, words % bins, often, references.shares), counts["n_words"]
    failed = (n < 20) | (100 * counts["n_repeat_words"] > 30 * n)
    odd = (by_char > limits.char_distance) & (np.diff(t.offsets) >= limits.chars) | (by_word > limits.word_distance) & (n >= limits.words)
    names = set(references.languages)
    odd &= np.array([(x or "") in names for x in lang.to_pylist()], bool)
    return counts | {"char_distance": by_char, "word_distance": by_word, "base_failed": failed, "kept": ~failed & ~odd}


def assess_documents(docs: DataFrame, references: References, limits: Limits = Limits()) -> DataFrame:
    """Counts, distances and verdict for each row of ``docs`` (doc_id, text, lang); null texts count as empty.

    base_failed: fewer than 20 words, or over 30 in 100 words inside repeated 8-word windows. kept is
    false for those, and for texts long enough to tell whose character classes or common words lie too
    far from every language. Where a text's own language has too little text to compare with, the first
    two rules decide alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            said = assess(batch.column("text"), batch.column("lang"), references, limits)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c.astype(np.int64) if c.dtype.kind == "i" else c) for c in said.values())], ["doc_id", *said])

    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(run, f"doc_id long, {_COUNTS}, char_distance double, word_distance double, base_failed boolean, kept boolean")


def keep_ordinary(docs: DataFrame, references: References, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(assess(batch.column("text"), batch.column("lang"), references, limits)["kept"]))

    return docs.mapInArrow(run, docs.schema)
