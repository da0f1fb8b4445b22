"""How far the sources of a language are apart in the words they use.

Every source of a language is compared with every other one and with the language as a whole. A
term's share in a group is a smoothed, exact whole number of billionths, so results don't depend on
the order of sums. Two sources meet as sorted arrays of (term number, share), one pair of arrays for
each block of the vocabulary: terms they have in common are found by search, those that only one of
them has meet the other's share of an absent term, and terms that both lack are counted, not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwise.llm.components import stored
from dwellwise.llm.words import read_texts, slices

#: Bytes that no term has: ASCII other than letters.
BETWEEN = np.zeros(256, bool)
BETWEEN[:128] = True
BETWEEN[65:91] = BETWEEN[97:123] = False

_KEYS, _COUNTED = ["lang", "source", "term"], "lang string, source string, term string, n long, docs long"
_HELD = 1_000_000  # rows of counts a task holds before it sends them on


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every term, by group; a row without a term stands for the group itself."""
    t = read_texts(batch.column("text"), lower=True, space=BETWEEN)
    offsets = np.concatenate([[0], np.cumsum(t.ends - t.starts)]).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(t.starts), pa.py_buffer(offsets), pa.py_buffer(t.data[~BETWEEN[t.data]])).dictionary_encode()
    groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
    langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy()
    _, example, group = np.unique(group, return_index=True, return_inverse=True)
    size = max(1, len(terms.dictionary))
    keys, n = np.unique(t.doc * size + terms.indices.to_numpy(), return_counts=True)
    keys = group[keys // size] * size + keys % size
    order = np.argsort(keys, kind="stable")
    head = np.flatnonzero(np.diff(keys[order], prepend=-1))
    keys = keys[order][head]
    total = np.add.reduceat(n[order], head) if len(head) else n
    owner = groups.take(pa.array(np.concatenate([example[keys // size], example])))
    none = len(example)
    return pa.table([
        owner.field("lang"), owner.field("source"), pa.concat_arrays([terms.dictionary.take(pa.array(keys % size)), pa.nulls(none, pa.string())]),
        pa.array(np.concatenate([total, np.zeros(none, np.int64)])), pa.array(np.concatenate([np.diff(head, append=len(n)), np.zeros(none, np.int64)])),
    ], [*_KEYS, "n", "docs"])


def _added(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(_KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return summed.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in slices(batches):
        held.append(_count_slice(batch))
        if sum(len(t) for t in held) > _HELD:
            held = [_added(held)]
            if len(held[0]) > _HELD // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _added(held).to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by lang and source, nulls read as ''.

    Terms are runs of letters and non-ASCII characters with A-Z in lower case. Each group also has
    one row with a null term. Repeated rows count as documents of their own.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), "text")
    return read.mapInArrow(_count_terms, _COUNTED).groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str, smoothing: int) -> Column:
    """1 + floor(10**9 * (n + smoothing) / (total + smoothing * terms)) in exact whole numbers."""
    whole = f"cast(greatest({total} + {smoothing} * {terms}, 1) as decimal(20, 0))"
    return F.expr(f"1 + (cast({n} + {smoothing} as decimal(20, 0)) * 1000000000BD) div {whole}")


def _merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of sources in a block of terms: summed differences over the terms either has, and their number."""
    for batch in batches:
        gaps, union = [], []
        columns = {c: batch.column(c) for c in ("ids", "shares", "other_ids", "other_shares")}
        none = zip(batch.column("absent").to_pylist(), batch.column("other_absent").to_pylist(), strict=True)
        for i, (absent, other_absent) in enumerate(none):
            a, p, b, q = (columns[c][i].values.to_numpy(zero_copy_only=False) for c in columns)
            if len(a) > len(b):
                a, p, b, q, absent, other_absent = b, q, a, p, other_absent, absent
            at = np.searchsorted(b, a)
            common = at < len(b)
            common[common] = b[at[common]] == a[common]
            alone = np.ones(len(b), bool)
            alone[at[common]] = False
            gaps.append(int(np.abs(p[common] - q[at[common]]).sum() + np.abs(p[~common] - other_absent).sum() + np.abs(q[alone] - absent).sum()))
            union.append(len(a) + int(alone.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("source"), batch.column("other"), pa.array(gaps, pa.int64()), pa.array(union, pa.int64())], ["lang", "source", "other", "gaps", "terms_listed"])


def audit_sources(docs: DataFrame, least_docs: int = 30, smoothing: int = 5, top: int = 50, block_terms: int = 50_000) -> DataFrame:
    """lang, source, part, item, value and rank of what sets each source apart.

    A language keeps the terms of at least ``least_docs`` of its documents. Part ``pair`` has every
    other source of the language, with the summed difference of all kept terms' shares (0 without
    such terms). Part ``term`` has the ``top`` terms whose share in the source most exceeds that in
    the language. Values are billionths; ties rank by item. Empty input gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = counts.filter("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs)
    kept = stored(kept.drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    langs = langs.withColumn("blocks", F.ceil(F.col("terms") / block_terms).cast("int"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    numbered = kept.join(langs, "lang").withColumn("block", block).withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")))
    numbered = numbered.select("lang", "term", "block", "id", _share("lang_n", "lang_total", "terms", smoothing).alias("lang_share"))
    used = stored(counts.join(numbered, ["lang", "term"]).drop("docs"), "used-terms")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.filter("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms"]).fillna(1, ["blocks"])
    groups = stored(groups.withColumn("absent", _share("0", "total", "terms", smoothing)), "source-totals")
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms", smoothing))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))

    above = shares.filter("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    terms = ranked(above, "term").filter(F.col("rank") <= top)

    listed = shares.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "share"))).alias("listed"))
    grid = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    arrays = grid.join(listed, ["lang", "source", "block"], "left").select(
        "lang", "source", "block", "absent",
        F.coalesce(F.col("listed.id"), F.array().cast("array<int>")).alias("ids"), F.coalesce(F.col("listed.share"), F.array().cast("array<bigint>")).alias("shares"),
    )
    arrays = stored(arrays, "source-terms")
    others = arrays.select("lang", "block", F.col("source").alias("other"), F.col("absent").alias("other_absent"), F.col("ids").alias("other_ids"), F.col("shares").alias("other_shares"))
    merged = arrays.join(others, ["lang", "block"]).filter("source < other").mapInArrow(_merge_pairs, "lang string, source string, other string, gaps long, terms_listed long")
    pairs = merged.groupBy("lang", "source", "other").agg(F.sum("gaps").alias("gaps"), F.sum("terms_listed").alias("listed"))
    absent = groups.select("lang", "source", "terms", "absent")
    pairs = pairs.join(absent, ["lang", "source"]).join(absent.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent")), ["lang", "other"])
    value = F.col("gaps") + (F.col("terms") - F.col("listed")) * F.abs(F.col("absent") - F.col("other_absent"))
    both = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    sides = pairs.select("lang", value.alias("value"), both.alias("pair")).select("lang", "pair.source", "pair.item", "value")
    return ranked(sides, "pair").unionByName(terms)
