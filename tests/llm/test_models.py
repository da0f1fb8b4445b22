"""Token files, packing, toxicity, language model and vectors on made-up rows."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from dwellwise.llm import language_model, packing, token_files, toxicity, vector_dedup
from dwellwise.llm.elias_fano import EliasFano
from dwellwise.llm.encode import PieceEncoder
from dwellwise.session import fresh_dir

#: Made-up texts that are awkward to cut into words.
ODD = ["a  b", "  x \n y", " \n\n z", "it's fine's ", "<|endoftext|> x", "a<|endoftext|>b <|endoftext|>.\n<|startoftext|> c", "one two\nthree.\n", "a\t\n\tb c ", "x\u2003 \u2003y   z\n\n\nw  ", "", None, "a\x1cb c\x1c d", "12 345,6 !! 'll x'll", "ΑΣ ΣΑΣ", "\t\ta b\r\n c ", "word " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string").repartition(3)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name):
    t = Tokenizer.from_file(path(name))
    return [np.array([*t.encode(x or "", add_special_tokens=False).ids, 2], "<u4") for x in ODD]


@pytest.mark.parametrize(("name", "drops_space"), [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_pieces_give_the_same_ids(name, drops_space):
    got = PieceEncoder(path(name), drops_space).encode(ODD, 2)
    assert [np.frombuffer(g, "<u2").tolist() for g in got] == [w.tolist() for w in plain_ids(name)]


def test_token_files(spark, docs):
    folder = fresh_dir(spark, "tokens")
    manifest = token_files.write_token_files(docs, folder, path("word_bpe_49k.json"), 2, True, files=3)
    got = [tuple(r) for r in token_files.read_documents(manifest, folder).orderBy("doc_id").collect()]
    start, want = 0, []
    for i, ids in enumerate(plain_ids("word_bpe_49k.json")):
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want


def test_elias_fano():
    rng = np.random.default_rng(1)
    for values in ([], [5], [-3, -3, 7], np.sort(rng.integers(0, 10**9, 3000)), np.arange(2000)):
        coded, size = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
        assert coded.decode().tolist() == list(values)
        assert [coded.select(i) for i in range(len(values))] == list(values)


def test_packing(docs):
    rows = sorted(packing.pack_documents(docs, path("byte_bpe_50k.json")).collect())
    want = plain_ids("byte_bpe_50k.json")
    for i, ids in enumerate(want):
        own = [r for r in rows if r.doc_id == i]
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in own)
        assert all(r.length == 1024 for r in own[1:])
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_packing_bound():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 100, 400), rng.integers(40, 70, 400), np.full(9, 60)):
        bins, offsets = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, lengths).max() <= 100 and len(set(zip(bins, offsets))) == len(lengths)
        assert packing.lower_bound(lengths, 100) <= bins.max() + 1
    assert packing.lower_bound(np.full(9, 60), 100) == 9
    assert packing.lower_bound(np.full(40_000, 350), 1024) == 20_000


def test_groups_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 60)
    rng = np.random.default_rng(9)
    for lengths in (np.full(400, 35), rng.integers(20, 70, 700), np.full(30, 100)):
        rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)]
        got = packing.pack_pieces(spark.createDataFrame(rows, packing._PIECE), 100).toPandas()
        assert sorted(got["doc_id"]) == list(range(len(lengths)))
        filled = got.groupby("sequence_id")["length"].sum()
        assert filled.max() <= 100 and len(filled) <= packing.lower_bound(lengths, 100) * 1.05
        ordered = got.sort_values(["sequence_id", "offset"])
        assert (ordered["offset"] == ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]).all()


def test_toxicity_knows_unseen_spellings(spark):
    rng = np.random.default_rng(3)
    calm = lambda: " ".join(rng.choice("river stone garden window morning letter bridge forest".split(), 40))
    rows = [(i, calm() + (f" blargh{'aeiou'[i // 2 % 5]}n" if i % 2 else "") + " " + calm(), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    new = [(0, calm() + " blarghyn " + calm()), (1, calm()), (2, ""), (3, None)]
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert [got[i].predicted for i in range(4)] == [1, 0, 0, 0] and all(0 <= r.score <= 1 for r in got.values())


def test_language_model_equals_plain_counts(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"W{int(x)}" for x in rng.zipf(1.5, 50) if x < 200) for _ in range(60)] + ["", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(frame.filter("doc_id < 50"), blocks=3)
    seq = [[*(t or "").lower().split(), "</s>"] for t in texts]
    single = Counter(w for s in seq[:50] for w in s)
    pairs = Counter(p for s in seq[:50] for p in zip(["</s>", *s], s, strict=False))
    after = Counter(b for _, b in pairs)
    cut = lambda c, d: c - d[min(c, 3) - 1] if c else 0.0
    unseen = sum(model.word_discounts[min(c, 3) - 1] for c in after.values()) / len(pairs) / (len(single) + 1)
    alone = lambda w: cut(after[w], model.word_discounts) / len(pairs) + unseen

    def follows(a, w):
        if not single[a]:
            return alone(w)
        back = sum(model.discounts[min(c, 3) - 1] for (x, _), c in pairs.items() if x == a)
        return (cut(pairs[a, w], model.discounts) + back * alone(w)) / single[a]

    assert math.isclose(sum(follows("w1", w) for w in single) + follows("w1", "?"), 1)
    for r in language_model.score_texts(frame, model).collect():
        s = seq[r.doc_id]
        assert r.n_tokens == len(s) and r.n_known == sum(single[w] > 0 for w in s)
        assert math.isclose(r.score, sum(math.log10(follows(a, w)) for a, w in zip(["</s>", *s], s, strict=False)), rel_tol=1e-9)


def test_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(120, 24))
    near = base[:40] + rng.normal(size=(40, 24)) * 0.1
    rows = [*np.concatenate([base, near, near[:5]]).tolist(), [0.0] * 24, None, [float("nan")] * 24, [None] + [1.0] * 23]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    x = np.array(rows[:165])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    link = (x @ x.T >= 0.9) & ~np.eye(165, dtype=bool)
    got = sorted(vector_dedup.link_vectors(frame).collect())
    assert [r.n_links for r in got] == [*link.sum(axis=1).tolist(), 0, 0, 0, 0]
    part = np.arange(165)
    for _ in range(10):
        part = np.minimum(part, np.where(link, part, 999).min(axis=1))
    assert [r.component_id for r in got] == [*part.tolist(), 165, 166, 167, 168]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_vectors_of_a_large_group(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 16))
    x[::3] = x[0] + rng.normal(size=(2000, 16)) * 0.2 * np.linalg.norm(x[0]) / 4
    frame = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.9).sum(axis=1) - 1
    got = np.array([r.n_links for r in vector_dedup.link_vectors(frame).orderBy("vec_id").collect()])
    assert got.sum() == want.sum() and (got == want).all()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, path("byte_bpe_50k.json")).count() == 0
    folder = fresh_dir(spark, "none")
    assert token_files.read_documents(token_files.write_token_files(none, folder, path("word_bpe_49k.json"), 2, True), folder).count() == 0
    assert language_model.score_texts(docs, language_model.train(none)).filter("score is null or score <> 0").count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))).count() == docs.count()
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
