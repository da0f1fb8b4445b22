"""Similarity and embedding queries: SQL statements, laws of the vector transforms."""

import numpy as np
import pytest

from dwellwise.operators import embeddings as emb
from dwellwise.plans import similarity as q
from dwellwise.plans.vectors import item_vectors
from tests.support import assert_same

CASES = [
    (q.eligible_items, q.ELIGIBLE_ITEMS_SQL),
    (q.item_cosine, q.ITEM_COSINE_SQL),
    (q.item_similarity_scores, q.ITEM_SIMILARITY_SCORES_SQL),
    (q.pending_embedding_items, q.PENDING_EMBEDDING_ITEMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, query, sql):
    assert_same(query(spark, medium), medium, sql)


def test_cosine_laws(spark, medium):
    rows = {(r.src, r.dst): r.cosine for r in q.item_cosine(spark, medium).collect()}
    for (a, b), c in rows.items():
        if c is None:
            continue
        assert -1.0 <= c <= 1.0
        assert abs(c - rows[(b, a)]) < 1e-12
        if a == b:
            assert c == 1.0


def test_scores_follow_worked_example(spark):
    from dwellwise.operators import similarity as sim

    items = spark.createDataFrame([("A", [1.0, 0.0]), ("B", [0.6, 0.8])], "hashId string, vector array<double>")
    dwell = spark.createDataFrame([("A", 10.0)], "hashId string, mean_dwell double")
    got = {(r.src, r.dst): r.score for r in sim.dwell_weighted_scores(items, dwell).collect()}
    assert got[("A", "A")] == pytest.approx(6.25)
    assert got[("A", "B")] == pytest.approx(0.375)
    assert got[("B", "A")] == pytest.approx(3.75)
    assert got[("B", "B")] == pytest.approx(0.625)


def test_whitening_gives_identity_covariance(spark, medium):
    vectors = item_vectors(spark, medium).select("hid", "vector")
    model = emb.fit_whitening(vectors, 8, 50)
    raw = emb.apply_whitening(vectors, model, normalize=False).collect()
    y = np.array([r.vector for r in raw])
    cov = np.cov(y, rowvar=False)
    assert np.allclose(cov, np.eye(cov.shape[0]), atol=1e-6)
    unit = emb.apply_whitening(vectors, model).collect()
    assert all(abs(np.linalg.norm(r.vector) - 1.0) < 1e-9 for r in unit)


def test_whitening_round_trips_through_its_table(spark, medium):
    vectors = item_vectors(spark, medium).select("hid", "vector")
    model = emb.fit_whitening(vectors, 8, 50)
    again = emb.load_whitening(emb.whitening_frame(spark, model))
    assert np.allclose(model["kernel"], again["kernel"]) and np.allclose(model["mean"], again["mean"])


def test_text_embeddings_are_deterministic(spark, medium):
    first = {r.hashId: r.vector for r in q.text_embeddings(spark, medium).collect()}
    second = {r.hashId: r.vector for r in q.text_embeddings(spark, medium).collect()}
    assert first.keys() == second.keys()
    assert all(np.allclose(first[k], second[k]) for k in first)
    assert all(len(v) == 50 for v in first.values())


def test_embedding_refresh_appends(spark, medium, tmp_path):
    store = str(tmp_path / "store")
    rows = q.embedding_refresh(spark, medium, store=store, transform=str(tmp_path / "whitening"))
    pending = q.pending_embedding_items(spark, medium).count()
    assert rows.count() == pending


def test_pca_projects_to_k(spark, medium):
    rows = q.item_vector_pca(spark, medium, k=5).collect()
    assert rows and all(len(r.pca) == 5 for r in rows)
