"""The quality classifier on made-up good and bad texts."""

import numpy as np

from dwellwise.llm.quality_classifier import fit_quality, score_quality


def test_knows_new_bad_texts(spark):
    rng = np.random.default_rng(2)
    stems = "river stone garden window morning letter bridge forest small under with the and of".split()
    good = lambda n: " ".join(rng.choice(stems, n)) + "."
    bad = lambda n: " ".join(f"{w}{m}" for w, m in zip(rng.choice(stems, n), rng.choice(["$$$", "###"], n), strict=True))
    rows = [(i, good(60) if i % 2 else good(20) + bad(15) + good(20), i % 2, "x") for i in range(300)]
    rows += [(400, good(30), None, "x"), (401, None, 0, "x"), (402, good(9), 0, "x"), (402, good(9), 1, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string").repartition(3)
    model = fit_quality(frame.drop("quality"), frame.select("doc_id", "quality"), per_class=100)
    new = [(0, good(80)), (1, good(40) + bad(30)), (2, good(100_000) + bad(50_000)), (3, good(150_000)), (4, ""), (5, None), (6, "a"), (0, good(80))]
    got = [(r.doc_id, r.predicted, 0 <= r.score <= 1) for r in score_quality(spark.createDataFrame(new, "doc_id long, text string").coalesce(1), model).collect()]
    assert [g[1] for g in got[:4]] == [1, 0, 0, 1] and all(g[2] for g in got) and [g[0] for g in got] == [n[0] for n in new]


def test_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "")], "doc_id long, text string")
    for labels, likely in ([], {0.5}), ([(1, 1), (2, 1)], {2.5 / 3}):
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {round(r.score, 6) for r in score_quality(docs, model).collect()} == {round(x, 6) for x in likely}
    assert score_quality(docs.limit(0), model).count() == 0
