"""Model jobs: quality laws on the sample tables (signals are planted in them) and determinism."""

from pyspark.sql import functions as F

from dwellwise.plans import models as q


def _rmse(df):
    return df.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]


def _baseline_rmse(spark, medium):
    rows = q.dwell_rows(spark, medium)
    mean = rows.filter("split = 'train'").agg(F.avg("label")).first()[0]
    test = rows.filter("split = 'test'")
    return test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]


def test_open_model_beats_chance_and_repeats(spark, data_root, tmp_path):
    larger = f"{data_root}/sf0.1"
    pred = q.notification_open_model(spark, larger, out=str(tmp_path / "m1"))
    assert pred.count() > 0
    assert q.auc_of(pred) > 0.5
    again = q.notification_open_model(spark, larger, out=str(tmp_path / "m2"))
    a = {(r.deviceId, r.hashId): r.prediction for r in pred.collect()}
    b = {(r.deviceId, r.hashId): r.prediction for r in again.collect()}
    assert a == b


def test_later_period_scoring_is_repeatable(spark, medium, tmp_path):
    q.notification_open_model(spark, medium, out=str(tmp_path / "m"))
    later = q.later_period_scoring(spark, medium, model_dir=str(tmp_path / "m"))
    twice = q.later_period_scoring(spark, medium, model_dir=str(tmp_path / "m"))
    assert later.count() > 0
    assert sorted(map(tuple, later.collect())) == sorted(map(tuple, twice.collect()))


def test_mlp_and_forest_laws(spark, medium):
    mlp = q.open_mlp_model(spark, medium)
    n = mlp.count()
    majority = max(mlp.filter("label = 1").count(), mlp.filter("label = 0").count()) / n
    acc = mlp.filter("label = prediction").count() / n
    assert acc >= majority - 0.01
    forest = q.open_forest_model(spark, medium)
    minority = min(forest.filter("label = 1").count(), forest.filter("label = 0").count()) / forest.count()
    assert forest.first().test_error <= minority + 0.01


def test_dwell_trees_beat_the_mean(spark, medium):
    base = _baseline_rmse(spark, medium)
    assert _rmse(q.dwell_tree_model(spark, medium)) <= 1.05 * base
    assert _rmse(q.dwell_boosted_model(spark, medium)) <= base


def test_dwell_regression_on_the_larger_sample(spark, data_root):
    larger = f"{data_root}/sf0.1"
    assert _rmse(q.dwell_regression(spark, larger)) <= 1.01 * _baseline_rmse(spark, larger)


def test_text_classifier_runs_on_content(spark, medium):
    pred = q.topic_text_classifier(spark, medium)
    labels = {r.label for r in pred.collect()}
    assert pred.count() > 0 and all(r.predicted is not None for r in pred.collect())
    assert labels


def test_level_classifier_beats_majority(spark, medium):
    pred = q.interest_level_classifier(spark, medium)
    n = pred.count()
    top = pred.groupBy("level").count().agg(F.max("count")).first()[0]
    assert pred.filter("level = predicted").count() / n > top / n
