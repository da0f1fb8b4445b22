"""Training sets, splits and metrics: SQL statements and laws."""

import pytest
from pyspark.sql import functions as F
from dwellwise.operators import training as tr
from dwellwise.plans import profiling as prof
from dwellwise.plans import training as q
from tests.support import assert_same

CASES = [
    (q.backtest_periods, q.BACKTEST_PERIODS_SQL),
    (q.open_training_set, q.OPEN_TRAINING_SET_SQL),
    (q.temporal_holdout, q.TEMPORAL_HOLDOUT_SQL),
    (q.training_shards, q.TRAINING_SHARDS_SQL),
    (q.class_weights, q.CLASS_WEIGHTS_SQL),
    (q.level_one_hot, q.LEVEL_ONE_HOT_SQL),
    (q.confusion_metrics, q.CONFUSION_METRICS_SQL),
    (q.classification_report, q.CLASSIFICATION_REPORT_SQL),
    (q.roc_curve_auc, q.ROC_CURVE_AUC_SQL),
    (q.regression_metrics, q.REGRESSION_METRICS_SQL),
    (prof.event_name_counts, prof.EVENT_NAME_COUNTS_SQL),
    (prof.dwell_histogram, prof.DWELL_HISTOGRAM_SQL),
    (prof.row_null_counts, prof.ROW_NULL_COUNTS_SQL),
    (prof.event_categories, prof.EVENT_CATEGORIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, query, sql):
    assert_same(query(spark, medium), medium, sql)


def test_random_holdout_laws(spark, medium):
    a = {(r.deviceId, r.hashId): r.split for r in q.random_holdout(spark, medium).collect()}
    rows = q.open_training_set(spark, medium).repartition(3)
    b = {(r.deviceId, r.hashId): r.split for r in tr.random_split(rows, ["deviceId", "hashId"]).collect()}
    assert a == b and set(a.values()) <= {"train", "test"}


def test_random_split_share_on_many_rows(spark):
    rows = spark.range(20000).selectExpr("cast(id as string) as deviceId", "'x' as hashId")
    share = tr.random_split(rows, ["deviceId", "hashId"]).filter("split = 'test'").count() / 20000
    assert abs(share - 0.3) < 0.01


def test_undersample_laws(spark, medium):
    full = q.open_training_set(spark, medium)
    kept = q.negative_undersample(spark, medium)
    pos = full.filter("label = 1").count()
    neg = full.filter("label = 0").count()
    assert kept.filter("label = 1").count() == pos
    ratio = max(1, neg // pos) if pos else 1
    expect = neg / ratio
    sd = (neg * (1 / ratio) * (1 - 1 / ratio)) ** 0.5
    assert abs(kept.filter("label = 0").count() - expect) <= 3 * sd + 1e-9
    assert kept.join(full, ["deviceId", "hashId", "label"], "left_anti").count() == 0


def test_class_weights_worked_example(spark):
    df = spark.createDataFrame([(str(i), "x", 0) for i in range(6)] + [(str(i), "y", 1) for i in range(2)],
                               "deviceId string, hashId string, label int")
    got = {r.label: r.weight for r in tr.class_weights(df).collect()}
    assert got[0] == pytest.approx(2 / 3) and got[1] == pytest.approx(2.0)


def test_vectors_of_training_rows_do_not_pass_through_the_driver(spark):
    pairs = spark.createDataFrame([("u", "i", 1)], "deviceId string, hashId string, opened int")
    users = spark.createDataFrame([("u", [1.0])], "deviceId string, topic_avg_embedding array<double>")
    items = spark.createDataFrame([("i", [2.0])], "hid string, vector array<double>")
    rows = tr.training_set(pairs, users, items, F.col("opened"))
    assert [tuple(r) for r in rows.collect()] == [("u", "i", [1.0, 2.0], 1)]
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
