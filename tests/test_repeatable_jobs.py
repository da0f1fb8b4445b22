"""Jobs that keep state give the same state when run again, and formulas hold at their edges."""

from pyspark.sql import functions as F

from dwellwise.operators import profiling, training, vectors
from dwellwise.plans import clusters, similarity
from dwellwise.session import fresh_dir
from dwellwise.sources import sinks


def test_cluster_refresh_twice_changes_no_id(spark, small):
    out = fresh_dir(spark, "refresh")
    clusters.cluster_score_refresh(spark, small, out=out)
    first = {r._id: r.cluster for r in sinks.read_store(spark, f"{out}/clusters").collect()}
    clusters.cluster_score_refresh(spark, small, out=out)
    assert first and first == {r._id: r.cluster for r in sinks.read_store(spark, f"{out}/clusters").collect()}


def test_embedding_refresh_twice_appends_nothing(spark, data_root):
    store, transform = fresh_dir(spark, "store"), fresh_dir(spark, "transform")
    counts = [similarity.embedding_refresh(spark, f"{data_root}/sf0.1", store=store, transform=transform).count() for _ in range(2)]
    assert counts[0] > 0 and counts[0] == counts[1]


def test_earliest_seventy_percent_is_exact(spark):
    for rows, train in ((90, 63), (170, 119), (7, 4)):
        split = training.temporal_split(spark.range(rows).withColumn("shard", F.lit(1)), "shard", [F.col("id")])
        assert split.filter("split = 'train'").count() == train


def test_weights_that_cancel_give_no_vector(spark):
    views = spark.createDataFrame([("u", "a-1", 0.1, 1_780_000_000_000), ("u", "b-1", 0.3, 1_780_000_000_000)], "deviceId string, hashId string, overallTimeSpent double, eventTimestamp long")
    items = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "hid string, vector array<double>")
    assert vectors.decayed_user_vectors(views, items).first().vector is None


def test_completion_score_of_single_views(spark):
    views = spark.createDataFrame([("u", "a", 1, 6000), ("v", "a", 1, 6000), ("w", "a", 1, 0)], "deviceId string, hashId string, eventTimestamp long, time long")
    got = {r.deviceId: (r.z_score, r.recent) for r in profiling.view_completion_scores(views).collect()}
    assert got == {"u": (1.0, False), "v": (1.0, False), "w": (0.0, False)}
