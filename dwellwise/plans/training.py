"""Training-set, split and evaluation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.functions.ranking import positions
from dwellwise.operators import buckets as bk
from dwellwise.operators import interactions as inter
from dwellwise.operators import metrics as met
from dwellwise.operators import training as tr
from dwellwise.plans.buckets import AS_OF as FEATURE_AS_OF, FEATURE_INTERACTIONS_SQL, USER_BUCKET_FEATURES_SQL
from dwellwise.plans.interactions import ITEM_POPULARITY_SQL, NOTIFICATION_INTERACTIONS_SQL, content_roots, dwell_interactions_sql
from dwellwise.plans.vectors import VALID_ITEM_VECTORS_SQL, idf_user_vectors_sql, idf_vectors_for, item_vectors
from dwellwise.session import fresh_dir
from dwellwise.sources import sinks
from dwellwise.sources.tables import read_table

ANCHORS = ("2026-10-10", "2026-10-17")
ANCHOR = "2026-10-17"
LEVELS = ("high", "low", "medium", "none")


def backtest_periods(spark: SparkSession, root: str) -> DataFrame:
    """Other-event rows assigned to each anchor's embedding, training and test periods."""
    rows = read_table(spark, root, "other_events").select("deviceId", "hashId", "eventName", "eventTimestamp", "event_date")
    return tr.backtest_periods(rows, ANCHORS)


def open_rows(spark: SparkSession, root: str, anchor: str = ANCHOR, period: str = "train") -> DataFrame:
    """Open-model rows: notification pairs of ``period`` with user vectors of the embed and
    train periods and item vectors; label = opened at least once."""
    p = tr.period_bounds(anchor)
    other = inter.in_date_range(read_table(spark, root, "other_events"), *p[period])
    pairs = inter.notification_interactions(other)
    users = idf_vectors_for(spark, root, p["embed"][0], p["train"][1])
    return tr.training_set(pairs, users, item_vectors(spark, root), F.col("notiOpened") >= 1)


def open_training_set(spark: SparkSession, root: str, anchor: str = ANCHOR) -> DataFrame:
    """Training rows for open models: user vector then item vector, opened clipped to one."""
    return open_rows(spark, root, anchor)


def random_holdout(spark: SparkSession, root: str) -> DataFrame:
    """A seeded 70/30 split of the open training rows, independent of partitioning."""
    return tr.random_split(open_rows(spark, root), ["deviceId", "hashId"]).select("deviceId", "hashId", "split")


def _levels_with_users(spark: SparkSession, root: str, how: str) -> DataFrame:
    users = read_table(spark, root, "users").select("deviceid", "devicehashcode")
    return read_table(spark, root, "levels").join(users, "deviceid", how)


def level_order() -> list:
    """Time, then item, user and level: a total order of label rows."""
    return [F.col(c).asc_nulls_first() for c in ("eventtimestamp", "hashid", "deviceid", "level")]


def temporal_holdout(spark: SparkSession, root: str, shards: int = 300) -> DataFrame:
    """Per user shard, the earliest 70% of labelled views train and the rest validate."""
    rows = _levels_with_users(spark, root, "inner").withColumn("shard", F.pmod("devicehashcode", F.lit(shards)).cast("int"))
    return tr.temporal_split(rows, "shard", level_order()).select("deviceid", "hashid", "level", "eventtimestamp", "shard", "split")


def training_shards(spark: SparkSession, root: str, shards: int = 400, out: str | None = None) -> DataFrame:
    """Each labelled row in its user's shard (-1 without a user row) with its position by time,
    written one Parquet folder per shard, sorted within."""
    rows = _levels_with_users(spark, root, "left").withColumn(
        "shard", F.coalesce(F.pmod("devicehashcode", F.lit(shards)), F.lit(-1)).cast("int")
    )
    numbered = positions(rows, ["shard"], level_order()).select("deviceid", "hashid", "eventtimestamp", "shard", "pos", "level")
    out = out or fresh_dir(spark, "training_shards")
    sinks.write_sharded(numbered, out, "shard", ["pos"])
    return spark.read.parquet(out).select("deviceid", "hashid", "eventtimestamp", "shard", "pos")


def negative_undersample(spark: SparkSession, root: str) -> DataFrame:
    """All positive open rows and negatives sampled at one over the negative-to-positive ratio."""
    return tr.undersample(open_rows(spark, root)).select("deviceId", "hashId", "label")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per-row weights inversely proportional to class frequency."""
    return tr.class_weights(open_rows(spark, root).select("deviceId", "hashId", "label"))


def level_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicator arrays of interest levels over the sorted vocabulary."""
    levels = read_table(spark, root, "levels")
    return levels.select("deviceid", "hashid", "eventtimestamp", "level", tr.one_hot("level", LEVELS).alias("onehot"))


def confusion_metrics(spark: SparkSession, root: str, as_of: str = FEATURE_AS_OF) -> DataFrame:
    """Confusion counts and class-1 metrics of the above-median label against a baseline that
    predicts 1 when the pair's dwell reaches the user's overall median."""
    pairs = bk.feature_interactions(read_table(spark, root, "front_events"), as_of)
    feats = bk.bucket_features(bk.assign_buckets(pairs, as_of), "deviceId")
    labels = bk.above_median_labels(pairs, feats)
    pred = labels.join(bk.overall_medians(feats), "deviceId", "left").select(
        F.col("rating").cast("int").alias("label"),
        F.when(F.col("ts") >= F.col("m"), 1).otherwise(0).alias("prediction"),
    )
    return met.confusion_metrics(pred)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-level precision, recall, F1 and support of predicting each user's most frequent level."""
    levels = read_table(spark, root, "levels")
    modal = levels.groupBy("deviceid", "level").agg(F.count(F.lit(1)).alias("n")).groupBy("deviceid").agg(
        F.min(F.struct((-F.col("n")).alias("nn"), "level")).alias("b")
    ).select("deviceid", F.col("b.level").alias("prediction"))
    pred = levels.join(modal, "deviceid").select(F.col("level").alias("label"), "prediction")
    return met.classification_report(spark, pred)


def roc_curve_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC points and AUC of item popularity as a predictor of notification opens."""
    notes = inter.notification_interactions(read_table(spark, root, "other_events"))
    pop = inter.item_popularity(inter.dwell_interactions(read_table(spark, root, "front_events")), content_roots(spark, root))
    rows = notes.join(pop.select("hashId", "mean_dwell"), "hashId", "left").select(
        F.coalesce("mean_dwell", F.lit(7.0)).alias("score"), (F.col("notiOpened") >= 1).cast("int").alias("label")
    )
    return met.roc_curve(rows)


def regression_metrics(spark: SparkSession, root: str, test_share: float = 0.3) -> DataFrame:
    """RMSE, R-squared and mean residual of a per-item mean-dwell baseline on train and test users."""
    rows = inter.dwell_interactions(read_table(spark, root, "front_events")).filter(F.col("overallTimeSpent") < 100)
    users = rows.select("deviceId").distinct().withColumn("h", F.md5("deviceId"))
    n_test = int(users.count() * test_share)
    ranked = positions(users, [], [F.col("h").desc(), F.col("deviceId")])
    split = ranked.select("deviceId", F.when(F.col("pos") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))
    rows = rows.join(split, "deviceId")
    train = rows.filter(F.col("split") == "train")
    item_mean = train.groupBy("hashId").agg(F.avg("overallTimeSpent").alias("item_mean"))
    overall = train.agg(F.avg("overallTimeSpent")).first()[0]
    pred = rows.join(item_mean, "hashId", "left").select(
        "split", F.col("overallTimeSpent").alias("label"),
        F.coalesce("item_mean", F.lit(overall).cast("double")).alias("prediction"),
    )
    return met.regression_metrics(pred)


# SQL statements of the same results.

def _period_sql(anchor: str) -> str:
    parts = []
    for name, (lo, hi) in tr.period_bounds(anchor).items():
        parts.append(f"""SELECT deviceId, hashId, eventName, eventTimestamp, event_date, DATE '{anchor}' AS anchor, '{name}' AS period
FROM other_events WHERE event_date BETWEEN DATE '{lo}' AND DATE '{hi}'""")
    return "\nUNION ALL\n".join(parts)


BACKTEST_PERIODS_SQL = "\nUNION ALL\n".join(_period_sql(a) for a in ANCHORS)


def open_rows_sql(anchor: str = ANCHOR, period: str = "train") -> str:
    p = tr.period_bounds(anchor)
    lo, hi = p[period]
    notes = NOTIFICATION_INTERACTIONS_SQL.replace(
        "WHERE eventName IN", f"WHERE event_date BETWEEN DATE '{lo}' AND DATE '{hi}' AND eventName IN"
    )
    return f"""
WITH n AS ({notes}), u AS ({idf_user_vectors_sql(p['embed'][0], p['train'][1])}), v AS ({VALID_ITEM_VECTORS_SQL})
SELECT n.deviceId, n.hashId, list_concat(u.topic_avg_embedding, v.vector) AS features,
       CAST(CASE WHEN n.notiOpened >= 1 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM n JOIN u USING (deviceId) JOIN v ON v.hid = n.hashId
WHERE len(list_filter(u.topic_avg_embedding, lambda x: x IS NULL OR isnan(x))) = 0
"""


OPEN_TRAINING_SET_SQL = open_rows_sql()

_ORDER_SQL = "eventtimestamp ASC NULLS FIRST, hashid ASC NULLS FIRST, deviceid ASC NULLS FIRST, level ASC NULLS FIRST"

TEMPORAL_HOLDOUT_SQL = f"""
WITH r AS (SELECT l.*, CAST(((u.devicehashcode % 300) + 300) % 300 AS INTEGER) AS shard FROM levels l JOIN users u USING (deviceid)),
k AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY {_ORDER_SQL}) AS pos, count(*) OVER (PARTITION BY shard) AS n FROM r)
SELECT deviceid, hashid, level, eventtimestamp, shard, CASE WHEN pos <= floor(n * 0.7) THEN 'train' ELSE 'valid' END AS split FROM k
"""

TRAINING_SHARDS_SQL = f"""
WITH r AS (SELECT l.*, CAST(coalesce(((u.devicehashcode % 400) + 400) % 400, -1) AS INTEGER) AS shard
           FROM levels l LEFT JOIN users u USING (deviceid))
SELECT deviceid, hashid, eventtimestamp, shard, row_number() OVER (PARTITION BY shard ORDER BY {_ORDER_SQL}) AS pos FROM r
"""

CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT deviceId, hashId, label FROM ({OPEN_TRAINING_SET_SQL}) o),
c AS (SELECT label, count(*) AS c FROM t GROUP BY 1)
SELECT t.deviceId, t.hashId, t.label, (SELECT count(*) FROM t) / ((SELECT count(*) FROM c) * c.c) AS weight
FROM t JOIN c USING (label)
"""

LEVEL_ONE_HOT_SQL = "SELECT deviceid, hashid, eventtimestamp, level, [" + ", ".join(
    f"CAST(coalesce(level = '{v}', false) AS INTEGER)" for v in sorted(LEVELS)
) + "] AS onehot FROM levels"

CONFUSION_METRICS_SQL = f"""
WITH p AS ({FEATURE_INTERACTIONS_SQL}),
f AS ({USER_BUCKET_FEATURES_SQL}),
d AS (SELECT deviceId, value AS d_pri FROM f WHERE duration = 'D' AND mode = 'pri'),
o AS (SELECT deviceId, value AS m FROM f WHERE duration = 'O' AND mode = 'pri'),
r AS (SELECT CASE WHEN p.ts - d.d_pri >= 0 THEN 1 ELSE 0 END AS label, CASE WHEN p.ts >= o.m THEN 1 ELSE 0 END AS prediction
      FROM p LEFT JOIN d USING (deviceId) LEFT JOIN o USING (deviceId)),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM r),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT tn, fp, fn, tp, CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) END AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

CLASSIFICATION_REPORT_SQL = """
WITH n AS (SELECT deviceid, level, count(*) AS n FROM levels GROUP BY 1, 2),
m AS (SELECT deviceid, arg_min(level, (-n, level)) AS prediction FROM n GROUP BY 1),
p AS (SELECT l.level AS label, m.prediction FROM levels l JOIN m USING (deviceid)),
cls AS (SELECT label AS class FROM p UNION SELECT prediction FROM p),
s AS (
  SELECT cls.class,
         (SELECT count(*) FROM p WHERE p.label = cls.class) AS support,
         (SELECT count(*) FROM p WHERE p.prediction = cls.class) AS predicted,
         (SELECT count(*) FROM p WHERE p.label = cls.class AND p.prediction = cls.class) AS correct
  FROM cls
),
r AS (
  SELECT class, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall, support FROM s
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM r)
SELECT class, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""

ROC_CURVE_AUC_SQL = f"""
WITH n AS ({NOTIFICATION_INTERACTIONS_SQL}), pop AS ({ITEM_POPULARITY_SQL}),
r AS (SELECT coalesce(pop.mean_dwell, 7.0) AS score, CASE WHEN n.notiOpened >= 1 THEN 1 ELSE 0 END AS label
      FROM n LEFT JOIN pop USING (hashId)),
t AS (SELECT sum(label) AS P, sum(1 - label) AS N FROM r),
d AS (SELECT score AS threshold, sum(label) AS p, sum(1 - label) AS n FROM r GROUP BY 1),
c AS (SELECT threshold, sum(n) OVER (ORDER BY threshold DESC) AS cn, sum(p) OVER (ORDER BY threshold DESC) AS cp FROM d),
pts AS (
  SELECT NULL::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
  UNION ALL
  SELECT threshold, CASE WHEN N > 0 THEN cn / N END, CASE WHEN P > 0 THEN cp / P END FROM c, t
),
a AS (SELECT *, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS seg FROM pts WINDOW w AS (ORDER BY threshold DESC NULLS FIRST))
SELECT threshold, fpr, tpr, (SELECT sum(seg) FROM a) AS auc FROM a
"""

REGRESSION_METRICS_SQL = f"""
WITH r AS (SELECT * FROM ({dwell_interactions_sql()}) i WHERE overallTimeSpent < 100),
u AS (SELECT DISTINCT deviceId FROM r),
k AS (SELECT deviceId, row_number() OVER (ORDER BY md5(deviceId) DESC, deviceId) AS pos FROM u),
s AS (SELECT deviceId, CASE WHEN pos <= floor((SELECT count(*) FROM u) * 0.3) THEN 'test' ELSE 'train' END AS split FROM k),
j AS (SELECT r.*, s.split FROM r JOIN s USING (deviceId)),
im AS (SELECT hashId, avg(overallTimeSpent) AS item_mean FROM j WHERE split = 'train' GROUP BY 1),
om AS (SELECT avg(overallTimeSpent) AS overall FROM j WHERE split = 'train'),
p AS (SELECT j.split, j.overallTimeSpent AS label, coalesce(im.item_mean, om.overall) AS prediction FROM j LEFT JOIN im USING (hashId), om)
SELECT split, count(*) AS n, sqrt(avg((label - prediction) ^ 2)) AS rmse,
       CASE WHEN var_pop(label) * count(*) > 1e-12 THEN 1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)) END AS r2,
       avg(label - prediction) AS mean_residual
FROM p GROUP BY split
"""
