"""Model jobs: notification-open classifiers, interest-level classifiers, dwell regressors,
the text topic classifier, later-period scoring and training history."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwise.functions.columns import calendar_columns, epoch_ts, root_id
from dwellwise.functions.ranking import positions
from dwellwise.operators import interactions as inter
from dwellwise.operators import metrics as met
from dwellwise.operators import models as mdl
from dwellwise.operators import training as tr
from dwellwise.operators import vectors as vec
from dwellwise.operators.networks import fit_network
from dwellwise.plans.training import ANCHOR, LEVELS, _levels_with_users, level_order, open_rows
from dwellwise.plans.vectors import VECTOR_DIM, idf_user_vectors, item_vectors
from dwellwise.session import fresh_dir, stored
from dwellwise.sources import sinks
from dwellwise.sources.tables import read_table

LATER_ANCHOR = "2026-10-24"
LEVEL_CUTOFF = "2026-10-01"
LEVEL_HIDDEN = (521, 256, 512)
LEVEL_CANDIDATES = {"mlp_180": (180,), "mlp_521_256_512": LEVEL_HIDDEN}
FEATURE_WIDTH = 2 * VECTOR_DIM


def _open_model_dir(spark: SparkSession) -> str:
    return fresh_dir(spark, "open_model")


def notification_open_model(spark: SparkSession, root: str, anchor: str = ANCHOR, out: str | None = None) -> DataFrame:
    """Backtest job: undersampled training rows of the anchor, a logistic model, predictions for
    the anchor's test period, and the confusion counts; model and outputs are saved under ``out``."""
    out = out or _open_model_dir(spark)
    train = tr.undersample(stored(open_rows(spark, root, anchor, "train"), "open-rows"))
    test = open_rows(spark, root, anchor, "test")
    model = mdl.fit_pair_logistic(train, VECTOR_DIM)
    model.write().overwrite().save(f"{out}/model")
    pred = mdl.score(model, test, ["deviceId", "hashId", "label"]).select(
        "deviceId", "hashId", "label", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction")
    )
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    met.confusion_metrics(pred).write.mode("overwrite").parquet(f"{out}/confusion")
    return pred


def later_period_scoring(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Load the saved open model (training it first if none is stored) and score a later period."""
    model_dir = model_dir or _open_model_dir(spark)
    if not sinks.path_exists(spark, f"{model_dir}/model"):
        notification_open_model(spark, root, out=model_dir)
    model = PipelineModel.load(f"{model_dir}/model")
    rows = open_rows(spark, root, LATER_ANCHOR, "train")
    return mdl.score(model, rows, ["deviceId", "hashId", "label"]).select(
        "deviceId", "hashId", "label", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction")
    )


def _holdout(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rows = tr.random_split(stored(open_rows(spark, root), "open-rows"), ["deviceId", "hashId"])
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def open_mlp_model(spark: SparkSession, root: str) -> DataFrame:
    """One-hidden-layer (180) open classifier on user and item vectors; test-row predictions."""
    train, test = _holdout(spark, root)
    model = mdl.fit_mlp_early_stopped(train, (180,), 2, FEATURE_WIDTH)
    return mdl.score(model, test, ["deviceId", "hashId", "label"]).select(
        "deviceId", "hashId", "label", F.col("prediction").cast("int").alias("prediction")
    )


def open_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """Random forest open classifier (3 trees of depth 4) with its test error on every row."""
    train, test = _holdout(spark, root)
    # The trees' samples follow the order of the rows, so their keys fix it.
    keys = ["deviceId", "hashId"]
    train = train.repartition(spark.sparkContext.defaultParallelism, *keys).sortWithinPartitions(*keys)
    pred = mdl.score(mdl.fit_forest(train), test, ["deviceId", "hashId", "label"]).select(
        "deviceId", "hashId", "label", F.col("prediction").cast("int").alias("prediction")
    )
    path = fresh_dir(spark, "open_forest_predictions")
    pred.write.mode("overwrite").parquet(path)
    pred = spark.read.parquet(path)
    err = pred.agg(F.avg((F.col("label") != F.col("prediction")).cast("double"))).first()[0]
    return pred.withColumn("test_error", F.lit(err).cast("double"))


def level_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled views with features: decayed user vector (from views before the cutoff), item
    vector and local calendar features; level index over the sorted vocabulary."""
    front = inter.in_date_range(read_table(spark, root, "front_events"), end="2026-09-30")
    users = vec.decayed_user_vectors(inter.clean_view_events(front), item_vectors(spark, root)).filter(
        F.col("vector").isNotNull() & ~vec.has_broken_element("vector")
    )
    items = item_vectors(spark, root).select(F.col("hid").alias("root"), F.col("vector").alias("_i"))
    rows = _levels_with_users(spark, root, "inner").withColumn("shard", F.pmod("devicehashcode", F.lit(300)).cast("int"))
    split = tr.temporal_split(rows, "shard", level_order())
    cal = calendar_columns(epoch_ts("eventtimestamp"))
    index = F.array_position(F.array(*[F.lit(v) for v in sorted(LEVELS)]), F.col("level")) - 1
    j = (
        split.withColumn("root", root_id("hashid"))
        .join(users.select(F.col("deviceId").alias("deviceid"), F.col("vector").alias("_u")), "deviceid")
        .join(items, "root")
    )
    feats = F.concat("_u", "_i", F.array(*[cal[c].cast("double") for c in ("hour", "day_of_week", "weekend", "quarter")]))
    # A level outside the vocabulary can't be learned, but its later rows are still predicted.
    return j.filter((index >= 0) | (F.col("split") == "valid")).select(
        "deviceid", "hashid", "eventtimestamp", "level", "split", feats.alias("features"), index.cast("double").alias("label")
    )


def _level_model(train: DataFrame, hidden, max_iter: int = 60) -> tuple[PipelineModel, list[float]]:
    """The network and its training losses."""
    return fit_network(train, [FEATURE_WIDTH + 4, *hidden, len(LEVELS)], max_iter=max_iter)


def _level_names(col: str):
    return F.element_at(F.array(*[F.lit(v) for v in sorted(LEVELS)]), F.col(col).cast("int") + 1)


def interest_level_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: four-class interest-level model (hidden 521, 256, 512) trained on the earlier labels
    of each shard; predictions for the later ones. Saves the model and its training history."""
    out = out or fresh_dir(spark, "level_model")
    rows_path = f"{out}/rows"
    level_rows(spark, root).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    train, valid = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "valid")
    model, losses = _level_model(train, LEVEL_HIDDEN)
    model.write().overwrite().save(f"{out}/model")
    pred = stored(mdl.score(model, valid, ["deviceid", "hashid", "eventtimestamp", "level", "label"]), "level-predictions")
    history_rows(spark, losses, pred).write.mode("overwrite").parquet(f"{out}/history")
    return pred.select("deviceid", "hashid", "eventtimestamp", "level", _level_names("prediction").alias("predicted"))


def history_rows(spark: SparkSession, losses: list[float], valid_pred: DataFrame) -> DataFrame:
    """Loss per training iteration, with validation accuracy on every row."""
    acc = valid_pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    return spark.createDataFrame([(i + 1, float(v), acc) for i, v in enumerate(losses)],
                                 "iteration int, loss double, validation_accuracy double")


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-iteration training loss of the interest-level model, with validation cross-entropy
    and accuracy."""
    rows = level_rows(spark, root)
    path = fresh_dir(spark, "history_rows")
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    train, valid = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "valid")
    model, losses = _level_model(train, LEVEL_HIDDEN)
    out = stored(model.transform(mdl.with_vector(valid)).select("label", "prediction", "probability"), "history-predictions")
    known = out.filter("label >= 0")
    log_loss = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss").evaluate(known) if known.head(1) else None
    return history_rows(spark, losses, out).withColumn("validation_log_loss", F.lit(log_loss).cast("double"))


def level_cross_validation(spark: SparkSession, root: str, folds: int = 5, out: str | None = None, max_iter: int = 30) -> DataFrame:
    """Stratified k-fold accuracy of each candidate network; the best is flagged and refit the same way."""
    out = out or fresh_dir(spark, "level_cv")
    rows = level_rows(spark, root).withColumn("_h", F.xxhash64(F.lit(7), "deviceid", "hashid", "eventtimestamp"))
    rows = rows.filter("label >= 0")
    numbered = positions(rows, ["level"], [F.col("_h"), F.col("deviceid"), F.col("hashid"), F.col("eventtimestamp")], "_pos")
    numbered = numbered.withColumn("fold", (F.pmod(F.col("_pos") - 1, F.lit(folds))).cast("int"))
    numbered.write.mode("overwrite").parquet(f"{out}/folds")
    data = spark.read.parquet(f"{out}/folds")
    results = []
    for name, hidden in LEVEL_CANDIDATES.items():
        for f in range(folds):
            model, _ = _level_model(data.filter(F.col("fold") != f), hidden, max_iter)
            held = mdl.score(model, data.filter(F.col("fold") == f), ["label"])
            acc = held.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
            results.append((name, f, float(acc) if acc is not None else None))
    table = spark.createDataFrame(results, "candidate string, fold int, accuracy double")
    stats = table.groupBy("candidate").agg(F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy"))
    order = {n: i for i, n in enumerate(LEVEL_CANDIDATES)}
    means = sorted(((r.mean_accuracy if r.mean_accuracy is not None else -1.0, -order[r.candidate], r.candidate) for r in stats.collect()),
                   reverse=True)
    best = means[0][2]
    _level_model(data, LEVEL_CANDIDATES[best], max_iter)[0].write().overwrite().save(f"{out}/best_model")
    return table.join(stats, "candidate").withColumn("best", F.col("candidate") == F.lit(best))


def dwell_rows(spark: SparkSession, root: str) -> DataFrame:
    """Engaged pairs with user and item vectors as features and dwell as label, split 70/30."""
    engaged = inter.engaged_views(inter.dwell_interactions(read_table(spark, root, "front_events")))
    rows = tr.training_set(engaged, idf_user_vectors(spark, root), item_vectors(spark, root), F.lit(0))
    rows = rows.drop("label").join(engaged.select("deviceId", "hashId", F.col("overallTimeSpent").alias("label")), ["deviceId", "hashId"])
    return stored(tr.random_split(rows, ["deviceId", "hashId"]), "dwell-rows")


def _regression_output(spark: SparkSession, model: PipelineModel, rows: DataFrame, out: str) -> DataFrame:
    pred = mdl.score(model, rows, ["deviceId", "hashId", "label", "split"])
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    met.regression_metrics(pred).write.mode("overwrite").parquet(f"{out}/metrics")
    return pred.filter(F.col("split") == "test").select("deviceId", "hashId", "label", "prediction")


def dwell_regression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Job: linear dwell regression on user and item vectors, fitted by plain least squares and with
    an elastic net (0.3, mix 0.8, 100 iterations). Coefficients, intercept and train/test RMSE and
    R-squared of both fits are written under ``out``; the plain fit's test predictions are returned."""
    out = out or fresh_dir(spark, "dwell_regression")
    rows = dwell_rows(spark, root)
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    train = rows.filter(F.col("split") == "train")
    fits = {name: mdl.fit_linear(train, *penalty) for name, penalty in {"plain": (0.0, 0.0), "elastic_net": (0.3, 0.8)}.items()}
    lines = [(name, [float(x) for x in m.stages[-1].coefficients], float(m.stages[-1].intercept)) for name, m in fits.items()]
    spark.createDataFrame(lines, "fit string, coefficients array<double>, intercept double").write.mode("overwrite").parquet(f"{out}/coefficients")
    _regression_output(spark, fits["elastic_net"], rows, f"{out}/elastic_net")
    return _regression_output(spark, fits["plain"], rows, f"{out}/plain")


def dwell_tree_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decision-tree dwell regression (depth 5) on user and item vectors; test predictions."""
    out = out or fresh_dir(spark, "dwell_tree")
    rows = dwell_rows(spark, root)
    return _regression_output(spark, mdl.fit_tree(rows.filter(F.col("split") == "train")), rows, out)


def dwell_boosted_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gradient-boosted dwell regression (10 iterations, squared loss); test predictions."""
    out = out or fresh_dir(spark, "dwell_boosted")
    rows = dwell_rows(spark, root)
    return _regression_output(spark, mdl.fit_boosted(rows.filter(F.col("split") == "train")), rows, out)


def topic_text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """An article's main category predicted from its whole text, trained on a seeded 80/20 split."""
    content = read_table(spark, root, "content").filter(F.size("categories") > 0)
    rows = content.select(
        "_id", F.lower(F.get("categories", 0)).alias("label"),
        F.concat(F.coalesce("title", F.lit("")), F.lit("."), F.coalesce("content", F.lit(""))).alias("text"),
    ).filter(F.col("label").isNotNull())
    rows = tr.random_split(rows, ["_id"], train=0.8, seed=42)
    model = mdl.fit_text_classifier(rows.filter(F.col("split") == "train"))
    return model.transform(rows.filter(F.col("split") == "test")).select("_id", "label", "predicted")


def auc_of(pred: DataFrame, score: str = "probability", label: str = "label") -> float | None:
    """Area under the ROC curve of ``score`` against ``label``."""
    roc = met.roc_curve(pred.select(F.col(score).alias("score"), F.col(label).alias("label")))
    row = roc.select("auc").first()
    return None if row is None else row[0]
