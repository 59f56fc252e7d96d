"""Training jobs on the customer table: single families, grid search, cross-validated
accuracy, learning curves, Platt calibration and model persistence.

Rows are split with the seeded stratified split (64 / 16 / 20) and folded
with seeded stratified folds, both independent of partitioning. Features are
every column except the id and the label; preprocessing is learned on the
training rows inside each fit.
"""

from __future__ import annotations

import math
import random

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.order import one_row_per_position
from churnscope.functions.prefix import reused
from churnscope.operators import evaluate as ev
from churnscope.operators import split as SP
from churnscope.operators import train as TR
from churnscope.plans import presets as PR
from churnscope.session import new_output_dir
from churnscope.sources import tables

NUMERIC = PR.NUMERIC_FEATURES
TEXT = PR.TEXT_FEATURES
SEED = PR.DEFAULT_SEED


def split_customers(spark: SparkSession, data_dir: str, seed: int = SEED, test: float = 0.2,
                    validation: float | None = 0.2) -> DataFrame:
    raw = tables.customers(spark, data_dir, raw=True)
    return reused(tables.nan_to_null(SP.stratified_split(raw, PR.LABEL, seed, test, validation)))


def training_folds(train: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    return reused(SP.stratified_folds(train.drop("split"), PR.LABEL, k, seed))


def _train_and_score(spark: SparkSession, data_dir: str, family: str, params: dict) -> DataFrame:
    parts = split_customers(spark, data_dir)
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    model, names = TR.fit_model(train, family, params, PR.LABEL, NUMERIC, TEXT, SEED)
    save_model(spark, model, names, family)
    return TR.score(model, test, [PR.ID, PR.LABEL])


def save_model(spark: SparkSession, model: PipelineModel, names: list[str], name: str, path: str | None = None) -> str:
    """Save a fitted model and its ordered feature names side by side."""
    path = path or new_output_dir(spark, f"models/{name}")
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, feature string").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{path}/features")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    model = PipelineModel.load(f"{path}/model")
    names = [r["feature"] for r in spark.read.json(f"{path}/features").orderBy("position").collect()]
    return model, names


def logistic_regression(spark: SparkSession, data_dir: str, C: float = 1.0, penalty: str = "l2") -> DataFrame:
    return _train_and_score(spark, data_dir, "logistic_regression", {"C": C, "penalty": penalty})


def decision_tree(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    return _train_and_score(spark, data_dir, "decision_tree", {"max_depth": max_depth})


def random_forest(spark: SparkSession, data_dir: str, n_estimators: int = 100, max_depth: int = 10,
                  min_samples_leaf: int = 1) -> DataFrame:
    params = {"n_estimators": n_estimators, "max_depth": max_depth, "min_samples_leaf": min_samples_leaf}
    return _train_and_score(spark, data_dir, "random_forest", params)


def boosted_trees(spark: SparkSession, data_dir: str, n_estimators: int = 100, learning_rate: float = 0.1,
                  max_depth: int = 5, subsample: float = 1.0) -> DataFrame:
    params = {"n_estimators": n_estimators, "learning_rate": learning_rate, "max_depth": max_depth, "subsample": subsample}
    return _train_and_score(spark, data_dir, "boosted_trees", params)


def grid_search(spark: SparkSession, data_dir: str, family: str = "logistic_regression", grid: dict | None = None,
                metric: str = "roc_auc") -> DataFrame:
    """Every grid point over 5 stratified folds of the training rows; refits the best on all of them.

    The refitted model is saved with its validation accuracy, precision,
    recall, F1 and ROC-AUC.
    """
    grid = grid or TR.DEFAULT_GRIDS[family]
    candidates = [(family, p) for p in TR.grid_points(grid)]
    parts = split_customers(spark, data_dir)
    train = parts.where(F.col("split") == "train")
    folded = training_folds(train)
    scored = TR.cv_scores(folded, candidates, PR.LABEL, NUMERIC, TEXT, SEED)
    table = reused(TR.grid_table(TR.fold_metrics(scored), candidates, metric))
    best = candidates[TR.best_candidates(table)[family][0]][1]
    model, names = TR.fit_model(train, family, best, PR.LABEL, NUMERIC, TEXT, SEED)
    path = save_model(spark, model, names, f"grid_{family}")
    val = TR.score(model, parts.where(F.col("split") == "validation"), [PR.LABEL])
    val_metrics(val).write.mode("overwrite").json(f"{path}/validation_metrics")
    return table.select("params", "mean_test", "std_test", "mean_train", "rank")


def val_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC-AUC of a scored table (label, probability)."""
    s = scored.select(F.lit(0).alias("g"), F.col(PR.LABEL).alias("label"), F.col("probability").alias("score"))
    pred = s.withColumn("prediction", (F.col("score") >= threshold).cast("int"))
    cm = ev.with_binary_metrics(ev.confusion_counts(pred, ["g"]))
    auc = ev.roc_auc(ev.score_steps(s, ["g"]), ["g"])
    return cm.join(auc, "g").select("accuracy", "precision", "recall", "f1", "roc_auc")


def cross_val_scores(spark: SparkSession, data_dir: str, family: str = "logistic_regression",
                     params: dict | None = None) -> DataFrame:
    """Held-out accuracy per fold at threshold 0.5, with mean and population deviation."""
    params = params or {"C": 1.0, "penalty": "l2"}
    parts = split_customers(spark, data_dir)
    folded = training_folds(parts.where(F.col("split") == "train"))
    scored = TR.cv_scores(folded, [(family, params)], PR.LABEL, NUMERIC, TEXT, SEED, with_train=False)
    right = (F.col("score") >= 0.5).cast("int") == F.col("label")
    folds = scored.groupBy("cand", "fold").agg(F.count(F.lit(1)).alias("rows"), F.avg(right.cast("double")).alias("accuracy"))
    w = Window.partitionBy("cand")
    return folds.select(
        F.col("fold").cast("int"), "rows", "accuracy", F.avg("accuracy").over(w).alias("mean_accuracy"), F.stddev_pop("accuracy").over(w).alias("std_accuracy"),
    )


LEARNING_FRACTIONS = [0.1, 0.325, 0.55, 0.775, 1.0]


def learning_curve(spark: SparkSession, data_dir: str, family: str = "logistic_regression", params: dict | None = None,
                   fractions=LEARNING_FRACTIONS) -> DataFrame:
    """Train and held-out accuracy on nested seeded prefixes of each fold's training part."""
    params = params or {"C": 1.0, "penalty": "l2"}
    parts = split_customers(spark, data_dir)
    folded = training_folds(parts.where(F.col("split") == "train"))

    def one_fold(fold: int) -> list[tuple]:
        pos = reused(one_row_per_position(folded.where(F.col("fold") != fold).drop("fold"), SEED + 1))
        held, n, out = folded.where(F.col("fold") == fold), pos.count(), []
        for fraction in fractions:
            size = max(math.ceil(fraction * n), 1)
            prefix = pos.where(F.col("position") < size).drop("position")
            model, _ = TR.fit_model(prefix, family, params, PR.LABEL, NUMERIC, TEXT, SEED)
            accuracy = [_accuracy(TR.score(model, part, [PR.LABEL])) for part in (prefix, held)]
            out.append((float(fraction), float(size), *accuracy))
        return out

    folds = sorted(r[0] for r in folded.select("fold").distinct().collect())
    rows = [r for found in TR.in_parallel(folded, one_fold, folds) for r in found]
    df = spark.createDataFrame(rows, "fraction double, train_rows double, train_accuracy double, test_accuracy double")
    return df.groupBy("fraction").agg(*[F.avg(c).alias(c) for c in ("train_rows", "train_accuracy", "test_accuracy")])


def _accuracy(scored: DataFrame) -> float:
    r = scored.agg(F.avg(((F.col("probability") >= 0.5).cast("int") == F.col(PR.LABEL)).cast("double"))).first()
    return float(r[0]) if r[0] is not None else 0.0


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a new session, and score every row with both models.

    Rows are scored once per distinct row (identical rows get identical
    scores) and expanded back to their multiplicity.
    """
    from churnscope.functions.order import distinct_with_multiplicity, repeat_rows, seeded_key

    df = tables.customers(spark, data_dir)
    model, names = TR.fit_model(df, "logistic_regression", {"C": 1.0}, PR.LABEL, NUMERIC, TEXT, SEED)
    path = save_model(spark, model, names, "roundtrip")
    loaded, loaded_names = load_model(spark.newSession(), path)
    dist = reused(distinct_with_multiplicity(df).withColumn("_key", seeded_key(df.columns, 0)))
    before = TR.score(model, dist, ["_key", PR.ID, "_mult"]).withColumnRenamed("probability", "score_before")
    after = TR.score(loaded, dist, ["_key", PR.ID]).withColumnRenamed("probability", "score_after")
    both = before.join(after, ["_key", PR.ID])
    out = repeat_rows(both, "_mult").select(PR.ID, "score_before", "score_after")
    return out.withColumn("same_features", F.lit(loaded_names == names))


def sigmoid_calibration(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Platt-scale a run's test scores with calibrators fitted on its out-of-fold rows, one per fold."""
    scores = ev.distinct_scores(tables.model_scores(spark, data_dir))
    if run_id is None:
        r = scores.where(F.col("fold").isNotNull()).select("run_id").distinct().orderBy("run_id").first()
        if r is None:
            raise ValueError("no run carries fold values")
        run_id = r[0]
    run = reused(scores.where(F.col("run_id") == run_id))
    oof = run.where(F.col("fold").isNotNull())
    folds = sorted(x[0] for x in oof.select("fold").distinct().collect())
    calibrators = [TR.platt_fit(oof.where(F.col("fold") != f)) for f in folds]
    path = new_output_dir(spark, f"calibrators/{run_id}")
    spark.createDataFrame([(f, a, b) for f, (a, b) in zip(folds, calibrators)], "fold int, a double, b double").coalesce(1).write.mode(
        "overwrite"
    ).json(path)
    test = run.where(F.col("split") == "test")
    return test.select("customer_id", "label", "score", TR.platt_average("score", calibrators).alias("calibrated"))


def permutation_importance(spark: SparkSession, data_dir: str, family: str = "logistic_regression", params: dict | None = None,
                           repeats: int = 5) -> DataFrame:
    """Accuracy lost on held-out rows when one input column is shuffled: mean and deviation over seeded repeats.

    The test rows stand in a seeded order; in each repeat, a row takes the
    column's value from the row a seeded distance further on, in a circle. One
    join per repeat serves all columns, and one aggregate gives all accuracies.
    """
    parts = split_customers(spark, data_dir)
    model, _ = TR.fit_model(parts.where("split = 'train'"), family, params or {}, PR.LABEL, NUMERIC, TEXT, SEED)
    test = reused(one_row_per_position(parts.where("split = 'test'").drop("split"), SEED))
    n = test.count()
    distances = [(r, 1 + random.Random(SEED + r).randrange(max(n - 1, 1))) for r in range(repeats)]
    inputs = [*NUMERIC, *TEXT]
    shifts = F.array(*[F.struct(F.lit(r).alias("repeat"), F.lit(d).alias("distance")) for r, d in distances])
    repeated = test.select("*", F.inline(shifts))
    donors = test.select(F.col("position").alias("donor"), F.struct(*inputs).alias("other"))
    pairs = repeated.withColumn("donor", (F.col("position") + F.col("distance")) % n).join(donors, "donor")
    changed = pairs.withColumn("shuffled", F.explode(F.array(*[F.lit(c) for c in inputs]))).withColumns(
        {c: F.when(F.col("shuffled") == c, F.col("other").getField(c)).otherwise(F.col(c)) for c in inputs}
    )
    whole = _accuracy(TR.score(model, test, [PR.LABEL]))
    right = ((F.col("probability") >= 0.5).cast("int") == F.col(PR.LABEL)).cast("double")
    lost = TR.score(model, changed, ["shuffled", "repeat", PR.LABEL]).groupBy("shuffled", "repeat").agg((whole - F.avg(right)).alias("lost"))
    return lost.groupBy(F.col("shuffled").alias("feature")).agg(
        F.avg("lost").alias("mean_accuracy_lost"), F.stddev_pop("lost").alias("std_accuracy_lost")
    )


def selection_stability(spark: SparkSession, data_dir: str, k: int = 50, family: str = "logistic_regression",
                        params: dict | None = None, stable_share: float = 0.7) -> DataFrame:
    """On how many of five folds each feature is among the k most important ones of a model fitted without the fold."""
    folded = training_folds(split_customers(spark, data_dir).where("split = 'train'"))

    def one_fold(fold: int) -> list[tuple]:
        model, names = TR.fit_model(folded.where(F.col("fold") != fold), family, params or {}, PR.LABEL, NUMERIC, TEXT, SEED)
        return [(fold, name, value) for name, value in TR.feature_importances(model, names)]

    rows = [r for found in TR.in_parallel(folded, one_fold, range(5)) for r in found]
    found = spark.createDataFrame(rows, "fold int, feature string, importance double")
    place = F.row_number().over(Window.partitionBy("fold").orderBy(F.col("importance").desc(), "feature"))
    counts = found.withColumn("place", place).groupBy("feature").agg(F.count_if(F.col("place") <= k).cast("int").alias("folds_selected"))
    share = F.col("folds_selected") / 5
    return counts.select("feature", "folds_selected", share.alias("share"), (share >= stable_share).alias("stable"))
