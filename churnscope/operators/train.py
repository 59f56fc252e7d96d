"""Training, tuning and calibrating binary classifiers with MLlib.

Every fit is a distributed MLlib job. Preprocessing is part of the fitted
``PipelineModel`` (fill values, levels, scales learned on the training rows
only), so one saved model scores batches and streams alike. Class balance
uses a weight column: n / (2 * n_class) per row.

Cross-validation scores all held-out folds of a candidate and computes the
metrics for every (candidate, fold) in one grouped aggregate with the exact
evaluation operators.
"""

from __future__ import annotations

import importlib
import itertools
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import q
from churnscope.functions.prefix import reused
from churnscope.operators import evaluate as ev
from churnscope.operators.clean import Imputer, OneHotEncoder, PolynomialExpander, RobustScaler, TextImputer
from churnscope.operators.stages import StateModel

FEATURES_COL = "features"
WEIGHT_COL = "class_weight"
ROWS_PER_PARTITION = 200_000
PARALLEL_FITS = 5  # Spark jobs of that many fits run side by side

FAMILIES = ("logistic_regression", "decision_tree", "random_forest", "boosted_trees")

# Grids for a quick search; any non-empty product of parameter lists is accepted.
DEFAULT_GRIDS = {
    "logistic_regression": {"C": [0.1, 1.0], "penalty": ["l2"]},
    "decision_tree": {"max_depth": [3, 5]},
    "random_forest": {"n_estimators": [50], "max_depth": [8], "min_samples_leaf": [1]},
    "boosted_trees": {"n_estimators": [30], "learning_rate": [0.1], "max_depth": [3], "subsample": [1.0]},
}


# ---------------------------------------------------------------- preprocessing


@dataclass
class Prepared:
    """A fitted preprocessing model and the ordered names of its output features."""

    model: PipelineModel
    feature_names: list[str]


def fit_preprocessing(train: DataFrame, numeric: Sequence[str], text: Sequence[str], numeric_fill: str = "median",
                      robust: bool = False, degree: int = 1, drop_first: bool = True,
                      keep: Collection[str] | None = None) -> Prepared:
    """Fit fill values, optional robust scaling and degree expansion, and one-hot levels on ``train``.

    ``keep`` names the encoded features to use; all of them unless given.
    """
    stages = [Imputer(numeric, strategy=numeric_fill), TextImputer(text)]
    if robust:
        stages.append(RobustScaler(numeric))
    if degree >= 2:
        stages.append(PolynomialExpander(numeric, degree=degree))
    stages.append(OneHotEncoder(text, drop_first=drop_first))
    fitted = Pipeline(stages=stages).fit(train)
    out_cols = fitted.transform(train.limit(0)).columns
    dummies = {name for levels in fitted.stages[-1].get_state().values() for _, name in levels}
    numeric_out = set(_expected(numeric, degree))
    names = [c for c in out_cols if (c in numeric_out or c in dummies) and (keep is None or c in keep)]
    assembler = VectorAssembler(inputCols=names, outputCol=FEATURES_COL, handleInvalid="keep")
    return Prepared(PipelineModel(stages=list(fitted.stages) + [assembler]), names)


def _expected(numeric: Sequence[str], degree: int) -> list[str]:
    out = list(numeric)
    if degree >= 2:
        for i, a in enumerate(numeric):
            for b in numeric[i:]:
                out.append(f"{a} {b}" if a != b else f"{a}^2")
    return out


def typed_preprocessor(numeric: Sequence[str], text: Sequence[str], degree: int = 1) -> Pipeline:
    """Numeric: mean fill, robust scaling, degree expansion. Text: mode fill, full one-hot."""
    stages = [Imputer(numeric, strategy="mean"), RobustScaler(numeric)]
    if degree >= 2:
        stages.append(PolynomialExpander(numeric, degree=degree))
    stages += [TextImputer(text), OneHotEncoder(text, drop_first=False)]
    return Pipeline(stages=stages)


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Attach n / (2 * n_class) as the class weight column."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n, k = sum(counts.values()), max(len(counts), 1)
    expr = None
    for cls, cnt in counts.items():
        w = F.lit(n / (k * cnt))
        expr = F.when(F.col(label) == cls, w) if expr is None else expr.when(F.col(label) == cls, w)
    return df.withColumn(WEIGHT_COL, expr.otherwise(F.lit(1.0)) if expr is not None else F.lit(1.0))


# ---------------------------------------------------------------- estimators


def make_classifier(family: str, params: dict, label: str, seed: int = 42, n_rows: float = 1.0):
    """An MLlib classifier for a family and a parameter dict in the shipped naming."""
    common = dict(featuresCol=FEATURES_COL, labelCol=label, weightCol=WEIGHT_COL)
    if family == "logistic_regression":
        c = float(params.get("C", 1.0))
        l1 = params.get("penalty", "l2") == "l1"
        return LogisticRegression(
            regParam=1.0 / (c * max(n_rows, 1.0)), elasticNetParam=1.0 if l1 else 0.0,
            maxIter=int(params.get("max_iter", 100)), standardization=True, **common,
        )
    if family == "decision_tree":
        return DecisionTreeClassifier(maxDepth=int(params.get("max_depth", 5)), seed=seed, **common)
    if family == "random_forest":
        depth = params.get("max_depth")
        return RandomForestClassifier(
            numTrees=int(params.get("n_estimators", 100)), maxDepth=int(depth) if depth else 10,
            minInstancesPerNode=int(params.get("min_samples_leaf", 1)), featureSubsetStrategy="sqrt", seed=seed, **common,
        )
    if family == "boosted_trees":
        return GBTClassifier(
            maxIter=int(params.get("n_estimators", 100)), stepSize=float(params.get("learning_rate", 0.1)),
            maxDepth=int(params.get("max_depth", 5)), subsamplingRate=float(params.get("subsample", 1.0)),
            seed=seed, **common,
        )
    raise ValueError(f"unknown model family {family!r}")


def classifier_by_path(class_path: str, params: dict, label: str, seed: int = 42):
    """Any ``pyspark.ml`` classifier by the path of its class, with parameters under their own names."""
    module, _, name = class_path.rpartition(".")
    found = getattr(importlib.import_module(module), name)(**params)
    for param, value in (("featuresCol", FEATURES_COL), ("labelCol", label), ("weightCol", WEIGHT_COL), ("seed", seed)):
        if found.hasParam(param) and param not in params:
            found.set(found.getParam(param), value)
    return found


def fit_with_early_stop(rows: DataFrame, held_out: DataFrame, params: dict, label: str, seed: int = 42) -> GBTClassificationModel:
    """Boosted trees that add rounds only as long as the loss on the held-out rows falls; ``n_estimators`` is the most."""
    both = rows.withColumn("held_out", F.lit(False)).unionByName(held_out.withColumn("held_out", F.lit(True)))
    trainer = make_classifier("boosted_trees", params, label, seed)
    return trainer.setValidationIndicatorCol("held_out").setParams(validationTol=0.0).fit(both)


def positive_probability(scored: DataFrame, out: str = "probability_1") -> DataFrame:
    """Classifiers without probabilities have their raw score squeezed into 0 to 1."""
    if "probability" not in scored.columns:
        return scored.withColumn(out, 1 / (1 + F.exp(-vector_to_array(F.col("rawPrediction"))[1])))
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1])


def in_fixed_order(rows: DataFrame, n_rows: int) -> DataFrame:
    """The rows in partitions and an order that only their content decides.

    Seeded sampling in the tree trainers goes by partition and position, so
    without this the same seed could give different models.
    """
    cols = [q(c) for c in rows.columns]
    return rows.repartition(n_rows // ROWS_PER_PARTITION + 1, F.xxhash64(*cols)).sortWithinPartitions(*cols)


def training_features(train: DataFrame, label: str, numeric, text, prep_kwargs: dict | None = None) -> tuple[Prepared, DataFrame, int]:
    """Fit preprocessing on ``train``; also return the weighted feature rows for classifiers, and their number.

    The rows are computed once, however many classifiers and passes read them.
    """
    prep = fit_preprocessing(train, numeric, text, **(prep_kwargs or {}))
    n_rows = train.count()
    rows = prep.model.transform(in_fixed_order(balanced_weights(train, label), n_rows))
    return prep, reused(rows.select(q(label), WEIGHT_COL, FEATURES_COL)), n_rows


def fit_model(train: DataFrame, family: str, params: dict, label: str, numeric, text, seed: int = 42,
              prep_kwargs: dict | None = None) -> tuple[PipelineModel, list[str]]:
    """Fit preprocessing and a class-balanced classifier on ``train``; return the model and its feature names."""
    prep, rows, n_rows = training_features(train, label, numeric, text, prep_kwargs)
    model = make_classifier(family, params, label, seed, n_rows=float(n_rows)).fit(rows)
    return PipelineModel(stages=list(prep.model.stages) + [model]), prep.feature_names


def in_parallel(df: DataFrame, work: Callable, items: Sequence) -> list:
    """``work`` on every item, each running its own Spark jobs; small fits leave most executors idle otherwise."""
    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(inheritable_thread_target(df.sparkSession)(work), items, chunksize=1)


@dataclass
class Outcome:
    """What became of one of several independent pieces of work: its result, or why it failed."""

    result: object = None
    error: str | None = None


def attempted(df: DataFrame, work: Callable, items: Sequence) -> list[Outcome]:
    """Like ``in_parallel``, but an item that fails ends alone: its remaining Spark jobs are cancelled, the others go on."""
    context = df.sparkSession.sparkContext

    def attempt(item) -> Outcome:
        tag = f"attempt-{uuid.uuid4().hex}"
        context.addJobTag(tag)
        try:
            return Outcome(work(item))
        except Exception as e:  # whatever a user's class may raise
            context.cancelJobsWithTag(tag)
            return Outcome(error=next(iter(str(e).strip().splitlines()), "") or type(e).__name__)
        finally:
            context.removeJobTag(tag)

    return in_parallel(df, attempt, items)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Positive-class probability for every row, with the ``keep`` columns."""
    scored = positive_probability(model.transform(df))
    return scored.select(*keep, F.col("probability_1").alias("probability"))


# ---------------------------------------------------------------- grids and cross-validation


def grid_points(grid: dict) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


def read_params(text: str) -> dict:
    return json.loads(text)


def cv_scores(folded: DataFrame, candidates: Sequence[tuple[str, dict]], label: str, numeric, text,
              seed: int = 42, prep_kwargs: dict | None = None, with_train: bool = True) -> DataFrame:
    """Score every candidate (family, parameters) on every held-out fold and, optionally, on its own training folds.

    Preprocessing is fitted once per fold and shared by the candidates.
    Returns rows (cand, fold, part, label, score) with part 'test' or 'train'.
    """
    folded = reused(folded)

    def one_fold(fold: int) -> DataFrame:
        prep, rows, n_rows = training_features(folded.where(F.col("fold") != fold), label, numeric, text, prep_kwargs)
        held = reused(prep.model.transform(folded.where(F.col("fold") == fold)).select(q(label), FEATURES_COL))
        parts = {"test": held, "train": rows} if with_train else {"test": held}
        out = []
        for i, (family, params) in enumerate(candidates):
            model = make_classifier(family, params, label, seed, n_rows=float(n_rows)).fit(rows)
            for part, features in parts.items():
                out.append(positive_probability(model.transform(features)).select(
                    F.lit(i).alias("cand"), F.lit(fold).alias("fold"), F.lit(part).alias("part"),
                    q(label).alias("label"), F.col("probability_1").alias("score"),
                ))
        return reused(reduce(DataFrame.unionByName, out))

    folds = sorted(r[0] for r in folded.select("fold").distinct().collect())
    return reduce(DataFrame.unionByName, in_parallel(folded, one_fold, folds))


def fold_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """ROC-AUC, F1 and accuracy per (cand, fold, part)."""
    keys = ["cand", "fold", "part"]
    pred = scored.withColumn("prediction", (F.col("score") >= threshold).cast("int"))
    cm = ev.with_binary_metrics(ev.confusion_counts(pred, keys))
    auc = ev.roc_auc(ev.score_steps(scored, keys), keys)
    return cm.join(auc, keys, "left").select(*keys, "roc_auc", "f1", "accuracy", "precision", "recall", "tp", "fp", "fn", "tn")


def grid_table(metrics: DataFrame, candidates: Sequence[tuple[str, dict]], metric: str = "roc_auc") -> DataFrame:
    """One row per candidate: mean and population std over folds, mean train score, rank within its family."""
    names = metrics.sparkSession.createDataFrame(
        [(i, family, params_json(p)) for i, (family, p) in enumerate(candidates)], "cand int, family string, params string"
    )
    test = metrics.where(F.col("part") == "test").groupBy("cand").agg(
        F.avg(metric).alias("mean_test"), F.stddev_pop(metric).alias("std_test")
    )
    train = metrics.where(F.col("part") == "train").groupBy("cand").agg(F.avg(metric).alias("mean_train"))
    out = names.join(test, "cand", "left").join(train, "cand", "left")
    w = Window.partitionBy("family").orderBy(F.col("mean_test").desc_nulls_last())
    return out.withColumn("rank", F.rank().over(w).cast("int"))


def best_candidates(table: DataFrame) -> dict[str, tuple[int, float]]:
    """Per family, the best candidate (the earliest in the grid on ties) and its mean score."""
    out: dict[str, tuple[int, float]] = {}
    for r in table.where("rank = 1").orderBy("cand").collect():
        out.setdefault(r["family"], (r["cand"], r["mean_test"]))
    return out


def platt_fit(scored: DataFrame, label: str = "label", score_col: str = "score") -> tuple[float, float]:
    """Platt's sigmoid fit q = 1 / (1 + exp(a * s + b)) with his smoothed targets.

    Each row becomes two weighted rows (target 1 with weight t, target 0 with
    weight 1 - t) so MLlib's unregularised logistic regression maximises the
    soft-target likelihood.
    """
    counts = {r[0]: r[1] for r in scored.groupBy(label).count().collect()}
    p, n = counts.get(1, 0), counts.get(0, 0)
    t_pos, t_neg = (p + 1.0) / (p + 2.0), 1.0 / (n + 2.0)
    t = F.when(F.col(label) == 1, F.lit(t_pos)).otherwise(F.lit(t_neg))
    base = scored.select(F.col(score_col).cast("double").alias("s"), t.alias("t"))
    rows = base.select("s", F.lit(1.0).alias("y"), F.col("t").alias("w")).unionByName(
        base.select("s", F.lit(0.0).alias("y"), (F.lit(1.0) - F.col("t")).alias("w"))
    )
    feats = VectorAssembler(inputCols=["s"], outputCol="f").transform(rows)
    lr = LogisticRegression(featuresCol="f", labelCol="y", weightCol="w", regParam=0.0, standardization=False,
                            maxIter=200, tol=1e-12)
    m = lr.fit(feats)
    return -float(m.coefficients[0]), -float(m.intercept)


def platt_average(score_col: str, calibrators: Sequence[tuple[float, float]]) -> F.Column:
    """Mean over calibrators of 1 / (1 + exp(a * s + b))."""
    s = F.col(score_col)
    terms = [F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * s + F.lit(b))) for a, b in calibrators]
    return sum(terms[1:], terms[0]) / F.lit(float(len(terms)))


class AveragedCalibration(StateModel):
    """The last stage of a calibrated model: the mean output of the calibrators of all folds, and the decision at a threshold.

    Adds ``calibrated`` and ``decision`` to the output of a classifier.
    """

    @classmethod
    def of(cls, calibrators: Sequence[tuple[float, float]], threshold: float) -> AveragedCalibration:
        stage = cls()
        stage._set(spec="{}", state=json.dumps({"calibrators": [list(c) for c in calibrators], "threshold": threshold}))
        return stage

    def apply(self, df, spec, state):
        mean = platt_average("_raw", state["calibrators"])
        scored = positive_probability(df, "_raw").withColumn("calibrated", mean).drop("_raw")
        return scored.withColumn("decision", (F.col("calibrated") >= state["threshold"]).cast("int"))


def feature_importances(model: PipelineModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """Tree importances, else absolute coefficients, else zeros; in feature order."""
    clf = model.stages[-1]
    if hasattr(clf, "featureImportances"):
        vals = clf.featureImportances.toArray().tolist()
    elif hasattr(clf, "coefficients"):
        vals = [abs(v) for v in clf.coefficients.toArray().tolist()]
    else:
        vals = [0.0] * len(names)
    return list(zip(names, vals))

