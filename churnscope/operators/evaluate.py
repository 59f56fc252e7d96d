"""Exact evaluation metrics over scored rows, grouped by any key columns.

Input is a table with an integer ``label`` (1 = churned) and a probability
``score``. Everything is an aggregate over the scored rows: threshold
metrics come from four conditional counts; ranking metrics come from one
table of (group, distinct score, positives, negatives) with exact
cumulative counts from ``ordered_prefix``, so no group is ever sorted in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.prefix import ordered_prefix, reused

GROUP = ("run_id", "split")
LOG_LOSS_EPS = 2.220446049250313e-16  # machine epsilon of float64
CALIBRATION_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]  # inner edges of ten equal bins
COST_THRESHOLDS = [0.3, 0.4, 0.5, 0.6, 0.7]  # business cost sweep
MISS_COST = 100  # cost of a missed churner
ALARM_COST = 10  # cost of a false alarm


def div0(a: Column, b: Column) -> Column:
    """a / b as double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def divnull(a: Column, b: Column) -> Column:
    """a / b as double, NULL when b is 0."""
    return F.try_divide(a.cast("double"), b.cast("double"))


# ---------------------------------------------------------------- inputs


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Scored rows with a score, each delivered copy once."""
    cols = ["run_id", "customer_id", "split", "fold", "label", "score"]
    return scores.select(*cols).where(F.col("score").isNotNull()).distinct()


def apply_threshold(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Predicted class per scored row: 1 when the score reaches the run's threshold."""
    thresholds = runs.select("run_id", "threshold")
    out = scored.join(thresholds, "run_id", "inner")
    return out.withColumn("prediction", (F.col("score") >= F.col("threshold")).cast("int"))


# ---------------------------------------------------------------- threshold metrics


def confusion_counts(pred: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """tp, fp, fn, tn per group; empty cells are 0."""
    lab, prd = F.col("label"), F.col("prediction")

    def cnt(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return pred.groupBy(*keys).agg(
        cnt((lab == 1) & (prd == 1)).alias("tp"),
        cnt((lab == 0) & (prd == 1)).alias("fp"),
        cnt((lab == 1) & (prd == 0)).alias("fn"),
        cnt((lab == 0) & (prd == 0)).alias("tn"),
    )


def with_binary_metrics(cm: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = div0(tp, tp + fp)
    recall = div0(tp, tp + fn)
    return (
        cm.withColumn("accuracy", div0(tp + tn, tp + fp + fn + tn))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def mcc_expr() -> Column:
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return F.when(den == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / den)


def kappa_expr() -> Column:
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    observed = F.try_divide(tp + tn, n)
    chance = F.try_divide((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    return F.when(chance != 1.0, (observed - chance) / (F.lit(1.0) - chance))


def classification_report(cm: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = div0(tp, tp + fp), div0(tp, tp + fn)
    p0, r0 = div0(tn, tn + fn), div0(tn, tn + fp)
    base = cm.select(
        *keys,
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"),
    )

    def f1(p: Column, r: Column) -> Column:
        return div0(2 * p * r, p + r)

    base = base.withColumn("f1_1", f1(F.col("p1"), F.col("r1"))).withColumn("f1_0", f1(F.col("p0"), F.col("r0")))
    total = F.col("s0") + F.col("s1")

    def wavg(c0: str, c1: str) -> Column:
        return div0(F.col(c0) * F.col("s0") + F.col(c1) * F.col("s1"), total)

    rows = F.array(
        F.struct(F.lit("0").alias("class"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f1_0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("class"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1_1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f1_0") + F.col("f1_1")) / 2).alias("f1"),
                 total.alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), wavg("p0", "p1").alias("precision"),
                 wavg("r0", "r1").alias("recall"), wavg("f1_0", "f1_1").alias("f1"), total.alias("support")),
    )
    return base.select(*keys, F.explode(rows).alias("r")).select(*keys, "r.*")


# ---------------------------------------------------------------- ranking metrics


def score_steps(scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """One row per (group, distinct score), in descending score order.

    Columns: keys, score, pos, neg (rows at this score), tp and fp (rows
    with score >= this one), tp_above (positives strictly above), point
    (1 for the highest score), P and N (group totals).
    """
    keys = list(keys)
    per = scored.groupBy(*keys, "score").agg(
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col("label") == 0, F.lit(1))).alias("neg"),
        F.lit(1).alias("one"),
    )
    per = reused(per)
    pre = ordered_prefix(per, keys, ["score"], ["pos", "neg", "one"], descending=True, computed=True)
    totals = per.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    out = pre.join(totals, keys, "inner")
    return out.select(
        *keys, "score", "pos", "neg",
        F.col("pos_through").alias("tp"), F.col("neg_through").alias("fp"),
        F.col("pos_before").alias("tp_above"), F.col("one_through").cast("int").alias("point"),
        "P", "N",
    )


def group_totals(scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("P"),
        F.count(F.when(F.col("label") == 0, F.lit(1))).alias("N"),
    )


def roc_curve(steps: DataFrame, scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    keys = list(keys)
    origin = group_totals(scored, keys).select(
        *keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    pts = steps.select(
        *keys, "point", F.col("score").alias("threshold"),
        divnull(F.col("fp"), F.col("N")).alias("fpr"), divnull(F.col("tp"), F.col("P")).alias("tpr"),
    )
    return origin.unionByName(pts)


def roc_auc(steps: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Exact area with ties counting half: sum(neg * (tp_above + pos / 2)) / (P * N)."""
    keys = list(keys)
    agg = steps.groupBy(*keys).agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("tp_above") + F.col("pos") / 2.0)).alias("_u"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(*keys, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("roc_auc"))


def pr_curve(steps: DataFrame, scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    keys = list(keys)
    end = group_totals(scored, keys).select(
        *keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    pts = steps.select(
        *keys, "point", F.col("score").alias("threshold"),
        divnull(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        divnull(F.col("tp"), F.col("P")).alias("recall"),
    )
    return end.unionByName(pts)


def average_precision(steps: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Step sum of (recall gained at each distinct score) * precision there."""
    keys = list(keys)
    term = divnull(F.col("pos"), F.col("P")) * divnull(F.col("tp"), F.col("tp") + F.col("fp"))
    agg = steps.groupBy(*keys).agg(F.first("P").alias("P"), F.sum(term).alias("_ap"))
    return agg.select(*keys, F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"))


# ---------------------------------------------------------------- probability metrics


def brier_score(scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    err = F.pow(F.col("score") - F.col("label"), 2)
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("brier"))


def log_loss(scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    p = F.least(F.greatest(F.col("score"), F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    y = F.col("label").cast("double")
    term = y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)
    return scored.groupBy(*keys).agg((-F.avg(term)).alias("log_loss"))


def calibration_curve(scored: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Ten right-closed bins; bin = number of inner edges strictly below the score."""
    edges = F.array(*[F.lit(e) for e in CALIBRATION_EDGES])
    binned = scored.withColumn("bin", F.size(F.filter(edges, lambda e: e < F.col("score"))).cast("int"))
    return binned.groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("label") == 1).cast("double")).alias("positive_rate"),
    )


def equal_width_bins(values: DataFrame, keys: Sequence[str], value: str, bins: int) -> DataFrame:
    """Fixed-count equal-width histogram per group over the group's own range.

    Bins are [lower, upper) except the last, which includes the maximum; a
    constant group uses [v - 0.5, v + 0.5]. Empty bins are included.
    """
    keys = list(keys)
    rng = values.groupBy(*keys).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"), F.count(F.lit(1)).alias("_n"))
    rng = rng.select(
        *keys, "_n",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    small = rng

    def edge(k: Column) -> Column:
        return F.col("_lo") + (k * (F.col("_hi") - F.col("_lo"))) / bins

    tagged = values.join(small, keys, "inner")
    guess = F.least(F.greatest(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1))
    tagged = tagged.withColumn("_g", guess.cast("int"))
    fixed = (
        F.when((F.col("_g") > 0) & (F.col(value) < edge(F.col("_g"))), F.col("_g") - 1)
        .when((F.col("_g") < bins - 1) & (F.col(value) >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = tagged.withColumn("bin", fixed.cast("int")).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = small.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, keys + ["bin"], "left").fillna(0, ["count"])
    return out.select(
        *keys, "bin",
        edge(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(edge(F.col("bin") + 1)).alias("upper"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def score_distribution(scored: DataFrame, keys: Sequence[str] = GROUP, bins: int = 20) -> DataFrame:
    keys = list(keys) + ["label"]
    return equal_width_bins(scored.select(*keys, "score"), keys, "score", bins)


def threshold_cost_sweep(scored: DataFrame, keys: Sequence[str] = GROUP,
                         thresholds: Sequence[float] = COST_THRESHOLDS) -> DataFrame:
    """Confusion counts and business cost at each threshold, from per-score counts."""
    keys = list(keys)
    per = scored.groupBy(*keys, "score").agg(
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col("label") == 0, F.lit(1))).alias("neg"),
    )
    swept = per.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    hit = F.col("score") >= F.col("threshold")
    cm = swept.groupBy(*keys, "threshold").agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~hit, F.col("neg")).otherwise(0)).alias("tn"),
    )
    return cm.select(
        *keys, "threshold",
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        (MISS_COST * F.col("fn") + ALARM_COST * F.col("fp")).cast("long").alias("cost"),
    )


# ---------------------------------------------------------------- reports


def evaluation_table(pred: DataFrame, steps: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Long table (keys, metric, value) of all threshold, ranking and probability metrics.

    ``steps`` are the ``score_steps`` of the same rows.
    """
    keys = list(keys)
    cm = with_binary_metrics(confusion_counts(pred, keys)).withColumn("mcc", mcc_expr()).withColumn("kappa", kappa_expr())
    wide = (
        cm.join(roc_auc(steps, keys), keys, "left")
        .join(average_precision(steps, keys), keys, "left")
        .join(brier_score(pred, keys), keys, "left")
        .join(log_loss(pred, keys), keys, "left")
    )
    metrics = ["accuracy", "precision", "recall", "f1", "roc_auc", "average_precision", "brier", "log_loss", "mcc", "kappa"]
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return wide.select(*keys, F.explode(items).alias("m")).select(*keys, "m.metric", "m.value")


def quality_gate(pred_test: DataFrame, runs: DataFrame, min_auc: float = 0.75, min_f1: float = 0.60,
                 max_miss: float = 0.25, alert_auc: float = 0.70) -> DataFrame:
    """Promotion decision per finished run from its test rows."""
    finished = runs.where(F.col("status") == "FINISHED").select("run_id")
    cm = with_binary_metrics(confusion_counts(pred_test, ["run_id"]))
    auc = roc_auc(score_steps(pred_test, ["run_id"]), ["run_id"])
    out = finished.join(cm, "run_id", "left").join(auc.select("run_id", "roc_auc"), "run_id", "left")
    miss = div0(F.col("fn"), F.col("tp") + F.col("fn"))
    f1 = F.coalesce(F.col("f1"), F.lit(0.0))
    miss = F.coalesce(miss, F.lit(0.0))
    auc_c = F.col("roc_auc")
    passed = F.coalesce((auc_c >= min_auc) & (f1 >= min_f1) & (miss <= max_miss), F.lit(False))
    alert = F.coalesce(auc_c < alert_auc, F.lit(True))
    return out.select("run_id", "roc_auc", f1.alias("f1"), miss.alias("miss_rate"), passed.alias("passed"), alert.alias("alert"))


def leaderboard(val_scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank finished runs by validation ROC-AUC within (workflow, phase)."""
    finished = runs.where(F.col("status") == "FINISHED").select("run_id", "family", "workflow", "phase", "started_at")
    steps = score_steps(val_scored, ["run_id"])
    auc = roc_auc(steps, ["run_id"])
    out = finished.join(auc, "run_id", "left")
    w = Window.partitionBy("workflow", "phase").orderBy(
        F.col("roc_auc").desc_nulls_last(), F.col("started_at").asc(), F.col("run_id").asc()
    )
    out = out.withColumn("rank", F.row_number().over(w))
    return out.select(
        "run_id", "family", "workflow", "phase",
        F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).cast("long").alias("val_rows"),
        F.col("roc_auc").alias("val_roc_auc"),
        F.col("rank").cast("int"),
        (F.col("rank") == 1).alias("is_winner"),
    )
