"""Evaluation reports over the scores written by training runs.

All reports group ``model_scores`` by (run_id, split), use each delivered
copy of a scored row once, and drop rows whose scoring failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.prefix import reused
from churnscope.operators import evaluate as ev
from churnscope.session import new_output_dir
from churnscope.sources import tables


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.distinct_scores(tables.model_scores(spark, data_dir))


def thresholded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.apply_threshold(scored_rows(spark, data_dir), tables.model_runs(spark, data_dir))


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholded_rows(spark, data_dir).select(
        "run_id", "customer_id", "split", "label", "score", "threshold", "prediction"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(thresholded_rows(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    cm = ev.with_binary_metrics(confusion_matrix(spark, data_dir))
    return cm.select("run_id", "split", "accuracy", "precision", "recall", "f1")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(confusion_matrix(spark, data_dir))


def matthews_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(spark, data_dir).select("run_id", "split", ev.mcc_expr().alias("mcc"))


def cohen_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(spark, data_dir).select("run_id", "split", ev.kappa_expr().alias("kappa"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_rows(spark, data_dir)
    return ev.roc_curve(ev.score_steps(scored), scored)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(ev.score_steps(scored_rows(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_rows(spark, data_dir)
    return ev.pr_curve(ev.score_steps(scored), scored)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.average_precision(ev.score_steps(scored_rows(spark, data_dir)))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.brier_score(scored_rows(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.log_loss(scored_rows(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.calibration_curve(scored_rows(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_distribution(scored_rows(spark, data_dir))


def threshold_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_cost_sweep(scored_rows(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All metrics per run and split, written with the curves behind them.

    Layout under ``out_dir``: ``metrics/`` (one JSON document per run with
    its metrics by split, partitioned by run_id), ``roc_curve/``,
    ``pr_curve/`` and ``calibration_curve/`` (Parquet). Returns the long
    metric table.
    """
    out_dir = out_dir or new_output_dir(spark, "evaluation_report")
    rows = reused(thresholded_rows(spark, data_dir))
    steps = ev.score_steps(rows)
    report = reused(ev.evaluation_table(rows, steps))
    docs = report.groupBy("run_id", "split").agg(F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics"))
    docs = docs.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("split", "metrics"))).alias("splits"))
    docs.write.mode("overwrite").partitionBy("run_id").json(f"{out_dir}/metrics")
    ev.roc_curve(steps, rows).write.mode("overwrite").parquet(f"{out_dir}/roc_curve")
    ev.pr_curve(steps, rows).write.mode("overwrite").parquet(f"{out_dir}/pr_curve")
    ev.calibration_curve(rows).write.mode("overwrite").parquet(f"{out_dir}/calibration_curve")
    return report


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = thresholded_rows(spark, data_dir).where(F.col("split") == "test")
    return ev.quality_gate(pred, tables.model_runs(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    val = scored_rows(spark, data_dir).where(F.col("split") == "validation")
    return ev.leaderboard(val, tables.model_runs(spark, data_dir))



# ---------------------------------------------------------------- cross-check SQL
# Independent statements of the evaluation reports, for checking the Spark
# plans against another engine over the same tables (views named as tables).

_SCORED = (
    "WITH s AS (SELECT DISTINCT run_id, customer_id, split, fold, label, score "
    "FROM model_scores WHERE score IS NOT NULL), "
    "t AS (SELECT s.*, r.threshold, CAST(s.score >= r.threshold AS INTEGER) AS prediction "
    "FROM s JOIN model_runs r USING (run_id)), "
    "cm AS (SELECT run_id, split, "
    "count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, "
    "count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, "
    "count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM t GROUP BY run_id, split) "
)

APPLY_THRESHOLD_SQL = _SCORED + "SELECT run_id, customer_id, split, label, score, threshold, prediction FROM t"

CONFUSION_MATRIX_SQL = _SCORED + "SELECT run_id, split, tp, fp, fn, tn FROM cm"

BINARY_METRICS_SQL = _SCORED + """
SELECT run_id, split,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM cm"""

MATTHEWS_CORR_SQL = _SCORED + """
SELECT run_id, split,
  CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
       ELSE (tp * tn - fp * fn) / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
FROM cm"""

COHEN_KAPPA_SQL = _SCORED + """,
k AS (SELECT run_id, split, (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS po,
  ((tp + fp)::DOUBLE * (tp + fn) + (fn + tn)::DOUBLE * (fp + tn)) / ((tp + fp + fn + tn)::DOUBLE ^ 2) AS pe FROM cm)
SELECT run_id, split, CASE WHEN pe = 1 THEN NULL ELSE (po - pe) / (1 - pe) END AS kappa FROM k"""

ROC_AUC_SQL = _SCORED + """,
pn AS (SELECT run_id, split, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N
       FROM s GROUP BY run_id, split),
u AS (SELECT a.run_id, a.split,
        sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS u
      FROM s a JOIN s b ON a.run_id = b.run_id AND a.split = b.split AND a.label = 1 AND b.label = 0
      GROUP BY a.run_id, a.split)
SELECT pn.run_id, pn.split, pn.P AS positives, pn.N AS negatives,
  CASE WHEN pn.P > 0 AND pn.N > 0 THEN coalesce(u.u, 0) / (pn.P * pn.N) END AS roc_auc
FROM pn LEFT JOIN u USING (run_id, split)"""

_STEPS = _SCORED + """,
g AS (SELECT run_id, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY run_id, split, score),
st AS (SELECT g.*,
  sum(pos) OVER (PARTITION BY run_id, split ORDER BY score DESC) AS tp,
  sum(neg) OVER (PARTITION BY run_id, split ORDER BY score DESC) AS fp,
  row_number() OVER (PARTITION BY run_id, split ORDER BY score DESC) AS point,
  sum(pos) OVER (PARTITION BY run_id, split) AS P,
  sum(neg) OVER (PARTITION BY run_id, split) AS N FROM g)
"""

ROC_CURVE_SQL = _STEPS + """
SELECT run_id, split, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM st GROUP BY run_id, split
UNION ALL
SELECT run_id, split, point::INTEGER, score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END FROM st"""

PR_CURVE_SQL = _STEPS + """
SELECT run_id, split, 0 AS point, NULL::DOUBLE AS threshold, 1.0 AS precision, 0.0 AS recall FROM st GROUP BY run_id, split
UNION ALL
SELECT run_id, split, point::INTEGER, score, tp / (tp + fp), CASE WHEN P > 0 THEN tp / P END FROM st"""

AVERAGE_PRECISION_SQL = _STEPS + """
SELECT run_id, split, CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS average_precision
FROM st GROUP BY run_id, split"""

BRIER_SCORE_SQL = _SCORED + """
SELECT run_id, split, count(*) AS rows, avg((score - label) ^ 2) AS brier FROM s GROUP BY run_id, split"""

LOG_LOSS_SQL = _SCORED + """,
c AS (SELECT run_id, split, label, least(greatest(score, 2.220446049250313e-16), 1 - 2.220446049250313e-16) AS p FROM s)
SELECT run_id, split, -avg(label * ln(p) + (1 - label) * ln(1 - p)) AS log_loss FROM c GROUP BY run_id, split"""

CALIBRATION_CURVE_SQL = _SCORED + """,
b AS (SELECT *, ((score > 0.1)::INT + (score > 0.2)::INT + (score > 0.3)::INT + (score > 0.4)::INT + (score > 0.5)::INT
  + (score > 0.6)::INT + (score > 0.7)::INT + (score > 0.8)::INT + (score > 0.9)::INT) AS bin FROM s)
SELECT run_id, split, bin::INTEGER AS bin, count(*) AS rows, avg(score) AS mean_score,
  avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate FROM b GROUP BY run_id, split, bin"""

THRESHOLD_COST_SWEEP_SQL = _SCORED + """,
th AS (SELECT unnest([0.3, 0.4, 0.5, 0.6, 0.7]) AS threshold),
c AS (SELECT run_id, split, th.threshold,
  count(*) FILTER (WHERE label = 1 AND score >= th.threshold) AS tp,
  count(*) FILTER (WHERE label = 0 AND score >= th.threshold) AS fp,
  count(*) FILTER (WHERE label = 1 AND score < th.threshold) AS fn,
  count(*) FILTER (WHERE label = 0 AND score < th.threshold) AS tn
  FROM s, th GROUP BY run_id, split, th.threshold)
SELECT run_id, split, threshold::DOUBLE AS threshold, tp, fp, fn, tn, 100 * fn + 10 * fp AS cost FROM c"""

MODEL_LEADERBOARD_SQL = """
WITH s AS (SELECT DISTINCT run_id, customer_id, split, fold, label, score FROM model_scores
           WHERE score IS NOT NULL AND split = 'validation'),
pn AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N
       FROM s GROUP BY run_id),
u AS (SELECT a.run_id, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS u
      FROM s a JOIN s b ON a.run_id = b.run_id AND a.label = 1 AND b.label = 0 GROUP BY a.run_id),
r AS (SELECT m.run_id, m.family, m.workflow, m.phase, m.started_at, coalesce(pn.P + pn.N, 0) AS val_rows,
        CASE WHEN pn.P > 0 AND pn.N > 0 THEN coalesce(u.u, 0) / (pn.P * pn.N) END AS val_roc_auc
      FROM model_runs m LEFT JOIN pn USING (run_id) LEFT JOIN u USING (run_id) WHERE m.status = 'FINISHED')
SELECT run_id, family, workflow, phase, val_rows, val_roc_auc,
  row_number() OVER (PARTITION BY workflow, phase ORDER BY val_roc_auc DESC NULLS LAST, started_at, run_id)::INTEGER AS rank,
  row_number() OVER (PARTITION BY workflow, phase ORDER BY val_roc_auc DESC NULLS LAST, started_at, run_id) = 1 AS is_winner
FROM r"""
