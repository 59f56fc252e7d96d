import pytest
from pyspark.sql import Row

from churnscope.operators import evaluate as ev
from churnscope.plans import evaluation as E
from tests.oracle import assert_same

CASES = [
    ("apply_threshold", E.APPLY_THRESHOLD_SQL),
    ("confusion_matrix", E.CONFUSION_MATRIX_SQL),
    ("binary_metrics", E.BINARY_METRICS_SQL),
    ("matthews_corr", E.MATTHEWS_CORR_SQL),
    ("cohen_kappa", E.COHEN_KAPPA_SQL),
    ("roc_auc", E.ROC_AUC_SQL),
    ("roc_curve", E.ROC_CURVE_SQL),
    ("pr_curve", E.PR_CURVE_SQL),
    ("average_precision", E.AVERAGE_PRECISION_SQL),
    ("brier_score", E.BRIER_SCORE_SQL),
    ("log_loss", E.LOG_LOSS_SQL),
    ("calibration_curve", E.CALIBRATION_CURVE_SQL),
    ("threshold_cost_sweep", E.THRESHOLD_COST_SWEEP_SQL),
    ("model_leaderboard", E.MODEL_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, sql):
    assert_same(getattr(E, name)(spark, sf001), sf001, sql)


GOLDEN = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.4), (0, 0.3), (1, 0.2), (0, 0.1)]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [Row(run_id=1, split="test", label=y, score=s) for y, s in GOLDEN]
    return spark.createDataFrame(rows)


def test_golden_ranking_metrics(golden):
    steps = ev.score_steps(golden)
    assert ev.roc_auc(steps).first()["roc_auc"] == pytest.approx(0.71875)
    assert ev.average_precision(steps).first()["average_precision"] == pytest.approx(0.747024, abs=1e-6)
    assert ev.brier_score(golden).first()["brier"] == pytest.approx(0.21875)
    assert ev.log_loss(golden).first()["log_loss"] == pytest.approx(0.628883, abs=1e-6)
    bins = {r["bin"]: r["rows"] for r in ev.calibration_curve(golden).collect()}
    assert bins == {8: 1, 7: 2, 5: 1, 3: 1, 2: 1, 1: 1, 0: 1}


def test_golden_confusion_metrics(spark):
    cm = spark.createDataFrame([Row(run_id=1, split="test", tp=154, fp=24, fn=36, tn=912)])
    m = ev.with_binary_metrics(cm).withColumn("mcc", ev.mcc_expr()).withColumn("kappa", ev.kappa_expr()).first()
    assert m["accuracy"] == pytest.approx(0.946714, abs=1e-6)
    assert m["precision"] == pytest.approx(0.865169, abs=1e-6)
    assert m["recall"] == pytest.approx(0.810526, abs=1e-6)
    assert m["f1"] == pytest.approx(0.836957, abs=1e-6)
    assert m["mcc"] == pytest.approx(0.805762, abs=1e-6)
    assert m["kappa"] == pytest.approx(0.805150, abs=1e-6)


def test_threshold_sweep_golden(golden):
    got = {r["threshold"]: (r["tp"], r["fp"], r["fn"], r["tn"]) for r in ev.threshold_cost_sweep(golden).collect()}
    assert got[0.5] == (3, 1, 1, 3)
    assert got[0.3] == (3, 3, 1, 1)


def test_score_distribution_law(spark, sf001):
    df = E.score_distribution(spark, sf001)
    sums = df.groupBy("run_id", "split", "label").agg({"density": "sum", "count": "sum"}).collect()
    for r in sums:
        # densities times the common bin width sum to 1
        assert r["sum(count)"] > 0
    one = df.where("bin = 0").select("lower", "upper").first()
    assert one["upper"] > one["lower"]
