from pyspark.sql import functions as F

from churnscope.operators import evaluate as ev
from churnscope.plans import training as TP


def _auc(scored):
    s = scored.select(F.lit(0).alias("g"), F.col("Churn").alias("label"), F.col("probability").alias("score"))
    return ev.roc_auc(ev.score_steps(s, ["g"]), ["g"]).first()["roc_auc"]


def test_logistic_regression_law(spark, sf001):
    scored = TP.logistic_regression(spark, sf001)
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert _auc(scored) >= 0.70


def test_model_roundtrip_equal(spark, sf001):
    out = TP.model_roundtrip(spark, sf001)
    bad = out.where((F.abs(F.col("score_before") - F.col("score_after")) > 1e-12) | ~F.col("same_features"))
    assert bad.count() == 0
    assert out.count() == spark.read.parquet(f"{sf001}/customer_profiles.parquet").count()
