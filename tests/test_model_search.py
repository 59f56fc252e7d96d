"""Searches that stop early, go on after failures, and models that are saved as a whole."""

import pytest
from pyspark.sql import functions as F

from churnscope.operators import train as TR
from churnscope.plans import presets as PR
from churnscope.sources import tables

SMALL = {
    "logistic_regression": {"C": [1.0]},
    "decision_tree": {"max_depth": [3]},
    "random_forest": {"n_estimators": [3], "max_depth": [3]},
    "boosted_trees": {"n_estimators": [3], "max_depth": [2], "learning_rate": [0.3]},
}


def test_boosting_stops_when_held_out_loss_rises(spark, sf0001):
    rows = tables.customers(spark, sf0001)
    _, fitted, _ = TR.training_features(rows, PR.LABEL, PR.NUMERIC_FEATURES, PR.TEXT_FEATURES)
    # Held-out rows with turned labels: every round makes them worse.
    turned = fitted.withColumn(PR.LABEL, 1 - F.col(PR.LABEL))
    params = {"n_estimators": 8, "max_depth": 2, "learning_rate": 0.3}
    assert TR.fit_with_early_stop(fitted, turned, params, PR.LABEL).getNumTrees < 8
    assert TR.fit_with_early_stop(fitted, fitted, params, PR.LABEL).getNumTrees == 8
