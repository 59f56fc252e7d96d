"""Contributions of tree ensembles against brute force over all sets of features."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from churnscope.operators import trees as TR
from churnscope.operators.train import fit_model, positive_probability
from churnscope.plans import explanations
from churnscope.plans import presets as PR
from churnscope.sources import tables

NODES = "run_id long, tree int, node int, feature string, level string, threshold double, null_left boolean, value double, cover double"
SMALL_TREES = [
    (1, 0, 1, "", "", 0.0, False, 0.5, 10.0),
    (1, 1, 1, "x", "", 2.0, True, 0.0, 10.0),
    (1, 1, 2, "colour", "red", 0.0, False, 0.0, 6.0),
    (1, 1, 3, "x", "", 5.0, False, 0.0, 4.0),
    (1, 1, 4, "", "", 0.0, False, 1.0, 2.0),
    (1, 1, 5, "", "", 0.0, False, -2.0, 4.0),
    (1, 1, 6, "y", "", 0.0, True, 0.0, 3.0),
    (1, 1, 7, "", "", 0.0, False, 4.0, 1.0),
    (1, 1, 12, "", "", 0.0, False, 0.25, 1.0),
    (1, 1, 13, "", "", 0.0, False, 3.0, 2.0),
]
ROWS = [(1, 1.0, 5.0, "red"), (2, None, None, None), (3, 3.0, -1.0, "blue"), (4, 9.0, 0.0, "red"), (5, float("nan"), 2.0, ""), (5, 3.0, -1.0, "blue")]


def goes_left(node, row):
    value = row[node.feature]
    if value is None or value != value:
        return node.null_left
    return value <= node.threshold if node.level is None else value == node.level


def expected_by_cover(tree, at, row, known):
    node = tree[at]
    if node.feature is None:
        return node.value
    if node.feature in known:
        return expected_by_cover(tree, node.left if goes_left(node, row) else node.right, row, known)
    return sum(tree[c].cover / node.cover * expected_by_cover(tree, c, row, known) for c in (node.left, node.right))


def shapley(value, features):
    n, out = len(features), {}
    for f in features:
        rest = [g for g in features if g != f]
        out[f] = sum(
            (value({*s, f}) - value(set(s))) / (n * math.comb(n - 1, k)) for k in range(n) for s in itertools.combinations(rest, k)
        )
    return out


@pytest.fixture(scope="module")
def small(spark):
    rows = spark.createDataFrame(ROWS, "id int, x double, y double, colour string")
    return rows, TR.load_trees(spark.createDataFrame(SMALL_TREES, NODES))


def explained(rows, model, chances):
    found, base = TR.with_contributions(rows, model, chances)
    return [dict(zip(model.features, r["contributions"], strict=True)) for r in found.collect()], base


def test_branches_weighed_by_training_rows(small):
    rows, model = small
    found, base = explained(rows, model, TR.chances_by_cover(model))
    for got, row in zip(found, (dict(zip(rows.columns, r, strict=True)) for r in ROWS), strict=True):
        value = lambda known: sum(expected_by_cover(t, 1, row, known) for t in model.trees)
        assert base == pytest.approx(value(set()))
        assert got == pytest.approx(shapley(value, model.features))
        assert base + sum(got.values()) == pytest.approx(value(set(model.features)))


def test_unknown_features_taken_from_background_rows(small):
    rows, model = small
    found, base = explained(rows, model, TR.chances_by_rows(rows, model))
    table = [dict(zip(rows.columns, r, strict=True)) for r in ROWS]
    margin = lambda row: sum(expected_by_cover(t, 1, row, set(model.features)) for t in model.trees)
    for got, row in zip(found, table, strict=True):
        value = lambda known: sum(margin({**other, **{f: row[f] for f in known}}) for other in table) / len(table)
        assert got == pytest.approx(shapley(value, model.features))
    assert base == pytest.approx(sum(map(margin, table)) / len(table))


def test_trained_model_is_explained_in_full(spark, sf0001):
    rows = tables.customers(spark, sf0001)
    model, names = fit_model(rows, "boosted_trees", {"n_estimators": 4, "max_depth": 3}, PR.LABEL, PR.NUMERIC_FEATURES, PR.TEXT_FEATURES)
    ensemble = TR.boosted_model_trees(model.stages[-1], names)
    scored = positive_probability(model.transform(rows)).select(*names, "probability_1")
    found, base = TR.with_contributions(scored, ensemble, TR.chances_by_cover(ensemble))
    for r in found.select("probability_1", "contributions").limit(50).collect():
        assert 1 / (1 + math.exp(-base - sum(r["contributions"]))) == pytest.approx(r["probability_1"])


def test_contributions_over_the_customer_table(spark, sf0001):
    values = explanations.tree_shap_values(spark, sf0001)
    sums = values.groupBy("CustomerID", "margin", "base_value").agg(F.sum("contribution").alias("s"), F.count("*").alias("n"))
    repeats = F.col("n") / len({r[0] for r in values.select("feature").distinct().collect()})  # re-exported rows
    assert sums.where(F.abs(F.col("base_value") + F.col("s") / repeats - F.col("margin")) > 1e-9).isEmpty()


def test_drivers_balance_out(spark, sf0001, tmp_path):
    report = explanations.churn_drivers(spark, sf0001, out_dir=str(tmp_path / "drivers")).collect()
    customers = tables.customers(spark, sf0001)
    n = customers.count()
    for feature in {r["feature"] for r in report}:
        groups = {r["value_group"]: r for r in report if r["feature"] == feature}
        assert sum(r["rows"] for r in groups.values()) == n
        assert sum(r["rows"] * r["mean_contribution"] for r in groups.values()) == pytest.approx(0, abs=1e-6 * n)
        assert all(r["mean_abs"] >= abs(r["mean_contribution"]) - 1e-12 for r in groups.values())
    assert len({r["feature"] for r in report}) == 18
    missing = next(r for r in report if (r["feature"], r["value_group"]) == ("Tenure", None))
    assert missing["rows"] == customers.where("Tenure IS NULL").count()
