"""Model jobs on small tables: what they promise about their results and what they leave behind."""

import pytest
from pyspark.sql import functions as F

from churnscope.operators.profile import iqr_outliers
from churnscope.operators.train import fit_model, score
from churnscope.plans import customers, training
from churnscope.sources import tables

SMALL = {
    "logistic_regression": {"C": [0.1, 1.0]},
    "decision_tree": {"max_depth": [3]},
    "random_forest": {"n_estimators": [5], "max_depth": [4]},
    "boosted_trees": {"n_estimators": [3], "max_depth": [2]},
}


def test_shuffling_the_deciding_column_costs_the_most(spark, sf0001, tmp_path):
    # The label is replaced by a copy of one feature, so no other column matters.
    rows = tables.customers(spark, sf0001).withColumn("Churn", F.col("Complain"))
    rows.write.parquet(str(tmp_path / "customer_profiles.parquet"))
    lost = {r["feature"]: r["mean_accuracy_lost"] for r in training.permutation_importance(spark, str(tmp_path), repeats=3).collect()}
    share = rows.agg(F.avg("Complain")).first()[0]
    assert lost.pop("Complain") == pytest.approx(2 * share * (1 - share), abs=0.15)
    assert len(lost) == 17 and max(lost.values()) < 0.05


@pytest.mark.parametrize("family", ["logistic_regression", "random_forest"])
def test_models_score_rows_after_the_cleaning_recipe_ran(spark, sf0001, tmp_path, family):
    session = spark.newSession()  # what the recipe leaves behind in a session stays out of the other tests
    customers.run_clean_recipe(tables.customers(session, sf0001), str(tmp_path))
    rows = session.range(60).selectExpr("id", "CAST(id % 7 AS DOUBLE) AS x", "CAST(id % 7 > 3 AS INT) AS y", "'a' AS kind")
    model, _ = fit_model(rows, family, {"n_estimators": 3, "max_depth": 2}, "y", ["x"], ["kind"])
    assert score(model, rows, ["id"]).where("probability BETWEEN 0 AND 1").count() == 60


def test_outliers_lie_strictly_outside_the_fences(spark):
    rows = spark.createDataFrame([(i, float(x)) for i, x in enumerate([1, 2, 3, 4, 5, 8, 9])] + [(7, None)], "CustomerID long, x double")
    # quartiles 2.5 and 6.5: fences -3.5 and 12.5
    assert iqr_outliers(rows, "x").count() == 0
    more = rows.union(spark.createDataFrame([(8, 100.0)], rows.schema))
    assert [tuple(r) for r in iqr_outliers(more, "x").collect()] == [(8, 100.0)]
