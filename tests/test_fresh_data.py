"""Readers fail on wrong input, reports see new data, and training repeats itself."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from churnscope.operators.train import fit_model, score
from churnscope.plans import evaluation
from churnscope.sources.files import read_csv


def test_reports_see_rows_added_between_runs(spark, tmp_path):
    runs = spark.createDataFrame([(1, 0.5)], "run_id long, threshold double")
    runs.write.parquet(str(tmp_path / "model_runs.parquet"))
    columns = "run_id long, customer_id long, split string, fold int, label int, score double, scored_at timestamp"
    row = lambda i: spark.createDataFrame([(1, i, "test", None, i % 2, 0.1 * i, None)], columns)
    path = str(tmp_path / "model_scores.parquet")
    for report in (evaluation.brier_score, evaluation.roc_auc):
        row(1).union(row(2)).write.mode("overwrite").parquet(path)
        before = report(spark, str(tmp_path)).first()
        row(3).write.mode("append").parquet(path)
        after = report(spark, str(tmp_path)).first()
        assert before != after


def test_csv_with_swapped_missing_or_empty_header_fails(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    (tmp_path / "empty.csv").write_text("")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path / "swapped.csv"), schema).collect()
    with pytest.raises(ValueError):
        read_csv(spark, str(tmp_path / "empty.csv"), schema)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "none.csv"), schema)


@pytest.mark.parametrize("family", ["random_forest", "decision_tree"])
def test_same_seed_gives_the_same_probabilities(spark, family):
    rows = spark.range(400).select("id", *((F.xxhash64("id", F.lit(i)) % 100 / 10).alias(f"x{i}") for i in range(4)))
    rows = rows.withColumn("kind", F.when(F.col("x2") > 0, "a").otherwise("b")).withColumn("y", (F.col("x0") + F.col("x1") > 0).cast("int"))
    found = []
    for parts in (2, 7):
        model, _ = fit_model(rows.repartition(parts), family, {"n_estimators": 5, "max_depth": 4}, "y", ["x0", "x1", "x2", "x3"], ["kind"])
        found.append({r["id"]: r["probability"] for r in score(model, rows, ["id"]).collect()})
    assert found[0] == pytest.approx(found[1])
