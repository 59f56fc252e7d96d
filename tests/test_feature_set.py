"""Features fitted on training rows, and correlations of wide tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from churnscope.operators.features import GroupStat, GroupStats, PercentileRanks
from churnscope.plans import jobs
from churnscope.plans.feature_set import feature_pipeline
from churnscope.sources import tables


def test_group_statistics_of_the_fit_serve_later_rows(spark):
    rows = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 3.0), ("b", 2, None), (None, 2, 9.0)], "kind string, tier int, x double")
    model = GroupStats([GroupStat("by_kind", "kind", "x"), GroupStat("by_tier", "tier", "x", "max")]).fit(rows)
    new = spark.createDataFrame([("a", 2.0), ("b", 1.0), ("new", 7.0), (None, None)], "kind string, tier double")
    assert [tuple(r)[2:] for r in model.transform(new).collect()] == [(2.0, 9.0), (None, 1.0), (None, None), (None, None)]


def test_percentile_ranks_of_the_fit_serve_later_rows(spark):
    rows = spark.createDataFrame([(v,) for v in (1.0, 2.0, 2.0, 4.0, None)], "x double")
    model = PercentileRanks(["x"]).fit(rows)
    new = spark.createDataFrame([(v,) for v in (0.0, 1.0, 2.0, 3.0, 4.0, 5.0, None, float("nan"))], "x double")
    # Average ranks 1, 2.5 and 4 of 4; half way between 2 and 4 lies half way between their ranks.
    assert [r[1] for r in model.transform(new).collect()] == [0.0, 0.25, 0.625, 0.8125, 1.0, 1.0, None, None]
    many = spark.range(10_000).select((F.col("id") * F.col("id")).cast("double").alias("x"))
    off = PercentileRanks(["x"]).fit(many).transform(many).select(F.max(F.abs(F.col("x_percentile_rank") - (F.sqrt("x") + 1) / 10_000)))
    assert off.first()[0] <= 0.002
    nothing = PercentileRanks(["x"]).fit(rows.limit(0))
    assert nothing.transform(rows).where("x_percentile_rank IS NOT NULL").count() == 0


def test_features_of_a_customer_do_not_depend_on_the_others(spark, sf0001, tmp_path):
    rows = tables.customers(spark, sf0001)
    feature_pipeline().fit(rows).write().save(str(tmp_path / "features"))
    model = PipelineModel.load(str(tmp_path / "features"))
    one = rows.orderBy("CustomerID").limit(1)
    known = one.first()["CustomerID"]
    assert model.transform(one).first() == model.transform(rows).where(F.col("CustomerID") == known).first()


def test_feature_job_writes_both_splits(spark, sf0001, tmp_path):
    found = {r["split"]: r for r in jobs.feature_job(spark, sf0001, out_dir=str(tmp_path / "out")).collect()}
    assert set(found) == {"train", "test"}
    assert sum(r["rows"] for r in found.values()) == tables.customers(spark, sf0001).count()
    back = spark.read.parquet(str(tmp_path / "out" / "splits"))
    assert back.where("Tenure_percentile_rank IS NULL OR engagement_score IS NULL OR avg_orders_by_gender IS NULL").count() == 0
