"""What drives the boosted models' predictions, per customer and over all customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import clean_double, q
from churnscope.functions.stats import exact_quantiles, long_values
from churnscope.operators import trees as TR
from churnscope.session import new_output_dir
from churnscope.sources import tables
from churnscope.sources.files import written


def tree_shap_values(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """One row per customer row and feature: ``contribution`` to the margin, the ``base_value`` and the ``margin`` they add up to.

    Features a customer's row doesn't show are weighed by the training rows in each branch.
    """
    model = TR.load_trees(tables.model_trees(spark, data_dir), run_id)
    rows = tables.customers(spark, data_dir).select(tables.ID_COL, *[q(f) for f in model.features])
    explained, base = TR.with_contributions(rows, model, TR.chances_by_cover(model))
    margin = F.lit(base) + F.aggregate("contributions", F.lit(0.0), lambda a, x: a + x)
    each = F.arrays_zip(F.array(*[F.lit(f) for f in model.features]).alias("feature"), F.col("contributions").alias("contribution"))
    return explained.select(tables.ID_COL, F.lit(base).alias("base_value"), margin.alias("margin"), F.inline(each))


def value_group(feature: str, median: float | None, is_text: bool):
    """A text's own value, or whether a number is up to the median; null if missing."""
    if is_text:
        return q(feature)
    return F.when(clean_double(q(feature)) <= F.lit(median), "low").when(clean_double(q(feature)).isNotNull(), "high")


def churn_drivers(spark: SparkSession, data_dir: str, run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """How far low, high and missing values of each feature move the predictions, against the whole customer table.

    A feature's contribution to a customer compares the customer with every
    other one. ``mean_contribution`` and ``mean_abs`` average it and its
    absolute value over the rows of a value group. Features that no tree tests
    contribute 0.
    """
    model = TR.load_trees(tables.model_trees(spark, data_dir), run_id)
    rows = tables.customers(spark, data_dir).drop(tables.ID_COL, tables.LABEL_COL)
    explained, _ = TR.with_contributions(rows, model, TR.chances_by_rows(rows, model))
    numeric = [f for f, t in rows.dtypes if t != "string"]
    medians = {r["column_name"]: r["median"] for r in exact_quantiles(long_values(rows, numeric), ["column_name"], {"median": 0.5}).collect()}
    place = {f: i for i, f in enumerate(model.features)}
    each = F.array(*[
        F.struct(
            F.lit(f).alias("feature"), value_group(f, medians.get(f), f not in numeric).alias("value_group"),
            (F.col("contributions")[place[f]] if f in place else F.lit(0.0)).alias("contribution"),
        )
        for f in rows.columns
    ])
    parts = explained.select(F.inline(each)).groupBy("feature", "value_group")
    report = parts.agg(F.count("*").alias("rows"), F.avg("contribution").alias("mean_contribution"), F.avg(F.abs("contribution")).alias("mean_abs"))
    return written(report, out_dir or new_output_dir(spark, "churn_drivers"))
