"""End-to-end jobs that write their tables: the profiling report and the feature job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.prefix import reused
from churnscope.operators import profile as P
from churnscope.operators import split as SP
from churnscope.plans import customers as CU
from churnscope.plans import presets as PR
from churnscope.plans.feature_set import feature_pipeline
from churnscope.session import new_output_dir
from churnscope.sources import tables

EDA_PARTS = [
    "validate_table", "data_profile", "describe_columns", "numeric_ranges", "category_cardinality",
    "missing_summary", "duplicate_rows", "outlier_summary", "box_stats", "histogram", "density_curve",
    "spearman_matrix",
]


def eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw customer table, then write every profiling table under ``out_dir``.

    Returns one row per written table with its row count. The job fails
    before writing anything when the table is empty or lacks its id or label.
    """
    P.require_valid(tables.customers(spark, data_dir, raw=True), [PR.ID, PR.LABEL])
    out_dir = out_dir or new_output_dir(spark, "eda_report")
    rows = []
    for name in EDA_PARTS:
        path = f"{out_dir}/{name}"
        getattr(CU, name)(spark, data_dir).write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


def feature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = PR.DEFAULT_SEED) -> DataFrame:
    """Split 80/20 stratified, learn the feature set from the training rows, and write both splits and the fitted features.

    Returns rows and column count per written split.
    """
    out_dir = out_dir or new_output_dir(spark, "feature_job")
    raw = tables.customers(spark, data_dir, raw=True)
    parts = reused(tables.nan_to_null(SP.stratified_split(raw, PR.LABEL, seed, test=0.2, validation=None)))
    model = feature_pipeline().fit(parts.where("split = 'train'"))
    model.write().overwrite().save(f"{out_dir}/fitted")
    model.transform(parts).write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")
    back = spark.read.parquet(f"{out_dir}/splits")
    return back.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.lit(len(back.columns) - 1).alias("columns"))


def preprocess_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = PR.DEFAULT_SEED) -> DataFrame:
    """Config workflow step one: require the label, split 80/20 stratified, fit cleaning on the
    training rows (median fill, configured caps, one-hot levels, standard scaling), apply it to
    both splits, and write the splits, the fitted pipeline and an audit of the fitted values.

    Returns one audit row per split: rows and remaining nulls after cleaning.
    """
    from pyspark.ml import Pipeline

    from churnscope.operators import clean as C

    raw = tables.customers(spark, data_dir, raw=True)
    P.require_valid(raw, [PR.ID, PR.LABEL])
    out_dir = out_dir or new_output_dir(spark, "preprocess_job")
    parts = reused(tables.nan_to_null(SP.stratified_split(raw, PR.LABEL, seed, test=0.2, validation=None)))
    train = parts.where(F.col("split") == "train")
    pipe = Pipeline(stages=[
        C.Imputer(PR.INCOMPLETE, strategy="median"),
        C.OutlierCapper(bounds=PR.CAP_BOUNDS),
        C.OneHotEncoder(PR.TEXT_FEATURES, drop_first=True),
        C.StandardScaler(PR.NUMERIC_FEATURES),
    ])
    model = pipe.fit(train)
    model.write().overwrite().save(f"{out_dir}/fitted")
    cleaned = model.transform(parts)
    cleaned.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")
    back = spark.read.parquet(f"{out_dir}/splits")
    nulls = sum(F.col(f"`{c}`").isNull().cast("int") for c in back.columns if c != "split")
    audit = back.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).cast("long").alias("nulls_after"))
    audit.coalesce(1).write.mode("overwrite").json(f"{out_dir}/audit")
    return audit
