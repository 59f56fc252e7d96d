"""Loading the customer, scoring and model tables from a data folder.

Each table is one Parquet dataset named ``{data_dir}/{name}.parquet``. Reads
are lazy, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS = "customer_profiles"
REQUESTS = "scoring_requests"
SCORES = "model_scores"
RUNS = "model_runs"
TERMS = "model_terms"
TREES = "model_trees"

# The raw customer export schema, in table order.
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Churn", T.IntegerType()),
        T.StructField("Tenure", T.DoubleType()),
        T.StructField("PreferredLoginDevice", T.StringType()),
        T.StructField("CityTier", T.IntegerType()),
        T.StructField("WarehouseToHome", T.DoubleType()),
        T.StructField("PreferredPaymentMode", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("HourSpendOnApp", T.DoubleType()),
        T.StructField("NumberOfDeviceRegistered", T.IntegerType()),
        T.StructField("PreferedOrderCat", T.StringType()),
        T.StructField("SatisfactionScore", T.IntegerType()),
        T.StructField("MaritalStatus", T.StringType()),
        T.StructField("NumberOfAddress", T.IntegerType()),
        T.StructField("Complain", T.IntegerType()),
        T.StructField("OrderAmountHikeFromlastYear", T.DoubleType()),
        T.StructField("CouponUsed", T.DoubleType()),
        T.StructField("OrderCount", T.DoubleType()),
        T.StructField("DaySinceLastOrder", T.DoubleType()),
        T.StructField("CashbackAmount", T.DoubleType()),
    ]
)

ID_COL = "CustomerID"
LABEL_COL = "Churn"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column, so NaN is missing everywhere."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f"`{f.name}`")
            exprs.append(F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            exprs.append(F.col(f"`{f.name}`"))
    return df.select(*exprs)


def customers(spark: SparkSession, data_dir: str, raw: bool = False) -> DataFrame:
    """The customer table; NaN becomes NULL unless ``raw``."""
    df = read_table(spark, data_dir, CUSTOMERS)
    return df if raw else nan_to_null(df)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES)


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUNS)


def model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TERMS)


def model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TREES)


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)
