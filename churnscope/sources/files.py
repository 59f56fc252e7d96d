"""Headed CSV and split-partitioned Parquet, with explicit schemas.

CSV is read as text first, the null tokens are turned into NULL, and each
column is then cast to its declared type; a value that does not fit its type
fails the job instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import q
from churnscope.session import path_bytes

NULL_TOKENS = ["", "NA", "N/A", "None", "null"]  # read as missing


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV without an index column; spaces inside values are kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _require_files(spark: SparkSession, path: str) -> None:
    size = path_bytes(spark, path)
    if size is None:
        raise FileNotFoundError(f"no such CSV path: {path}")
    if size == 0:
        raise ValueError(f"CSV path is empty: {path}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with the given schema; missing, empty or malformed input and other headers fail."""
    _require_files(spark, path)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .schema(text)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = q(f.name)
        c = F.when(c.isin(NULL_TOKENS), F.lit(None)).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def written(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a result as Parquet and return the table as read back. An empty one keeps its columns."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_splits(df: DataFrame, path: str, split_col: str = "split") -> None:
    df.write.mode("overwrite").partitionBy(split_col).parquet(path)


def read_split(spark: SparkSession, path: str, split: str | None = None, split_col: str = "split") -> DataFrame:
    """All splits, or one split alone (partition pruning keeps the other folders unread)."""
    df = spark.read.parquet(path)
    return df if split is None else df.where(F.col(split_col) == split)
