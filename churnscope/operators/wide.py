"""One-hot encoding of text columns with any number of levels.

The levels are a Parquet dictionary that is joined to the rows, and every
column becomes one sparse vector. Neither the plan nor the driver grows with
the number of levels, as it does where each level is a column of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import feature
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import q
from churnscope.functions.prefix import ordered_prefix
from churnscope.operators.profile import string_long
from churnscope.operators.stages import SpecEstimator, StateModel
from churnscope.sources.files import written


def write_levels(df: DataFrame, cols: Sequence[str], path: str) -> DataFrame:
    """``column_name``, ``level`` and ``index``: the levels of each column, numbered from 0 without gaps in the order of their hash."""
    levels = string_long(df, cols).distinct().select("column_name", F.xxhash64("value").alias("hash"), "value", F.lit(1).alias("one"))
    numbered = ordered_prefix(levels, ["column_name"], ["hash", "value"], ["one"])
    return written(numbered.select("column_name", F.col("value").alias("level"), F.col("one_before").cast("long").alias("index")), path, "column_name")


class SparseOneHotModel(StateModel):
    def apply(self, df, spec, state):
        levels = df.sparkSession.read.schema("level string, index long, column_name string").parquet(spec["levels_dir"])
        out = df
        for c, size in state.items():
            found = levels.where(F.col("column_name") == c).select(F.col("level").alias("_level"), F.col("index").alias("_index"))
            # One index past the last level stands for null and unseen values; the encoder turns it into all zeros.
            known = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            out = out.join(found, q(c) == F.col("_level"), "left").withColumn("_index", F.coalesce("_index", F.lit(size)).cast("double").alias("_index", metadata=known))
            encoder = feature.OneHotEncoder(inputCol="_index", outputCol="_vector", dropLast=True)
            out = encoder.fit(out).transform(out).drop(c, "_level", "_index").withColumnRenamed("_vector", c)
        return out.select(*[q(c) for c in df.columns])


class SparseOneHotEncoder(SpecEstimator):
    """Replace each text column by a sparse 0/1 vector with one place per level seen when fitting.

    Null and unseen values become all zeros. A column without any level
    becomes a vector of one place that is never set. The levels are written to
    ``levels_dir``, which must stay as long as the fitted model is used.
    """

    model_class = SparseOneHotModel

    def __init__(self, cols: Sequence[str] = (), levels_dir: str = ""):
        super().__init__(cols=list(cols), levels_dir=levels_dir)

    def learn(self, df):
        spec = self.get_spec()
        sizes = dict(write_levels(df, spec["cols"], spec["levels_dir"]).groupBy("column_name").count().collect())
        return {c: max(sizes.get(c, 0), 1) for c in spec["cols"]}
