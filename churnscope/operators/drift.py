"""How far groups of rows have moved from a base table, feature by feature.

Both sides are collapsed to distinct values with counts before anything is
compared, so repeated values cost little and no group is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import clean_double, q
from churnscope.functions.prefix import ordered_prefix, reused


def value_table(df: DataFrame, features: Sequence[T.StructField], keys: Sequence[str] = ()) -> DataFrame:
    """Distinct values per group and feature as (keys..., feature, number, text, cnt), missing ones included."""
    items = []
    for f in features:
        text = isinstance(f.dataType, T.StringType)
        number = F.lit(None).cast("double") if text else clean_double(q(f.name))
        word = q(f.name) if text else F.lit(None).cast("string")
        items.append(F.struct(F.lit(f.name).alias("feature"), number.alias("number"), word.alias("text")))
    rows = df.select(*keys, F.inline(F.array(*items)))
    return rows.groupBy(*keys, "feature", "number", "text").agg(F.count(F.lit(1)).alias("cnt"))


def drift(rows: DataFrame, base: DataFrame, key: str, features: Sequence[T.StructField]) -> DataFrame:
    """Per group of ``rows`` and feature: requests, null_share, table_null_share, distance.

    The distance from ``base`` lies in [0, 1] and is null when either side
    has no value. For numbers it is the largest gap between the two shares of
    values up to any point (Kolmogorov-Smirnov), for texts half the sum of the
    differences between the shares of each value (total variation).
    """
    ours, theirs = reused(value_table(rows, features, [key])), reused(value_table(base, features))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = [F.sum("cnt").alias("rows"), F.coalesce(F.sum(F.when(known, F.col("cnt"))), F.lit(0)).alias("known")]
    n = ours.groupBy(key, "feature").agg(*sizes)
    m = theirs.groupBy("feature").agg(*sizes).select("feature", F.col("rows").alias("base_rows"), F.col("known").alias("base_known"))
    sides = n.join(m, "feature", "left")
    gaps = number_gaps(ours, theirs, key, sides).unionByName(text_gaps(ours, theirs, key, sides))
    out = sides.join(gaps, [key, "feature"], "left")
    return out.select(
        key, "feature", F.col("rows").alias("requests"), (1 - F.col("known") / F.col("rows")).alias("null_share"),
        (1 - F.col("base_known") / F.col("base_rows")).alias("table_null_share"),
        F.when((F.col("known") > 0) & (F.col("base_known") > 0), F.col("distance")).alias("distance"),
    )


def number_gaps(ours: DataFrame, theirs: DataFrame, key: str, sides: DataFrame) -> DataFrame:
    """Largest gap between the cumulative shares.

    Between two neighbouring values of a group its own share stands still and
    that of the base only grows, so the gap is largest at a value of the group
    or just below one. The base is therefore read at the groups' values alone.
    """
    mine = ours.where("number IS NOT NULL").select(key, "feature", "number", "cnt")
    points = theirs.where("number IS NOT NULL").select("feature", "number", F.col("cnt").alias("base"))
    points = points.unionByName(mine.select("feature", "number", F.lit(0).cast("long").alias("base")))
    points = points.groupBy("feature", "number").agg(F.sum("base").alias("base"))
    base = ordered_prefix(points, ["feature"], ["number"], ["base"]).select("feature", "number", "base_before", "base_through")
    steps = ordered_prefix(mine, [key, "feature"], ["number"], ["cnt"]).join(base, ["feature", "number"])
    steps = steps.join(sides, [key, "feature"])
    gap = [F.abs(F.try_divide(F.col(f"cnt_{at}"), "known") - F.try_divide(F.col(f"base_{at}"), "base_known")) for at in ("before", "through")]
    return steps.groupBy(key, "feature").agg(F.max(F.greatest(*gap)).alias("distance"))


def text_gaps(ours: DataFrame, theirs: DataFrame, key: str, sides: DataFrame) -> DataFrame:
    """Half the sum of differences, which is 1 less the share that both sides have in common."""
    base = theirs.where("text IS NOT NULL").select("feature", "text", F.col("cnt").alias("base"))
    both = ours.where("text IS NOT NULL").select(key, "feature", "text", "cnt").join(base, ["feature", "text"], "left")
    both = both.join(sides, [key, "feature"])
    common = F.least(F.col("cnt") / F.col("known"), F.coalesce(F.try_divide("base", "base_known"), F.lit(0.0)))
    return both.groupBy(key, "feature").agg(F.greatest(1 - F.sum(common), F.lit(0.0)).alias("distance"))
