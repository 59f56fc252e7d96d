"""Column statistics in one pass, and exact interpolated quantiles.

``column_stats`` computes every moment of every column in a single
aggregate (partial aggregation on the map side, one tiny result).
``exact_quantiles`` collapses each column to its distinct values with counts
(so a low-cardinality column costs almost nothing), takes exact cumulative
counts with ``ordered_prefix`` and picks the order statistics around the
interpolation position (n - 1) * p. No value list is ever gathered in one
task or on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import clean_double, q
from churnscope.functions.prefix import ROWS_PER_RANGE, ordered_prefix, reused

STAT_NAMES = ("n", "mean", "std_samp", "std_pop", "var_pop", "min", "max", "sum")


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: column_name, n, mean, std_samp, std_pop, var_pop, min, max, sum.

    NaN counts as missing. ``std_samp`` is null for fewer than two values.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = clean_double(q(c))
        aggs += [
            F.count(v).alias(f"n_{i}"),
            F.avg(v).alias(f"mean_{i}"),
            F.stddev_samp(v).alias(f"std_samp_{i}"),
            F.stddev_pop(v).alias(f"std_pop_{i}"),
            F.var_pop(v).alias(f"var_pop_{i}"),
            F.min(v).alias(f"min_{i}"),
            F.max(v).alias(f"max_{i}"),
            F.sum(v).alias(f"sum_{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("position"),
            *[F.col(f"{s}_{i}").cast("long" if s == "n" else "double").alias(s) for s in STAT_NAMES],
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (keys..., column_name, value) keeping non-missing values."""
    keys = list(keys)
    structs = [F.struct(F.lit(c).alias("column_name"), clean_double(q(c)).alias("value")) for c in cols]
    out = df.select(*[q(k) for k in keys], F.explode(F.array(*structs)).alias("_kv"))
    return out.select(*keys, "_kv.column_name", "_kv.value").where(F.col("value").isNotNull())


def value_counts(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct values with their multiplicity per group, as (keys..., value, cnt)."""
    return long_df.groupBy(*[q(k) for k in keys], "value").agg(F.count(F.lit(1)).alias("cnt"))


def exact_quantiles(long_df: DataFrame, keys: Sequence[str], probs: Mapping[str, float],
                    rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Exact quantiles by linear interpolation at (n - 1) * p, per group.

    ``long_df`` has the group columns and a double ``value`` with no nulls.
    Returns one row per group with one column per entry of ``probs``. Values
    are first collapsed to (group, value, count).
    """
    keys = list(keys)
    counts = reused(value_counts(long_df, keys))
    pre = ordered_prefix(counts, keys, ["value"], ["cnt"], rows_per_range=rows_per_range, computed=True)
    sizes = counts.groupBy(*[q(k) for k in keys]).agg(F.sum("cnt").alias("_n"))
    prob_items = F.array(*[F.struct(F.lit(name).alias("pname"), F.lit(float(p)).alias("p")) for name, p in probs.items()])
    if keys:
        tagged = pre.join(sizes, keys, "inner")
    else:
        tagged = pre.withColumn("_all", F.lit(0)).join(sizes.withColumn("_all", F.lit(0)), ["_all"], "inner")
    h = (F.col("_n") - 1).cast("double") * F.col("_pi.p")
    tagged = (
        tagged.withColumn("_pi", F.explode(prob_items))
        .withColumn("_h", h)
        .withColumn("_lo", F.floor(F.col("_h")))
        .withColumn("_hi", F.ceil(F.col("_h")))
    )
    in_lo = (F.col("cnt_before") <= F.col("_lo")) & (F.col("_lo") < F.col("cnt_through"))
    in_hi = (F.col("cnt_before") <= F.col("_hi")) & (F.col("_hi") < F.col("cnt_through"))
    picked = tagged.where(in_lo | in_hi).groupBy(*[q(k) for k in keys], F.col("_pi.pname").alias("pname")).agg(
        F.max(F.when(in_lo, F.col("value"))).alias("_vlo"),
        F.max(F.when(in_hi, F.col("value"))).alias("_vhi"),
        F.first("_h").alias("_h"),
        F.first("_lo").alias("_lo"),
    )
    picked = picked.withColumn(
        "qv", F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    )
    wide = picked.groupBy(*[q(k) for k in keys]).agg(
        *[F.max(F.when(F.col("pname") == name, F.col("qv"))).alias(name) for name in probs]
    )
    return wide
