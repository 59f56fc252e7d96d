"""Seeded stratified splits and folds, seeded samples and class weights.

Assignments depend only on row content and the seed, never on partitioning:
rows are placed in a seeded order within their class (``seeded_positions``)
and cut at exact quotas. Identical rows are handled as one row with a
multiplicity, so a heavily repeated row is never expanded in one task
before the final chunked expansion.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import q
from churnscope.functions.order import repeat_rows, seeded_key, seeded_positions


def largest_remainder(total: int, sizes: dict, ) -> dict:
    """Share ``total`` across classes in proportion to ``sizes``; leftover units go to the
    largest remainders, ties to the larger class (then the larger class value)."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    exact = {k: total * v / n for k, v in sizes.items()}
    out = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(out.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - out[k]), -sizes[k], -(k if isinstance(k, (int, float)) else 0)))
    for k in order[:left]:
        out[k] += 1
    return out


def class_sizes(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(q(label)).count().collect()}


def stratified_split(df: DataFrame, label: str, seed: int, test: float = 0.2, validation: float | None = 0.2) -> DataFrame:
    """Add ``split``: test holds ceil(test * n) rows, validation ceil(validation * m) of the
    remaining m, the rest train; each count shared across classes by largest remainder."""
    sizes = class_sizes(df, label)
    n = sum(sizes.values())
    n_test = math.ceil(test * n)
    test_q = largest_remainder(n_test, sizes)
    rest = {k: sizes[k] - test_q[k] for k in sizes}
    if validation:
        val_q = largest_remainder(math.ceil(validation * sum(rest.values())), rest)
    else:
        val_q = {k: 0 for k in sizes}
    pos = seeded_positions(df, seed, within=[label])
    t_end = F.create_map(*[x for k, v in test_q.items() for x in (F.lit(k), F.lit(v))])[q(label)]
    v_end = t_end + F.create_map(*[x for k, v in val_q.items() for x in (F.lit(k), F.lit(v))])[q(label)]
    a, b = F.col("_pos0"), F.col("_pos1")

    def overlap(lo, hi):
        return F.greatest(F.least(b, hi) - F.greatest(a, lo), F.lit(0))

    parts = F.array(
        F.struct(F.lit("test").alias("split"), overlap(F.lit(0), t_end).alias("n")),
        F.struct(F.lit("validation").alias("split"), overlap(t_end, v_end).alias("n")),
        F.struct(F.lit("train").alias("split"), overlap(v_end, b).alias("n")),
    )
    cols = df.columns
    exploded = pos.select(*[q(c) for c in cols], F.explode(parts).alias("_p")).select(
        *[q(c) for c in cols], "_p.split", F.col("_p.n").alias("_n")
    ).where(F.col("_n") > 0)
    return repeat_rows(exploded, "_n")


def stratified_folds(df: DataFrame, label: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` 0..k-1: position in the seeded class order modulo k."""
    pos = seeded_positions(df, seed, within=[label])
    a, b = F.col("_pos0"), F.col("_pos1")

    def upto(x, f):  # positions p < x with p = f (mod k)
        return F.greatest(F.ceil((x - F.lit(f)) / F.lit(k)), F.lit(0))

    parts = F.array(*[F.struct(F.lit(f).alias("fold"), (upto(b, f) - upto(a, f)).alias("n")) for f in range(k)])
    cols = df.columns
    exploded = pos.select(*[q(c) for c in cols], F.explode(parts).alias("_p")).select(
        *[q(c) for c in cols], F.col("_p.fold").cast("int").alias("fold"), F.col("_p.n").alias("_n")
    ).where(F.col("_n") > 0)
    return repeat_rows(exploded, "_n")


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows in seeded order; a bounded top-n, not a full sort."""
    cols = df.columns
    return df.withColumn("_h", seeded_key(cols, seed)).orderBy("_h", *[q(c) for c in cols]).limit(n).drop("_h")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weight n / (k * n_c) per class."""
    counts = df.groupBy(q(label)).agg(F.count(F.lit(1)).alias("rows"))
    tot = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k")).withColumn("_j", F.lit(0))
    out = counts.withColumn("_j", F.lit(0)).join(tot, "_j")
    return out.select(q(label), F.col("rows").cast("long"), (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"))


def with_class_weight(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight as a column for ``weightCol``."""
    w = class_weights(df, label).select(q(label), F.col("weight").alias(weight_col))
    return df.join(w, label, "left")


def split_counts(df: DataFrame, label: str, by: Sequence[str] = ("split",)) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(q(label) == 1, F.lit(1))).alias("churners"))
