"""Seeded, partition-independent row order.

A row's place in a seeded order depends only on its content and the seed:
the key is xxhash64 of the seed and every column, with the columns
themselves as tie-breakers. Identical rows are interchangeable, so they are
first collapsed to one row with a multiplicity; positions are then ranges of
that length, which keeps a heavily repeated row out of any single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import q
from churnscope.functions.prefix import ordered_prefix

REPEAT_CHUNK = 100_000


def seeded_key(cols: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[q(c) for c in cols])


def distinct_with_multiplicity(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row, with its count as ``_mult``."""
    cols = list(cols or df.columns)
    return df.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_mult"))


def seeded_positions(df: DataFrame, seed: int, within: Sequence[str] = ()) -> DataFrame:
    """Distinct rows of ``df`` with ``_mult`` and their 0-based position range in the seeded order.

    Adds ``_pos0`` (first position) and ``_pos1`` (one past the last) within
    each group of ``within``.
    """
    cols = list(df.columns)
    distinct = distinct_with_multiplicity(df, cols).withColumn("_h", seeded_key(cols, seed))
    order = ["_h"] + [c for c in cols if c not in within]
    pre = ordered_prefix(distinct, list(within), order, ["_mult"])
    return pre.withColumnRenamed("_mult_before", "_pos0").withColumnRenamed("_mult_through", "_pos1").drop("_h")


def one_row_per_position(df: DataFrame, seed: int) -> DataFrame:
    """Every row of ``df``, with its 0-based ``position`` in the seeded order."""
    pos = seeded_positions(df, seed)
    return pos.withColumn("position", F.explode(F.sequence(F.col("_pos0"), F.col("_pos1") - 1))).drop("_pos0", "_pos1", "_mult")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Emit each row ``count_col`` times, expanding large counts in chunks.

    A count above ``REPEAT_CHUNK`` is first split into chunk rows, which are
    redistributed before the final expansion, so no task expands a huge
    count on its own.
    """
    chunked = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(q(count_col) / REPEAT_CHUNK) - 1, F.lit(0))))
    ).withColumn(
        "_n", F.least(F.lit(REPEAT_CHUNK), q(count_col) - F.col("_chunk") * REPEAT_CHUNK).cast("int")
    )
    big = chunked.where(F.col("_chunk") > 0)
    small = chunked.where(F.col("_chunk") == 0)
    spread = big.repartition(F.col("_chunk"))
    merged = small.unionByName(spread)
    out = merged.where(F.col("_n") > 0).withColumn("_rep", F.explode(F.array_repeat(F.lit(0), F.col("_n"))))
    return out.drop("_chunk", "_n", "_rep", count_col)
