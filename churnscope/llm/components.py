"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGES_PER_TASK = 500_000  # the joins of a step over fewer edges are a single task without a shuffle


def _both(one: tuple[str, str], other: tuple[str, str]) -> Column:
    """Two edges for every row. Unlike a union, this keeps a single partition single, so a join after it needs no shuffle."""
    return F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in (one, other)]))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(_both(("a", "b"), ("b", "a")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    out = both.where("b > a").join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return out.where("a != b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    return down.join(low.hint("merge"), "a").select(_both(("a", "low"), ("b", "low"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node per node.

    ``edges`` has two long columns; direction, repeats and self-loops don't
    matter, and a null end is no edge. Returns ``node`` and ``component`` for
    every node that isn't the smallest of its component. Each step is
    checkpointed, so a lost executor costs one step. No edges: no rows.
    """
    a, b = edges.columns
    now = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a != b").distinct()
    now = now.checkpoint()
    tasks = now.count() // EDGES_PER_TASK + 1
    seen = None
    while True:
        now = _small_star(_large_star(now.coalesce(tasks)).coalesce(tasks)).checkpoint()
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
