"""Exact ordered prefix sums without a single-task sort.

Cumulative counts over an ordering (ROC and PR curves, average ranks, exact
quantiles, seeded positions) are usually written as a window over the whole
group, which puts each group in one task. Here the ordering is cut into
ranges at approximate quantile edges computed per group; a window runs
inside each (group, range) and a small table of range totals supplies the
offsets. The result is exact: the edges only decide where ranges start. There
are as many ranges as the number of rows asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import q
from churnscope.session import scratch_root

ROWS_PER_RANGE = 500_000
FEW_GROUPS = 1000  # up to here the edges of all groups are broadcast


def reused(df: DataFrame) -> DataFrame:
    """Compute an intermediate that several steps read, once.

    It is checkpointed to the shared folder, so it survives lost executors.
    Spark removes it with the last plan that reads it, and another run
    computes its own from the data as they are then.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint()


def ordered_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    descending: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
    computed: bool = False,
) -> DataFrame:
    """Add ``{s}_before`` and ``{s}_through`` for every column ``s`` in ``sums``.

    ``df`` must hold one row per distinct ``keys`` + ``order`` value, with no
    null in ``order[0]``, which must be numeric. ``{s}_before`` sums ``s`` over
    rows strictly earlier in the order within the same keys; ``{s}_through``
    adds the row itself. ``computed`` tells that ``df`` comes from ``reused``.
    """
    keys = list(keys)
    order = list(order)
    primary = order[0]
    # The input is read several times (size, edges, ranges, totals).
    df = df if computed else reused(df)
    ranges = df.count() // rows_per_range + 1
    order_exprs = [q(c).desc() if descending else q(c).asc() for c in order]
    if ranges == 1:  # no edges to find and no offsets to add
        whole = Window.partitionBy(*[q(k) for k in keys]).orderBy(*order_exprs).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = df.withColumns({f"{s}_through": F.sum(q(s)).over(whole) for s in sums})
        return df.withColumns({f"{s}_before": F.col(f"{s}_through") - q(s) for s in sums})
    probs = [i / ranges for i in range(1, ranges)]
    edges = df.groupBy(*[q(k) for k in keys]).agg(
        F.array_distinct(F.percentile_approx(q(primary).cast("double"), probs, 10000)).alias("_edges")
    )
    edges = reused(edges)  # approximate, so both readers must see the same ones
    cmp = ">" if descending else "<"
    primary_sql = "`" + primary.replace("`", "``") + "`"
    if not keys:
        # One global ordering: join on a constant key to the single row of edges.
        df = df.withColumn("_all", F.lit(0))
        edges = edges.withColumn("_all", F.lit(0))
        keys = ["_all"]
        drop_all = True
    else:
        drop_all = False
    tagged = df.join(F.broadcast(edges) if edges.count() <= FEW_GROUPS else edges, keys, "inner")
    tagged = tagged.withColumn(
        "_range", F.expr(f"size(filter(_edges, e -> e {cmp} CAST({primary_sql} AS DOUBLE)))")
    ).drop("_edges")
    # Rows that a join has already brought together by group would stay so, and a large group would be sorted in one task.
    tagged = tagged.repartition(*[q(k) for k in keys], F.col("_range"))

    inner = Window.partitionBy(*[q(k) for k in keys], F.col("_range")).orderBy(*order_exprs).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for s in sums:
        tagged = tagged.withColumn(f"_{s}_run", F.sum(q(s)).over(inner))

    totals = tagged.groupBy(*[q(k) for k in keys], "_range").agg(*[F.sum(q(s)).alias(f"_{s}_tot") for s in sums])
    offs_w = Window.partitionBy(*[q(k) for k in keys]).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[q(k) for k in keys],
        "_range",
        *[F.coalesce(F.sum(f"_{s}_tot").over(offs_w), F.lit(0)).alias(f"_{s}_off") for s in sums],
    )
    out = tagged.join(offsets, keys + ["_range"], "inner")
    for s in sums:
        through = F.col(f"_{s}_off") + F.col(f"_{s}_run")
        out = out.withColumn(f"{s}_through", through).withColumn(f"{s}_before", through - q(s))
    out = out.drop("_range", *[f"_{s}_run" for s in sums], *[f"_{s}_off" for s in sums])
    return out.drop("_all") if drop_all else out
