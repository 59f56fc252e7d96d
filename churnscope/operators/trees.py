"""Scoring and explaining tree ensembles from a table of their nodes.

The margin of a row is the sum of one leaf per tree. A feature's contribution
is its Shapley value in the expected margin: what the row's value adds, averaged
over all orders in which features can become known. A leaf asks for a
condition on each feature of its path. So a row matters to a leaf only by
which of these conditions it meets, its pattern. For each leaf and pattern the
contributions are worked out once; explaining a row is looking them up.

What unknown features do is taken either from the trees (each branch by its
share of the training rows) or from a table of background rows of any size.
Trees are model-sized: they are read on the driver and broadcast. A leaf takes
memory for two to the power of the features on its path.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import clean_double, q
from churnscope.session import new_output_dir


@dataclass(frozen=True)
class Node:
    """An inner node tests one feature; a leaf has none and holds a value."""

    feature: str | None
    level: str | None  # goes left when equal; None for a number
    threshold: float  # goes left up to here
    null_left: bool
    value: float
    cover: float  # training rows that came here
    left: int
    right: int


@dataclass
class TreeEnsemble:
    trees: list[dict[int, Node]]
    roots: list[int]
    features: list[str] = field(init=False)
    text: set[str] = field(init=False)

    def __post_init__(self):
        inner = [n for t in self.trees for n in t.values() if n.feature is not None]
        self.features = sorted({n.feature for n in inner})
        self.text = {n.feature for n in inner if n.level is not None}

    def leaves(self, step: Callable[[Node, bool], object]) -> Iterator[tuple[float, dict]]:
        """Every leaf's value, and per feature on its path the product of ``step(node, goes left)``. The order is always the same."""
        for tree, root in zip(self.trees, self.roots, strict=True):
            open_nodes = [(root, {})]
            while open_nodes:
                at, seen = open_nodes.pop()
                node = tree[at]
                if node.feature is None:
                    yield node.value, seen
                    continue
                for child, left in ((node.right, False), (node.left, True)):
                    factor = step(node, left)
                    open_nodes.append((child, seen | {node.feature: seen[node.feature] * factor if node.feature in seen else factor}))

    def patterns(self, batch: pa.RecordBatch) -> Iterator[tuple[float, list[str], np.ndarray]]:
        """Every leaf's value and features, and for each row which of their conditions it meets, as bits."""
        columns = {f: batch.column(f) for f in self.features}
        numbers = {f: c.to_numpy(zero_copy_only=False).astype(np.float64) for f, c in columns.items() if f not in self.text}
        null = {f: c.is_null().to_numpy(zero_copy_only=False) for f, c in columns.items()}
        tests: dict[tuple, np.ndarray] = {}

        def step(node: Node, left: bool) -> np.ndarray:
            key = node.feature, node.level, node.threshold, node.null_left
            if key not in tests:
                if node.level is None:
                    goes = numbers[node.feature] <= node.threshold
                else:
                    goes = pc.fill_null(pc.equal(columns[node.feature], node.level), False).to_numpy(zero_copy_only=False)
                tests[key] = np.where(null[node.feature], node.null_left, goes)
            return tests[key] if left else ~tests[key]

        for value, met in self.leaves(step):
            bits = np.zeros(batch.num_rows, dtype=np.int64)
            for j, holds in enumerate(met.values()):
                bits |= holds.astype(np.int64) << j
            yield value, list(met), bits


def chances_by_cover(trees: TreeEnsemble) -> list[np.ndarray]:
    """Per leaf and set of its features: the share of training rows that take its branches on these."""
    shares = {id(n): (t[n.left].cover / n.cover, t[n.right].cover / n.cover) for t in trees.trees for n in t.values() if n.feature is not None}
    out = []
    for _, seen in trees.leaves(lambda node, left: shares[id(node)][0 if left else 1]):
        chance = np.ones(1)
        for x in seen.values():
            chance = np.concatenate([chance, chance * x])
        out.append(chance)
    return out


def chances_by_rows(rows: DataFrame, trees: TreeEnsemble) -> list[np.ndarray]:
    """The same from background rows: the share of them that meets these conditions together. Without rows, all zero.

    One pass over the rows; only counts per leaf and pattern are shuffled and collected.
    """
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, (_, features, bits) in enumerate(shared.value.patterns(batch)):
                totals[i] = totals.get(i, 0) + np.bincount(bits, minlength=1 << len(features))
        for i, n in totals.items():
            some = np.flatnonzero(n)
            yield pa.record_batch([pa.array(np.full(len(some), i)), pa.array(some), pa.array(n[some])], ["leaf", "pattern", "n"])

    counts = feature_columns(rows, trees).mapInArrow(run, "leaf long, pattern long, n long").groupBy("leaf", "pattern").agg(F.sum("n").alias("n")).toPandas()
    out = [np.zeros(1 << len(seen)) for _, seen in trees.leaves(lambda node, left: 1)]
    for leaf, part in counts.groupby("leaf"):
        n = out[leaf]
        n[part["pattern"].to_numpy()] = part["n"].to_numpy() / part["n"].sum()
        step = 1
        while step < len(n):  # add up all patterns that meet these conditions and more
            pairs = n.reshape(-1, 2, step)
            pairs[:, 0] += pairs[:, 1]
            step *= 2
    return out


def shapley_table(value: float, chance: np.ndarray) -> np.ndarray:
    """The contribution of each feature of a leaf (columns) to a row of each pattern (rows).

    With the features S known, the leaf is expected to give ``value`` times
    the chance of the others' conditions if the row meets all those of S, else 0.
    """
    n = len(chance).bit_length() - 1
    sets = np.arange(len(chance))
    inside = (sets[:, None] >> np.arange(n)) & 1
    size = inside.sum(axis=1)
    weight = np.array([1 / (n * math.comb(n - 1, s)) for s in range(n)] + [0.0])
    expected = value * chance[::-1]
    out = np.where(inside == 1, weight[size - 1][:, None], -weight[size][:, None]) * expected[:, None]
    for j in range(n):  # a pattern gets the sum over all sets inside it
        pairs = out.reshape(-1, 2, 1 << j, n)
        pairs[:, 1] += pairs[:, 0]
    return out


def feature_columns(rows: DataFrame, trees: TreeEnsemble) -> DataFrame:
    return rows.select(*[(q(f).cast("string") if f in trees.text else clean_double(q(f))).alias(f) for f in trees.features])


def with_contributions(rows: DataFrame, trees: TreeEnsemble, chances: list[np.ndarray], out: str = "contributions") -> tuple[DataFrame, float]:
    """The rows with an array of contributions, in the order of ``trees.features``; and the margin expected of any row.

    Contributions and expected margin add up to the row's margin. NaN counts as null.
    """
    shared = rows.sparkSession.sparkContext.broadcast((trees, chances))
    base = sum(value * chance[-1] for (value, _), chance in zip(trees.leaves(lambda node, left: 1), chances, strict=True))
    place = {f: i for i, f in enumerate(trees.features)}

    def run(batches):
        model, chances = shared.value
        tables = [shapley_table(value, chance) for (value, _), chance in zip(model.leaves(lambda node, left: 1), chances, strict=True)]
        for batch in batches:
            total = np.zeros((batch.num_rows, len(place)))
            asked = pa.RecordBatch.from_struct_array(batch.column(batch.num_columns - 1))
            for (_, features, bits), table in zip(model.patterns(asked), tables, strict=True):
                if features:
                    total[:, [place[f] for f in features]] += table[bits]
            ends = pa.array(np.arange(0, total.size + 1, len(place) or 1, dtype=np.int32)) if place else pa.array(np.zeros(batch.num_rows + 1, np.int32))
            values = pa.ListArray.from_arrays(ends, pa.array(total.ravel()))
            yield pa.record_batch([*batch.columns[:-1], values], [*batch.schema.names[:-1], out])

    kept = rows.drop(out)
    inputs = [(q(f).cast("string") if f in trees.text else clean_double(q(f))).alias(f) for f in trees.features]
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    asked = kept.select("*", F.struct(*inputs).alias("_inputs")) if inputs else kept.withColumn("_inputs", F.struct(F.lit(0).alias("none")))
    return asked.mapInArrow(run, schema), float(base)


# ---------------------------------------------------------------- where trees come from


def load_trees(nodes: DataFrame, run_id: int | None = None) -> TreeEnsemble:
    """One run of a table of numbered nodes (the children of k are 2k and 2k + 1); the smallest run unless given.

    Columns: run_id, tree, node, feature and level (empty where none), threshold, null_left, value, cover.
    """
    if run_id is None:
        run_id = nodes.agg(F.min("run_id")).first()[0]
    trees: dict[int, dict[int, Node]] = {}
    for r in nodes.where(F.col("run_id") == run_id).collect():
        trees.setdefault(r["tree"], {})[r["node"]] = Node(
            r["feature"] or None, r["level"] or None, r["threshold"], r["null_left"], r["value"], r["cover"], 2 * r["node"], 2 * r["node"] + 1
        )
    if not trees:
        raise ValueError(f"no trees of run {run_id}")
    return TreeEnsemble([trees[t] for t in sorted(trees)], [1] * len(trees))


def boosted_model_trees(model: GBTClassificationModel, features: list[str]) -> TreeEnsemble:
    """The trees of a fitted MLlib model; ``features`` names the entries of its feature vector.

    Leaves are scaled so that the margin is the log-odds of class 1. The nodes
    are read from the model's saved form.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.active()
    path = new_output_dir(spark, "trees")
    model.write().save(path)
    trees: list[dict[int, Node]] = [{} for _ in model.treeWeights]
    for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():
        split, leaf = r["split"], r["leftChild"] < 0
        if not leaf and split["numCategories"] >= 0:
            raise ValueError("categorical splits inside the feature vector aren't supported; encode the levels as columns")
        threshold = 0.0 if leaf else split["leftCategoriesOrThreshold"][0]
        value = 2 * model.treeWeights[r["treeID"]] * r["prediction"] if leaf else 0.0
        trees[r["treeID"]][r["id"]] = Node(None if leaf else features[split["featureIndex"]], None, threshold, False, value, float(r["rawCount"]), r["leftChild"], r["rightChild"])
    return TreeEnsemble(trees, [0] * len(trees))
