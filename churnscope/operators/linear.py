"""Scoring and explaining a linear run from its fitted terms.

A run's terms (feature, level, centre, scale, weight) are model-sized, so
they are read once on the driver and turned into one column expression per
term. Scoring and contributions are then projections over the rows.

Numeric term value: (x - centre) / scale, 0 when x is missing.
Level term value: 1 when the column equals the level exactly, else 0.
margin = intercept + sum(weight * value); probability = sigmoid(margin).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import clean_double, q


@dataclass(frozen=True)
class Term:
    feature: str
    level: str | None
    center: float
    scale: float
    weight: float


@dataclass(frozen=True)
class LinearRun:
    run_id: int
    intercept: float
    threshold: float
    terms: tuple[Term, ...]


def load_run(runs: DataFrame, terms: DataFrame, run_id: int | None = None) -> LinearRun:
    """Read one logistic run with terms (the first finished one by run_id when not given)."""
    if run_id is None:
        ids = terms.select("run_id").distinct()
        cand = runs.where((F.col("status") == "FINISHED") & F.col("intercept").isNotNull()).join(ids, "run_id")
        first = cand.orderBy("run_id").select("run_id").first()
        if first is None:
            raise ValueError("no finished logistic run with terms")
        run_id = first[0]
    r = runs.where(F.col("run_id") == run_id).select("intercept", "threshold").first()
    if r is None:
        raise ValueError(f"run {run_id} not found")
    rows = terms.where(F.col("run_id") == run_id).orderBy("feature", F.col("level").asc_nulls_first()).collect()
    ts = tuple(Term(t["feature"], t["level"], float(t["center"]), float(t["scale"]), float(t["weight"])) for t in rows)
    return LinearRun(int(run_id), float(r["intercept"] or 0.0), float(r["threshold"]), ts)


def term_value(t: Term) -> Column:
    if t.level is None:
        x = clean_double(q(t.feature))
        return F.coalesce((x - F.lit(t.center)) / F.lit(t.scale), F.lit(0.0))
    return F.when(q(t.feature).cast("string") == F.lit(t.level), F.lit(1.0)).otherwise(F.lit(0.0))


def margin(run: LinearRun) -> Column:
    out = F.lit(run.intercept)
    for t in run.terms:
        out = out + F.lit(t.weight) * term_value(t)
    return out


def probability(run: LinearRun) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin(run)))


def score(df: DataFrame, run: LinearRun, keep: list[str]) -> DataFrame:
    out = df.select(*[q(c) for c in keep], probability(run).alias("probability"))
    return out.withColumn("run_id", F.lit(run.run_id).cast("long")).withColumn(
        "prediction", (F.col("probability") >= F.lit(run.threshold)).cast("int")
    )


def contributions(df: DataFrame, run: LinearRun, id_col: str) -> DataFrame:
    """weight * (z - mean z) per row and term, the mean taken over all input rows."""
    zs = [term_value(t) for t in run.terms]
    means = df.agg(*[F.avg(z).alias(f"_m{i}") for i, z in enumerate(zs)]).withColumn("_j", F.lit(0))
    rows = df.select(q(id_col), *[z.alias(f"_z{i}") for i, z in enumerate(zs)]).withColumn("_j", F.lit(0))
    joined = rows.join(means, "_j")
    items = F.array(
        *[
            F.struct(
                F.lit(t.feature).alias("feature"),
                F.lit(t.level).cast("string").alias("level"),
                (F.lit(t.weight) * (F.col(f"_z{i}") - F.col(f"_m{i}"))).alias("contribution"),
            )
            for i, t in enumerate(run.terms)
        ]
    )
    return joined.select(q(id_col), F.explode(items).alias("c")).select(q(id_col), "c.*")


def feature_contributions(df: DataFrame, run: LinearRun) -> dict[str, Column]:
    """Per feature, what all of its terms add to a row's margin against the mean over ``df``."""
    if not run.terms:
        return {}
    means = df.agg(*[F.avg(term_value(t)) for t in run.terms]).first()
    out: dict[str, Column] = {}
    for t, mean in zip(run.terms, means, strict=True):
        part = F.lit(t.weight) * (term_value(t) - F.lit(mean).cast("double"))
        out[t.feature] = out[t.feature] + part if t.feature in out else part
    return out


def main_reason(raised: dict[str, Column]) -> Column:
    """The feature of the largest contribution, the alphabetically first on ties; null without features."""
    if not raised:
        return F.lit(None).cast("string")
    first = F.array_min(F.array(*[F.struct((-c).alias("minus"), F.lit(name).alias("feature")) for name, c in raised.items()]))
    return first.getField("feature")


def mean_abs_contributions(df: DataFrame, run: LinearRun) -> DataFrame:
    """Mean |contribution| per term, from two aggregates (means, then mean absolute deviations)."""
    zs = [term_value(t) for t in run.terms]
    means = df.agg(*[F.avg(z).alias(f"_m{i}") for i, z in enumerate(zs)]).first()
    agg = df.agg(*[F.avg(F.abs(F.lit(t.weight) * (zs[i] - F.lit(means[f"_m{i}"])))).alias(f"_a{i}") for i, t in enumerate(run.terms)])
    items = F.array(
        *[
            F.struct(F.lit(t.feature).alias("feature"), F.lit(t.level).cast("string").alias("level"), F.col(f"_a{i}").alias("mean_abs"))
            for i, t in enumerate(run.terms)
        ]
    )
    return agg.select(F.explode(items).alias("c")).select("c.*")
