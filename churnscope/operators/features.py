"""Feature derivation: arithmetic, group statistics, interactions, rules,
scores, flags, powers, percentile ranks and z-scores.

Row-wise features are column expressions added in one projection. Features
that need table statistics (group means, score ranges, ranks, z-scores)
learn them with aggregates and attach them as literals or through a join
with a small per-key table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import clean_double, clipped_sqrt, is_numeric_type, log1p_safe, null_safe_product, q, safe_ratio
from churnscope.functions.prefix import ordered_prefix
from churnscope.functions.stats import column_stats, exact_quantiles, long_values, value_counts
from churnscope.operators.stages import SpecEstimator, StateModel

MAX_GROUPS = 10_000
RANK_STRETCHES = 500

# ---------------------------------------------------------------- arithmetic


@dataclass(frozen=True)
class Arithmetic:
    name: str
    operation: str  # ratio, product, difference, sum, power, log, sqrt
    operands: tuple[str, ...]
    power: float = 2.0


def arithmetic_expr(spec: Arithmetic) -> Column:
    a = [clean_double(q(c)) for c in spec.operands]
    op = spec.operation
    if op == "ratio":
        return safe_ratio(a[0], a[1])
    if op == "product":
        return a[0] * a[1]
    if op == "difference":
        return a[0] - a[1]
    if op == "sum":
        return a[0] + a[1]
    if op == "power":
        v = F.pow(a[0], F.lit(spec.power))
        return F.when(~F.isnan(v), v)
    if op == "log":
        return log1p_safe(a[0])
    if op == "sqrt":
        return clipped_sqrt(a[0])
    raise ValueError(f"unknown operation {op!r}")


def arithmetic_features(df: DataFrame, specs: Sequence[Arithmetic]) -> DataFrame:
    return df.withColumns({s.name: arithmetic_expr(s) for s in specs})


# ---------------------------------------------------------------- group statistics


@dataclass(frozen=True)
class GroupStat:
    name: str
    group_by: str
    column: str
    function: str = "mean"  # mean, sum, count, std, min, max, median


_AGG = {
    "mean": F.avg,
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0.0)),
    "count": F.count,
    "std": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}


def group_stat_tables(df: DataFrame, specs: Sequence[GroupStat]) -> dict[str, DataFrame]:
    """One small table per group key: the key and every statistic over that key."""
    by_key: dict[str, list[GroupStat]] = {}
    for s in specs:
        by_key.setdefault(s.group_by, []).append(s)
    out = {}
    for key, ss in by_key.items():
        rows = df.where(q(key).isNotNull())
        aggs = [_AGG[s.function](clean_double(q(s.column))).cast("double").alias(s.name) for s in ss if s.function != "median"]
        out[key] = rows.groupBy(q(key)).agg(*aggs) if aggs else rows.select(q(key)).distinct()
        for s in ss:
            if s.function == "median":  # a group may be too large for one task's value list
                values = rows.select(q(key), clean_double(q(s.column)).alias("value")).where("value IS NOT NULL")
                out[key] = out[key].join(exact_quantiles(values, [key], {s.name: 0.5}), key, "left")
    return out


def attach_group_stats(df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Left-join each key's statistics; a null or unseen key gets NULL."""
    out = df
    for key, t in tables.items():
        out = out.join(t, on=key, how="left")
    return out


class GroupStatsModel(StateModel):
    def apply(self, df, spec, state):
        cols = {}
        for key, groups in state.items():
            text = group_text(df, key)
            for name, values in groups["values"].items():
                found = [(F.lit(g), F.lit(v)) for g, v in zip(groups["groups"], values, strict=True) if v is not None]
                known = F.create_map(*[x for pair in found for x in pair]) if found else None
                cols[name] = F.lit(None).cast("double") if known is None else F.try_element_at(known, text)
        return df.withColumns(cols)


def group_text(df: DataFrame, key: str) -> Column:
    """A group's value as text, the same for whole numbers of every type."""
    return (q(key).cast("double") if is_numeric_type(df.schema[key].dataType) else q(key)).cast("string")


class GroupStats(SpecEstimator):
    """Statistics of groups, learned once and attached to later rows; a null or unknown group gives NULL.

    For keys of up to ``MAX_GROUPS`` values, as the statistics are part of the
    model. ``attach_group_stats`` joins those of larger keys.
    """

    model_class = GroupStatsModel

    def __init__(self, stats: Sequence[GroupStat] = ()):
        super().__init__(stats=[asdict(s) for s in stats])

    def learn(self, df):
        state = {}
        for key, table in group_stat_tables(df, [GroupStat(**s) for s in self.get_spec()["stats"]]).items():
            names = [c for c in table.columns if c != key]
            rows = table.select(group_text(table, key).alias("_group"), *names).limit(MAX_GROUPS + 1).collect()
            if len(rows) > MAX_GROUPS:
                raise ValueError(f"{key} has more than {MAX_GROUPS} values; join its statistics with attach_group_stats")
            state[key] = {"groups": [r["_group"] for r in rows], "values": {n: [r[n] for r in rows] for n in names}}
        return state


def declared_features(df: DataFrame, declared: Sequence[Arithmetic | GroupStat]) -> DataFrame:
    """Add features in the order of their declarations, so that later ones can use earlier ones."""
    for d in declared:
        if isinstance(d, GroupStat):
            df = attach_group_stats(df, group_stat_tables(df, [d]))
        else:
            df = arithmetic_features(df, [d])
    return df


# ---------------------------------------------------------------- interactions and rules


def interaction_features(df: DataFrame, specs: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Products of columns in which a missing factor is skipped (all missing gives 1)."""
    return df.withColumns({name: null_safe_product([clean_double(q(c)) for c in cols]) for name, cols in specs})


def first_match(rules: Sequence[tuple[Column, int]], default: int) -> Column:
    """The value of the first rule that holds; unknown conditions do not hold."""
    out = None
    for cond, value in rules:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(value)) if out is None else out.when(c, F.lit(value))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def labelled_bins(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (a, b], the lowest also including a; outside or missing gives NULL."""
    v = clean_double(c)
    out = None
    for i, label in enumerate(labels):
        lo, hi = float(edges[i]), float(edges[i + 1])
        cond = ((v >= lo) if i == 0 else (v > lo)) & (v <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


# ---------------------------------------------------------------- weighted scores


class MinMaxScoreModel(StateModel):
    def apply(self, df, spec, state):
        cols = {}
        for name, terms in spec["scores"].items():
            raw = weighted_sum(terms)
            lo, hi = state.get(name, [None, None])
            if lo is None or hi is None or hi == lo:
                cols[name] = F.lit(None).cast("double")
            else:
                cols[name] = F.lit(100.0) * (raw - F.lit(lo)) / F.lit(hi - lo)
        return df.withColumns(cols)


def weighted_sum(terms: Sequence[Sequence]) -> Column:
    """Sum of weight * column (+ constant); a term is [weight, column] or [weight, column, offset].

    A term with an offset contributes weight * (offset - column).
    """
    out = None
    for t in terms:
        w, c = float(t[0]), clean_double(q(t[1]))
        part = F.lit(w) * (F.lit(float(t[2])) - c) if len(t) > 2 else F.lit(w) * c
        out = part if out is None else out + part
    return out


class MinMaxScores(SpecEstimator):
    """Weighted sums scaled to 0-100 by the minimum and maximum seen when fitting.

    New rows may fall outside 0-100 and are not clamped.
    """

    model_class = MinMaxScoreModel

    def __init__(self, scores: dict | None = None):
        super().__init__(scores=scores or {})

    def learn(self, df):
        scores = self.get_spec()["scores"]
        aggs = []
        for name, terms in scores.items():
            raw = weighted_sum(terms)
            aggs += [F.min(raw).alias(f"{name}__min"), F.max(raw).alias(f"{name}__max")]
        r = df.agg(*aggs).first()
        return {name: [r[f"{name}__min"], r[f"{name}__max"]] for name in scores}


# ---------------------------------------------------------------- powers, z-scores, ranks


def column_powers(df: DataFrame, specs: Sequence[tuple[str, Sequence[int]]]) -> DataFrame:
    cols = {}
    for c, degrees in specs:
        for d in degrees:
            v = F.pow(clean_double(q(c)), F.lit(float(d)))
            cols[f"{c}_power_{d}"] = F.when(~F.isnan(v), v)
    return df.withColumns(cols)


class ZScoreModel(StateModel):
    def apply(self, df, spec, state):
        cols = {}
        for c, (mean, std) in state.items():
            v = clean_double(q(c))
            if std is not None and std > 0:
                cols[f"{c}_zscore"] = (v - F.lit(mean)) / F.lit(std)
            else:
                cols[f"{c}_zscore"] = F.when(v.isNotNull(), F.lit(0.0))
        return df.withColumns(cols)


class ZScores(SpecEstimator):
    """Standard scores with the sample standard deviation; 0 when it is 0 or undefined."""

    model_class = ZScoreModel

    def __init__(self, cols: Sequence[str] = ()):
        super().__init__(cols=list(cols))

    def learn(self, df):
        rows = column_stats(df, self.get_spec()["cols"]).collect()
        return {r["column_name"]: [r["mean"], r["std_samp"]] for r in rows}


def rank_tables(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and distinct value: the average-rank percentile among the column's values."""
    vc = value_counts(long_values(df, cols), ["column_name"])
    pre = ordered_prefix(vc, ["column_name"], ["value"], ["cnt"])
    n = vc.groupBy("column_name").agg(F.sum("cnt").alias("_n"))
    out = pre.join(n, "column_name")
    pct = (F.col("cnt_before") + (F.col("cnt") + 1) / 2.0) / F.col("_n")
    return out.select("column_name", "value", pct.alias("pct"))


def percentile_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``{col}_percentile_rank`` = (values below + (ties + 1) / 2) / n; missing stays null.

    Ranks are computed on distinct values and joined back per column, so no
    window spans the whole table.
    """
    ranks = rank_tables(df, cols)
    out = df
    for c in cols:
        t = ranks.where(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("pct").alias(f"{c}_percentile_rank"))
        out = out.withColumn(f"_v_{c}", clean_double(q(c))).join(t, f"_v_{c}", "left").drop(f"_v_{c}")
    return out


class PercentileRankModel(StateModel):
    def apply(self, df, spec, state):
        for c, knots in state.items():
            name = f"{c}_percentile_rank"
            if not knots:
                df = df.withColumn(name, F.lit(None).cast("double"))
                continue
            values, ranks = zip(*knots, strict=True)
            numbers = lambda xs: F.expr(f"array({', '.join(f'{x!r}D' for x in xs)})")
            value = clean_double(q(c))
            cut = Bucketizer(splits=[-math.inf, *values, math.inf], inputCol="_value", outputCol="_place", handleInvalid="keep")
            df = cut.transform(df.withColumn("_value", F.coalesce(value, F.lit(math.nan))))
            # Place p lies from knot p - 1 to knot p; the first and last places are open ends.
            at = F.col("_place").cast("int")
            low, high = F.get(numbers(values), at - 1), F.get(numbers(values), at)
            below, above = F.get(numbers(ranks), at - 1), F.get(numbers(ranks), at)
            between = below + (above - below) * (value - low) / (high - low)
            rank = F.when(at == 0, 0.0).when(value == low, below).when(at == len(values), 1.0).otherwise(between)
            df = df.withColumn(name, F.when(value.isNotNull(), rank)).drop("_value", "_place")
        return df


class PercentileRanks(SpecEstimator):
    """The percentile rank that a value has among the rows of the fit; missing stays null.

    The model keeps the ends of 500 equal stretches of ranks a column and draws
    straight lines between them, so it is at most 0.002 off.
    """

    model_class = PercentileRankModel

    def __init__(self, cols: Sequence[str] = ()):
        super().__init__(cols=list(cols))

    def learn(self, df):
        cols = self.get_spec()["cols"]
        point = F.struct("value", "pct")
        ends = rank_tables(df, cols).groupBy("column_name", F.floor(F.col("pct") * RANK_STRETCHES)).agg(F.min(point).alias("a"), F.max(point).alias("b")).collect()
        return {c: sorted({tuple(p) for r in ends if r["column_name"] == c for p in (r["a"], r["b"])}) for c in cols}
