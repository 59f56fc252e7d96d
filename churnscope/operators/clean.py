"""Cleaning and encoding: drop, impute, cap, remove, filter, one-hot, scale.

Stages that learn from data (fill values, bounds, levels, centres and
scales) are Estimator/Model pairs: ``fit`` runs one aggregate job over the
training rows, ``transform`` is a projection with the fitted values as
literals, so it adds no shuffle and works on streams.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import clean_double, clip, missing, q
from churnscope.functions.stats import column_stats, exact_quantiles, long_values
from churnscope.operators.profile import quartile_table, string_long
from churnscope.operators.stages import SpecEstimator, StateModel

log = logging.getLogger(__name__)

LOW_Q, HIGH_Q = 0.01, 0.99
MAX_LEVEL_COLUMNS = 10_000


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns, warning about names the table does not have."""
    for c in names:
        if c not in df.columns:
            log.warning("drop_columns: %s is not in the table; ignored", c)
    keep = [c for c in df.columns if c not in set(names)]
    return df.select(*[q(c) for c in keep])


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where the predicate is true; false and unknown are dropped."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(F.coalesce(cond, F.lit(False)))


# ---------------------------------------------------------------- statistics for stages


def fill_values(df: DataFrame, cols: Sequence[str], strategy: str, constant: float = 0.0) -> dict:
    """Fill value per column: median, mean, mode (smallest on ties, 0 if all missing) or constant."""
    cols = list(cols)
    if not cols:
        return {}
    if strategy == "constant":
        return {c: float(constant) for c in cols}
    if strategy == "mean":
        st = column_stats(df, cols).collect()
        return {r["column_name"]: r["mean"] for r in st}
    if strategy == "median":
        qs = exact_quantiles(long_values(df, cols), ["column_name"], {"median": 0.5}).collect()
        got = {r["column_name"]: r["median"] for r in qs}
        return {c: got.get(c) for c in cols}
    if strategy == "mode":
        vc = long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
        top = vc.groupBy("column_name").agg(
            F.min_by("value", F.struct((-F.col("cnt")).alias("a"), F.col("value").alias("b"))).alias("mode")
        ).collect()
        got = {r["column_name"]: r["mode"] for r in top}
        return {c: got.get(c, 0.0) for c in cols}
    raise ValueError(f"unknown fill strategy {strategy!r}")


class ImputerModel(StateModel):
    def apply(self, df, spec, state):
        out = []
        for c in df.columns:
            if c in state:
                v = state[c]
                col = clean_double(q(c))
                out.append((F.coalesce(col, F.lit(v).cast("double")) if v is not None else col).alias(c))
            else:
                out.append(q(c))
        return df.select(*out)


class Imputer(SpecEstimator):
    """Fill missing (null or NaN) numeric values; ints are widened to double."""

    model_class = ImputerModel

    def __init__(self, cols: Sequence[str] = (), strategy: str = "mean", constant: float = 0.0, per_column: dict | None = None):
        super().__init__(cols=list(cols), strategy=strategy, constant=constant, per_column=per_column or {})

    def learn(self, df):
        spec = self.get_spec()
        per = spec.get("per_column") or {}
        groups: dict[str, list[str]] = {}
        for c in spec["cols"]:
            groups.setdefault(per.get(c, spec["strategy"]), []).append(c)
        state = {}
        for strategy, cols in groups.items():
            state.update(fill_values(df, cols, strategy, spec.get("constant", 0.0)))
        return state


class TextImputerModel(StateModel):
    def apply(self, df, spec, state):
        return df.select(*[(F.coalesce(q(c), F.lit(state[c])).alias(c) if state.get(c) is not None else q(c)) for c in df.columns])


class TextImputer(SpecEstimator):
    """Fill missing text with the most frequent value (smallest on ties)."""

    model_class = TextImputerModel

    def __init__(self, cols: Sequence[str] = ()):
        super().__init__(cols=list(cols))

    def learn(self, df):
        cols = self.get_spec()["cols"]
        if not cols:
            return {}
        vc = string_long(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
        top = vc.groupBy("column_name").agg(
            F.min_by("value", F.struct((-F.col("cnt")).alias("a"), F.col("value").alias("b"))).alias("mode")
        ).collect()
        return {r["column_name"]: r["mode"] for r in top}


# ---------------------------------------------------------------- outliers


def percentile_bounds(df: DataFrame, cols: Sequence[str], low: float = LOW_Q, high: float = HIGH_Q) -> dict:
    qs = exact_quantiles(long_values(df, cols), ["column_name"], {"lo": low, "hi": high}).collect()
    return {r["column_name"]: (r["lo"], r["hi"]) for r in qs}


class CapModel(StateModel):
    def apply(self, df, spec, state):
        return df.select(*[(clip(q(c), *state[c]).alias(c) if c in state else q(c)) for c in df.columns])


class OutlierCapper(SpecEstimator):
    """Clamp columns into [lower, upper]; when either bound is missing both come from the 1st/99th percentiles."""

    model_class = CapModel

    def __init__(self, bounds: dict | None = None, cols: Sequence[str] = (), low_q: float = LOW_Q, high_q: float = HIGH_Q):
        super().__init__(bounds=bounds or {}, cols=list(cols), low_q=low_q, high_q=high_q)

    def learn(self, df):
        spec = self.get_spec()
        bounds = {c: (b.get("lower"), b.get("upper")) for c, b in spec["bounds"].items()}
        for c in spec["cols"]:
            bounds.setdefault(c, (None, None))
        need = [c for c, (lo, hi) in bounds.items() if lo is None or hi is None]
        if need:
            got = percentile_bounds(df, need, spec["low_q"], spec["high_q"])
            for c in need:
                bounds[c] = got.get(c, (None, None))
        return {c: list(v) for c, v in bounds.items()}


class IqrClipper(SpecEstimator):
    """Clamp each column into its own 1.5 IQR fences (nulls stay null)."""

    model_class = CapModel

    def __init__(self, cols: Sequence[str] = ()):
        super().__init__(cols=list(cols))

    def learn(self, df):
        cols = self.get_spec()["cols"]
        rows = quartile_table(df, cols).collect()
        return {r["column_name"]: [r["lower_fence"], r["upper_fence"]] for r in rows}


def remove_outliers(df: DataFrame, columns: Sequence[tuple[str, float | None, float | None]],
                    low_q: float = LOW_Q, high_q: float = HIGH_Q) -> DataFrame:
    """Keep rows with lower <= value <= upper, column by column in order.

    A missing bound is that percentile of the rows still kept, so later
    columns see already filtered rows. Rows with a missing value are dropped.
    Each learned bound is one exact-quantile job over the rows kept so far.
    """
    out = df
    for c, lo, hi in columns:
        if lo is None or hi is None:
            got = percentile_bounds(out, [c], low_q, high_q).get(c, (None, None))
            lo = got[0] if lo is None else lo
            hi = got[1] if hi is None else hi
        v = clean_double(q(c))
        if lo is None or hi is None:
            out = out.where(F.lit(False))
        else:
            out = out.where(v.isNotNull() & (v >= F.lit(float(lo))) & (v <= F.lit(float(hi))))
    return out


# ---------------------------------------------------------------- one-hot encoding


def dummy_name(col: str, value: str) -> str:
    return f"{col}_{value}"


class OneHotModel(StateModel):
    def apply(self, df, spec, state):
        out = []
        for c in df.columns:
            if c in state:
                for level, name in state[c]:
                    hit = q(c).eqNullSafe(F.lit(level))
                    out.append(hit.cast(spec.get("dtype", "int")).alias(name))
            else:
                out.append(q(c))
        return df.select(*out)

    def feature_names(self, columns: Sequence[str]) -> list[str]:
        state = self.get_state()
        names = []
        for c in columns:
            names += [name for _, name in state[c]] if c in state else [c]
        return names


class OneHotEncoder(SpecEstimator):
    """Replace text columns by 0/1 columns ``{col}_{level}`` in sorted level order.

    ``drop_first`` drops the smallest level; ``max_levels`` keeps only the most
    frequent levels (ties by value), so rarer and unseen values encode as all
    zeros. Null encodes as all zeros. More than ``MAX_LEVEL_COLUMNS`` levels
    raise an error; ``wide.SparseOneHotEncoder`` takes any number.
    """

    model_class = OneHotModel

    def __init__(self, cols: Sequence[str] = (), drop_first: bool = True, max_levels: int | None = None, dtype: str = "int"):
        super().__init__(cols=list(cols), drop_first=drop_first, max_levels=max_levels, dtype=dtype)

    def learn(self, df):
        spec = self.get_spec()
        lv = level_table(df, spec["cols"], spec.get("max_levels")).limit(MAX_LEVEL_COLUMNS + 1).collect()
        if len(lv) > MAX_LEVEL_COLUMNS:
            raise ValueError(f"more than {MAX_LEVEL_COLUMNS} levels in {spec['cols']}: set max_levels or use SparseOneHotEncoder")
        levels: dict[str, list[str]] = {c: [] for c in spec["cols"]}
        for r in lv:
            levels[r["column_name"]].append(r["level"])
        for c in levels:
            levels[c] = sorted(levels[c])
            if spec["drop_first"] and levels[c]:
                levels[c] = levels[c][1:]
        # Column names are case-insensitive: a level whose name collides with an
        # earlier one (e.g. 'Mobile Phone' and 'MOBILE PHONE') gets a numeric suffix.
        taken = {c.lower() for c in spec.get("other_columns", [])}
        named = {}
        for c, vs in levels.items():
            named[c] = []
            for v in vs:
                base = dummy_name(c, v)
                name, k = base, 2
                while name.lower() in taken:
                    name, k = f"{base}__{k}", k + 1
                taken.add(name.lower())
                named[c].append([v, name])
        return named


def level_table(df: DataFrame, cols: Sequence[str], max_levels: int | None = None) -> DataFrame:
    """Rows per (column, level), with rank 1 = most frequent (ties by value); top ``max_levels`` only."""
    from pyspark.sql import Window

    vc = string_long(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    ranked = vc.withColumn("rank", F.row_number().over(w))
    if max_levels is not None:
        ranked = ranked.where(F.col("rank") <= max_levels)
    return ranked.select("column_name", F.col("value").alias("level"), F.col("rows").cast("long"), F.col("rank").cast("int"))


# ---------------------------------------------------------------- scaling


class ScaleModel(StateModel):
    def apply(self, df, spec, state):
        out = []
        for c in df.columns:
            if c in state:
                centre, div = state[c]
                v = clean_double(q(c))
                out.append(((v - F.lit(centre)) / F.lit(div)).alias(c) if centre is not None else v.alias(c))
            else:
                out.append(q(c))
        return df.select(*out)


class StandardScaler(SpecEstimator):
    """(x - mean) / population std; a constant column divides by 1."""

    model_class = ScaleModel

    def __init__(self, cols: Sequence[str] = ()):
        super().__init__(cols=list(cols))

    def learn(self, df):
        rows = column_stats(df, self.get_spec()["cols"]).collect()
        return {r["column_name"]: [r["mean"], (r["std_pop"] if r["std_pop"] else 1.0)] for r in rows}


class RobustScaler(SpecEstimator):
    """(x - median) / IQR; a zero IQR divides by 1."""

    model_class = ScaleModel

    def __init__(self, cols: Sequence[str] = ()):
        super().__init__(cols=list(cols))

    def learn(self, df):
        cols = self.get_spec()["cols"]
        qs = exact_quantiles(long_values(df, cols), ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()
        state = {c: [None, 1.0] for c in cols}
        for r in qs:
            iqr = r["q3"] - r["q1"]
            state[r["column_name"]] = [r["median"], iqr if iqr else 1.0]
        return state


class PolynomialModel(StateModel):
    def apply(self, df, spec, state):
        cols = spec["cols"]
        extra = []
        if spec["degree"] >= 2:
            for i, a in enumerate(cols):
                for b in cols[i:]:
                    extra.append((q(a).cast("double") * q(b).cast("double")).alias(f"{a} {b}" if a != b else f"{a}^2"))
        return df.select(*[q(c) for c in df.columns], *extra)


class PolynomialExpander(SpecEstimator):
    """All monomials up to degree 1 or 2 without a bias term, as named columns."""

    model_class = PolynomialModel

    def __init__(self, cols: Sequence[str] = (), degree: int = 2):
        super().__init__(cols=list(cols), degree=degree)

    def learn(self, df):
        return {}


# ---------------------------------------------------------------- table-level steps


def missing_share(df: DataFrame) -> DataFrame:
    """Share of missing (null or NaN) values per column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = q(f.name)
        m = missing(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        aggs.append(F.count(F.when(m, F.lit(1))).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("m")) for i, f in enumerate(fields)])
    return counts.select(F.explode(items).alias("x"), "_rows").select(
        "x.column_name", F.try_divide(F.col("x.m").cast("double"), F.col("_rows").cast("double")).alias("missing_share")
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Report each column's missing share and drop those above ``threshold``."""
    report = missing_share(df).withColumn("dropped", F.coalesce(F.col("missing_share") > threshold, F.lit(False)))
    dropped = [r["column_name"] for r in report.where("dropped").select("column_name").collect()]
    return report, df.drop(*dropped)


def missing_flags(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``{col}_missing`` = 1 when the value is null or NaN."""
    return df.withColumns({f"{c}_missing": missing(q(c)).cast("int") for c in cols})


def fill_numeric_zero(df: DataFrame) -> DataFrame:
    """Every numeric null or NaN becomes 0."""
    return df.na.fill(0)
