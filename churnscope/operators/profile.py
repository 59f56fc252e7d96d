"""Validation and profiling of a table.

Every report is a DataFrame with one row per column (or per column and bin).
Statistics for all columns come from one aggregate; order statistics and
frequencies come from the table of distinct values per column, which is
small for categorical and discrete columns and never gathered into a single
task for continuous ones.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.columns import clean_double, is_numeric_type, missing, q
from churnscope.functions.order import repeat_rows
from churnscope.functions.prefix import ordered_prefix, reused
from churnscope.functions.stats import column_stats, exact_quantiles, long_values, value_counts

log = logging.getLogger(__name__)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_FACTOR = 1.5
FREQUENT_VALUES = 1000  # per column, at most


class TableCheckError(ValueError):
    """Raised when a table fails validation."""


# ---------------------------------------------------------------- validation


def validation_report(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """One row: rows, n_columns, missing (required names absent), status."""
    names = set(df.columns)
    absent = [c for c in required if c not in names]
    n_cols = len(df.columns)
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    status = (
        F.when((F.col("rows") == 0) | F.lit(n_cols == 0), F.lit("empty"))
        .when(F.lit(bool(absent)), F.lit("missing_columns"))
        .otherwise(F.lit("ok"))
    )
    return counted.select(
        F.col("rows").cast("long"),
        F.lit(n_cols).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in absent]).cast(T.ArrayType(T.StringType())).alias("missing"),
        status.alias("status"),
    )


def require_valid(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Raise ``TableCheckError`` naming the problem unless the table is non-empty with its columns."""
    if not df.columns:
        raise TableCheckError("table is empty: it has no columns")
    absent = [c for c in required if c not in df.columns]
    if df.isEmpty():
        raise TableCheckError("table is empty: it has no rows")
    if absent:
        raise TableCheckError(f"table is missing required columns: {absent}")
    return df


# ---------------------------------------------------------------- column profile


def data_profile(df: DataFrame) -> DataFrame:
    """Type, numeric class, non-null and null counts per column; table rows and duplicate rows."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = q(f.name)
        is_missing = missing(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        aggs.append(F.count(F.when(is_missing, F.lit(1))).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    one = counts.withColumn("_k", F.lit(0)).join(distinct.withColumn("_k", F.lit(0)), "_k")
    items = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(is_numeric_type(f.dataType)).alias("is_numeric"),
                (F.col("_rows") - F.col(f"_m{i}")).alias("non_null"),
                F.col(f"_m{i}").alias("nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return one.select(F.explode(items).alias("p"), "_rows", "_distinct").select(
        "p.*",
        F.col("_rows").cast("long").alias("rows"),
        (F.col("_rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"),
    )


def numeric_ranges(df: DataFrame) -> DataFrame:
    cols = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    return column_stats(df, cols).select("column_name", "min", "max")


def k_smallest(values: DataFrame, keys: Sequence[str], value: str, k: int) -> DataFrame:
    """The k smallest distinct values per group as an array, by repeated minimum.

    Each step is one aggregate over the distinct values, so no group is ever
    gathered whole.
    """
    keys = list(keys)
    found = values.groupBy(*keys).agg(F.min(value).alias("_v0"))
    for i in range(1, k):
        prev = F.col(f"_v{i - 1}")
        nxt = values.join(found, keys, "inner").where(F.col(value) > prev).groupBy(*keys).agg(F.min(value).alias(f"_v{i}"))
        found = found.join(nxt, keys, "left")
    arr = F.filter(F.array(*[F.col(f"_v{i}") for i in range(k)]), lambda x: x.isNotNull())
    return found.select(*keys, arr.alias("smallest"))


def string_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), q(c).alias("value")) for c in cols]
    out = df.select(F.explode(F.array(*structs)).alias("_kv")).select("_kv.column_name", "_kv.value")
    return out.where(F.col("value").isNotNull())


def category_cardinality(df: DataFrame, examples: int = 3) -> DataFrame:
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    distinct = string_long(df, cols).distinct()
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    ex = k_smallest(distinct, ["column_name"], "value", examples)
    base = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = base.join(counts, "column_name", "left").join(ex, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        F.coalesce(F.col("smallest"), F.array().cast("array<string>")).alias("examples"),
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Columns with missing values (null or NaN): count and percent (2 dp), largest first."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = q(f.name)
        m = missing(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        aggs.append(F.count(F.when(m, F.lit(1))).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing")) for i, f in enumerate(fields)])
    out = counts.select(F.explode(items).alias("m"), "_rows").select("m.*", "_rows").where(F.col("missing") > 0)
    pct = F.round(F.lit(100.0) * F.col("missing") / F.col("_rows"), 2)
    return out.select("column_name", F.col("missing").cast("long"), pct.alias("percent")).orderBy(
        F.col("missing").desc(), F.col("column_name").asc()
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Numeric: count, mean, std, min, quartiles, max. Text: count, unique, top, freq."""
    num = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    txt = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    parts = []
    if num:
        st = column_stats(df, num)
        qs = exact_quantiles(long_values(df, num), ["column_name"], {"q25": 0.25, "q50": 0.5, "q75": 0.75})
        nums = st.join(qs, "column_name", "left").select(
            "column_name", F.col("n").alias("count"), "mean", F.col("std_samp").alias("std"), "min",
            "q25", "q50", "q75", "max",
            F.lit(None).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("freq"),
        )
        parts.append(nums)
    if txt:
        vc = string_long(df, txt).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
        top = vc.groupBy("column_name").agg(
            F.sum("cnt").alias("count"),
            F.count(F.lit(1)).alias("unique"),
            F.min_by("value", F.struct((-F.col("cnt")).alias("a"), F.col("value").alias("b"))).alias("top"),
            F.max("cnt").alias("freq"),
        )
        base = df.sparkSession.createDataFrame([(c,) for c in txt], "column_name string")
        strs = base.join(top, "column_name", "left").select(
            "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
            F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"), "top", F.col("freq").cast("long"),
        )
        parts.append(strs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- duplicates


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Each repeat of a whole row after its first occurrence (null equals null, NaN equals NaN)."""
    cols = df.columns
    counted = df.groupBy(*[q(c) for c in cols]).agg((F.count(F.lit(1)) - 1).alias("_extra")).where(F.col("_extra") > 0)
    return repeat_rows(counted, "_extra").select(*[q(c) for c in cols])


# ---------------------------------------------------------------- outliers and distributions


def quartile_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n, min, max, q1, median, q3 and the 1.5 IQR fences."""
    st = column_stats(df, cols).select("column_name", "n", "min", "max", "mean", "std_samp")
    qs = exact_quantiles(long_values(df, cols), ["column_name"], QUARTILES)
    out = st.join(qs, "column_name", "left")
    iqr = F.col("q3") - F.col("q1")
    return out.withColumn("lower_fence", F.col("q1") - IQR_FACTOR * iqr).withColumn(
        "upper_fence", F.col("q3") + IQR_FACTOR * iqr
    )


def iqr_outliers(df: DataFrame, column: str, id_col: str = "CustomerID") -> DataFrame:
    """Rows whose value lies strictly outside the column's 1.5 IQR fences."""
    lower, upper = quartile_table(df, [column]).select("lower_fence", "upper_fence").first()
    return df.select(q(id_col), clean_double(q(column)).alias("value")).where(~F.col("value").between(lower, upper))


def distinct_value_table(df: DataFrame, cols: Sequence[str], quartiles: DataFrame) -> DataFrame:
    """Distinct (column, value, cnt) joined with the column's quartile row."""
    vc = value_counts(long_values(df, cols), ["column_name"])
    return vc.join(quartiles, "column_name", "inner")


def outlier_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    qt = quartile_table(df, cols)
    vc = distinct_value_table(df, cols, qt.select("column_name", "lower_fence", "upper_fence"))
    outside = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    cnt = vc.groupBy("column_name").agg(F.sum(F.when(outside, F.col("cnt")).otherwise(0)).alias("outliers"))
    out = qt.join(cnt, "column_name", "left")
    return out.select(
        "column_name", "q1", "q3", "lower_fence", "upper_fence",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"),
    )


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    qt = quartile_table(df, cols)
    vc = distinct_value_table(df, cols, qt.select("column_name", "lower_fence", "upper_fence"))
    lo, hi, v = F.col("lower_fence"), F.col("upper_fence"), F.col("value")
    agg = vc.groupBy("column_name").agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.sum(F.when((v < lo) | (v > hi), F.col("cnt")).otherwise(0)).alias("outliers"),
    )
    out = qt.join(agg, "column_name", "left")
    return out.select(
        "column_name", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"),
    )


def histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Equal-width bins per column; width is the smaller of Sturges and Freedman-Diaconis."""
    qt = quartile_table(df, cols)
    rng = F.col("max") - F.col("min")
    n = F.col("n").cast("double")
    sturges = rng / (F.log2(n) + 1)
    fd = 2 * (F.col("q3") - F.col("q1")) * F.pow(n, -1.0 / 3.0)
    width = F.when(fd <= 0, sturges).otherwise(F.least(sturges, fd))
    bins = F.when(rng == 0, F.lit(1)).otherwise(F.greatest(F.ceil(rng / width), F.lit(1))).cast("int")
    spec = qt.where(F.col("n") > 0).select("column_name", "min", "max", rng.alias("range"), bins.alias("bins"))
    spec = spec

    def edge(k):
        return F.col("min") + (k * F.col("range")) / F.col("bins")

    vc = value_counts(long_values(df, cols), ["column_name"]).join(spec, "column_name", "inner")
    g = F.least(F.greatest(F.floor((F.col("value") - F.col("min")) / F.col("range") * F.col("bins")), F.lit(0)), F.col("bins") - 1)
    vc = vc.withColumn("_g", F.when(F.col("range") == 0, F.lit(0)).otherwise(g).cast("int"))
    fixed = (
        F.when((F.col("_g") > 0) & (F.col("value") < edge(F.col("_g"))), F.col("_g") - 1)
        .when((F.col("_g") < F.col("bins") - 1) & (F.col("value") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = vc.withColumn("bin", fixed.cast("int")).groupBy("column_name", "bin").agg(F.sum("cnt").alias("count"))
    grid = spec.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
    out = grid.join(counts, ["column_name", "bin"], "left")
    const = F.col("range") == 0
    lower = F.when(const, F.col("min") - 0.5).otherwise(edge(F.col("bin")))
    upper = F.when(const, F.col("min") + 0.5).when(F.col("bin") == F.col("bins") - 1, F.col("max")).otherwise(edge(F.col("bin") + 1))
    return out.select(
        "column_name", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth on an even grid from min to max."""
    st = column_stats(df, cols).where((F.col("n") >= 2) & (F.col("std_samp") > 0))
    st = st.withColumn("h", F.col("std_samp") * F.pow(F.col("n").cast("double"), -0.2))
    spec = st.select("column_name", "n", "min", "max", "h")
    vc = value_counts(long_values(df, cols), ["column_name"]).join(spec, "column_name", "inner")
    step = (F.col("max") - F.col("min")) / (points - 1)
    grid = vc.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.when(F.col("point") == points - 1, F.col("max")).otherwise(F.col("min") + F.col("point") * step)
    z = (x - F.col("value")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = grid.groupBy("column_name", "point").agg(
        F.sum(F.col("cnt") * kernel).alias("_s"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first(x).alias("x"),
    )
    return dens.select("column_name", F.col("point").cast("int"), "x", (F.col("_s") / (F.col("n") * F.col("h"))).alias("density"))


# ---------------------------------------------------------------- rank correlation


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman's rho for every ordered pair over the rows where both are present.

    A value's rank depends on the other column only through the rows that
    column lacks. So each column is ranked once, on its distinct values, with
    one count for all its rows and one for each column that has nulls. The
    ranks go back to the rows, whose products are then summed.
    """
    cols = list(cols)
    rows = reused(df.select(F.monotonically_increasing_id().alias("row"), F.array(*[clean_double(q(c)) for c in cols]).alias("v")))
    present = [F.get("v", F.lit(i)).isNotNull() for i in range(len(cols))]
    counts = rows.agg(F.count(F.lit(1)), *[F.count_if(p) for p in present]).first()
    gaps = [i for i in range(len(cols)) if counts[i + 1] < counts[0]]
    slots = [gaps.index(i) + 1 if i in gaps else 0 for i in range(len(cols))]  # 0: no rows are lost to this column

    weights = [f"w{k}" for k in range(len(gaps) + 1)]
    flags = [F.lit(1), *[present[i].cast("int") for i in gaps]]
    values = rows.select(*[f.alias(w) for f, w in zip(flags, weights, strict=True)], F.posexplode("v").alias("c", "x")).where("x is not null")
    distinct = reused(values.groupBy("c", "x").agg(*[F.sum(w).alias(w) for w in weights]))
    sizes = distinct.groupBy("c").agg(*[F.sum(w).alias(f"n_{w}") for w in weights])
    # Ranks count from their mean, so that sums of products keep their digits.
    centred = [(F.col(f"{w}_before") + F.col(w) / 2 - F.col(f"n_{w}") / 2).alias(f"r_{w}") for w in weights]
    ranks = reused(ordered_prefix(distinct, ["c"], ["x"], weights, computed=True).join(sizes, "c").select("c", "x", *weights, *centred))

    spread = ranks.groupBy("c").agg(F.array(*[F.struct(F.sum(w).alias("n"), F.sum(F.col(w) * F.pow(f"r_{w}", F.lit(2))).alias("ss")) for w in weights]).alias("s"))
    spread = spread.select("c", F.posexplode("s").alias("slot", "s")).select("c", "slot", "s.*")
    cells = rows.select("row", F.posexplode("v").alias("c", "x")).where("x is not null")
    ranked = _with_ranks(cells, ranks.select("c", "x", "w0", F.array(*[f"r_{w}" for w in weights]).alias("r")), counts[0])
    products = ranked.groupBy("row").agg(F.collect_list("c").alias("c"), F.flatten(F.collect_list("r")).alias("r")).select("c", "r")
    products = products.mapInArrow(_rank_products(slots), "a int, b int, sab double").groupBy("a", "b").agg(F.sum("sab").alias("sab"))

    names = [(x, y, a, b, slots[a], slots[b]) for a, x in enumerate(cols) for b, y in enumerate(cols)]
    out = df.sparkSession.createDataFrame(names, "col_a string, col_b string, a int, b int, slot_a int, slot_b int")
    out = out.join(spread.toDF("a", "slot_b", "n", "saa"), ["a", "slot_b"], "left").join(spread.toDF("b", "slot_a", "_n", "sbb"), ["b", "slot_a"], "left")
    out = out.join(products, ["a", "b"], "left")
    rho = F.when(F.col("a") == F.col("b"), 1.0).otherwise(F.col("sab") / F.sqrt("saa") / F.sqrt("sbb"))
    return out.select("col_a", "col_b", F.when((F.col("saa") > 0) & (F.col("sbb") > 0), rho).alias("rho"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _with_ranks(cells: DataFrame, ranks: DataFrame, n_rows: int) -> DataFrame:
    """Every cell (row, c, x) with the ranks ``r`` of its value.

    A column has at most ``FREQUENT_VALUES`` values that fill so large a share
    of its rows; only their ranks are broadcast. The others, as many as there
    are rows where a column is unique, are joined by a shuffle that no
    frequent value makes uneven.
    """
    often = F.col("w0") * FREQUENT_VALUES >= n_rows
    frequent, rare = F.broadcast(ranks.where(often).drop("w0")), ranks.where(~often).drop("w0")
    others = cells.join(frequent, ["c", "x"], "left_anti")
    return cells.join(frequent, ["c", "x"]).unionByName(others.join(rare.hint("merge"), ["c", "x"]))


def _rank_products(slots: Sequence[int]):
    """Per pair of columns, the sum over rows of the product of their ranks, each taken where the other is present."""
    slots = np.array(slots, dtype=np.int64)
    width = int(slots.max(initial=0)) + 1

    def run(batches):
        total = np.zeros((len(slots), len(slots)))
        for batch in batches:
            cols, ranks = batch.column(0), batch.column(1)
            at = np.repeat(np.arange(len(cols)), cols.value_lengths().to_numpy())
            x = np.zeros((len(cols), len(slots), width))  # a missing value adds nothing
            x[at, cols.flatten().to_numpy()] = ranks.flatten().to_numpy().reshape(-1, width)
            for a, slot in enumerate(slots):
                total[a] += np.einsum("nb,nb->b", x[:, a, slots], x[:, :, slot])
        a, b = np.indices(total.shape, dtype=np.int32)
        yield pa.record_batch([pa.array(a.ravel()), pa.array(b.ravel()), pa.array(total.ravel())], ["a", "b", "sab"])

    return run


def warn_absent(names: Sequence[str], df: DataFrame) -> list[str]:
    absent = [c for c in names if c not in df.columns]
    for c in absent:
        log.warning("column %s is not in the table; skipped", c)
    return absent
