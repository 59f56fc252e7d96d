"""Scalar column expressions shared by the operators.

Every helper returns a ``Column`` so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def q(name: str) -> Column:
    """A column by name, quoted so spaces, dots and '&' are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def missing(c: Column) -> Column:
    """True for NULL and for NaN (NaN is only possible in floating columns)."""
    return c.isNull() | F.isnan(c)


def clean_double(c: Column) -> Column:
    """Cast to double with NaN read as NULL."""
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def safe_ratio(a: Column, b: Column, fill: float = 0.0) -> Column:
    """a / b, or ``fill`` when b is 0 or either side is null."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(fill))


def log1p_safe(a: Column) -> Column:
    """ln(1 + a); NULL when a is null or a <= -1."""
    a = a.cast("double")
    return F.when(a > -1.0, F.log1p(a))


def clipped_sqrt(a: Column) -> Column:
    """sqrt(max(a, 0)); null stays null."""
    a = a.cast("double")
    return F.sqrt(F.when(a < 0, F.lit(0.0)).otherwise(a))


def clip(c: Column, lower: float | None, upper: float | None) -> Column:
    """Clamp into [lower, upper]; null stays null (unlike greatest/least)."""
    out = c.cast("double")
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(float(lower))).otherwise(out)
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(float(upper))).otherwise(out)
    return out


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def null_safe_product(cols: Iterable[Column]) -> Column:
    """Product that skips null factors; all null gives 1."""
    out = F.lit(1.0)
    for c in cols:
        out = out * F.coalesce(c.cast("double"), F.lit(1.0))
    return out


def round_half_away(c: Column, digits: int) -> Column:
    """Round with halves away from zero (Spark's ``round``)."""
    return F.round(c, digits)
