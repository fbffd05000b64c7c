"""Numeric column helpers shared by features, profiling and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so aggregates skip it the way missing values are skipped."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def non_finite_to_null(c: Column | str) -> Column:
    """NaN, +infinity and -infinity all become NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def present(c: Column | str, is_floating: bool) -> Column:
    """True where the value counts as present: not NULL and, for doubles, not NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) if is_floating else c.isNotNull()


def log1p_or_null(c: Column | str) -> Column:
    """ln(1 + x), NULL where x <= -1 instead of NaN or -infinity."""
    c = col_of(c)
    return F.when(c > F.lit(-1), F.log1p(c))


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale, round half to even, scale back: 0.125 gives 0.12 at two places."""
    scale = float(10**places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def exact_mean(c: Column | str) -> Column:
    """Mean from an exact DECIMAL sum, so the result does not depend on
    partitioning or summation order."""
    c = col_of(c)
    return F.sum(c.cast("decimal(38,10)")).cast("double") / F.count(c)


def is_floating(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def numeric_columns(schema: StructType, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of numeric columns in table order (timestamps and text excluded)."""
    return [f.name for f in schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
