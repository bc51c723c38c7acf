"""Null-safe column helpers.

Missing values follow one rule set throughout the package:
  * a comparison with a missing value is false;
  * arithmetic, max and clip on a missing value give missing.
Spark's ``greatest``/``least`` skip nulls and ``NaN > x`` is true, so neither is
used directly on data that may hold gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

EPS = 1e-9


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL; other values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, keeping column order."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def is_true(cond: Column) -> Column:
    """A condition that is false when it evaluates to NULL."""
    return F.coalesce(cond, F.lit(False))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is NULL."""
    return F.when(is_true(cond), F.lit(1)).otherwise(F.lit(0))


def max0(c: Column) -> Column:
    """max(c, 0) that keeps NULL."""
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c > 0, c).otherwise(F.lit(0.0))


def clip01(c: Column) -> Column:
    """Clip to [0, 1], keeping NULL."""
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c < 0, F.lit(0.0))
        .when(c > 1, F.lit(1.0))
        .otherwise(c)
    )


def trim_space(c: Column) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
