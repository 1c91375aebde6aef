"""Per-column operations a caller applies to chosen splits of a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_feature(df: DataFrame, key: str, column: str, splits: Sequence[str] | None = None) -> DataFrame:
    """(split, key, column) rows of the chosen splits: one keyed feature."""
    out = df.select("split", key, column)
    if splits is not None:
        out = out.where(F.col("split").isin(*splits))
    return out


def map_column(df: DataFrame, column: str, fn: Callable[[Column], Column], splits: Sequence[str] | None = None) -> DataFrame:
    """Replace ``column`` by ``fn(column)`` in the chosen splits; other rows keep their value.

    ``fn`` builds a Spark expression, so the work stays inside generated code.
    """
    mapped = fn(F.col(column))
    if splits is not None:
        mapped = F.when(F.col("split").isin(*splits), mapped).otherwise(F.col(column))
    return df.withColumn(column, mapped)


def map_column_python(
    df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series], return_type: str,
    splits: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``map_column`` for a vectorised Python function of a pandas Series (Arrow batches).

    For logic that has no Spark expression; prefer ``map_column`` otherwise.
    Rows outside the chosen splits keep their value, converted to
    ``return_type`` where the type changes (null when it cannot be).
    """
    udf = F.pandas_udf(fn, return_type)
    mapped = udf(F.col(column))
    if splits is not None:
        mapped = F.when(F.col("split").isin(*splits), mapped).otherwise(F.col(column).try_cast(return_type))
    return df.withColumn(column, mapped)
