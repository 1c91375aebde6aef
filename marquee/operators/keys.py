"""Keeping one row per key and reporting keys that repeat.

Both operators are aggregations, not windows: Spark combines rows map-side
before the shuffle, so a key holding a large share of the rows never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null; keeps the left copy of the keys."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order`` (ascending), all columns kept.

    ``order`` plus the keys must identify a row up to exact copies.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def repeated_keys(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row.

    Returns the keys, ``n_rows``, the ``order`` values of the first row (prefixed
    ``kept_``) and ``identical``: whether all rows agree on every column outside
    keys and order (null equal to null, NaN equal to NaN).
    """
    values = [c for c in df.columns if c not in keys and c not in order]
    row_values = F.struct(*[F.col(c) for c in values])
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct(*[F.col(c) for c in order])).alias("__kept"),
        F.min(row_values).alias("__lo"),
        F.max(row_values).alias("__hi"),
    )
    return out.where(F.col("n_rows") > 1).select(
        *keys,
        "n_rows",
        *[F.col(f"__kept.{c}").alias(f"kept_{c}") for c in order],
        F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"),
    )
