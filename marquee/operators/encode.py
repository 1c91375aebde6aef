"""Group means and mean (target) encodings.

Every statistic is an aggregation joined back to the rows, never a window over
the group: a hot group (a missing category, a prolific person) is then reduced
map-side and the join back is split by AQE's skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.keys import join_null_safe


def group_means(df: DataFrame, by: Sequence[str], cols: Sequence[str], suffix: str = "_mean") -> DataFrame:
    """Mean of each column per group, skipping nulls; null for a group with no value."""
    return df.groupBy(*by).agg(*[F.avg(c).alias(f"{c}{suffix}") for c in cols])


def fill_with_means(
    df: DataFrame, stats: DataFrame, by: Sequence[str], cols: Sequence[str], suffix: str = "_mean"
) -> DataFrame:
    """Replace nulls in ``cols`` with the group's mean from ``stats``.

    ``stats`` has one row per group of a low-cardinality key (such as a split)
    and is broadcast.
    """
    joined = df.join(F.broadcast(stats), list(by), "left")
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}{suffix}")) for c in cols})
    return filled.drop(*[f"{c}{suffix}" for c in cols])


def target_encoding_tables(
    rows: DataFrame, by: Sequence[str], category: str, target: str, out: str
) -> tuple[DataFrame, DataFrame]:
    """(encoding, fill): per (group, category) mean of the filled target, and per group fill mean.

    The fill mean is the mean of the group's present targets; the fill table
    has one row per group of a low-cardinality key and is broadcast.
    """
    fill = rows.groupBy(*by).agg(F.avg(target).alias("__fill"))
    filled = rows.join(F.broadcast(fill), list(by), "left").withColumn(
        "__t", F.coalesce(F.col(target), F.col("__fill"))
    )
    return filled.groupBy(*by, category).agg(F.avg("__t").alias(out)), fill


def target_encode(
    df: DataFrame,
    by: Sequence[str],
    category: str,
    target: str,
    out: str,
    fit: DataFrame | None = None,
    fit_key: str | None = None,
) -> DataFrame:
    """Mean of the target over rows of the same category within each group.

    A null target is first replaced by the mean of the group's present targets;
    null categories form a group of their own.  With ``fit`` the statistics come
    from those rows instead and are looked up through ``fit_key`` (a column of
    ``df`` naming the group to use), so one group's statistics can be applied to
    all groups; categories missing from the fitted rows fall back to the fill.
    """
    source = df if fit is None else fit
    fill = source.groupBy(*by).agg(F.avg(target).alias("__fill"))
    filled = source.join(F.broadcast(fill), list(by), "left").withColumn(
        "__t", F.coalesce(F.col(target), F.col("__fill"))
    )
    enc = filled.groupBy(*by, category).agg(F.avg("__t").alias(out))
    if fit is None:
        return join_null_safe(df, enc, [*by, category], "left")
    key = fit_key or by[0]
    lookup_fill = fill.withColumnRenamed(by[0], key)
    lookup_enc = enc.withColumnRenamed(by[0], key)
    res = join_null_safe(df, lookup_enc, [key, category], "left")
    res = res.join(F.broadcast(lookup_fill), [key], "left")
    return res.withColumn(out, F.coalesce(F.col(out), F.col("__fill"))).drop("__fill")


def credit_target_values(
    credits: DataFrame,
    person: str,
    targets: DataFrame,
    by: str,
    key: str,
    target: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-group person values where every credit row counts in every group.

    For each group g (a split) each credit row gets the target of the row of
    ``targets`` in g whose ``key`` equals the credit's movie, or missing; missing
    values take the mean of the present ones over all credit rows; a person's
    value is the mean over all of that person's credit rows.  Rather than
    replicating the credits per group, the value is assembled from three
    aggregates: per (group, person) sum and count of present targets, per person
    credit count, and per group fill mean, as (sum + fill * (n - present)) / n.

    Returns (per_group_person, per_person_count, per_group_fill).
    """
    matched = credits.select("movie", person).join(
        targets.select(by, F.col(key).alias("movie"), F.col(target).alias("__v")).where(F.col("__v").isNotNull()),
        "movie",
    )
    per_group_person = matched.groupBy(by, person).agg(
        F.sum("__v").alias("__sum"), F.count("__v").alias("__present")
    )
    per_person = credits.groupBy(person).agg(F.count(F.lit(1)).alias("__credits"))
    per_group_fill = per_group_person.groupBy(by).agg(
        (F.sum("__sum") / F.sum("__present")).alias("__fill")
    )
    return per_group_person, per_person, per_group_fill


def credit_value(sum_col: str = "__sum", present_col: str = "__present", n_col: str = "__credits", fill_col: str = "__fill"):
    """(sum + fill * (n - present)) / n with absent sums read as zero."""
    s = F.coalesce(F.col(sum_col), F.lit(0.0))
    p = F.coalesce(F.col(present_col), F.lit(0))
    return (s + F.col(fill_col) * (F.col(n_col) - p)) / F.col(n_col)
