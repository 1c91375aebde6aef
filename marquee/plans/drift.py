"""How far each feature's distribution in the scored splits lies from train.

The distance is that of Kolmogorov and Smirnov, exact at any size: equal values are
counted first, the distinct ones are cut into ranges, and each range adds up its counts on
its own from where the ranges before it end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.values import present
from marquee.plans.features import PROFILED_FEATURES
from marquee.session import materialize, shuffle_partitions

FITTED_SPLIT = "train"
SCORED_SPLITS = ("test", "validation")


def _value_counts(features: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of each split per feature and value, with the range (``block``) that holds the value; missing values are null."""
    values = [F.struct(F.lit(c).alias("feature"), present(F.col(c).cast("double")).alias("value")) for c in columns]
    splits = [F.count_if(F.col("split") == s).alias(s) for s in (FITTED_SPLIT, *SCORED_SPLITS)]
    counts = features.select("split", F.inline(F.array(*values))).groupBy("feature", "value").agg(*splits)
    ranges = counts.repartitionByRange(shuffle_partitions(features.sparkSession), "feature", "value")
    return materialize(ranges.withColumn("block", F.spark_partition_id()), "value-counts")


def feature_drift_from_train(features: DataFrame, columns: list[str] = PROFILED_FEATURES) -> DataFrame:
    """Per scored split and feature: present values, shares of missing ones, and the distance from train.

    ``distance`` is the greatest difference, over all x, between the shares of present values
    up to x; null when a side has none.  Null and NaN are missing.  Every split and feature
    is listed, also without rows.
    """
    splits = (FITTED_SPLIT, *SCORED_SPLITS)
    counts = _value_counts(features, columns)
    known = counts.where("value IS NOT NULL")

    blocks = known.groupBy("feature", "block").agg(*[F.sum(s).alias(s) for s in splits])
    earlier = Window.partitionBy("feature").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    offsets = blocks.select(
        "feature", "block",
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in splits],
        *[F.sum(s).over(whole).alias(f"{s}_all") for s in splits],
    )
    inside = Window.partitionBy("feature", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = known.select("feature", "block", *[F.sum(s).over(inside).alias(s) for s in splits])
    # A row per feature and range at most.
    placed = running.join(F.broadcast(offsets), ["feature", "block"])
    share = {s: F.try_divide(F.col(f"{s}_before") + F.col(s), F.col(f"{s}_all")) for s in splits}
    distances = placed.groupBy("feature").agg(*[F.max(F.abs(share[FITTED_SPLIT] - share[s])).alias(f"{s}_distance") for s in SCORED_SPLITS])

    sizes = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in splits],
        *[F.sum(F.when(F.col("value").isNotNull(), F.col(s))).alias(f"{s}_present") for s in splits],
    )
    listed = features.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    wide = listed.join(sizes, "feature", "left").join(distances, "feature", "left")
    n = {s: F.coalesce(f"{s}_present", F.lit(0)) for s in splits}
    missing = {s: F.try_divide(F.col(f"{s}_rows") - n[s], F.col(f"{s}_rows")) for s in splits}
    reports = [
        F.struct(
            F.lit(s).alias("split"), "feature", n[FITTED_SPLIT].alias("n_train"), n[s].alias("n_scored"),
            missing[FITTED_SPLIT].alias("train_missing"), missing[s].alias("scored_missing"), F.col(f"{s}_distance").alias("distance"),
        )
        for s in SCORED_SPLITS
    ]
    return wide.select(F.inline(F.array(*reports)))
