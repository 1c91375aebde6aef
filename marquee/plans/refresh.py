"""A stored feature table that is brought up to date split by split.

Each version of the table comes with a digest of every title shard it was built from.
A split is rebuilt when one of its shards is new, gone or holds other rows than before;
all statistics are taken within a split, so the others can stay as they are.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.features import FEATURE_TABLE_COLUMNS, title_feature_table
from marquee.session import materialize
from marquee.sources.tables import MovieTables
from marquee.sources.versions import latest_version, read_version, write_version

SHARD = ["split", "shard"]


def shard_digests(titles: DataFrame) -> DataFrame:
    """``(split, shard, n_rows, digest)``: the same rows give the same digest, in whatever order they lie.

    Null equals null and NaN equals NaN; a null is told from an absent neighbour by a flag of its own.
    """
    values = sorted(c for c in titles.columns if c not in SHARD)
    row = F.xxhash64(*[F.col(c) for c in values], *[F.col(c).isNull() for c in values])
    return titles.groupBy(*SHARD).agg(F.count("*").alias("n_rows"), F.sum(row.cast("decimal(20,0)")).alias("digest"))


def refresh_feature_table(tables: MovieTables, path: str) -> DataFrame:
    """Rebuild the splits whose title shards changed since the table in ``path`` was last stored, or all if it never was.

    Returns the stored table with ``rebuilt``, true for the rows of rebuilt splits.  The
    new rows and digests are written aside and then become the table's next version at
    once, so a run that stopped is completed by the next one.  Credits and ratings are
    taken as they are now and don't make a split change.
    """
    spark = tables.titles.sparkSession
    digests = materialize(shard_digests(tables.titles), "shard-digests")
    latest = latest_version(spark, path)
    before = spark.read.parquet(f"{path}/shards/version={latest.number}") if latest.number else digests.where("false")
    same = digests.intersect(before.select(*digests.columns))
    changed = digests.select(*SHARD).union(before.select(*SHARD)).join(same, SHARD, "left_anti")
    # At most one value per split.
    splits = [r.split for r in changed.select("split").distinct().collect()]
    if splits or not latest.number:
        number = latest.number + 1
        digests.write.mode("overwrite").parquet(f"{path}/shards/version={number}")
        own = replace(tables, titles=tables.titles.where(F.col("split").isin(splits)))
        write_version(title_feature_table(own), path, "split", number, gone=splits)
    return read_version(spark, path).select(*FEATURE_TABLE_COLUMNS, F.col("split").isin(splits).alias("rebuilt"))
