"""Insert-only merge of newly landed title shards into a keyed title store.

The store is a parquet table partitioned by split and keyed by (split, tconst).
A batch contributes its first row per key (smallest line) and only for keys
the store does not hold yet; nothing already stored is rewritten, so each
batch is an append and applying a shard twice changes nothing.

Shards are many when titles are, so a batch reads its own rows and sends only
these through a shuffle; of the store, it scans the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.keys import first_row_per_key
from marquee.session import delete_at_exit, materialize, run_dir
from marquee.sources.schemas import TITLES_COLUMNS

STORE_KEY = ["split", "tconst"]
# A large shard is handled in several tasks.
ROWS_PER_FILE = 1 << 18


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_new_keys(batch: DataFrame, store: str) -> None:
    """Append the batch's first row of every key the store lacks.

    If an append fails, the commit protocol leaves no partial files and the
    next attempt finds the same new keys.
    """
    spark = batch.sparkSession
    first = materialize(first_row_per_key(batch, STORE_KEY, ["shard", "line"]), "first-rows")
    if _exists(spark, store):
        # The splits a batch touches are few (a shard feeds one); listing them
        # lets the store scan prune to those partitions.
        splits = [r["split"] for r in first.select("split").distinct().collect()]
        held = spark.read.schema(batch.schema).parquet(store).where(F.col("split").isin(splits)).select(*STORE_KEY)
        # Only keys that the batch has too are compared, so the store isn't shuffled for a small batch.
        first = first.join(held.join(first.select(*STORE_KEY), STORE_KEY, "left_semi"), STORE_KEY, "left_anti")
    first.select(*TITLES_COLUMNS).write.mode("append").partitionBy("split").parquet(store)


def append_shards(titles: DataFrame, store: str) -> None:
    """Apply each shard of ``titles`` as one batch, in shard-name order.

    The titles are stored once with a folder for each shard, so that no batch reads those of others.
    """
    spark, parted = titles.sparkSession, run_dir(titles.sparkSession, "title-shards")
    # A digest names the folder, whatever characters the shard's name has.
    folder = F.md5("shard").alias("folder")
    in_files = titles.select("*", folder).repartition("folder", F.floor(F.col("line") / F.lit(ROWS_PER_FILE)))
    in_files.write.partitionBy("folder").parquet(parted)
    delete_at_exit(spark, parted)
    stored = spark.read.schema(titles.select("*", folder).schema).parquet(parted)
    # One batch per landed file: the list of shard names is small metadata.
    shards = sorted(r["shard"] for r in titles.select("shard").distinct().collect())
    for shard in shards:
        merge_new_keys(stored.where(F.col("folder") == F.md5(F.lit(shard))).select(*titles.columns), store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*TITLES_COLUMNS)
