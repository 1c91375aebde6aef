"""Ingest of one run's landed files into the six raw tables.

The landed folder holds the title CSV shards (named by split prefix), the two
credit files as JSON arrays, the tweet feed as '::' lines, and the crosswalk
and second feed as headed CSV.  Each is read with its declared schema and
written as a parquet table, replacing whatever an earlier run stored, so a
rerun after a stop leaves the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.landed import (
    read_credit_records,
    read_delimited,
    read_links,
    read_second_feed,
    read_title_shards,
)
from marquee.sources.schemas import TWEET_FEED_SCHEMA

# File names of the non-title inputs inside a landed folder.
LANDED_FILES = {
    "directing": "directing.json",
    "writing": "writing.json",
    "mt_ratings": "ratings.dat",
    "ml_links": "links.csv",
    "ml_ratings": "ratings.csv",
}


def read_landed_tables(spark: SparkSession, landed: str) -> dict[str, DataFrame]:
    """The six raw tables, and the feed's malformed lines as ``mt_ratings_quarantine``."""
    base = landed.rstrip("/")
    tweets, malformed = read_delimited(spark, f"{base}/{LANDED_FILES['mt_ratings']}", TWEET_FEED_SCHEMA)
    directing = read_credit_records(spark, f"{base}/{LANDED_FILES['directing']}", "director")
    writing = read_credit_records(spark, f"{base}/{LANDED_FILES['writing']}", "writer")
    return {
        "titles": read_title_shards(spark, base),
        "directing": directing.select("movie", "director", F.col("ord").alias("pos")),
        "writing": writing.select("movie", "writer", F.col("ord").alias("pos")),
        "mt_ratings": tweets,
        "mt_ratings_quarantine": malformed,
        "ml_links": read_links(spark, f"{base}/{LANDED_FILES['ml_links']}"),
        "ml_ratings": read_second_feed(spark, f"{base}/{LANDED_FILES['ml_ratings']}"),
    }


def ingest_landed_files(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """Write the six raw tables under ``out`` (overwrite) and report their row counts; malformed feed lines are kept beside them.

    The six writes are independent, so they are submitted from a thread pool
    and their Spark jobs share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{out.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
        return stored.select(F.lit(name).alias("table_name"), "n_rows")

    tables = read_landed_tables(spark, landed)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        stored = {name: pool.submit(store, name, df) for name, df in tables.items()}
        counts = [future.result() for name, future in stored.items() if not name.endswith("_quarantine")]
    return reduce(DataFrame.unionByName, counts)
