"""Loading the six stored movie tables from a folder of parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("titles", "directing", "writing", "mt_ratings", "ml_links", "ml_ratings")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MovieTables:
    """The raw inputs of the feature job."""

    titles: DataFrame
    directing: DataFrame
    writing: DataFrame
    mt_ratings: DataFrame
    ml_links: DataFrame
    ml_ratings: DataFrame


def load_movie_tables(spark: SparkSession, folder: str) -> MovieTables:
    return MovieTables(*[read_table(spark, folder, name) for name in TABLE_NAMES])
