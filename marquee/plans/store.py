"""The feature store: one keyed table per split and feature, and its reassembly.

Features are stored long, as (split, feature, tconst, num_value, text_value),
in a parquet folder partitioned by ``table`` = '<split>_<feature>', so each
split's feature is its own table and readers prune to the tables they need.
Reassembly goes by the tables that are there: whatever was stored becomes a
column, by a single conditional aggregation per (split, tconst) instead of one
join per feature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import fold_latin
from marquee.operators.columns import map_column, project_feature
from marquee.plans.credits import director_vote_encoding, writer_vote_encoding
from marquee.plans.ratings import split_rating_features, sql_title_feature
from marquee.plans.titles import TITLE_KEY, impute_split_means
from marquee.session import materialize
from marquee.sources.tables import MovieTables

NUMERIC_STORED = ["startYear", "endYear", "runtimeMinutes", "numVotes", "directors", "writers"]
TEXT_STORED = ["primaryTitle", "originalTitle"]
STORE_COLUMNS = ["split", "feature", "tconst", "num_value", "text_value"]
# Features whose name ends so may be absent; a title that lacks any other stored feature of its split is left out.
OPTIONAL_SUFFIX = "Ratings"
LABEL = "label"


def _entry(feature: str, number: Column | None = None, text: Column | None = None) -> Column:
    """One stored value of a title."""
    absent = F.lit(None)
    return F.struct(
        F.lit(feature).alias("feature"),
        (absent if number is None else number).cast("double").alias("num_value"),
        (absent if text is None else text).cast("string").alias("text_value"),
    )


def feature_store_rows(tables: MovieTables, good: DataFrame) -> DataFrame:
    """Every cleaned feature of every good title as long rows."""
    filled = impute_split_means(good).select(
        *TITLE_KEY, "startYear", "endYear", "runtimeMinutes", "numVotes", LABEL,
        fold_latin(F.col("primaryTitle")).alias("primaryTitle"),
        fold_latin(F.col("originalTitle")).alias("originalTitle"),
    )
    directors = director_vote_encoding(good, tables.directing).select(*TITLE_KEY, "directors")
    writers = writer_vote_encoding(good, tables.writing).select(*TITLE_KEY, "writers")
    wide = filled.join(directors, TITLE_KEY, "left").join(writers, TITLE_KEY, "left")
    entries = [_entry(f, number=F.col(f)) for f in NUMERIC_STORED] + [_entry(f, text=F.col(f)) for f in TEXT_STORED]
    label = F.when(F.col("split") == "train", F.array(_entry(LABEL, number=F.col(LABEL)))).otherwise(F.array())
    rows = wide.select(*TITLE_KEY, F.inline(F.concat(F.array(*entries), label)))
    ratings = split_rating_features(good, tables.mt_ratings, tables.ml_ratings, tables.ml_links)
    ratings = ratings.select("split", "feature", "tconst", F.col("value").alias("num_value"), F.lit(None).cast("string").alias("text_value"))
    return rows.select(*STORE_COLUMNS).unionByName(ratings)


def write_feature_store(rows: DataFrame, path: str, replace_all: bool = True) -> None:
    """Store one table per split and feature, replacing every table of an earlier run or only those of the same names.

    Rows are range-partitioned on (table, tconst) first, so each task writes a
    contiguous slice (one or two table folders) instead of a small file into
    every folder, while a large table still spreads over several tasks.  Finding the
    ranges takes a pass of its own, so the rows are computed once and kept before.
    """
    named = materialize(rows.withColumn("table", F.concat_ws("_", "split", "feature")), "feature-rows")
    writer = named.repartitionByRange("table", "tconst").write.mode("overwrite").partitionBy("table")
    writer.option("partitionOverwriteMode", "static" if replace_all else "dynamic").parquet(path)


def add_features(features: DataFrame, path: str) -> None:
    """Store further columns of ``features(split, tconst, ...)`` as tables of their own beside those in ``path``.

    Text columns are kept as text, all others as numbers.  Storing a feature again replaces it.
    """
    entries = [
        _entry(c, **{"text" if kind == "string" else "number": F.col(c)}) for c, kind in features.dtypes if c not in TITLE_KEY
    ]
    write_feature_store(features.select(*TITLE_KEY, F.inline(F.array(*entries))).select(*STORE_COLUMNS), path, replace_all=False)


def add_column_feature(good: DataFrame, path: str, name: str, column: str, fn: Callable[[Column], Column]) -> None:
    """Store ``fn`` of one column of every good title as the feature ``name``."""
    named = map_column(good.withColumn(name, F.col(column)), name, fn)
    add_features(project_feature(named, "tconst", name), path)


def add_sql_feature(good: DataFrame, path: str, statement: str, **frames: DataFrame) -> None:
    """Store the result columns of a caller's statement over feeds as features of the titles that it reaches."""
    add_features(sql_title_feature(good.sparkSession, statement, good, **frames), path)


def read_feature_store(spark: SparkSession, path: str, tables: Iterable[str] | None = None) -> DataFrame:
    stored = spark.read.parquet(path)
    if tables is not None:
        stored = stored.where(F.col("table").isin(list(tables)))
    return stored.select(*STORE_COLUMNS)


def assemble_from_store(stored: DataFrame) -> DataFrame:
    """One wide row per title with a column for each stored feature.

    A split's rows need every feature stored for that split, except ratings
    (``OPTIONAL_SUFFIX``), which are null where absent.  A feature stored for other
    splits only is null.

    A title's features lie in as many tables, so nothing can be combined where it is read:
    the narrow stored rows are brought together first and then made into one wide row.
    """
    # One row per stored table.
    tables = stored.groupBy("split", "feature").agg(F.max(F.col("text_value").isNotNull()).alias("text")).collect()
    texts = {t.feature for t in tables if t.text}
    names = sorted({t.feature for t in tables} - {LABEL}) + [LABEL]
    value = lambda f: F.max(F.when(F.col("feature") == f, F.col("text_value" if f in texts else "num_value")))
    needed = {}
    for t in tables:
        if not t.feature.endswith(OPTIONAL_SUFFIX):
            needed.setdefault(t.split, set()).add(t.feature)
    complete = F.lit(False)
    for split, features in needed.items():
        complete = F.when(F.col("split") == split, reduce(and_, [F.col(f"__held.`{f}`") for f in sorted(features)])).otherwise(complete)
    # A stored feature counts as held even where its value is null.
    held = F.struct(*[F.max(F.col("feature") == f).alias(f) for f in sorted(set().union(*needed.values()))] or [F.lit(True).alias("none")])
    together = stored.repartition(*TITLE_KEY)
    wide = together.groupBy(*TITLE_KEY).agg(*[value(f).alias(f) for f in names], held.alias("__held"))
    return wide.where(complete).withColumn(LABEL, F.col(LABEL) == 1.0).drop("__held")
