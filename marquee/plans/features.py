"""The model-ready feature table and the views derived from it.

One row per good title of each split::

    split, tconst, ord, directors, endYear, rating, numVotes, runtimeMinutes,
    startYear, writers, renamed, label

The plan is a single lazy composition: title cleaning, per-split imputation,
the two rating feeds, both credit encodings and the renamed flag.  Every
statistic is taken within the title's own split unless ``fit_split`` names a
split whose statistics are applied to all.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.scoring import holdout_flag, log_loss_term
from marquee.functions.text import fold_latin
from marquee.operators.encode import credit_value
from marquee.operators.keys import join_null_safe
from marquee.plans.credits import director_encoding_tables, first_credit, writer_person_values
from marquee.plans.ratings import crosswalk_rating_means, tweet_rating_means
from marquee.plans.titles import TITLE_KEY, good_titles, impute_split_means, numeric_means, with_source_ordinals
from marquee.session import materialize
from marquee.sources.tables import MovieTables

# Model features in the order the networks take them; the rated model adds
# ``rating`` after ``endYear``.
BASE_FEATURES = ["directors", "endYear", "numVotes", "runtimeMinutes", "startYear", "writers", "renamed"]
RATED_FEATURES = ["directors", "endYear", "rating", "numVotes", "runtimeMinutes", "startYear", "writers", "renamed"]
FEATURE_TABLE_COLUMNS = [
    "split", "tconst", "ord", "directors", "endYear", "rating", "numVotes", "runtimeMinutes",
    "startYear", "writers", "renamed", "label",
]


@dataclass(frozen=True)
class FeatureLookups:
    """Everything that a title's features are looked up in.

    ``means``, ``director_fill`` and ``writer_fill`` have one row per split.
    """

    means: DataFrame
    tweet_means: DataFrame
    crosswalk_means: DataFrame
    first_director: DataFrame
    first_writer: DataFrame
    director_values: DataFrame
    director_fill: DataFrame
    writer_sums: DataFrame
    writer_credits: DataFrame
    writer_fill: DataFrame

    def stored(self) -> FeatureLookups:
        """The same lookups, computed once and written to the shared folder."""
        return FeatureLookups(*[materialize(getattr(self, f.name), f"lookup-{f.name.replace('_', '-')}") for f in fields(self)])

    def needed_by(self, titles: DataFrame) -> FeatureLookups:
        """What the features of ``titles`` are looked up in, for a few titles against large stored lookups.

        Lookups are then scanned but not shuffled, as Spark sends the ids of the few titles and of their people to them.
        """
        ids = materialize(titles.select("tconst").distinct(), "looked-up-titles")
        of_titles = lambda lookup: lookup.join(ids, "tconst", "left_semi")
        first_director = materialize(of_titles(self.first_director), "looked-up-directors")
        first_writer = materialize(of_titles(self.first_writer), "looked-up-writers")

        def of_people(lookup: DataFrame, credited: DataFrame, person: str) -> DataFrame:
            # Titles without a credit are looked up under null.
            nobody = credited.sparkSession.range(1).select(F.lit(None).cast("string").alias("__person"))
            people = credited.select(F.col(person).alias("__person")).union(nobody).distinct()
            return lookup.join(people, F.col(person).eqNullSafe(F.col("__person")), "left_semi")

        return replace(
            self,
            tweet_means=of_titles(self.tweet_means),
            crosswalk_means=of_titles(self.crosswalk_means),
            first_director=first_director,
            first_writer=first_writer,
            director_values=of_people(self.director_values, first_director, "director"),
            writer_sums=of_people(self.writer_sums, first_writer, "writer"),
            writer_credits=of_people(self.writer_credits, first_writer, "writer"),
        )


def feature_lookups(tables: MovieTables, good: DataFrame, fit_split: str | None = None) -> FeatureLookups:
    """Ratings and first credits by title, and the statistics of the good titles' splits (or of ``fit_split`` alone)."""
    director_values, director_fill = director_encoding_tables(good, tables.directing, fit_split)
    return FeatureLookups(
        numeric_means(good),
        tweet_rating_means(tables.mt_ratings).select("tconst", "mt_mean"),
        crosswalk_rating_means(tables.ml_ratings, tables.ml_links).select("tconst", "ml_mean"),
        first_credit(tables.directing, "director").select(F.col("movie").alias("tconst"), "director"),
        first_credit(tables.writing, "writer").select(F.col("movie").alias("tconst"), "writer", F.lit(True).alias("__credited")),
        director_values,
        director_fill,
        *writer_person_values(good, tables.writing),
    )


def title_feature_table(tables: MovieTables, fit_split: str | None = None, good: DataFrame | None = None) -> DataFrame:
    """Raw tables to one feature row per good title of each split.

    The good titles feed several branches, so they are written once (see
    ``materialize``) unless the caller passes an already stored copy.
    """
    if good is None:
        good = materialize(good_titles(tables.titles), "good-titles")
    return looked_up_features(with_source_ordinals(good), feature_lookups(tables, good, fit_split), fit_split)


def looked_up_features(titles: DataFrame, lookups: FeatureLookups, fit_split: str | None = None) -> DataFrame:
    """One feature row per title of ``titles``, which carry ``ord``.

    One wide frame per title collects every lookup keyed by the title id in
    consecutive joins on that key (both feed means, first director, first
    writer), then the director and writer statistics join on (split, person);
    no branch is joined back on the title key.
    """
    stat_split = F.col("split") if fit_split is None else F.lit(fit_split)
    base = impute_split_means(titles, fit_split, lookups.means).select(
        *TITLE_KEY, "ord", "startYear", "endYear", "runtimeMinutes", "numVotes", "label",
        renamed_flag_from_titles().alias("renamed"), stat_split.alias("__stat_split"),
    )
    wide = (
        base.join(lookups.tweet_means, "tconst", "left").join(lookups.crosswalk_means, "tconst", "left")
        .join(lookups.first_director, "tconst", "left").join(lookups.first_writer, "tconst", "left")
    )
    by_split = lambda statistics: statistics.withColumnRenamed("split", "__stat_split")
    wide = join_null_safe(wide, by_split(lookups.director_values), ["__stat_split", "director"], "left")
    if fit_split is not None:
        wide = wide.join(F.broadcast(by_split(lookups.director_fill)), ["__stat_split"], "left")
        wide = wide.withColumn("directors", F.coalesce(F.col("directors"), F.col("__fill"))).drop("__fill")
    wide = join_null_safe(wide, by_split(lookups.writer_sums), ["__stat_split", "writer"], "left")
    wide = join_null_safe(wide, lookups.writer_credits, ["writer"], "left")
    wide = wide.join(F.broadcast(by_split(lookups.writer_fill)), ["__stat_split"], "left")
    table = wide.withColumns(
        {
            "rating": F.coalesce(F.col("ml_mean"), F.col("mt_mean")),
            "writers": F.when(F.col("__credited"), credit_value()),
        }
    )
    return table.select(*FEATURE_TABLE_COLUMNS)


def renamed_flag_from_titles():
    """The renamed flag computed from the raw title texts of the same row."""
    return renamed_flag_expr(F.col("primaryTitle"), F.col("originalTitle"))


def renamed_flag_expr(primary, original):
    p, o = fold_latin(primary), fold_latin(original)
    return ((o != F.lit("")) & (o != p)).cast("int")


def training_rows(features: DataFrame) -> DataFrame:
    return features.where((F.col("split") == "train") & F.col("label").isNotNull())


def complete_feature_rows(features: DataFrame) -> DataFrame:
    """Train rows with no missing value in any column."""
    return features.where(F.col("split") == "train").na.drop("any")


def split_by_rating_presence(features: DataFrame) -> DataFrame:
    part = F.when(F.col("rating").isNotNull(), F.lit("rated")).otherwise(F.lit("unrated"))
    return features.withColumn("part", part)


def model_input_vectors(features: DataFrame) -> DataFrame:
    rows = training_rows(features)
    return rows.select(
        *TITLE_KEY,
        F.col("label").cast("double").alias("label_value"),
        F.array(*[F.col(c).cast("double") for c in BASE_FEATURES]).alias("features"),
        F.array(*[F.col(c).cast("double") for c in RATED_FEATURES]).alias("features_rated"),
    )


# Feature columns profiled per split.
PROFILED_FEATURES = ["directors", "endYear", "rating", "numVotes", "runtimeMinutes", "startYear", "writers", "renamed"]


def feature_profile_by_split(features: DataFrame) -> DataFrame:
    """Rows, missing values, mean, min and max of each feature per split.

    One aggregation per split computes every statistic of every feature; only
    its few result rows are then turned into one row per (split, feature).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in PROFILED_FEATURES:
        v = F.col(c).cast("double")
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__missing"), F.avg(v).alias(f"{c}__mean"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    wide = features.groupBy("split").agg(*aggs)
    stats = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"), F.col(f"{c}__missing").alias("n_missing"), F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
            )
            for c in PROFILED_FEATURES
        ]
    )
    long = wide.select("split", "n", F.explode(stats).alias("s"))
    return long.select(
        "split", "s.feature", "n", "s.n_missing", "s.mean", "s.min_value", "s.max_value"
    )


def scaling_statistics(rows: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Mean and population deviation of each column over present values: one row, or one per group of ``by``."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def standardized(rows: DataFrame, stats: DataFrame, cols: list[str], prefix: str = "z_",
                 by: list[str] | None = None) -> DataFrame:
    """z = (x - mean) / sd per column; a constant column gives 0 and null stays null.

    ``stats`` comes from ``scaling_statistics``: one row of statistics, applied
    as literals, or one row per group of a low-cardinality ``by`` key (such as
    a split), broadcast and joined on that key.
    """
    if by:
        out = rows.join(F.broadcast(stats), by, "left")
        mean = {c: F.col(f"{c}__mean") for c in cols}
        sd = {c: F.col(f"{c}__sd") for c in cols}
    else:
        row = stats.first()
        out = rows
        mean = {c: F.lit(row[f"{c}__mean"]).cast("double") for c in cols}
        sd = {c: F.lit(row[f"{c}__sd"]).cast("double") for c in cols}
    for c in cols:
        z = (
            F.when(F.col(c).isNull(), F.lit(None).cast("double"))
            .when(sd[c] == 0, F.lit(0.0))
            .otherwise((F.col(c) - mean[c]) / sd[c])
        )
        out = out.withColumn(f"{prefix}{c}", z)
    return out.drop(*[f"{c}__mean" for c in cols], *[f"{c}__sd" for c in cols])


def standardize_features(features: DataFrame) -> DataFrame:
    rows = training_rows(features)
    stats = scaling_statistics(rows, BASE_FEATURES)
    z = standardized(rows, stats, BASE_FEATURES)
    return z.select(*TITLE_KEY, *[f"z_{c}" for c in BASE_FEATURES])


def holdout_assignment(good: DataFrame, seed: int = 1, percent: int = 20) -> DataFrame:
    return good.where(F.col("split") == "train").select("tconst", holdout_flag(F.col("tconst"), seed, percent).alias("holdout"))


def evaluate_fixed_scores(features: DataFrame, seed: int = 1, votes_scale: float = 1000.0) -> DataFrame:
    """Holdout log loss and accuracy of the fixed score numVotes / (numVotes + scale), a check of the evaluation itself."""
    rows = training_rows(features).where(F.col("numVotes").isNotNull() & holdout_flag(F.col("tconst"), seed))
    p = F.col("numVotes") / (F.col("numVotes") + F.lit(votes_scale))
    y = F.col("label").cast("double")
    scored = rows.select(p.alias("p"), y.alias("y"), F.col("label"))
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(log_loss_term(F.col("p"), F.col("y"))).alias("log_loss"),
        F.avg(((F.col("p") >= 0.5) == F.col("label")).cast("double")).alias("accuracy"),
    )
