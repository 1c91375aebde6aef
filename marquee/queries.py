"""Named queries: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the six movie tables as ``<name>.parquet``.  Queries that
store results write them under a fresh run folder inside the session's shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import fold_latin
from marquee.functions.values import canonical_title_id
from marquee.plans import credits as C
from marquee.plans import features as FT
from marquee.plans import ratings as R
from marquee.plans import titles as T
from marquee.session import materialize, run_dir
from marquee.sources.tables import load_movie_tables, read_table


def _tables(spark: SparkSession, folder: str):
    return load_movie_tables(spark, folder)


def _good(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return T.good_titles(read_table(spark, folder, "titles"), keep)


# ---- titles -------------------------------------------------------------

def quarantine_bad_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the kept rows that fail parsing to a quarantine table and return it."""
    path = f"{run_dir(spark, 'quarantine')}/quarantine"
    T.quarantined_titles(read_table(spark, folder, "titles")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repeated_title_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Title ids on more than one row of a split, with the row kept (first in shard, line order) and whether all rows agree."""
    return T.repeated_title_rows(read_table(spark, folder, "titles"))


def fold_title_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every title row with both titles folded to plain Latin letters (null becomes empty)."""
    titles = read_table(spark, folder, "titles")
    return titles.select(
        "shard", "line", "tconst",
        fold_latin(F.col("primaryTitle")).alias("primary_folded"),
        fold_latin(F.col("originalTitle")).alias("original_folded"),
    )


def parse_sentinel_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every title row with years, runtime and votes parsed to integers, missing markers as null, and a validity flag."""
    return T.parse_sentinel_values(read_table(spark, folder, "titles"))


def impute_split_means(spark: SparkSession, folder: str) -> DataFrame:
    """Good titles with missing years, runtime and votes filled by the mean of their own split."""
    return T.impute_split_means(_good(spark, folder, ["numVotes"])).select(
        "split", "tconst", "startYear", "endYear", "runtimeMinutes", "numVotes"
    )


def renamed_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Good titles flagged 1 when the folded original title is non-empty and differs from the folded display title."""
    return T.renamed_flags(_good(spark, folder, ["primaryTitle", "originalTitle"]))


def split_column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: number of good titles and the means of the parsed numeric columns (the fill values)."""
    return T.split_column_means(_good(spark, folder, ["numVotes"]))


def title_source_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Good titles numbered 0..n-1 within each split in source order (shard, then line)."""
    return T.title_source_ordinals(_good(spark, folder, []))


def year_vote_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Good titles with the mean vote count of their start-year text group within the split."""
    return T.year_vote_encoding(_good(spark, folder, ["numVotes"]))


def label_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Good train titles counted by label value."""
    return T.label_class_balance(_good(spark, folder, ["label"]))


def holdout_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Good train titles with the seeded MD5 holdout flag (about a fifth are held out)."""
    return FT.holdout_assignment(_good(spark, folder, []))


# ---- ratings ------------------------------------------------------------

def canonical_title_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Crosswalk rows with the numeric title id turned into the canonical text id."""
    links = read_table(spark, folder, "ml_links")
    return links.select("movieId", "imdbId", canonical_title_id(F.col("imdbId")).alias("tconst"))


def tweet_rating_mean_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of non-null tweet ratings per title id."""
    return R.tweet_rating_means(read_table(spark, folder, "mt_ratings"))


def crosswalk_rating_mean_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Mean second-feed rating per title id through the crosswalk; linked movie ids pool their rows."""
    return R.crosswalk_rating_means(read_table(spark, folder, "ml_ratings"), read_table(spark, folder, "ml_links"))


def unlinked_second_feed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Second-feed movie ids that the crosswalk cannot map to a title, with their row counts."""
    return R.unlinked_second_feed_ratings(read_table(spark, folder, "ml_ratings"), read_table(spark, folder, "ml_links"))


def best_available_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Each good title's rating: the second feed's mean if any, else the tweet mean, with its source."""
    t = _tables(spark, folder)
    return R.best_available_rating(T.good_titles(t.titles, []), t.mt_ratings, t.ml_ratings, t.ml_links)


def rescaled_best_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Best available rating on a 0 to 10 scale: second-feed means doubled before taking precedence."""
    t = _tables(spark, folder)
    best = R.best_available_rating(T.good_titles(t.titles, []), t.mt_ratings, t.ml_ratings, t.ml_links, ml_scale=2.0)
    return best.select("split", "tconst", "rating", "source")


def split_rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds' per-title means restricted to each split's good titles, as stored rating features."""
    t = _tables(spark, folder)
    return R.split_rating_features(T.good_titles(t.titles, []), t.mt_ratings, t.ml_ratings, t.ml_links)


def rating_coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: good titles with a rating, without one, and in total."""
    t = _tables(spark, folder)
    good = T.good_titles(t.titles, [])
    return R.rating_coverage_counts(R.best_available_rating(good, t.mt_ratings, t.ml_ratings, t.ml_links))


def custom_sql_title_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters per title, stated as a caller's SQL statement over the tweet feed."""
    feed = read_table(spark, folder, "mt_ratings")
    return R.sql_title_feature(spark, R.DISTINCT_RATERS_STATEMENT, _good(spark, folder, []), feed=feed)


def approx_distinct_raters_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per title id in the tweet feed (an estimate within a few percent; exact by default)."""
    return R.approx_distinct_raters(read_table(spark, folder, "mt_ratings"))


def approx_rating_quantiles_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of each title's non-null tweet ratings."""
    return R.approx_rating_quantiles(read_table(spark, folder, "mt_ratings"))


def feed_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once in either rating feed, with how often each occurs."""
    return R.feed_exact_duplicates(read_table(spark, folder, "mt_ratings"), read_table(spark, folder, "ml_ratings"))


# ---- credits ------------------------------------------------------------

def first_director_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """The first director credit (smallest file position) of each credited movie."""
    return C.first_credit(read_table(spark, folder, "directing"), "director")


def writer_credit_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every writer credit numbered 1, 2, ... within its movie in file order."""
    return C.credit_positions(read_table(spark, folder, "writing"), "writer")


def director_vote_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each good title's first director encoded as the mean vote count of that director's titles in the split."""
    return C.director_vote_encoding(_good(spark, folder, ["numVotes"]), read_table(spark, folder, "directing"))


def writer_vote_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each good title's first writer encoded by the mean vote count over all of that writer's credits."""
    return C.writer_vote_encoding(_good(spark, folder, ["numVotes"]), read_table(spark, folder, "writing"))


def writer_slots_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per credited movie with the train encodings of its first five writer credits."""
    return C.writer_slots_wide(_good(spark, folder, ["numVotes"]), read_table(spark, folder, "writing"))


def director_group_mean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every director credit of a good train title with the mean vote count of its director's credits."""
    return C.director_group_mean_rows(_good(spark, folder, ["numVotes"]), read_table(spark, folder, "directing"))


def orphan_credit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Director and writer credit rows whose movie is no title of any split."""
    t = _tables(spark, folder)
    return C.orphan_credit_rows(t.titles, t.directing, t.writing)


# ---- feature table and views -------------------------------------------


def title_feature_table_train_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with every fill and encoding statistic fitted on train and applied to all splits."""
    return FT.title_feature_table(_tables(spark, folder), fit_split="train")


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return FT.title_feature_table(_tables(spark, folder))


def feature_profile_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing values, mean, min and max of each feature column per split."""
    return FT.feature_profile_by_split(_features(spark, folder))


def complete_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows of the feature table with no missing value, the rows the rated model may use."""
    return FT.complete_feature_rows(_features(spark, folder))


def split_by_rating_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row tagged 'rated' or 'unrated' by whether its rating is present."""
    return FT.split_by_rating_presence(_features(spark, folder))


def model_input_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled train rows as a numeric label and the two feature arrays (without and with the rating)."""
    return FT.model_input_vectors(_features(spark, folder))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the seven base features over the labelled train rows (population deviation)."""
    return FT.standardize_features(_features(spark, folder))


def evaluate_fixed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout log loss and accuracy of a fixed vote-based score, a check of the evaluation itself."""
    return FT.evaluate_fixed_scores(_features(spark, folder))


# ---- stored tables and round trips -------------------------------------

def write_split_tables_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the title rows partitioned by split (twice, to show a rerun replaces) and read them back."""
    from marquee.sources.sinks import read_split_table, write_split_table

    path = f"{run_dir(spark, 'split-tables')}/titles"
    titles = read_table(spark, folder, "titles")
    write_split_table(titles, path)
    write_split_table(titles, path)
    return read_split_table(spark, path)


def write_feature_csv_na(spark: SparkSession, folder: str) -> DataFrame:
    """Write each split's writers feature as headed CSV with NA for missing, and read it back."""
    from marquee.sources.sinks import read_feature_csv, write_feature_csv

    path = f"{run_dir(spark, 'feature-csv')}/writers"
    write_feature_csv(_features(spark, folder), path, "tconst", "writers")
    return read_feature_csv(spark, path, "tconst", "writers")


def feature_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store every cleaned feature of every split as its own table and read the store back."""
    from marquee.plans.store import feature_store_rows, read_feature_store, write_feature_store

    t = _tables(spark, folder)
    path = f"{run_dir(spark, 'feature-store')}/store"
    good = materialize(T.good_titles(t.titles), "good-titles")
    write_feature_store(feature_store_rows(t, good), path)
    return read_feature_store(spark, path)


def assemble_from_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature store, then join each split's stored tables back into wide rows."""
    from marquee.plans.store import assemble_from_store, feature_store_rows, read_feature_store, write_feature_store

    t = _tables(spark, folder)
    path = f"{run_dir(spark, 'feature-store')}/store"
    good = materialize(T.good_titles(t.titles), "good-titles")
    write_feature_store(feature_store_rows(t, good), path)
    return assemble_from_store(read_feature_store(spark, path))


# Ratings per feed id; ids with only missing ratings have 0.
RATING_COUNT_STATEMENT = "SELECT tconst, count(rating) AS nRatings FROM {feed} GROUP BY tconst"


def wide_table_with_own_features(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with two features of the caller's own: the length of the title and its number of tweet ratings."""
    from marquee.plans.store import (
        add_column_feature,
        add_sql_feature,
        assemble_from_store,
        feature_store_rows,
        read_feature_store,
        write_feature_store,
    )

    t = _tables(spark, folder)
    path = f"{run_dir(spark, 'feature-store')}/store"
    good = materialize(T.good_titles(t.titles), "good-titles")
    write_feature_store(feature_store_rows(t, good), path)
    add_column_feature(good, path, "titleLength", "primaryTitle", lambda title: F.length(F.coalesce(title, F.lit(""))))
    add_sql_feature(good, path, RATING_COUNT_STATEMENT, feed=t.mt_ratings)
    return assemble_from_store(read_feature_store(spark, path))


# ---- models -------------------------------------------------------------


# ---- streams over the stored feeds -------------------------------------


def append_title_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the title shards one by one into an insert-only keyed store, re-applying the first shard at the end."""
    from marquee.plans.append import append_shards, merge_new_keys, read_store

    titles = read_table(spark, folder, "titles")
    store = f"{run_dir(spark, 'title-store')}/titles"
    append_shards(titles, store)
    first_shard = titles.agg(F.min("shard")).first()[0]
    merge_new_keys(titles.where(F.col("shard") == first_shard), store)
    return read_store(spark, store)


# ---- monitoring reports -------------------------------------------------

def scored_titles_seen_in_training(spark: SparkSession, folder: str) -> DataFrame:
    """Test and validation titles that train holds too, by id or by name and year."""
    from marquee.plans.leakage import scored_titles_seen_in_training as seen

    return seen(_good(spark, folder, ["primaryTitle", "label"]))


def feature_drift_from_train(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's distribution in test and validation lies from train."""
    from marquee.plans.drift import feature_drift_from_train as drift

    return drift(FT.title_feature_table(_tables(spark, folder)))


def rater_adjusted_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's tweet rating free of its raters' habits, drawn to the mean where ratings are few."""
    from marquee.plans.raters import rater_adjusted_title_ratings as adjusted

    return adjusted(read_table(spark, folder, "mt_ratings"))


def rating_scale_check(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds' mean ratings side by side; the median of their ratio is stored beside the rows."""
    base = run_dir(spark, "rating-scale")
    R.rating_scale_check(*[read_table(spark, folder, name) for name in ("mt_ratings", "ml_ratings", "ml_links")]).write.parquet(f"{base}/titles")
    rows = spark.read.parquet(f"{base}/titles")
    rows.agg(F.percentile_approx("ratio", 0.5, 10000).alias("median_ratio"), F.count("ratio").alias("n_titles")).write.parquet(f"{base}/median")
    return rows


def quarantine_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and reason, how many kept title rows are set aside."""
    return T.quarantine_reason_counts(read_table(spark, folder, "titles"))


def feed_hot_title_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the ten most-rated ids and their share of the feed's rows."""
    return R.feed_hot_titles(read_table(spark, folder, "mt_ratings"), read_table(spark, folder, "ml_ratings"))
