"""Per-title ratings from the two feeds.

Both feeds are reduced before they meet anything else: ratings are summed and
counted per feed id (combined map-side, so a hot title costs one row per task),
and only those per-id rows are joined to the crosswalk or the titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.values import canonical_title_id

TITLE_KEY = ["split", "tconst"]


def tweet_rating_means(mt_ratings: DataFrame) -> DataFrame:
    """Mean and count of non-null tweet ratings per title id, id as canonical text."""
    per_id = mt_ratings.groupBy("tconst").agg(F.avg("rating").alias("mt_mean"), F.count("rating").alias("n_ratings"))
    return per_id.select(canonical_title_id(F.col("tconst")).alias("tconst"), "mt_mean", "n_ratings")


def _second_feed_per_movie(ml_ratings: DataFrame) -> DataFrame:
    return ml_ratings.groupBy("movieId").agg(
        F.sum("rating").alias("__sum"), F.count("rating").alias("__rated"), F.count(F.lit(1)).alias("__rows")
    )


def crosswalk_rating_means(ml_ratings: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Mean second-feed rating per title id; movie ids sharing a title pool their rows."""
    per_movie = _second_feed_per_movie(ml_ratings)
    links = ml_links.where(F.col("imdbId").isNotNull()).select("movieId", "imdbId")
    per_title = per_movie.join(links, "movieId").groupBy("imdbId").agg(
        F.sum("__sum").alias("__sum"), F.sum("__rated").alias("n_ratings")
    )
    return per_title.select(
        canonical_title_id(F.col("imdbId")).alias("tconst"),
        F.when(F.col("n_ratings") > 0, F.col("__sum") / F.col("n_ratings")).alias("ml_mean"),
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
    )


def unlinked_second_feed_ratings(ml_ratings: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Movie ids whose ratings the crosswalk cannot map to a title, with their row counts."""
    per_movie = _second_feed_per_movie(ml_ratings)
    links = ml_links.select("movieId", F.col("imdbId"), F.lit(True).alias("__linked"))
    joined = per_movie.join(links, "movieId", "left")
    reason = F.when(F.col("__linked").isNull(), F.lit("no_link")).when(
        F.col("imdbId").isNull(), F.lit("null_title_id")
    )
    return joined.select("movieId", reason.alias("reason"), F.col("__rows").alias("n_rows")).where(
        F.col("reason").isNotNull()
    )


def best_available_rating(good: DataFrame, mt_ratings: DataFrame, ml_ratings: DataFrame, ml_links: DataFrame,
                          ml_scale: float = 1.0) -> DataFrame:
    """Each good title's rating: the second feed's mean (times ``ml_scale``), else the tweet mean."""
    keys = good.select(*TITLE_KEY)
    mt = tweet_rating_means(mt_ratings).select("tconst", "mt_mean")
    ml = crosswalk_rating_means(ml_ratings, ml_links).select("tconst", "ml_mean")
    joined = keys.join(mt, "tconst", "left").join(ml, "tconst", "left")
    ml_value = F.col("ml_mean") * F.lit(ml_scale) if ml_scale != 1.0 else F.col("ml_mean")
    return joined.select(
        *TITLE_KEY,
        "mt_mean",
        "ml_mean",
        F.coalesce(ml_value, F.col("mt_mean")).alias("rating"),
        F.when(F.col("ml_mean").isNotNull(), F.lit("ml")).when(F.col("mt_mean").isNotNull(), F.lit("mt")).alias("source"),
    )


def split_rating_features(good: DataFrame, mt_ratings: DataFrame, ml_ratings: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Both feeds' means restricted to each split's good titles, as long (feature, value) rows."""
    keys = good.select(*TITLE_KEY)
    mt = tweet_rating_means(mt_ratings).where(F.col("mt_mean").isNotNull()).select(
        "tconst", F.lit("mtRatings").alias("feature"), F.col("mt_mean").alias("value")
    )
    ml = crosswalk_rating_means(ml_ratings, ml_links).where(F.col("ml_mean").isNotNull()).select(
        "tconst", F.lit("mlRatings").alias("feature"), F.col("ml_mean").alias("value")
    )
    return keys.join(mt.unionByName(ml), "tconst").select("split", "feature", "tconst", "value")


def rating_coverage_counts(best: DataFrame) -> DataFrame:
    return best.groupBy("split").agg(
        F.count("rating").alias("n_with"),
        F.count_if(F.col("rating").isNull()).alias("n_without"),
        F.count(F.lit(1)).alias("n"),
    )


# The caller statement of the custom feature example: distinct raters per feed id.
DISTINCT_RATERS_STATEMENT = (
    "SELECT tconst, count(DISTINCT user_id) AS n_raters FROM {feed} WHERE rating IS NOT NULL GROUP BY tconst"
)


def sql_title_feature(spark: SparkSession, statement: str, good: DataFrame, key: str = "tconst",
                      **frames: DataFrame) -> DataFrame:
    """Run a caller's aggregate statement, canonicalise its numeric key and attach it to each split's titles.

    ``statement`` refers to the frames by name in braces, e.g. ``{feed}``.
    """
    result = spark.sql(statement, **frames)
    result = result.withColumn(key, canonical_title_id(F.col(key)))
    values = [c for c in result.columns if c != key]
    return good.select(*TITLE_KEY).join(result, key).select(*TITLE_KEY, *values)


def approx_distinct_raters(mt_ratings: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct users per title id, as an estimate within a few percent.

    By default the count is exact: (title, user) pairs are de-duplicated
    map-side and counted per title, which on long-tailed feeds shuffles less
    than one sketch per title and partition and meets any error bound.  With
    ``rsd`` a HyperLogLog++ sketch of that relative deviation is used instead,
    for feeds where single titles hold very many rows per partition.
    """
    if rsd is None:
        est = F.count_distinct("user_id")
    else:
        est = F.approx_count_distinct("user_id", rsd)
    return mt_ratings.groupBy("tconst").agg(est.alias("n_raters_est")).select(
        canonical_title_id(F.col("tconst")).alias("tconst"), "n_raters_est"
    )


def approx_rating_quantiles(mt_ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimated median and 90th percentile of each title's non-null ratings."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    per_id = mt_ratings.where(F.col("rating").isNotNull()).groupBy("tconst").agg(q.alias("__q"))
    return per_id.select(
        canonical_title_id(F.col("tconst")).alias("tconst"),
        F.col("__q")[0].alias("q50"),
        F.col("__q")[1].alias("q90"),
    )


def feed_exact_duplicates(mt_ratings: DataFrame, ml_ratings: DataFrame) -> DataFrame:
    """Rows delivered more than once in either feed, with how often they occur."""
    mt = mt_ratings.select(F.lit("mt").alias("feed"), "user_id", F.col("tconst").alias("movie_id"), "rating", "ts")
    ml = ml_ratings.select(
        F.lit("ml").alias("feed"), F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating", "ts"
    )
    cols = ["feed", "user_id", "movie_id", "rating", "ts"]
    counted = mt.unionByName(ml).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def feed_hot_titles(mt_ratings: DataFrame, ml_ratings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-rated title ids of each feed with their share of the feed's rows.

    Rows are counted per id map-side; the top-k is Spark's per-partition
    top-k and merge, so no feed's ids are gathered in one task.  Second-feed
    rows count under their movie id (linked or not).
    """
    feeds = {
        "mt": mt_ratings.select(F.col("tconst").alias("feed_id")),
        "ml": ml_ratings.select(F.col("movieId").alias("feed_id")),
    }
    out = None
    for name, rows in feeds.items():
        counts = rows.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_rows"))
        total = rows.count()
        top_rows = counts.orderBy(F.col("n_rows").desc(), F.col("feed_id")).limit(top)
        ranked = top_rows.select(
            F.lit(name).alias("feed"), "feed_id", "n_rows", (F.col("n_rows") / F.lit(float(total))).alias("share")
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def rating_scale_check(mt_ratings: DataFrame, ml_ratings: DataFrame, ml_links: DataFrame) -> DataFrame:
    """Both feeds' means and counts of each title that both rate, with the ratio of the means."""
    mt = tweet_rating_means(mt_ratings).where("mt_mean IS NOT NULL").withColumnRenamed("n_ratings", "mt_n")
    ml = crosswalk_rating_means(ml_ratings, ml_links).where("ml_mean IS NOT NULL").withColumnRenamed("n_ratings", "ml_n")
    ratio = F.when(F.col("ml_mean") != 0, F.col("mt_mean") / F.col("ml_mean"))
    return mt.join(ml, "tconst").select("tconst", "mt_mean", "mt_n", "ml_mean", "ml_n", ratio.alias("ratio"))
