"""Independent DuckDB statements of the rating results."""

from __future__ import annotations

from marquee.plans.titles_sql import KEPT_TITLES_CTE

RATING_MEANS_CTE = """
mt_means AS (
  SELECT printf('tt%07d', tconst) AS tconst, avg(rating) AS mt_mean, count(rating) AS n_ratings
  FROM mt_ratings GROUP BY tconst
),
ml_means AS (
  SELECT printf('tt%07d', l.imdbId) AS tconst, avg(r.rating) AS ml_mean, count(r.rating) AS n_ratings
  FROM ml_ratings r JOIN ml_links l ON r.movieId = l.movieId
  WHERE l.imdbId IS NOT NULL GROUP BY l.imdbId
)
"""

TWEET_RATING_MEANS_SQL = f"WITH {RATING_MEANS_CTE} SELECT tconst, mt_mean, n_ratings FROM mt_means"

CROSSWALK_RATING_MEANS_SQL = f"WITH {RATING_MEANS_CTE} SELECT tconst, ml_mean, n_ratings FROM ml_means"

CANONICAL_TITLE_IDS_SQL = """
SELECT movieId, imdbId, CASE WHEN imdbId IS NOT NULL THEN printf('tt%07d', imdbId) END AS tconst FROM ml_links
"""

UNLINKED_SECOND_FEED_RATINGS_SQL = """
SELECT r.movieId, CASE WHEN l.movieId IS NULL THEN 'no_link' ELSE 'null_title_id' END AS reason, count(*) AS n_rows
FROM ml_ratings r LEFT JOIN ml_links l ON r.movieId = l.movieId
WHERE l.movieId IS NULL OR l.imdbId IS NULL
GROUP BY ALL
"""

BEST_RATING_CTE = f"""
{KEPT_TITLES_CTE}, {RATING_MEANS_CTE},
best AS (
  SELECT g.split, g.tconst, mt.mt_mean, ml.ml_mean, coalesce(ml.ml_mean, mt.mt_mean) AS rating,
         CASE WHEN ml.ml_mean IS NOT NULL THEN 'ml' WHEN mt.mt_mean IS NOT NULL THEN 'mt' END AS source
  FROM good g LEFT JOIN mt_means mt ON g.tconst = mt.tconst LEFT JOIN ml_means ml ON g.tconst = ml.tconst
)
"""

BEST_AVAILABLE_RATING_SQL = f"WITH {BEST_RATING_CTE} SELECT * FROM best"

RESCALED_BEST_RATING_SQL = f"""
WITH {BEST_RATING_CTE}
SELECT split, tconst, coalesce(2 * ml_mean, mt_mean) AS rating, source FROM best
"""

SPLIT_RATING_FEATURES_SQL = f"""
WITH {BEST_RATING_CTE}
SELECT split, 'mtRatings' AS feature, tconst, mt_mean AS value FROM best WHERE mt_mean IS NOT NULL
UNION ALL
SELECT split, 'mlRatings' AS feature, tconst, ml_mean AS value FROM best WHERE ml_mean IS NOT NULL
"""

RATING_COVERAGE_COUNTS_SQL = f"""
WITH {BEST_RATING_CTE}
SELECT split, count(rating) AS n_with, count(*) - count(rating) AS n_without, count(*) AS n FROM best GROUP BY split
"""

DISTINCT_RATERS_FEATURE_SQL = f"""
WITH {KEPT_TITLES_CTE},
raters AS (
  SELECT printf('tt%07d', tconst) AS tconst, count(DISTINCT user_id) AS n_raters
  FROM mt_ratings WHERE rating IS NOT NULL GROUP BY tconst
)
SELECT g.split, g.tconst, r.n_raters FROM good g JOIN raters r ON g.tconst = r.tconst
"""

FEED_EXACT_DUPLICATES_SQL = """
SELECT 'mt' AS feed, user_id, tconst AS movie_id, rating, ts, count(*) AS copies
FROM mt_ratings GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'ml' AS feed, userId AS user_id, movieId AS movie_id, rating, ts, count(*) AS copies
FROM ml_ratings GROUP BY ALL HAVING count(*) > 1
"""

DAILY_TWEET_ACTIVITY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day,
       count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM mt_ratings GROUP BY 1
"""

DISTINCT_TWEET_ROWS_SQL = "SELECT DISTINCT user_id, tconst, rating, ts FROM mt_ratings"

TITLE_RATINGS_BOTH_FEEDS_SQL = f"""
WITH {RATING_MEANS_CTE}
SELECT coalesce(mt.tconst, ml.tconst) AS tconst, mt.mt_mean, coalesce(mt.n_ratings, 0) AS mt_n,
       ml.ml_mean, coalesce(ml.n_ratings, 0) AS ml_n, coalesce(ml.ml_mean, mt.mt_mean) AS rating
FROM mt_means mt FULL OUTER JOIN ml_means ml ON mt.tconst = ml.tconst
"""

FEED_HOT_TITLES_SQL = """
WITH mt AS (SELECT tconst AS feed_id, count(*) AS n_rows FROM mt_ratings GROUP BY 1),
ml AS (SELECT movieId AS feed_id, count(*) AS n_rows FROM ml_ratings GROUP BY 1),
mt_top AS (SELECT 'mt' AS feed, feed_id, n_rows, n_rows / (SELECT count(*) FROM mt_ratings) AS share
           FROM mt ORDER BY n_rows DESC, feed_id LIMIT 10),
ml_top AS (SELECT 'ml' AS feed, feed_id, n_rows, n_rows / (SELECT count(*) FROM ml_ratings) AS share
           FROM ml ORDER BY n_rows DESC, feed_id LIMIT 10)
SELECT * FROM mt_top UNION ALL SELECT * FROM ml_top
"""

RATING_SCALE_CHECK_SQL = f"""
WITH {RATING_MEANS_CTE}
SELECT tconst, mt.mt_mean, mt.n_ratings AS mt_n, ml.ml_mean, ml.n_ratings AS ml_n,
       CASE WHEN ml.ml_mean <> 0 THEN mt.mt_mean / ml.ml_mean END AS ratio
FROM mt_means mt JOIN ml_means ml USING (tconst)
WHERE mt.mt_mean IS NOT NULL AND ml.ml_mean IS NOT NULL
"""
