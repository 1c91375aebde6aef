"""Independent DuckDB statements of the feature table and its derived views."""

from __future__ import annotations

from marquee.functions.text import fold_latin_sql
from marquee.plans.credits_sql import CREDIT_CTE
from marquee.plans.ratings_sql import RATING_MEANS_CTE
from marquee.plans.titles_sql import KEPT_TITLES_CTE

_RENAMED = (
    f"CASE WHEN {fold_latin_sql('i.originalTitle')} <> '' "
    f"AND {fold_latin_sql('i.originalTitle')} <> {fold_latin_sql('i.primaryTitle')} THEN 1 ELSE 0 END"
)

FEATURE_TABLE_CTE = f"""
{CREDIT_CTE}, {RATING_MEANS_CTE},
features AS (
  SELECT i.split, i.tconst, i.ord, d.directors, i.endYear, coalesce(ml.ml_mean, mt.mt_mean) AS rating,
         i.numVotes, i.runtimeMinutes, i.startYear, w.writers, CAST({_RENAMED} AS INTEGER) AS renamed, i.label
  FROM imputed i
  JOIN director_enc d ON d.split = i.split AND d.tconst = i.tconst
  JOIN writer_enc w ON w.split = i.split AND w.tconst = i.tconst
  LEFT JOIN mt_means mt ON mt.tconst = i.tconst
  LEFT JOIN ml_means ml ON ml.tconst = i.tconst
)
"""

TITLE_FEATURE_TABLE_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM features"

TITLE_FEATURE_TABLE_TRAIN_FITTED_SQL = f"""
WITH {CREDIT_CTE}, {RATING_MEANS_CTE},
train_fill AS (
  SELECT avg(sy) AS sy, avg(ey) AS ey, avg(rt) AS rt, avg(nv) AS nv, avg(v) AS v FROM parsed WHERE split = 'train'
),
train_director AS (
  SELECT DISTINCT director, directors FROM director_enc WHERE split = 'train'
),
train_writer AS (SELECT writer, value FROM writer_values WHERE split = 'train')
SELECT p.split, p.tconst, i.ord,
       coalesce(td.directors, tf.v) AS directors,
       coalesce(p.ey, tf.ey) AS endYear,
       coalesce(ml.ml_mean, mt.mt_mean) AS rating,
       coalesce(p.nv, tf.nv) AS numVotes,
       coalesce(p.rt, tf.rt) AS runtimeMinutes,
       coalesce(p.sy, tf.sy) AS startYear,
       CASE WHEN fw.movie IS NOT NULL THEN tw.value END AS writers,
       CAST({_RENAMED} AS INTEGER) AS renamed,
       p.label
FROM parsed p
JOIN imputed i ON i.split = p.split AND i.tconst = p.tconst
CROSS JOIN train_fill tf
LEFT JOIN first_director fd ON fd.movie = p.tconst
LEFT JOIN train_director td ON td.director IS NOT DISTINCT FROM fd.director
LEFT JOIN first_writer fw ON fw.movie = p.tconst
LEFT JOIN train_writer tw ON tw.writer IS NOT DISTINCT FROM fw.writer
LEFT JOIN mt_means mt ON mt.tconst = p.tconst
LEFT JOIN ml_means ml ON ml.tconst = p.tconst
"""

_PROFILED = ["directors", "endYear", "rating", "numVotes", "runtimeMinutes", "startYear", "writers", "renamed"]

FEATURE_PROFILE_BY_SPLIT_SQL = f"""
WITH {FEATURE_TABLE_CTE},
long AS (
  {" UNION ALL ".join(f"SELECT split, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM features" for c in _PROFILED)}
)
SELECT split, feature, count(*) AS n, count(*) - count(value) AS n_missing,
       avg(value) AS mean, min(value) AS min_value, max(value) AS max_value
FROM long GROUP BY split, feature
"""

COMPLETE_FEATURE_ROWS_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT * FROM features
WHERE split = 'train' AND directors IS NOT NULL AND endYear IS NOT NULL AND rating IS NOT NULL
  AND numVotes IS NOT NULL AND runtimeMinutes IS NOT NULL AND startYear IS NOT NULL AND writers IS NOT NULL
  AND renamed IS NOT NULL AND label IS NOT NULL AND ord IS NOT NULL
"""

SPLIT_BY_RATING_PRESENCE_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT *, CASE WHEN rating IS NOT NULL THEN 'rated' ELSE 'unrated' END AS part FROM features
"""

_BASE = ["directors", "endYear", "numVotes", "runtimeMinutes", "startYear", "writers", "renamed"]

STANDARDIZED_FEATURES_SQL = f"""
WITH {FEATURE_TABLE_CTE},
rows AS (SELECT * FROM features WHERE split = 'train' AND label IS NOT NULL),
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _BASE)} FROM rows)
SELECT split, tconst,
  {", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}" for c in _BASE)}
FROM rows CROSS JOIN stats
"""

EVALUATE_FIXED_SCORES_SQL = f"""
WITH {FEATURE_TABLE_CTE},
rows AS (
  SELECT numVotes / (numVotes + 1000.0) AS p, CAST(label AS DOUBLE) AS y, label FROM features
  WHERE split = 'train' AND label IS NOT NULL AND numVotes IS NOT NULL
    AND CAST(('0x' || substr(md5('1:' || tconst), 1, 8))::UBIGINT % 100 AS INTEGER) < 20
)
SELECT count(*) AS n,
       avg(-(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7)))) AS log_loss,
       avg(CASE WHEN (p >= 0.5) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM rows
"""

MODEL_INPUT_VECTORS_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT split, tconst, CAST(label AS DOUBLE) AS label_value,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in _BASE)}] AS features,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in ["directors", "endYear", "rating", "numVotes", "runtimeMinutes", "startYear", "writers", "renamed"])}] AS features_rated
FROM features WHERE split = 'train' AND label IS NOT NULL
"""

WRITERS_FEATURE_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT split, tconst, writers FROM features"

_STORE_CTE = f"""
{CREDIT_CTE}, {RATING_MEANS_CTE},
stored AS (
  SELECT split, 'startYear' AS feature, tconst, startYear AS num_value, NULL AS text_value FROM imputed
  UNION ALL SELECT split, 'endYear', tconst, endYear, NULL FROM imputed
  UNION ALL SELECT split, 'runtimeMinutes', tconst, runtimeMinutes, NULL FROM imputed
  UNION ALL SELECT split, 'numVotes', tconst, numVotes, NULL FROM imputed
  UNION ALL SELECT split, 'primaryTitle', tconst, NULL, {fold_latin_sql('primaryTitle')} FROM imputed
  UNION ALL SELECT split, 'originalTitle', tconst, NULL, {fold_latin_sql('originalTitle')} FROM imputed
  UNION ALL SELECT split, 'directors', tconst, directors, NULL FROM director_enc
  UNION ALL SELECT split, 'writers', tconst, writers, NULL FROM writer_enc
  UNION ALL SELECT split, 'label', tconst, CAST(label AS DOUBLE), NULL FROM imputed WHERE split = 'train'
  UNION ALL SELECT i.split, 'mtRatings', i.tconst, mt.mt_mean, NULL FROM imputed i JOIN mt_means mt ON mt.tconst = i.tconst WHERE mt.mt_mean IS NOT NULL
  UNION ALL SELECT i.split, 'mlRatings', i.tconst, ml.ml_mean, NULL FROM imputed i JOIN ml_means ml ON ml.tconst = i.tconst WHERE ml.ml_mean IS NOT NULL
)
"""

FEATURE_STORE_ROWS_SQL = f"WITH {_STORE_CTE} SELECT split, feature, tconst, num_value, text_value FROM stored"

ASSEMBLED_FEATURES_SQL = f"""
WITH {CREDIT_CTE}, {RATING_MEANS_CTE}
SELECT i.split, i.tconst, i.endYear, d.directors, ml.ml_mean AS mlRatings, mt.mt_mean AS mtRatings, i.numVotes,
       {fold_latin_sql('i.originalTitle')} AS originalTitle, {fold_latin_sql('i.primaryTitle')} AS primaryTitle,
       i.runtimeMinutes, i.startYear, w.writers, CASE WHEN i.split = 'train' THEN i.label END AS label
FROM imputed i
JOIN director_enc d ON d.split = i.split AND d.tconst = i.tconst
JOIN writer_enc w ON w.split = i.split AND w.tconst = i.tconst
LEFT JOIN mt_means mt ON mt.tconst = i.tconst
LEFT JOIN ml_means ml ON ml.tconst = i.tconst
"""

WIDE_TABLE_WITH_OWN_FEATURES_SQL = f"""
WITH assembled AS ({ASSEMBLED_FEATURES_SQL}), {KEPT_TITLES_CTE}
SELECT a.*, CAST(coalesce(length(g.primaryTitle), 0) AS DOUBLE) AS titleLength, CAST(r.n AS DOUBLE) AS nRatings
FROM assembled a
JOIN good g ON g.split = a.split AND g.tconst = a.tconst
LEFT JOIN (SELECT printf('tt%07d', tconst) AS tconst, count(rating) AS n FROM mt_ratings GROUP BY ALL) r ON r.tconst = a.tconst
"""

_DRIFT_FEATURES = ["directors", "endYear", "rating", "numVotes", "runtimeMinutes", "startYear", "writers", "renamed"]

FEATURE_DRIFT_SQL = f"""
WITH {FEATURE_TABLE_CTE},
long AS (
  {" UNION ALL ".join(f"SELECT split, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM features" for c in _DRIFT_FEATURES)}
),
pairs AS (
  SELECT s.split, feature, CASE WHEN NOT isnan(v) THEN v END AS v, l.split = 'train' AS fitted
  FROM long l JOIN (VALUES ('test'), ('validation')) s(split) ON l.split IN ('train', s.split)
),
steps AS (
  SELECT split, feature, v,
         sum(count(*) FILTER (fitted)) OVER (PARTITION BY split, feature ORDER BY v) AS t,
         sum(count(*) FILTER (NOT fitted)) OVER (PARTITION BY split, feature ORDER BY v) AS s
  FROM pairs WHERE v IS NOT NULL GROUP BY split, feature, v
),
distances AS (SELECT split, feature, max(abs(t / n_t - s / n_s)) AS distance
  FROM (SELECT *, nullif(max(t) OVER w, 0) AS n_t, nullif(max(s) OVER w, 0) AS n_s FROM steps WINDOW w AS (PARTITION BY split, feature)) GROUP BY ALL)
SELECT split, feature, count(v) FILTER (fitted) AS n_train, count(v) FILTER (NOT fitted) AS n_scored,
       avg(CAST(v IS NULL AS INT)) FILTER (fitted) AS train_missing, avg(CAST(v IS NULL AS INT)) FILTER (NOT fitted) AS scored_missing, any_value(distance) AS distance
FROM pairs LEFT JOIN distances USING (split, feature) GROUP BY split, feature
"""
