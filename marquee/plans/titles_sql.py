"""Independent DuckDB statements of the title-cleaning results.

Each constant states a result over tables registered under their own names
(titles, directing, ...).  Tests run them next to the Spark plans.
"""

from __future__ import annotations

from marquee.functions.text import fold_latin_sql

# Integer text for DuckDB's regular expressions (same rule as the Spark side).
INTEGER_PATTERN = r"^[ \t]*([+-]?[0-9]+)[ \t]*\z"


def _unreadable(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '\\N' AND NOT regexp_matches({col}, '{INTEGER_PATTERN}'))"


def _int(col: str) -> str:
    return f"TRY_CAST(regexp_extract({col}, '{INTEGER_PATTERN}', 1) AS BIGINT)"


KEPT_TITLES_CTE = f"""
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY split, tconst ORDER BY shard, line) AS rn FROM titles
  ) WHERE rn = 1
),
checked AS (
  SELECT *, CASE
      WHEN {_unreadable('startYear')} THEN 'startYear'
      WHEN {_unreadable('endYear')} THEN 'endYear'
      WHEN {_unreadable('runtimeMinutes')} THEN 'runtimeMinutes'
    END AS reason
  FROM kept
),
good AS (SELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL),
parsed AS (
  SELECT split, tconst, shard, line, startYear AS start_text, label, primaryTitle, originalTitle,
         CAST({_int('startYear')} AS DOUBLE) AS sy,
         CAST({_int('endYear')} AS DOUBLE) AS ey,
         CAST({_int('runtimeMinutes')} AS DOUBLE) AS rt,
         CASE WHEN isnan(numVotes) THEN NULL ELSE CAST(CAST(trunc(numVotes) AS BIGINT) AS DOUBLE) END AS nv,
         CASE WHEN isnan(numVotes) THEN NULL ELSE numVotes END AS v
  FROM good
),
imputed AS (
  SELECT *,
         coalesce(sy, avg(sy) OVER (PARTITION BY split)) AS startYear,
         coalesce(ey, avg(ey) OVER (PARTITION BY split)) AS endYear,
         coalesce(rt, avg(rt) OVER (PARTITION BY split)) AS runtimeMinutes,
         coalesce(nv, avg(nv) OVER (PARTITION BY split)) AS numVotes,
         row_number() OVER (PARTITION BY split ORDER BY shard, line) - 1 AS ord
  FROM parsed
)
"""

QUARANTINED_TITLES_SQL = f"""
WITH {KEPT_TITLES_CTE}
SELECT split, tconst, shard, line, reason FROM checked WHERE reason IS NOT NULL
"""

REPEATED_TITLE_ROWS_SQL = """
WITH ranked AS (
  SELECT split, tconst, shard, line,
         row_number() OVER (PARTITION BY split, tconst ORDER BY shard, line) AS rn,
         count(*) OVER (PARTITION BY split, tconst) AS n_rows
  FROM titles
),
variants AS (
  SELECT split, tconst,
         count(DISTINCT (primaryTitle, originalTitle, startYear, endYear, runtimeMinutes, numVotes, label)) AS n_variants
  FROM titles GROUP BY split, tconst
)
SELECT r.split, r.tconst, r.n_rows, r.shard AS kept_shard, r.line AS kept_line, v.n_variants = 1 AS identical
FROM ranked r JOIN variants v ON r.split = v.split AND r.tconst = v.tconst
WHERE r.rn = 1 AND r.n_rows > 1
"""

PARSED_TITLE_VALUES_SQL = f"""
SELECT shard, line, tconst,
       {_int('startYear')} AS start_year, {_int('endYear')} AS end_year, {_int('runtimeMinutes')} AS runtime,
       CASE WHEN isnan(numVotes) THEN NULL ELSE CAST(trunc(numVotes) AS BIGINT) END AS num_votes,
       NOT ({_unreadable('startYear')} OR {_unreadable('endYear')} OR {_unreadable('runtimeMinutes')}) AS valid
FROM titles
"""

IMPUTED_SPLIT_MEANS_SQL = f"""
WITH {KEPT_TITLES_CTE}
SELECT split, tconst, startYear, endYear, runtimeMinutes, numVotes FROM imputed
"""

SPLIT_COLUMN_MEANS_SQL = f"""
WITH {KEPT_TITLES_CTE}
SELECT split, count(*) AS n_titles, avg(sy) AS start_year_mean, avg(ey) AS end_year_mean,
       avg(rt) AS runtime_mean, avg(nv) AS num_votes_mean
FROM parsed GROUP BY split
"""

TITLE_SOURCE_ORDINALS_SQL = f"""
WITH {KEPT_TITLES_CTE}
SELECT split, tconst, shard, line, ord FROM imputed
"""

YEAR_VOTE_ENCODING_SQL = f"""
WITH {KEPT_TITLES_CTE},
filled AS (SELECT split, tconst, start_text, coalesce(v, avg(v) OVER (PARTITION BY split)) AS vf FROM parsed)
SELECT split, tconst, start_text AS startYear, avg(vf) OVER (PARTITION BY split, start_text) AS encoded FROM filled
"""

LABEL_CLASS_BALANCE_SQL = f"""
WITH {KEPT_TITLES_CTE}
SELECT label, count(*) AS n FROM good WHERE split = 'train' GROUP BY label
"""

HOLDOUT_ASSIGNMENT_SQL = f"""
WITH {KEPT_TITLES_CTE}
SELECT tconst, CAST(('0x' || substr(md5('1:' || tconst), 1, 8))::UBIGINT % 100 AS INTEGER) < 20 AS holdout
FROM good WHERE split = 'train'
"""


FOLDED_TITLES_SQL = f"""
SELECT shard, line, tconst, {fold_latin_sql('primaryTitle')} AS primary_folded, {fold_latin_sql('originalTitle')} AS original_folded
FROM titles
"""

RENAMED_FLAGS_SQL = f"""
WITH {KEPT_TITLES_CTE}
SELECT split, tconst,
       CAST(CASE WHEN {fold_latin_sql('originalTitle')} <> '' AND {fold_latin_sql('originalTitle')} <> {fold_latin_sql('primaryTitle')} THEN 1 ELSE 0 END AS INTEGER) AS renamed
FROM good
"""

# The insert-only title store ends holding each key's first row in source order.
KEPT_TITLE_ROWS_SQL = f"""
WITH {KEPT_TITLES_CTE}
SELECT tconst, primaryTitle, originalTitle, startYear, endYear, runtimeMinutes, numVotes, label, split, shard, line
FROM kept
"""

TITLE_ROWS_SQL = """
SELECT tconst, primaryTitle, originalTitle, startYear, endYear, runtimeMinutes, numVotes, label, split, shard, line
FROM titles
"""

QUARANTINE_REASON_COUNTS_SQL = f"""
WITH {KEPT_TITLES_CTE}
SELECT split, reason, count(*) AS n_rows FROM checked WHERE reason IS NOT NULL GROUP BY split, reason
"""

SCORED_TITLES_SEEN_IN_TRAINING_SQL = f"""
WITH {KEPT_TITLES_CTE},
named AS (
  SELECT split, tconst, {_int('startYear')} AS year, label,
         trim(regexp_replace(lower({fold_latin_sql('primaryTitle')}), ' +', ' ', 'g'), ' ') AS name
  FROM good
)
SELECT s.split, s.tconst, bool_or(t.tconst = s.tconst) AS same_id, count(*) AS n_matches,
       count(*) FILTER (WHERE t.label) AS n_true, count(*) FILTER (WHERE NOT t.label) AS n_false
FROM named s JOIN named t
  ON t.split = 'train' AND (t.tconst = s.tconst OR (t.name = s.name AND t.year = s.year AND s.name <> ''))
WHERE s.split <> 'train'
GROUP BY s.split, s.tconst
"""
