"""Independent DuckDB statements of the credit results."""

from __future__ import annotations

from marquee.plans.titles_sql import KEPT_TITLES_CTE

CREDIT_CTE = f"""
{KEPT_TITLES_CTE},
first_director AS (
  SELECT movie, director, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY movie ORDER BY pos) AS rn FROM directing
  ) WHERE rn = 1
),
first_writer AS (
  SELECT movie, writer, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY movie ORDER BY pos) AS rn FROM writing
  ) WHERE rn = 1
),
director_rows AS (
  SELECT p.split, p.tconst, f.director, coalesce(p.v, avg(p.v) OVER (PARTITION BY p.split)) AS vf
  FROM parsed p LEFT JOIN first_director f ON p.tconst = f.movie
),
director_enc AS (
  SELECT split, tconst, director, avg(vf) OVER (PARTITION BY split, director) AS directors FROM director_rows
),
credit_rows AS (
  SELECT s.split, w.writer, w.pos, p.v
  FROM writing w CROSS JOIN (SELECT DISTINCT split FROM parsed) s
  LEFT JOIN parsed p ON p.split = s.split AND p.tconst = w.movie
),
writer_values AS (
  SELECT split, writer, avg(vf) AS value FROM (
    SELECT split, writer, coalesce(v, avg(v) OVER (PARTITION BY split)) AS vf FROM credit_rows
  ) GROUP BY split, writer
),
writer_enc AS (
  SELECT p.split, p.tconst, f.writer, CASE WHEN f.movie IS NOT NULL THEN wv.value END AS writers
  FROM parsed p LEFT JOIN first_writer f ON p.tconst = f.movie
  LEFT JOIN writer_values wv ON wv.split = p.split AND wv.writer IS NOT DISTINCT FROM f.writer
)
"""

FIRST_DIRECTOR_SQL = f"WITH {CREDIT_CTE} SELECT movie, director, pos FROM first_director"

WRITER_POSITIONS_SQL = """
SELECT movie, writer, pos, row_number() OVER (PARTITION BY movie ORDER BY pos) AS slot FROM writing
"""

DIRECTOR_VOTE_ENCODING_SQL = f"WITH {CREDIT_CTE} SELECT * FROM director_enc"

WRITER_VOTE_ENCODING_SQL = f"WITH {CREDIT_CTE} SELECT * FROM writer_enc"

WRITER_SLOTS_WIDE_SQL = f"""
WITH {CREDIT_CTE},
slotted AS (
  SELECT w.movie, row_number() OVER (PARTITION BY w.movie ORDER BY w.pos) AS slot, v.value
  FROM writing w LEFT JOIN writer_values v ON v.split = 'train' AND v.writer IS NOT DISTINCT FROM w.writer
)
SELECT movie,
       max(value) FILTER (WHERE slot = 1) AS writer1, max(value) FILTER (WHERE slot = 2) AS writer2,
       max(value) FILTER (WHERE slot = 3) AS writer3, max(value) FILTER (WHERE slot = 4) AS writer4,
       max(value) FILTER (WHERE slot = 5) AS writer5
FROM slotted GROUP BY movie
"""

DIRECTOR_GROUP_MEAN_ROWS_SQL = f"""
WITH {KEPT_TITLES_CTE},
rows AS (
  SELECT d.movie, d.director, d.pos, p.v AS num_votes
  FROM directing d JOIN parsed p ON p.tconst = d.movie AND p.split = 'train'
)
SELECT movie, director, pos, num_votes, avg(num_votes) OVER (PARTITION BY director) AS group_mean FROM rows
"""

ORPHAN_CREDIT_ROWS_SQL = """
SELECT 'director' AS kind, movie, director AS person, pos FROM directing
WHERE movie NOT IN (SELECT tconst FROM titles)
UNION ALL
SELECT 'writer' AS kind, movie, writer AS person, pos FROM writing
WHERE movie NOT IN (SELECT tconst FROM titles)
"""
