"""Laws of the feature job: independence from partitioning, and mean-preserving imputation."""

import os

from pyspark.sql import functions as F


from marquee.plans.features import title_feature_table
from marquee.plans.titles import good_titles, impute_split_means, numeric_columns
from marquee.sources.tables import MovieTables, load_movie_tables, read_table


def _rounded(rows):
    def norm(v):
        return round(v, 6) if isinstance(v, float) else v

    return sorted(tuple(norm(v) for v in r) for r in rows)


def test_feature_table_does_not_depend_on_partitioning(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = load_movie_tables(spark, folder)
    first = _rounded(title_feature_table(tables).collect())
    shuffled = MovieTables(*[df.repartition(5) for df in (
        tables.titles, tables.directing, tables.writing, tables.mt_ratings, tables.ml_links, tables.ml_ratings
    )])
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = _rounded(title_feature_table(shuffled).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second


def test_imputation_keeps_rows_and_means(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    good = good_titles(read_table(spark, folder, "titles"))
    before = numeric_columns(good)
    after = impute_split_means(good)
    assert after.count() == before.count()
    cols = ["startYear", "endYear", "runtimeMinutes", "numVotes"]
    want = {r.split: r for r in before.groupBy("split").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
    got = {r.split: r for r in after.groupBy("split").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
    for split, row in want.items():
        for c in cols:
            a, b = row[c], got[split][c]
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(a))
