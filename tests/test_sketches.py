"""Approximate distinct raters and rating quantiles against exact values, within their error bounds."""

import os

import pytest

from marquee import queries as Q
from marquee.plans.ratings import approx_distinct_raters
from marquee.sources.tables import read_table


@pytest.mark.parametrize("rsd", [None, 0.01])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_raters_within_five_percent(spark, folder_name, rsd):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    table = read_table(spark, folder, "mt_ratings")
    feed = table.toPandas()
    exact = feed.groupby("tconst")["user_id"].nunique()
    got = {r.tconst: r.n_raters_est for r in approx_distinct_raters(table, rsd).collect()}
    assert len(got) == len(exact)
    for tconst, n in exact.items():
        est = got[f"tt{tconst:07d}"]
        assert abs(est - n) <= max(0.05 * n, 1), (tconst, n, est)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rating_quantiles_are_ratings_near_the_rank(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    feed = read_table(spark, folder, "mt_ratings").toPandas()
    rated = feed[feed["rating"].notna()]
    got = {r.tconst: (r.q50, r.q90) for r in Q.approx_rating_quantiles_per_title(spark, folder).collect()}
    groups = rated.groupby("tconst")["rating"]
    assert len(got) == groups.ngroups
    for tconst, values in groups:
        ordered = sorted(values)
        n = len(ordered)
        for q, est in zip((0.5, 0.9), got[f"tt{tconst:07d}"]):
            ranks = [k for k, v in enumerate(ordered, start=1) if v == est]
            assert ranks, (tconst, est)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (tconst, q, est)
