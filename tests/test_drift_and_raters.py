"""Distribution distances and rater effects against plain versions, on rows made up for the test."""

import random

import numpy as np
import pytest

from marquee.plans.drift import feature_drift_from_train
from marquee.plans.raters import rater_adjusted_title_ratings

FEED = "user_id long, tconst long, rating double, ts long"


def test_drift_is_the_greatest_difference_of_shares(spark):
    draw = random.Random(4)
    pick = lambda: draw.choice([None, float("nan"), -0.0, 0.0, draw.gauss(0, 2), draw.randint(-3, 3) * 1.0])
    rows = [("train", pick(), 1.0) for _ in range(300)] + [("test", pick(), None) for _ in range(200)]
    got = {(r.split, r.feature): r for r in feature_drift_from_train(spark.createDataFrame(rows, "split string, x double, y double"), ["x", "y"]).collect()}
    known = lambda split: np.array([x for s, x, _ in rows if s == split and x is not None and x == x])
    train, test = known("train"), known("test")
    want = max(abs((train <= x).mean() - (test <= x).mean()) for x in [*train, *test])
    x = got["test", "x"]
    assert (x.n_train, x.n_scored) == (len(train), len(test)) and x.distance == pytest.approx(want)
    assert (x.train_missing, x.scored_missing) == pytest.approx((1 - len(train) / 300, 1 - len(test) / 200))
    assert tuple(got["test", "y"])[2:] == (300, 0, 0.0, 1.0, None)
    assert tuple(got["validation", "y"])[2:] == (300, 0, 0.0, None, None) and len(got) == 4


def test_drift_lists_every_feature_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "split string, x double")
    assert sorted(tuple(r) for r in feature_drift_from_train(empty, ["x"]).collect()) == [(s, "x", 0, 0, None, None, None) for s in ("test", "validation")]


def test_adjusted_ratings_solve_the_least_squares_problem(spark):
    """A hot title, a rater of hundreds of titles, harsh and generous raters, repeats and missing ratings."""
    draw = random.Random(5)
    rows = [(draw.randint(1, 60), draw.choice([1, draw.randint(2, 40)]), None, 0) for _ in range(1500)] + [(61, t % 40 + 1, None, 0) for t in range(400)]
    rows = [(u, t, float(min(10, max(0, 5 + t % 5 - u % 4 + draw.randint(-1, 1)))), ts) for u, t, _, ts in rows]
    feed = rows + rows[:50]
    users, titles = sorted({r[0] for r in feed}), sorted({r[1] for r in feed})
    mean = np.mean([r[2] for r in feed])
    system = np.eye(len(titles) + len(users)) * 10.0
    right = np.zeros(len(system))
    for u, t, rating, _ in feed:
        at = [titles.index(t), len(titles) + users.index(u)]
        system[np.ix_(at, at)] += 1
        right[at] += rating - mean
    want = mean + np.linalg.solve(system, right)[: len(titles)]
    missing = [(1, 99, None, 0), (2, 1, float("nan"), 0)]
    got = {r.tconst: r for r in rater_adjusted_title_ratings(spark.createDataFrame(feed + missing, FEED)).collect()}
    assert set(got) == {f"tt{t:07d}" for t in titles}
    assert [got[f"tt{t:07d}"].adjusted_rating for t in titles] == pytest.approx(list(want), abs=1e-4)
    assert sum(r.n_ratings for r in got.values()) == len(feed)
    assert rater_adjusted_title_ratings(spark.createDataFrame([], FEED)).count() == 0
