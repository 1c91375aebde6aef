"""Title ratings free of their raters' habits.

Each rating is taken as mean + title effect + rater effect, fitted by least squares with a
penalty on the size of the effects, which draws titles and raters with few ratings to the
mean.  Given one side's effects, the best ones of the other are plain sums, so both sides
are fitted in turn.  Each turn joins the stored (title, rater) sums with one side's effects
and adds up by the other, which Spark combines before the shuffle, hot titles included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.values import canonical_title_id, present
from marquee.session import materialize

# Sums of millions of ratings don't settle below this change.
SMALLEST_CHANGE = 1e-10


def _best_effects(side: DataFrame, pairs: DataFrame, others: DataFrame, key: str, other_key: str, penalty: float) -> DataFrame:
    """The effects of one side (``n`` ratings, ``above``: their sum above the mean) that fit best, given those of the other."""
    explained = pairs.join(others.select(other_key, "effect"), other_key).groupBy(key).agg(F.sum(F.col("n") * F.col("effect")).alias("explained"))
    effect = (F.col("above") - F.col("explained")) / (F.col("n") + F.lit(penalty))
    return materialize(side.join(explained, key).select(key, "n", "above", effect.alias("effect")), f"{key}-effects")


def rater_adjusted_title_ratings(ratings: DataFrame, penalty: float = 10.0, tolerance: float = 1e-5) -> DataFrame:
    """``(tconst, n_ratings, adjusted_rating)`` of each rated title of the feed.

    The effects a (titles) and b (raters) minimise the sum of (rating - mean - a - b)^2 over
    all rows plus ``penalty`` times the sum of all a^2 and b^2.  Turns end when what is left
    to change, judged by how fast the changes shrink, is below ``tolerance``.

    * Rows without a rating (null or NaN), title or rater are left out; repeated rows count each time.
    * An empty feed gives an empty table.
    """
    rated = ratings.select(F.col("tconst").alias("title"), F.col("user_id").alias("rater"), present(F.col("rating")).alias("rating")).na.drop()
    pairs = materialize(rated.groupBy("title", "rater").agg(F.count("*").alias("n"), F.sum("rating").alias("total")), "rated-pairs")
    # One row: the mean of all ratings.
    mean = pairs.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0

    def side(key: str) -> DataFrame:
        sums = pairs.groupBy(key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        return materialize(sums.select(key, "n", (F.col("total") - F.lit(mean) * F.col("n")).alias("above")), f"{key}-sums")

    titles, raters = side("title"), side("rater")
    members = titles.count() + raters.count()
    effects = titles.withColumn("effect", F.col("above") / (F.col("n") + F.lit(penalty)))
    before = None
    while members:
        habits = _best_effects(raters, pairs, effects, "rater", "title", penalty)
        fitted = _best_effects(titles, pairs, habits, "title", "rater", penalty)
        step = F.col("effect") - F.col("old")
        moved = fitted.join(effects.select("title", F.col("effect").alias("old")), "title").agg(F.sum("effect"), F.min(step), F.max(step)).first()
        # A constant can pass from all raters to all titles without changing any fit; the penalty is least where both sums agree.
        shift = (habits.agg(F.sum("effect")).first()[0] - moved[0]) / members
        effects = fitted.withColumn("effect", F.col("effect") + F.lit(shift))
        change = max(abs(moved[1] + shift), abs(moved[2] + shift))
        if change <= SMALLEST_CHANGE or (before and change < before and change * change / (before - change) <= tolerance):
            break
        before = change
    return effects.select(
        canonical_title_id(F.col("title")).alias("tconst"), F.col("n").alias("n_ratings"), (F.lit(mean) + F.col("effect")).alias("adjusted_rating")
    )
