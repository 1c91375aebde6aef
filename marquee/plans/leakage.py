"""Scored titles that also occur in train, whose labels would leak into an evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import fold_latin
from marquee.functions.values import integer_or_null
from marquee.plans.titles import TITLE_KEY


def plain_name(title: F.Column) -> F.Column:
    """A title folded to plain Latin letters, in lower case, with single spaces and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(fold_latin(title)), " +", " "))


def scored_titles_seen_in_training(good: DataFrame) -> DataFrame:
    """Per test or validation title with a match in train: how many train titles match it, by label.

    A train title matches by id, or by name and year.  Train titles are added up per name
    and year before they meet the others, so a name shared by very many costs one row; the
    title that matches by id is taken out of that sum if it is in it, so it counts once.
    """
    year = integer_or_null(F.col("startYear")).alias("year")
    titles = good.select(*TITLE_KEY, plain_name(F.col("primaryTitle")).alias("name"), year, "label")
    train = titles.where("split = 'train'")
    counts = [F.count("*").alias("n"), F.count_if("label").alias("n_true"), F.count_if(~F.col("label")).alias("n_false")]
    same_name = train.where("name != '' AND year IS NOT NULL").groupBy("name", "year").agg(*counts)
    same_id = train.select("tconst", F.struct("name", "year", "label").alias("own"))
    found = titles.where("split != 'train'").drop("label").join(same_name, ["name", "year"], "left").join(same_id, "tconst", "left")

    by_id = F.col("own").isNotNull()
    # The title with the same id, unless the sum by name and year has it already.
    extra = by_id & ~F.coalesce((F.col("own.name") == F.col("name")) & (F.col("own.year") == F.col("year")) & (F.col("name") != ""), F.lit(False))
    total = lambda c, more: (F.coalesce(c, F.lit(0)) + F.coalesce(more, F.lit(False)).cast("bigint")).alias(c)
    return found.where(by_id | F.col("n").isNotNull()).select(
        *TITLE_KEY,
        by_id.alias("same_id"),
        total("n", extra).alias("n_matches"),
        total("n_true", extra & F.col("own.label")),
        total("n_false", extra & ~F.col("own.label")),
    )
