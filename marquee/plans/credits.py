"""Director and writer credits and their vote-count encodings.

The two encodings differ on purpose.  Directors: one row per good title of a
split (its first director), missing votes filled with the split's title mean,
and every title, credited or not, gets its group's mean.  Writers: every credit
row counts in every split, with the votes of that split's title or missing,
missing votes filled with the credit-weighted mean; a title without credits
gets no value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.values import present
from marquee.operators.encode import credit_target_values, credit_value, target_encode
from marquee.operators.keys import join_null_safe
from marquee.operators.ordinal import number_within_groups

TITLE_KEY = ["split", "tconst"]


def first_credit(credits: DataFrame, person: str) -> DataFrame:
    """The credit with the smallest ``pos`` per movie: (movie, person, pos)."""
    first = credits.groupBy("movie").agg(F.min(F.struct("pos", person)).alias("__first"))
    return first.select("movie", F.col(f"__first.{person}").alias(person), F.col("__first.pos").alias("pos"))


def credit_positions(credits: DataFrame, person: str, name: str = "slot") -> DataFrame:
    """Number each movie's credits 1, 2, ... in file order."""
    return number_within_groups(credits, ["movie"], [], "pos", name, start=1).select("movie", person, "pos", name)


def director_vote_encoding(good: DataFrame, directing: DataFrame, fit_split: str | None = None) -> DataFrame:
    """Each good title's first director encoded as the mean vote count of that director's titles in the split."""
    first = first_credit(directing, "director").select(F.col("movie").alias("tconst"), "director")
    rows = good.select(*TITLE_KEY, present(F.col("numVotes")).alias("v")).join(first, "tconst", "left")
    if fit_split is None:
        enc = target_encode(rows, ["split"], "director", "v", "directors")
    else:
        fit = rows.where(F.col("split") == fit_split)
        tagged = rows.withColumn("__fit_split", F.lit(fit_split))
        enc = target_encode(tagged, ["split"], "director", "v", "directors", fit=fit, fit_key="__fit_split")
    return enc.select(*TITLE_KEY, "director", "directors")


def director_encoding_tables(good: DataFrame, directing: DataFrame, fit_split: str | None = None):
    """(encoding, fill) of first directors: per (split, director) mean filled votes, per split fill mean.

    With ``fit_split`` both come from that split's titles only.
    """
    from marquee.operators.encode import target_encoding_tables

    first = first_credit(directing, "director").select(F.col("movie").alias("tconst"), "director")
    rows = good.select(*TITLE_KEY, present(F.col("numVotes")).alias("v")).join(first, "tconst", "left")
    if fit_split is not None:
        rows = rows.where(F.col("split") == fit_split)
    return target_encoding_tables(rows, ["split"], "director", "v", "directors")


def writer_person_values(good: DataFrame, writing: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    targets = good.select("split", "tconst", present(F.col("numVotes")).alias("v"))
    return credit_target_values(writing, "writer", targets, "split", "tconst", "v")


def writer_vote_encoding(good: DataFrame, writing: DataFrame, fit_split: str | None = None) -> DataFrame:
    """Each good title's first writer encoded by the mean vote count over all of that writer's credits."""
    per_group_person, per_person, per_group_fill = writer_person_values(good, writing)
    first = first_credit(writing, "writer").select(
        F.col("movie").alias("tconst"), "writer", F.lit(True).alias("__credited")
    )
    titles = good.select(*TITLE_KEY).join(first, "tconst", "left")
    lookup = F.col("split") if fit_split is None else F.lit(fit_split)
    titles = titles.withColumn("__stat_split", lookup)
    stats = per_group_person.withColumnRenamed("split", "__stat_split")
    fills = per_group_fill.withColumnRenamed("split", "__stat_split")
    joined = join_null_safe(titles, stats, ["__stat_split", "writer"], "left")
    joined = join_null_safe(joined, per_person, ["writer"], "left")
    joined = joined.join(F.broadcast(fills), ["__stat_split"], "left")
    value = F.when(F.col("__credited"), credit_value())
    return joined.select(*TITLE_KEY, "writer", value.alias("writers"))


def writer_values_for_split(good: DataFrame, writing: DataFrame, split: str) -> DataFrame:
    """Every writer's encoded value as computed for one split: (writer, value)."""
    per_group_person, per_person, per_group_fill = writer_person_values(good, writing)
    stats = per_group_person.where(F.col("split") == split).drop("split")
    fill_row = per_group_fill.where(F.col("split") == split).first()
    fill = None if fill_row is None else fill_row["__fill"]
    values = join_null_safe(per_person, stats, ["writer"], "left").withColumn("__fill", F.lit(fill).cast("double"))
    return values.select("writer", credit_value().alias("value"))


# Fixed writer slots of the wide layout.
WIDE_WRITER_SLOTS = [1, 2, 3, 4, 5]


def writer_slots_wide(good: DataFrame, writing: DataFrame, split: str = "train") -> DataFrame:
    """One row per credited movie with the encoded values of its first five writer credits."""
    positions = credit_positions(writing, "writer").where(F.col("slot") <= max(WIDE_WRITER_SLOTS))
    values = writer_values_for_split(good, writing, split)
    rows = join_null_safe(positions, values, ["writer"], "left")
    wide = rows.groupBy("movie").pivot("slot", WIDE_WRITER_SLOTS).agg(F.first("value"))
    return wide.select("movie", *[F.col(str(s)).alias(f"writer{s}") for s in WIDE_WRITER_SLOTS])


def director_group_mean_rows(good: DataFrame, directing: DataFrame, split: str = "train") -> DataFrame:
    """Every director credit of a good title of ``split`` with the mean vote count of its director's credits."""
    titles = good.where(F.col("split") == split).select(
        F.col("tconst").alias("movie"), present(F.col("numVotes")).alias("num_votes")
    )
    rows = directing.select("movie", "director", "pos").join(titles, "movie")
    means = rows.groupBy("director").agg(F.avg("num_votes").alias("group_mean"))
    return join_null_safe(rows, means, ["director"], "left").select(
        "movie", "director", "pos", "num_votes", "group_mean"
    )


def orphan_credit_rows(titles: DataFrame, directing: DataFrame, writing: DataFrame) -> DataFrame:
    """Credit rows whose movie is no title of any split.

    The anti-join needs no distinct title ids: repeated ids on its right side
    do not change which credit rows survive.
    """
    ids = titles.select(F.col("tconst").alias("movie"))
    d = directing.join(ids, "movie", "left_anti").select(
        F.lit("director").alias("kind"), "movie", F.col("director").alias("person"), "pos"
    )
    w = writing.join(ids, "movie", "left_anti").select(
        F.lit("writer").alias("kind"), "movie", F.col("writer").alias("person"), "pos"
    )
    return d.unionByName(w)
