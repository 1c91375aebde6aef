"""Cleaning of the title table.

Source order within a split is (shard, line).  Each (split, tconst) keeps its
first row; a kept row whose year or runtime text is present but not an integer
is quarantined, and the remaining kept rows are the *good titles* that every
feature is computed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import fold_latin
from marquee.functions.values import canonical_title_id, integer_or_null, is_unreadable, present, truncated
from marquee.operators.encode import fill_with_means, group_means, target_encode
from marquee.operators.keys import first_row_per_key, repeated_keys
from marquee.operators.ordinal import number_within_groups

TITLE_KEY = ["split", "tconst"]
SOURCE_ORDER = ["shard", "line"]
# Text columns checked for integer text, in the order a failure is reported.
CHECKED_COLUMNS = ["startYear", "endYear", "runtimeMinutes"]
# Numeric title columns after parsing, in output order.
NUMERIC_COLUMNS = ["startYear", "endYear", "runtimeMinutes", "numVotes"]


def kept_titles(titles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The first row of each (split, tconst) in source order.

    All columns by default; with ``keep`` only the key, source order, the
    checked texts and those columns, so the scan reads no more than needed
    (the kept row depends on the source order alone).
    """
    if keep is not None:
        wanted = [*TITLE_KEY, *SOURCE_ORDER, *CHECKED_COLUMNS]
        titles = titles.select(*dict.fromkeys([*wanted, *keep]))
    return first_row_per_key(titles, TITLE_KEY, SOURCE_ORDER)


def with_quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first checked column that is present but not an integer text."""
    reason = F.lit(None).cast("string")
    for col in reversed(CHECKED_COLUMNS):
        reason = F.when(is_unreadable(F.col(col)), F.lit(col)).otherwise(reason)
    return df.withColumn("reason", reason)


def checked_titles(titles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return with_quarantine_reason(kept_titles(titles, keep))


def quarantined_titles(titles: DataFrame) -> DataFrame:
    """Kept rows set aside because a year or runtime text cannot be read."""
    return checked_titles(titles, keep=[]).where(F.col("reason").isNotNull()).select(
        *TITLE_KEY, *SOURCE_ORDER, "reason"
    )


def good_titles(titles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Kept rows that parse; one per (split, tconst); all title columns or those of ``keep``."""
    return checked_titles(titles, keep).where(F.col("reason").isNull()).drop("reason")


def split_titles(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined) from one shared first-row pass."""
    checked = checked_titles(titles)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).select(*TITLE_KEY, *SOURCE_ORDER, "reason")
    return good, bad


def repeated_title_rows(titles: DataFrame) -> DataFrame:
    """Title ids on more than one row of a split, with the kept row and whether all rows agree."""
    return repeated_keys(titles, TITLE_KEY, SOURCE_ORDER)


def parsed_values(df: DataFrame) -> DataFrame:
    """Years and runtime as bigint (null when missing or unreadable), votes truncated."""
    return df.withColumns(
        {
            "start_year": integer_or_null(F.col("startYear")),
            "end_year": integer_or_null(F.col("endYear")),
            "runtime": integer_or_null(F.col("runtimeMinutes")),
            "num_votes": truncated(F.col("numVotes")),
            "valid": ~(
                is_unreadable(F.col("startYear"))
                | is_unreadable(F.col("endYear"))
                | is_unreadable(F.col("runtimeMinutes"))
            ),
        }
    )


def parse_sentinel_values(titles: DataFrame) -> DataFrame:
    return parsed_values(titles).select(
        "shard", "line", "tconst", "start_year", "end_year", "runtime", "num_votes", "valid"
    )


def numeric_columns(good: DataFrame) -> DataFrame:
    """The four numeric title columns parsed to doubles, missing as null."""
    return good.withColumns(
        {
            "startYear": integer_or_null(F.col("startYear")).cast("double"),
            "endYear": integer_or_null(F.col("endYear")).cast("double"),
            "runtimeMinutes": integer_or_null(F.col("runtimeMinutes")).cast("double"),
            "numVotes": truncated(F.col("numVotes")).cast("double"),
        }
    )


def split_column_means(good: DataFrame) -> DataFrame:
    parsed = numeric_columns(good)
    return parsed.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.avg("startYear").alias("start_year_mean"),
        F.avg("endYear").alias("end_year_mean"),
        F.avg("runtimeMinutes").alias("runtime_mean"),
        F.avg("numVotes").alias("num_votes_mean"),
    )


def numeric_means(good: DataFrame) -> DataFrame:
    """One row per split with the mean of each numeric column."""
    return group_means(numeric_columns(good), ["split"], NUMERIC_COLUMNS)


def impute_split_means(good: DataFrame, fit_split: str | None = None, means: DataFrame | None = None) -> DataFrame:
    """Fill missing numeric values with the mean of the title's own split.

    With ``fit_split`` the means of that split are applied to every split.  ``means`` are
    those of the given titles unless the caller has others (see ``numeric_means``).
    Returns the good rows with the four numeric columns replaced by doubles.
    """
    parsed = numeric_columns(good)
    means = numeric_means(good) if means is None else means
    if fit_split is None:
        return fill_with_means(parsed, means, ["split"], NUMERIC_COLUMNS)
    fitted = means.where(F.col("split") == fit_split).withColumnRenamed("split", "__fit_split")
    tagged = parsed.withColumn("__fit_split", F.lit(fit_split))
    return fill_with_means(tagged, fitted, ["__fit_split"], NUMERIC_COLUMNS).drop("__fit_split")


def folded_titles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"primary_folded": fold_latin(F.col("primaryTitle")), "original_folded": fold_latin(F.col("originalTitle"))}
    )


def renamed_flag(primary_folded: str = "primary_folded", original_folded: str = "original_folded"):
    o, p = F.col(original_folded), F.col(primary_folded)
    return ((o != F.lit("")) & (o != p)).cast("int")


def renamed_flags(good: DataFrame) -> DataFrame:
    return folded_titles(good).select(*TITLE_KEY, renamed_flag().alias("renamed"))


def with_source_ordinals(good: DataFrame) -> DataFrame:
    """Add ``ord``: 0..n-1 per split over good titles in (shard, line) order."""
    return number_within_groups(good, ["split"], ["shard"], "line", "ord", start=0)


def title_source_ordinals(good: DataFrame) -> DataFrame:
    return with_source_ordinals(good).select(*TITLE_KEY, *SOURCE_ORDER, "ord")


def year_vote_encoding(good: DataFrame) -> DataFrame:
    """Mean vote count of the title's start-year text group within its split."""
    rows = good.select(*TITLE_KEY, "startYear", present(F.col("numVotes")).alias("v"))
    return target_encode(rows, ["split"], "startYear", "v", "encoded").select(
        *TITLE_KEY, "startYear", "encoded"
    )


def label_class_balance(good: DataFrame) -> DataFrame:
    return good.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def quarantine_reason_counts(titles: DataFrame) -> DataFrame:
    """How many kept title rows each split sets aside, by reason."""
    return quarantined_titles(titles).groupBy("split", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def title_genres(good: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per good title and genre of its line in a genre feed ``(tconst, title, genre)``, genres being parted by '|'."""
    genres = F.explode(F.array_distinct(F.split("genre", r"\|")))
    listed = feed.select(canonical_title_id(F.col("tconst")).alias("tconst"), "title", genres.alias("genre")).where("genre != ''")
    return good.select(*TITLE_KEY).join(listed, "tconst").select(*TITLE_KEY, "title", "genre")
