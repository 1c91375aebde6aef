"""Mixing the sources of a corpus to target weights by Poisson replication.

Each source gets a repetition rate: the share it should have over the share it
has.  A document's number of copies is drawn from the Poisson distribution with
that mean, by inverting it at a number hashed from the document, so a rerun or a
recomputed task draws the same copies.  All copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_SOURCES = 100_000
_UNIT = 2.0**-53


def unit_hash(*parts: Column | str) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(_UNIT)


def tempered_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text", power: float = 0.7) -> DataFrame:
    """``(source, size, weight)``: sizes in characters, weights proportional to ``size ** power``.

    A power below 1 lifts small sources at the cost of large ones.
    """
    size = F.sum(F.coalesce(F.length(f"`{text_col}`"), F.lit(0)) + F.lit(1)).alias("size")
    sizes = docs.groupBy(F.col(f"`{source_col}`").alias("source")).agg(size)
    return sizes.withColumn("weight", F.pow(F.col("size").cast("double"), F.lit(power)))


def poisson_copies(rate: Column, draw: Column, most: int = 64) -> Column:
    """The Poisson distribution with mean ``rate`` inverted at ``draw``: how many partial sums lie at or below it.

    Rates are cut into parts of at most 8 by the caller; ``most`` then leaves out less than 1e-30.
    """
    start = F.struct(F.exp(-rate).alias("term"), F.exp(-rate).alias("total"), F.lit(0).alias("copies"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * rate / k
        return F.struct(
            term.alias("term"),
            (state["total"] + term).alias("total"),
            (state["copies"] + (draw >= state["total"]).cast("int")).alias("copies"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, step, lambda state: state["copies"])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 17,
    copy_col: str | None = None,
) -> DataFrame:
    """Copies of documents such that each source holds its share of ``weights(source, size, weight)``.

    The expected size of the result is that of ``docs``.  Rows come in random
    order, copies of a document far from each other.  ``copy_col`` names a column for
    the number of the copy, from 1.

    * Sources without a row in ``weights`` keep their size; a null source is a source.
    * A document whose draw is 0 is left out: with rate r that happens with chance exp(-r).
    * Rows that repeat an id draw the same number; null texts and other nulls pass through.
    * An empty table gives an empty table.
    """
    total = weights.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    rates = weights.select(
        F.col("source").alias("_mix_source"),
        (F.col("weight") / F.lit(total["weight"] or 1.0) * F.lit(float(total["size"] or 1)) / F.col("size")).alias("_mix_rate"),
    )
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row).join(rates, F.col(f"row.`{source_col}`").eqNullSafe(F.col("_mix_source")), "left")
    rate = F.coalesce("_mix_rate", F.lit(1.0))
    # A sum of Poisson draws is a Poisson draw: large rates are drawn in parts of at most 8.
    parts = F.greatest(F.lit(1), F.ceil(rate / 8).cast("int"))
    rows = rows.select("row", parts.alias("parts"), (rate / parts).alias("rate"), F.col(f"row.`{id_col}`").alias("id"))
    draws = F.transform(
        F.sequence(F.lit(1), "parts"), lambda part: poisson_copies(F.col("rate"), unit_hash(F.lit(seed), part, "id"))
    )
    copies = F.aggregate(draws, F.lit(0), lambda a, b: a + b)
    rows = rows.select("row", "id", copies.alias("copies")).where("copies > 0")
    rows = rows.select("row", "id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed + 1), "copy", "id"))
    shuffled = rows.repartition("order").sortWithinPartitions("order")
    out = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != copy_col]
    return shuffled.select(*out, *([F.col("copy").alias(copy_col)] if copy_col else []))
