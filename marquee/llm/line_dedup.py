"""Dropping lines that several documents share: menus, licence lines, cookie notices, templates.

Only line hashes travel: the lines are exploded to (hash, document, position), the
documents that hold each hash are counted with a map-side combine, and the
positions to drop go back to the documents, which put their remaining lines
together in order.  The hashes are stored once, as both steps read them.  All of it runs as built-in Spark functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

LINE_SPACE = " \t\n\x0b\x0c\r"


def without_case(line: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(line, string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_docs: int = 2,
    counts: tuple[str, str] | None = None,
) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share.

    The document with the smallest id keeps its copies of a shared line, all
    others lose theirs.  Lines whose key has fewer than ``min_chars`` code points
    stay; the key is the line without outer white space and with A-Z in lower
    case.  The columns are those of ``docs``; ``counts`` names two more, the number
    of lines before and the number dropped.

    * Null or empty text is one empty line and stays empty; other null columns pass through.
    * Rows without an id keep all lines and count for no line.
    * Rows that repeat an id are read as one document, by line position.
    * An empty table gives an empty table.  Columns of ``docs`` may have any name
      (``counts`` replaces columns of the same names).
    """
    columns = docs.columns
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.split(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), "\n", -1).alias("lines"),
        F.struct(*[F.col(f"`{c}`") for c in columns if c != text_col]).alias("rest"),
    )
    lines = materialize(
        rows.where(F.col("id").isNotNull())
        .select("id", F.posexplode("lines").alias("at", "line"))
        .select("id", "at", F.trim("line", F.lit(LINE_SPACE)).alias("line"))
        .where(F.length("line") >= min_chars)
        .select("id", "at", without_case(F.col("line")).alias("key"))
        # Two hashes with different seeds: 128 bits tell all lines of a corpus apart.
        .select("id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line-hashes",
    )
    # Two documents hold a line if its smallest and largest ids differ; more have to be counted.
    enough = F.min("id") < F.max("id") if min_docs == 2 else F.count_distinct("id") >= min_docs
    # Stored, so that the join below shuffles it anew and can split a line that most documents hold.
    shared = materialize(
        lines.groupBy("h1", "h2")
        .agg(F.min("id").alias("keeper"), enough.alias("enough"))
        .where("enough")
        .select("h1", "h2", "keeper"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id")
        .agg(F.collect_set("at").alias("dropped"))
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    )
    text = F.when(F.size("lines") > 0, kept).alias(text_col)
    out = [text if c == text_col else F.col(f"rest.`{c}`").alias(c) for c in columns if c not in (counts or ())]
    if counts:
        gone = F.coalesce(F.size("dropped"), F.lit(0))
        out += [F.size("lines").cast("long").alias(counts[0]), gone.cast("long").alias(counts[1])]
    return rows.join(dropped, "id", "left").select(*out)
