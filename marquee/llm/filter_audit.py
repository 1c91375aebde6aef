"""How filters act on each other: what every order of them removes, and each filter's fair share of it.

Applied together, filters play a removal game: a coalition of them is worth the
number of documents that at least one of its members fails.  With n filters there are
only 2^n coalitions, so one pass over the corpus that counts the documents by the set
of filters they fail tells everything else:

* a step of an order is the difference between two coalitions, with and without its filter;
* the Hart-Mas-Colell potential of a coalition follows from those of one member less, and
  a filter's Shapley value is the potential of all filters minus that without it.

Potentials are kept as whole numbers, multiplied by n!, the number of orders.  A filter's
share is then what it removes, added up over all orders.
"""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

WORD_GAP = r"[\x20\x09-\x0D]+"
REPEATED = "repeated text"


def text_filters(text: Column) -> dict[str, Column | str]:
    """The usual five by letter, each true for a text that fails: short, repetitive, loud, marked up, repeated."""
    words = F.filter(F.split(text, WORD_GAP), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
        "E": REPEATED,
    }


def _failures(docs: DataFrame, filters: dict[str, Column | str], part: Column, marks: DataFrame | None, id_col: str, text: Column) -> DataFrame:
    """``(part, failed, n, <marks>)``: documents by the set of filters they fail, filter i being bit i.

    Only the first holder of a text passes ``REPEATED``.  Documents with equal texts are
    added up before the first one is looked for, so a text with very many copies is a few rows.
    """
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(filters.values()) if not isinstance(fails, str)]
    again = sum(1 << i for i, fails in enumerate(filters.values()) if isinstance(fails, str))
    # Rows without an id are neither earlier nor later than others: they share no digest.
    digest = F.when(F.col(f"`{id_col}`").isNotNull(), F.unhex(F.sha2(text, 256)))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), part.alias("part"), sum(bits, F.lit(0)).alias("failed"), digest.alias("digest"))
    names = _mark_names(marks, id_col)
    if marks is not None:
        held = marks.groupBy(F.col(f"`{id_col}`").alias("id")).agg(*[F.max(F.col(f"`{name}`")).alias(c) for c, name in names.items()])
        rows = rows.join(held, "id", "left").fillna(False, list(names))
    same = ["digest", "part", "failed", *names]
    by_text = rows.groupBy(*same, "id").agg(F.count("*").alias("n")).groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    by_text = by_text.withColumn("lowest", F.min("first.id").over(Window.partitionBy("digest")))
    leading = F.when(F.col("first.id").eqNullSafe(F.col("lowest")), F.col("first.n")).otherwise(F.lit(0))
    passed = F.struct(F.col("failed"), leading.alias("n"))
    repeated = F.struct((F.col("failed") + again).alias("failed"), (F.col("n") - leading).alias("n"))
    counted = by_text.select("part", *names, F.inline(F.array(passed, repeated)))
    return counted.groupBy("part", "failed").agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in names])


def _mark_names(marks: DataFrame | None, id_col: str) -> dict[str, str]:
    """The mark columns under names that clash with nothing."""
    return {} if marks is None else {f"_mark{i}": c for i, c in enumerate(marks.columns) if c != id_col}


def _removed_by_coalition(failures: DataFrame, count: int, columns: list[str]) -> DataFrame:
    """Per part and column, what each of the 2^count coalitions removes, as an array by coalition number."""
    coalitions = F.explode(F.sequence(F.lit(0), F.lit((1 << count) - 1))).alias("coalition")
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    sums = failures.select("*", coalitions).groupBy("part", "coalition").agg(
        F.sum("n").alias("all"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in columns]
    )
    ordered = lambda c: F.transform(F.array_sort(F.collect_list(F.struct("coalition", c))), lambda row: row[c]).alias(c)
    return sums.groupBy("part").agg(F.max("all").alias("all"), *[ordered(c) for c in columns])


def potentials(worth: Column, count: int) -> Column:
    """The potential of every coalition times count!, from the coalitions' worth.

    P(S) = (worth(S) + sum of P(S without i) over its members i) / size of S; smaller
    coalitions have smaller numbers, so each finds its parts in the array built so far.
    """
    orders = math.factorial(count)

    def add(known: Column, coalition: Column) -> Column:
        parts = [
            F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition.bitwiseAND(F.lit(~(1 << i))))).otherwise(F.lit(0))
            for i in range(count)
        ]
        total = orders * F.get(worth, coalition) + sum(parts, F.lit(0))
        # The division leaves no remainder.
        return F.concat(known, F.array((total / F.bit_count(coalition)).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << count) - 1)), F.array(F.lit(0).cast("long")), add)


def audit_filters(
    docs: DataFrame,
    filters: dict[str, Column | str] | None = None,
    part_col: str = "source",
    marks: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per part of the corpus, order of the filters and step, with what that step does.

    ``filters`` maps one letter each to a condition that is true for documents which fail,
    or to ``REPEATED``: the text equals that of a smaller id, whether removed or not.
    By default they are ``text_filters``.  ``marks`` has the id and boolean columns; removed
    documents for which one is true are counted too.  Columns: ``part, filter_order, step, kept`` (after the step),
    ``removed`` (by it), ``redundant`` (fail its filter, removed before), ``unique_fails``
    (fail its filter alone), ``shapley`` (removed by its filter, added up over all orders)
    and ``<mark>_lost`` (removed by it and marked).

    * Null texts are empty texts; a null part is the part ''.
    * A condition that is null for a document is passed; a null or absent mark is false, and one true row of an id is enough.
    * Repeated rows of an id each count, and none of them is a copy of another.  Rows without an id are no copies.
    * An empty table gives an empty table.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    filters = filters or text_filters(text)
    names, count = "".join(filters), len(filters)
    part = F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit(""))
    held = _mark_names(marks, id_col)
    failures = _failures(docs, filters, part, marks, id_col, text)
    games = _removed_by_coalition(failures, count, ["n", *held]).withColumn("potential", potentials(F.col("n"), count))
    # One row per part from here on; stored, as each is read for every order.
    games = materialize(games, "filter-games")

    orders = F.explode(F.lit(["".join(order) for order in permutations(names)])).alias("filter_order")
    steps = games.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(count))).alias("step"))
    before = sum((F.when(F.instr("filter_order", name).between(1, F.col("step") - 1), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
    own = sum((F.when(F.instr("filter_order", name) == F.col("step"), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
    steps = steps.withColumns({"before": before, "own": own})
    gain = lambda c: F.get(c, F.col("before") + F.col("own")) - F.get(c, F.col("before"))
    everyone = F.lit((1 << count) - 1)
    without = lambda c: F.get(c, everyone) - F.get(c, everyone - F.col("own"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - F.get("n", F.col("before") + F.col("own"))).alias("kept"),
        gain("n").alias("removed"),
        (F.get("n", F.col("own")) - gain("n")).alias("redundant"),
        without("n").alias("unique_fails"),
        *[gain(c).alias(f"{name}_lost") for c, name in held.items()],
        without("potential").alias("shapley"),
    )
