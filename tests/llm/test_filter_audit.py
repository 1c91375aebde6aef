"""The filter audit against applying every order of the filters one by one."""

import random
import re
from collections import defaultdict
from itertools import permutations

from marquee.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, source string, step int, part string"


def _documents() -> list[tuple]:
    """Made-up texts that fail many combinations of filters, with copies, nulls and blank texts."""
    draw, rows = random.Random(2), []
    for i in range(300):
        words = [f"w{draw.randrange(draw.choice([40, 4000]))}" for _ in range(draw.choice([150, 250]))]
        words = [w.upper() if draw.random() < 0.2 else w for w in words] if i % 3 == 0 else words
        rows.append((i, " ".join(words) + draw.choice(["", "", " 5%", "\n\x0b|"]), draw.choice(["web", "web", "books", None, ""]), 1, "x"))
    rows += [(400 + i, draw.choice(rows[:20])[1], "web", 1, "x") for i in range(60)]
    return rows + [(500, None, "web", 1, None), (501, "", "books", None, None), (502, " \t", "web", 1, "x"), (None, "", "web", 1, "x"), (501, "", "books", 2, None)]


def _failed(text: str, earlier: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": earlier,
    }
    return {name for name, fails in conditions.items() if fails}


def test_every_order_removes_what_applying_it_removes(spark):
    rows, marks = _documents(), {i: (i % 2 == 0, i % 7 == 0) for i in range(0, 600, 3)}
    first = {}
    for i, text, *_ in sorted(((r[0], r[1]) for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(text or "", i)
    docs = [(source or "", _failed(text or "", i is not None and first[text or ""] < i), *marks.get(i, (False, False))) for i, text, source, *_ in rows]
    want, shares = {}, defaultdict(int)
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                fails = sum(name in d[1] for d in own)
                want[part, "".join(order), step] = (
                    len(left), len(gone), fails - len(gone), sum(d[1] == {name} for d in own), sum(d[2] for d in gone), sum(d[3] for d in gone)
                )
                shares[part, name] += len(gone)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(3, None, False)], "doc_id long, good boolean, toxic boolean")
    got = audit_filters(spark.createDataFrame(rows, SCHEMA).repartition(4), marks=labels).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for r in got} == want
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)
    assert len(got) == 600 * len({d[0] for d in docs})


def test_own_filters_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (2, "b", "s"), (3, "ab", "s")], "doc_id long, text string, source string")
    got = audit_filters(docs, {"X": docs.text.contains("a"), "Y": docs.text.contains("b")}).orderBy("filter_order", "step").collect()
    assert [(r.filter_order, r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in got] == [
        ("XY", 1, 2, 0, 1, 3), ("XY", 0, 1, 1, 1, 3), ("YX", 1, 2, 0, 1, 3), ("YX", 0, 1, 1, 1, 3),
    ]
    assert audit_filters(docs.where("false")).count() == 0
