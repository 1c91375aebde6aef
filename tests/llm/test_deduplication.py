"""Line, near-copy and passage de-duplication against brute force on small made-up documents."""

import random
import string

import pytest

from marquee.llm.line_dedup import drop_shared_lines
from marquee.llm.near_dedup import near_duplicate_groups
from marquee.llm.repeated_passages import drop_repeated_passages

SPACE = " \t\n\x0b\x0c\r"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, id string, row string, lines int"


def _documents() -> dict:
    """Made-up texts: shared lines and passages, edited copies, and odd rows."""
    draw = random.Random(3)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    sentence = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared, docs = [sentence(25), sentence(6), "  Cookie NOTICE here "], {}
    for i in range(60):
        lines = [sentence(draw.randint(1, 40)) for _ in range(draw.randint(1, 4))] + draw.sample(shared, draw.randint(0, 2))
        docs[i] = "\n".join(draw.sample(lines, len(lines)))
    for i in range(60, 100):
        words = docs[i % 5].split(" ")
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = "edited"
        docs[i] = " ".join(words)
    return docs | {100: None, 101: "", 102: " \n\t ", 103: "a " * 90, 104: "two words", 105: "TWO  words", 106: "x" * 5000}


def _frame(spark, docs):
    return spark.createDataFrame([(i, t, None, "r", 1) for i, t in docs.items()], SCHEMA).repartition(3)


def test_shared_lines_stay_only_in_the_first_document(spark):
    docs = _documents()
    key = lambda line: line.strip(SPACE).translate(FOLD)
    first, held = {}, {}
    for i, text in sorted(docs.items()):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
            held.setdefault(key(line), set()).add(i)
    gone = lambda i, line: len(key(line)) >= 10 and len(held[key(line)]) > 1 and first[key(line)] != i
    want = {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, x)) for i, t in docs.items()}
    got = drop_shared_lines(_frame(spark, docs))
    assert got.columns == ["doc_id", "text", "id", "row", "lines"]
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_lines_below_a_higher_threshold_stay(spark):
    docs = {1: "a common line", 2: "a common line", 3: "a common line\nseen in two only", 4: "seen in two only"}
    got = {r.doc_id: r.text for r in drop_shared_lines(_frame(spark, docs), min_docs=3).collect()}
    assert got == {1: "a common line", 2: "", 3: "seen in two only", 4: "seen in two only"}


def test_near_copies_form_the_groups_of_all_pairs(spark):
    docs, sets = _documents(), {}
    for i, text in docs.items():
        words = (text or "").translate(FOLD).split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    group = {i: i for i in docs}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicate_groups(_frame(spark, docs)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
    assert len(set(group.values())) < len(docs) - 10


@pytest.mark.parametrize("percent", [80, 85])
def test_hundreds_of_edited_copies_form_the_groups_of_all_pairs(spark, percent):
    """Made-up copies with up to a tenth of their words changed, neighbours far from all others, and texts that share a passage."""
    draw = random.Random(percent)
    words = lambda n: [f"v{draw.randrange(10**6)}" for _ in range(n)]
    base, docs = words(300), []
    for _ in range(450):
        copy = list(base)
        for _ in range(draw.randint(0, 14)):
            copy[draw.randrange(300)] = "changed" if draw.random() < 0.3 else words(1)[0]
        docs.append(copy)
    for share in (0.62, 0.7, 0.75, 0.78):
        # A pair of near copies that hold just this share of the text that all others vary.
        start = base[: int(300 * share)] + words(20)
        docs += [start + words(4), start + words(4)]
    docs += [base[:60] + words(draw.randint(15, 60)) for _ in range(250)]
    sets = [{tuple(d[i : i + 5]) for i in range(len(d) - 4)} for d in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a in range(len(docs)):
        for b in range(a + 1, len(docs)):
            low, high = sorted((len(sets[a]), len(sets[b])))
            if 100 * low >= percent * high and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, other = sorted((root(a), root(b)))
                parent[other] = one
    want = {i: root(i) for i in range(len(docs))}
    got = near_duplicate_groups(_frame(spark, {i: " ".join(d) for i, d in enumerate(docs)}), percent=percent).collect()
    assert {r.doc_id: (r.component_id, want[r.doc_id]) for r in got if r.component_id != want[r.doc_id]} == {}
    assert 250 < len(set(want.values())) < 550


def test_pairs_are_found_among_hundreds_of_texts_just_below_the_threshold(spark):
    """Made-up texts that share a template: two of a pair have a similarity of 0.81, all others of 0.78."""
    words = lambda name, n: [f"{name}x{i}" for i in range(n)]
    docs = {i: " ".join(words("template", 204) + words(f"pair{i // 2}", 4) + words(f"own{i}", 24)) for i in range(400)}
    got = near_duplicate_groups(_frame(spark, docs)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in docs}


@pytest.mark.parametrize("length", [20, 7, 1])
def test_passages_found_earlier_are_removed_word_by_word(spark, length):
    docs, seen, want = _documents(), set(), {}
    for i, text in sorted(docs.items()):
        words = (text or "").split()
        covered = set()
        for j in range(len(words) - length + 1):
            window = tuple(words[j : j + length])
            covered |= set(range(j, j + length)) if window in seen else set()
            seen.add(window)
        want[i] = " ".join(w for j, w in enumerate(words) if j not in covered)
    got = drop_repeated_passages(_frame(spark, docs), words=length, counts=("before", "gone")).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.before - r.gone == len(want[r.doc_id].split()) for r in got)


def test_empty_tables_and_repeated_rows(spark):
    empty = _frame(spark, {1: "x"}).where("false")
    assert drop_shared_lines(empty).count() == near_duplicate_groups(empty).count() == drop_repeated_passages(empty).count() == 0
    twice = _frame(spark, {1: "one line of text", 2: "one line of text"})
    twice = twice.union(twice).union(spark.createDataFrame([(None, "one line of text", None, None, None)], SCHEMA))
    assert sorted(r.text for r in drop_shared_lines(twice).collect()) == ["", ""] + ["one line of text"] * 3
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicate_groups(twice).collect()) == [(0, True), (1, True), (1, True), (2, False), (2, False)]
