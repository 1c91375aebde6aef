"""Quality, toxicity and page models on small made-up texts."""

import itertools
import time

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.boosted_trees import fit_forest
from marquee.llm.html_text import default_model, page_tree, with_main_text
from marquee.llm.lexicon import EXACT, MISSPELLED, NONE, Lexicon
from marquee.llm.quality_model import fit_quality_model, with_quality
from marquee.llm.quality_rules import fit_quality_rules, with_quality_verdict
from marquee.llm.statistics import text_counts
from marquee.llm.toxicity import fit_toxicity_model, with_toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up labelled documents: every third is junk, every fourth has an invented insult."""
    draw, rows, labels = np.random.default_rng(5), [], []
    for i in range(400):
        words = [f"w{n}" for n in draw.integers(0, 5000, 80)]
        if i % 3 == 0:
            words = [w + "###" for w in words]
        if i % 4 == 0:
            words[int(draw.integers(1, 79))] = "zorblat"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 != 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_counts_of_odd_texts():
    counts = text_counts(pa.array(["a b c a b c", None, "", "x\nx\n\ny #é", "one"]))
    assert counts["n_words"].tolist() == [6, 0, 0, 4, 1]
    assert counts["word_chars"].tolist() == [6, 0, 0, 5, 3]
    assert counts["n_repeat_words"].tolist() == [6, 0, 0, 0, 0]
    assert counts["n_dup_lines"].tolist() == [0, 0, 0, 1, 0]
    assert counts["n_symbols"].tolist() == [0, 0, 0, 1, 0]


def test_forest_learns_an_interaction():
    rows = np.random.default_rng(1).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.5)).astype(float)
    forest = fit_forest(rows[:1500], labels[:1500])
    assert np.mean((forest.probabilities(rows[1500:]) > 0.5) == labels[1500:]) > 0.95


def test_quality_on_held_out_documents(spark, corpus):
    docs, labels = corpus
    seen = labels.where("doc_id % 5 != 0")
    scored = with_quality(docs, fit_quality_model(docs, seen)).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in scored)
    judged = with_quality_verdict(docs, fit_quality_rules(docs, seen)).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert all(r.kept == (r.quality == 1) for r in judged)
    odd = spark.createDataFrame([(1, None, 2.0), (2, "", 3.0)], "doc_id long, text string, score double")
    assert all(0 <= r.score <= 1 for r in with_quality(odd, fit_quality_model(docs, labels.where("false"))).collect())


def test_lexicon_accepts_one_edit():
    lexicon = Lexicon(["stupid", "oaf"], ["zorb"])
    words = ["stupid", "stup1d", "stuupid", "stpid", "stupidest", "oaf", "oat", "zorbling", "zor", "", "fine"]
    want = [EXACT] + 3 * [MISSPELLED] + [NONE, EXACT, NONE, EXACT, NONE, NONE, NONE]
    assert lexicon.match(words).tolist() == want


def test_lexicon_agrees_with_edit_distance_at_any_length():
    draw = np.random.default_rng(2)
    word = lambda n: "".join(draw.choice(list("abcß"), n))
    terms = [word(n) for n in (3, 5, 7, 12, 27, 40)]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    words = [*terms, "", "a" * 90]
    for term in terms * 60:
        at, change = int(draw.integers(0, len(term))), word(int(draw.integers(0, 3)))
        words.append(term[:at] + change + term[at + int(draw.integers(0, 2)) :])
    want = [EXACT if w in terms else MISSPELLED if any(len(t) >= 5 and distance(w, t) == 1 for t in terms) else NONE for w in words]
    assert Lexicon(terms).match(words).tolist() == want


def test_toxicity_learns_terms_and_spares_quotation(spark, corpus):
    docs, labels = corpus
    model = fit_toxicity_model(docs, labels.where("doc_id % 5 != 0"))
    scored = with_toxicity(docs, model).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in scored)
    # Made-up sentences around an invented insult.
    texts = ["you zorblat", "you zorblatt", 'the report quoted the word "zorblat" once', None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.score >= 0.3 for r in with_toxicity(rows, model).orderBy("doc_id").collect()] == [True, True, False, False, False]


def test_main_text_of_an_unseen_layout(spark):
    page = """<html><head><title>T</title></head><body><div id=topnav><a href=1>Home</a> <a href=2>Blog</a></div>
      <div class="article-body"><h1>Frost &amp; thaw</h1><p>The  lake froze\n early this year, and the ferries stayed in port.<p>By March it had thawed.</div>
      <div class="comments-list"><p>I remember a colder winter than this one.</p></div><script>var a = "<p>no</p>";</script></body></html>"""
    rows = [(1, page, "x"), (2, None, "y"), (3, "", None), (4, "<script>", "z"), (5, "<<p", "")]
    got = {r.page_id: r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert got[1] == "Frost & thaw\nThe lake froze early this year, and the ferries stayed in port.\nBy March it had thawed."
    assert got[2] == got[3] == got[4] == ""
    assert default_model().main_text("<article><p>Just this sentence stands here.</p></article>") == "Just this sentence stands here."


@pytest.mark.parametrize(
    "body, want",
    [
        ("<p title=don't>It's here and stays.</p>", "It's here and stays."),
        ("<p class='a>b' title=\"c>d\">Both quotations end.</p>", "Both quotations end."),
        ("<p>The sum <math><msup><mi>x</mi><mn>2</mn></msup><mo>+</mo><mn>1</mn></math> is positive.</p>", "The sum x2+1 is positive."),
        ("<p>A picture <picture><source srcset=a><img src=b></picture> stands in this sentence.</p>", "A picture stands in this sentence."),
        ("<p>Press <button>Play</button> to hear the whole recording.</p>", "Press to hear the whole recording."),
        ("<p>This sentence follows <button>an open button.</p>", "This sentence follows an open button."),
        ("<p>Text before a comment stays.</p><!-- but not > this", "Text before a comment stays."),
    ],
)
def test_page_text_is_neither_lost_nor_split(body, want):
    assert default_model().main_text(f"<article>{body}") == want


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert "Kept." in default_model().main_text("<article><p>Kept.</p>" + "<a " * 350_000)
    default_model().main_text("<a b='" * 150_001 + ">")
    assert time.process_time() - start < 10


def test_page_beliefs_equal_full_enumeration():
    """Every way of marking the nodes of small made-up pages as content or not, weighed one by one."""
    model = default_model()
    for page in ("<article><p>One sentence.</p><p>Another.</p></article>", "<div class=menu><a href=a>Home</a></div><div><h1>Title</h1><p>Text.</p></div>"):
        tree = page_tree(page)
        own = [sum(model.weights[i] * x for i, x in f.items()) for f in tree.features]
        total = content = np.zeros(len(own))
        for marks in itertools.product([0, 1], repeat=len(own)):
            edges = sum(model.both if marks[i] and marks[p] else model.neither if not marks[i] and not marks[p] else 0 for i, p in enumerate(tree.parent) if i)
            weight = np.exp(np.dot(marks, own) + edges)
            total, content = total + weight, content + weight * np.array(marks)
        assert 1 / (1 + np.exp(-np.array(model.beliefs(tree)[0]))) == pytest.approx(content / total)
