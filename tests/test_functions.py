"""Column functions: folding laws, integer parsing, canonical ids, routing, holdout."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from marquee.functions.text import LATIN_BLOCKS, fold_latin, fold_latin_python
from marquee.functions.values import canonical_title_id, integer_or_null, is_unreadable, truncated


def _latin_with_marks(text):
    for ch in text:
        code = ord(ch)
        if any(lo <= code <= hi for lo, hi in LATIN_BLOCKS):
            parts = unicodedata.normalize("NFD", ch)
            if len(parts) > 1 and all(unicodedata.combining(m) for m in parts[1:]):
                return True
    return False


def test_fold_examples(spark):
    rows = [("Déjà Vu",), ("Die Straße",), ("Ærø Łódź",), ("Þór œuvre",), (None,), ("Ωμέγα Жук",), (" Foo ",)]
    df = spark.createDataFrame(rows, "t string").select(fold_latin(F.col("t")).alias("f"))
    got = [r.f for r in df.collect()]
    assert got == ["Deja Vu", "Die Strasse", "AEro Lodz", "Thor oeuvre", "", "Ωμέγα Жук", " Foo "]


latin_text = st.text(
    alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x24F) | st.sampled_from("ṩẞờΩжß"), max_size=30
)


@settings(max_examples=200, deadline=None)
@given(latin_text)
def test_fold_laws_python(text):
    once = fold_latin_python(text)
    assert fold_latin_python(once) == once
    assert not _latin_with_marks(once)
    if text.isascii():
        assert once == text


def test_fold_spark_matches_python(spark):
    samples = ["Ǣǽ ǿ Ǭ ờ", "ÀÉÎÕÜ ñç", "plain ascii, 123", "ŁĐĦ ıĳ", "ẞß"]
    df = spark.createDataFrame([(s,) for s in samples], "t string").select(fold_latin(F.col("t")).alias("f"))
    assert [r.f for r in df.collect()] == [fold_latin_python(s) for s in samples]


def test_integer_text(spark):
    rows = [("2000",), (" 88",), ("\t-5 ",), ("+7",), ("\\N",), (None,), ("",), ("NA",), ("95.0",), ("1h35",), ("88 min",), ("-",)]
    df = spark.createDataFrame(rows, "t string").select(
        integer_or_null(F.col("t")).alias("v"), is_unreadable(F.col("t")).alias("bad")
    )
    got = [(r.v, r.bad) for r in df.collect()]
    assert got == [
        (2000, False), (88, False), (-5, False), (7, False), (None, False), (None, False),
        (None, True), (None, True), (None, True), (None, True), (None, True), (None, True),
    ]


def test_truncated_votes(spark):
    df = spark.createDataFrame([(12.9,), (-3.7,), (float("nan"),), (None,)], "v double")
    assert [r.t for r in df.select(truncated(F.col("v")).alias("t")).collect()] == [12, -3, None, None]


def test_canonical_ids_never_truncate(spark):
    df = spark.createDataFrame([(137429,), (12345678,), (1,), (None,)], "i bigint")
    got = [r.t for r in df.select(canonical_title_id(F.col("i")).alias("t")).collect()]
    assert got == ["tt0137429", "tt12345678", "tt0000001", None]
