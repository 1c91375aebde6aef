"""Language identification on made-up languages of distinct syllables."""

import random

import numpy as np

from marquee.llm.language_id import fit_language_model, sequence_keys, with_language

SYLLABLES = {"aa": ["ba", "lo", "mi", "ne"], "bb": ["škr", "uz", "ovi", "če"], "cc": ["ба", "ло", "ми", "не"]}


def _corpus(spark, documents: int, seed: int):
    draw, rows = random.Random(seed), []
    for i in range(documents):
        lang = draw.choice(list(SYLLABLES))
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 6))) for _ in range(draw.randint(3, 40))]
        rows.append((i, " ".join(words).capitalize() + ". 12", lang, 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)


def test_unseen_documents_and_words(spark):
    model = fit_language_model(_corpus(spark, 300, 1))
    assert model.languages == ["aa", "bb", "cc"]
    found = with_language(_corpus(spark, 200, 2), model).collect()
    assert len(found) == 200 and all(r.lang_pred == r.lang and 0.3 < r.score <= 1 for r in found)
    # None of these words was in the training texts.
    new = spark.createDataFrame([(1, "balomineloba" * 2), (2, "škruzoviče" * 2), (3, "БАЛОМИНЕ" * 3)], "doc_id long, text string")
    assert [r.lang_pred for r in with_language(new, model).orderBy("doc_id").collect()] == ["aa", "bb", "cc"]


def test_texts_without_letters_and_empty_tables(spark):
    docs = _corpus(spark, 100, 3)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " 12 !? \n"), (4, "東京"), (5, "ba " * 200_000), (5, "ba")], "doc_id long, text string")
    got = sorted((r.doc_id, r.lang_pred, r.score) for r in with_language(odd, fit_language_model(docs)).collect())
    assert got[:3] == [(i, "und", 0.0) for i in (1, 2, 3)]
    assert got[3][1] in SYLLABLES and got[4][1] == got[5][1] == "aa"
    nothing = fit_language_model(docs.where("false"))
    assert {r.lang_pred for r in with_language(odd, nothing).collect()} == {"und"}
    assert with_language(docs.where("false"), fit_language_model(docs)).count() == 0


def test_sequences_stay_within_their_word():
    keys, owner = sequence_keys(["ab", "b"], 3)
    assert owner.tolist() == [0, 0, 1]
    assert len(np.unique(keys)) == 3
    assert sequence_keys(["ab", "b"], 4)[1].tolist() == [0]
