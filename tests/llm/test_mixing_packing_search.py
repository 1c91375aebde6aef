"""Mixing by drawn copies, packing as an exact round trip, and search against plain BM25."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import top_k_search
from marquee.llm.mixing import mix_sources, tempered_weights
from marquee.llm.packing import WordTokens, hilbert_keys, pack_sequences
from marquee.llm.top_k_search import search_top_k
from marquee.llm.words import BLOCK_BYTES


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of very different lengths, three quarters from one source."""
    draw, rows = np.random.default_rng(9), []
    for i in range(600):
        text = " ".join(f"word{n}" for n in draw.zipf(1.4, int(draw.integers(1, 60))) % 3000)
        rows.append((i, text, "big" if i % 4 else "small", 7))
    rows += [(600, None, None, None), (601, "", "big", 1), (602, "long words " * 3000, "small", 1)]
    rows += [(603 + i, f"\n{rows[i][1]}\n" if i % 2 else " \n\t", "big", 1) for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")


def test_sources_reach_their_weights(spark, docs):
    plain = docs.where("doc_id < 600")
    weights = tempered_weights(plain, power=0.0)
    mixed = mix_sources(plain, weights).collect()
    size = Counter()
    for row in mixed:
        size[row.source] += len(row.text) + 1
    assert 0.8 < size["big"] / size["small"] < 1.25
    assert mixed == mix_sources(plain, weights).collect()
    assert mix_sources(docs.where("false"), weights).count() == 0
    assert mix_sources(docs, weights).columns == docs.columns


def test_packed_pieces_are_the_tokenised_documents(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_sequences(docs, path, with_ids=True).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for row in docs.collect():
        own = sorted(pieces[row.doc_id], key=lambda r: r.start)
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == ids
        assert all(zlib.crc32(r.ids) == r.ids_crc32 and r.doc_tokens == len(ids) for r in own)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in rows])
        assert [r.offset for r in rows] == [0, *ends[:-1]] and ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_a_large_batch_is_encoded_block_by_block():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        tokens = WordTokens(source.read())
    texts = [f"some words of text {i} " * 5000 for i in range(100)]
    blocks = list(tokens.encode(pa.array(texts)))
    assert len(blocks) >= sum(map(len, texts)) // BLOCK_BYTES
    assert [len(ids) for block in blocks for ids in block] == [5000 * len(tokens.tokenizer.encode(text[: len(text) // 5000]).ids) for text in texts]


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("first_documents", [10_000, 20])
def test_search_equals_scoring_every_document(docs, monkeypatch, first_documents):
    monkeypatch.setattr(top_k_search, "FIRST_DOCUMENTS", first_documents)
    texts = {r.doc_id: Counter((r.text or "").split()) for r in docs.collect()}
    length = {i: sum(c.values()) for i, c in texts.items()}
    mean = sum(length.values()) / len(texts)
    held = Counter(w for c in texts.values() for w in c)
    rarity = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in held.items()}
    got = defaultdict(list)
    for row in search_top_k(docs, docs.where("doc_id % 50 = 0"), k=5, terms=100).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.doc_id, round(row.score, 6)))
    for query in range(0, 600, 50):
        score = {
            i: sum(rarity[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * length[i] / mean)) for w in texts[query] if w in c)
            for i, c in texts.items()
        }
        want = sorted(((round(s, 6), i) for i, s in score.items() if s), key=lambda x: (-x[0], x[1]))[:5]
        assert [s for _, s in got[query]] == pytest.approx([s for s, _ in want], abs=2e-6)
    assert search_top_k(docs, docs.where("false")).count() == search_top_k(docs.where("false"), docs.where("false")).count() == 0


def test_every_word_of_a_long_query_counts(spark):
    """Made-up texts of several hundred distinct words; the default setting against scoring every document."""
    draw = np.random.default_rng(4)
    texts = {i: Counter(f"w{n}" for n in draw.zipf(1.2, int(draw.integers(900, 2500))) % 5000) for i in range(150)}
    docs = spark.createDataFrame([(i, " ".join(c.elements())) for i, c in texts.items()], "doc_id long, text string").repartition(3)
    mean = sum(c.total() for c in texts.values()) / len(texts)
    held = Counter(w for c in texts.values() for w in c)
    rarity = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in held.items()}
    got = defaultdict(list)
    for row in search_top_k(docs, docs.where("doc_id % 15 = 0")).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.doc_id, row.score))
    assert sorted(got) == list(range(0, 150, 15))
    for query, found in got.items():
        assert len(texts[query]) > 200
        score = {
            i: sum(rarity[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in texts[query] if w in c)
            for i, c in texts.items()
        }
        want = sorted(score.items(), key=lambda x: (-x[1], x[0]))[:10]
        assert [i for i, _ in found] == [i for i, _ in want]
        assert [s for _, s in found] == pytest.approx([s for _, s in want], abs=1e-6)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_search_among_equal_documents_prefers_small_ids(spark, kind):
    """Three hundred copies over many tasks: each task returns a few, and the smallest ids win."""
    rows = [(i, "the same seven words in every copy" if i % 2 else f"another text {i}") for i in range(600)]
    copies = spark.createDataFrame(rows, "doc_id long, text string").withColumn("doc_id", F.col("doc_id").cast(kind)).repartition(7)
    found = search_top_k(copies, copies.where("doc_id IN (1, 599)"), k=4).orderBy("query_id", "rank").collect()
    first = sorted([i for i, _ in rows if i % 2], key=int if kind == "long" else str)[:4]
    assert [(int(r.query_id), r.rank, int(r.doc_id)) for r in found] == [(q, n + 1, i) for q in (1, 599) for n, i in enumerate(first)]
