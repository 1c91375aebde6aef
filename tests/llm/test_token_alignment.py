"""Token alignment against whole-text encoding and a plain walk over end offsets."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm.token_alignment import align_tokenizers

SPACES = [" ", "  ", "\n", "\t ", "\n\n  ", "  ", "  ", " \x1c ", "\r\n", "　"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _texts() -> list[str | None]:
    """Made-up texts in several scripts with every kind of white space, and odd ones."""
    draw = random.Random(8)
    words = "the Straße été 東京タワー привет हिन्दी don't 12345 a#b === 🙂🙂 <|endoftext|> <s> </s> übermäßig xqzvk internationalisation ﬁn नमस्ते".split()
    texts = ["".join(draw.choice(words) + draw.choice(SPACES[: draw.choice([1, 10])]) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "  ", "\n", "a", "a ", " a", "a  ", "lone ▁ mark", "same same same", "same same same", "é" * 3000, "=" * 5000 + "-" * 777]
    return texts


def _plain(texts, files):
    """Whole texts encoded at once, groups found by walking both lists of ends."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet = {c: i for i, c in enumerate(map(chr, range(256)))}
    rest = [i for i in range(256) if not (33 <= i <= 126 or 161 <= i <= 172 or i >= 174)]
    alphabet |= {chr(256 + n): i for n, i in enumerate(rest)}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    groups = []
    for text in texts:
        found = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            parts = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]
            if b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
                i = j = at_a = at_b = 0
                own = [], []
                while i < len(ids[0]) or j < len(ids[1]):
                    if at_a <= at_b:
                        at_a, i = at_a + len(parts[0][i]), i + 1
                        own[0].append(ids[0][i - 1])
                    else:
                        at_b, j = at_b + len(parts[1][j]), j + 1
                        own[1].append(ids[1][j - 1])
                    if at_a == at_b:
                        found.append(own)
                        own = [], []
        groups.append(found)
    links = [Counter((x, y) for a, b in found for x in a for y in b) for found in groups]
    docs = Counter(pair for own in links for pair in own)
    best = Counter()
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    for found, own in zip(groups, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        yield (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), own.total(),
            sum(n for pair, n in own.items() if docs[pair] == best[pair[0]]), sum(n * docs[pair] for pair, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        )


@pytest.mark.parametrize("at_once", [8_000_000, 300])
def test_groups_and_links_equal_whole_text_encoding(spark, files, at_once):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, *files, pairs_at_once=at_once).collect()}
    want = dict(enumerate(_plain(texts, files)))
    assert {i: (texts[i], got[i], want[i]) for i in want if got[i] != want[i]} == {}
    assert sum(1 for row in want.values() if row[0]) > 100


def test_empty_table_and_repeated_rows(spark, files):
    rows = spark.createDataFrame([(1, "two words"), (1, "two words"), (None, "two words")], "doc_id long, text string")
    assert align_tokenizers(rows.where("false"), *files).count() == 0
    found = align_tokenizers(rows, *files).collect()
    assert len(found) == 3 and all(r.count_sum == 3 * r.n_links and r.n_best == r.n_links for r in found)
