"""Folding of title text to plain Latin letters.

A letter whose canonical (NFD) decomposition is a base letter followed only by
combining marks folds to that base letter; the mapping is derived from Unicode
data over the Latin blocks rather than written out.  A few letters without such
a decomposition are folded by name.  Other scripts, digits, punctuation and
white space are left as they are, and case is kept.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin blocks searched for decomposable letters: Latin-1 Supplement,
# Latin Extended-A and -B, Latin Extended Additional, and the angstrom sign.
LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF), (0x212B, 0x212B))

# Letters folded by name to one letter: ø Ø ł Ł đ Đ.
NAMED_SINGLE_FOLDS = {"ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D"}

# Letters folded by name to two letters: ß æ Æ œ Œ þ Þ.
NAMED_EXPANDING_FOLDS = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "þ": "th", "Þ": "Th"}


def _decomposed_base(ch: str) -> str | None:
    parts = unicodedata.normalize("NFD", ch)
    if len(parts) < 2 or not unicodedata.category(parts[0]).startswith("L"):
        return None
    if all(unicodedata.combining(mark) for mark in parts[1:]):
        return parts[0]
    return None


def _single_fold_table() -> tuple[str, str]:
    """Parallel strings (from, to) for one-letter folds, as ``translate`` takes them."""
    pairs = dict(NAMED_SINGLE_FOLDS)
    for lo, hi in LATIN_BLOCKS:
        for code in range(lo, hi + 1):
            ch = chr(code)
            base = _decomposed_base(ch)
            if base is not None:
                pairs[ch] = NAMED_SINGLE_FOLDS.get(base, base)
    keys = sorted(pairs)
    return "".join(keys), "".join(pairs[k] for k in keys)


FOLD_FROM, FOLD_TO = _single_fold_table()


def fold_latin(col: Column) -> Column:
    """Fold a text column; null becomes the empty string."""
    folded = F.translate(F.coalesce(col, F.lit("")), FOLD_FROM, FOLD_TO)
    for letter, expansion in NAMED_EXPANDING_FOLDS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(expansion))
    return folded


def fold_latin_python(text: str | None) -> str:
    """The same folding for a Python string; used by tests as an independent check."""
    if text is None:
        return ""
    table = str.maketrans(FOLD_FROM, FOLD_TO)
    out = text.translate(table)
    for letter, expansion in NAMED_EXPANDING_FOLDS.items():
        out = out.replace(letter, expansion)
    return out


def fold_latin_sql(expr: str) -> str:
    """The same folding as a DuckDB expression, for SQL cross-checks."""
    from_ = FOLD_FROM.replace("'", "''")
    to = FOLD_TO.replace("'", "''")
    out = f"translate(coalesce({expr}, ''), '{from_}', '{to}')"
    for letter, expansion in NAMED_EXPANDING_FOLDS.items():
        out = f"replace({out}, '{letter}', '{expansion}')"
    return out
