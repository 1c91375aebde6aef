"""The main text of web pages, by a graphical model over the tree of their elements.

Every block element and every block of text is a node that is content or not.  A
node's own features speak for either; potentials between parents and children make
neighbours agree.  Messages passed up and then down the tree give each node's exact
probability.  The weights are fitted to labelled pages by the same messages.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from marquee.llm.labelled_pages import PAGES

# A quotation begins only after an equals sign; no part of a tag is read twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>|<[!?][^>]*+>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr picture source math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot msub msup "
    "msubsup munder mover munderover mstyle mpadded".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style title noscript template iframe svg textarea option".split())
RAW = frozenset("script style title noscript template iframe textarea svg".split())
#: Left out with all they hold, without ending the sentence around them.
CONTROLS = frozenset("button select object annotation annotation-xml".split())
#: An opening tag ends an open element of these kinds, if it lies within the same container.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = frozenset("table ul ol dl article section div main aside body blockquote form".split())
KINDS = {
    "story": "article main",
    "frame": "nav header footer aside menu",
    "prose": "p blockquote pre figcaption",
    "heading": "h1 h2 h3 h4 h5 h6",
    "item": "li dt dd td th",
    "form": "form fieldset dialog",
}
KIND = {tag: kind for kind, tags in KINDS.items() for tag in tags.split()}
NAMES = {
    "named_story": "article content post story entry main text body",
    "named_frame": "nav menu footer header sidebar breadcrumb toolbar logo top widget",
    "named_advert": "ad ads advert adverts advertisement promo banner sponsor sponsored newsletter subscribe related recommended",
    "named_notice": "cookie cookies consent notice alert popup modal login social share sharing search",
    "named_comment": "comment comments reply replies discussion respond disqus",
}
NAMED = {word: name for name, words in NAMES.items() for word in words.split()}
FEATURES = ["bias", *KINDS, *NAMES, "text", "long", "links", "sentence", "copyright"]
AT = {name: i for i, name in enumerate(FEATURES)}


@dataclass
class Tree:
    """Nodes in page order, each after its parent."""

    parent: list[int] = field(default_factory=list)
    features: list[dict[int, float]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    wanted: list[bool] = field(default_factory=list)

    def add(self, parent: int, features: dict[int, float], text: str | None, wanted: bool) -> int:
        self.parent.append(parent)
        self.features.append(features)
        self.text.append(text)
        self.wanted.append(wanted)
        return len(self.parent) - 1


def _element_features(tag: str, attributes: str) -> tuple[dict[int, float], str | None]:
    found, mark = {AT["bias"]: 1.0}, None
    if tag in KIND:
        found[AT[KIND[tag]]] = 1.0
    if attributes:
        for name, value in ATTRIBUTE.findall(attributes):
            if name in ("class", "id", "role"):
                for part in NAME_PART.findall(value):
                    if part.lower() in NAMED:
                        found[AT[NAMED[part.lower()]]] = 1.0
            elif name == "data-main":
                mark = value.strip("\"'") or "yes"
    return found, mark


def _text_features(text: str, linked: int) -> dict[int, float]:
    return {
        AT["text"]: 1.0,
        AT["long"]: min(1.0, len(text) / 200),
        AT["links"]: min(1.0, linked / len(text)),
        AT["sentence"]: float(text[-1] in ".!?:\"”»"),
        AT["copyright"]: float("©" in text),
    }


def page_tree(page: str) -> Tree:
    """Read a page, however broken: unclosed and stray tags are mended as browsers mostly do."""
    tree = Tree()
    stack = [("", tree.add(-1, {AT["bias"]: 1.0}, None, False), False)]
    parts: list[str] = []
    linked, in_link, unseen, at = 0, 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            tree.add(stack[-1][1], _text_features(text, linked), text, tree.wanted[stack[-1][1]])
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal unseen
        flush()
        for _, _, hidden in stack[depth:]:
            unseen -= hidden
        del stack[depth:]

    def said(text: str) -> None:
        nonlocal linked
        if text and not unseen:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text.strip()) if in_link else 0

    size, last = len(page), page.rfind(">") + 1
    while at < size:
        # No tag ends later, so none is looked for there.
        match = TAG.search(page, at, last) if at < last else None
        if match is None:
            said(page[at:].partition("<!--")[0])
            break
        said(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                break
            continue
        if tag in CONTROLS:
            end = None if match[1] else re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            at = end.end() if end else at
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if match[1] else 1
            elif tag in ("br", "img"):
                parts.append(" ")
            continue
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
            else:
                flush()
            in_link = 0
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        flush()
        if tag in VOID:
            continue
        ends = ENDS.get(tag, ("p", *KINDS["heading"].split()))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ends or stack[i][0] == "head" and tag == "body":
                close(i)
                break
            if stack[i][0] in CONTAINERS:
                break
        features, mark = _element_features(tag, match[3])
        above = stack[-1][1]
        wanted = tree.wanted[above] if mark is None else mark != "no"
        hidden = tag in UNSEEN
        unseen += hidden
        stack.append((tag, tree.add(above, features, None, wanted), hidden))
        in_link = 0
    flush()
    return tree


@dataclass(frozen=True)
class PageModel:
    """Weights of the node features, and of agreement between a parent and its child (both content, both not)."""

    weights: tuple[float, ...]
    both: float
    neither: float

    def _message(self, odds: float) -> float:
        """Log odds that a neighbour with log odds ``odds`` passes on."""
        odds = max(-60.0, min(60.0, odds))
        return math.log(math.exp(self.both + odds) + 1) - math.log(math.exp(odds) + math.exp(self.neither))

    def beliefs(self, tree: Tree) -> tuple[list[float], list[float], list[float]]:
        """Each node's log odds of being content; those without its parent's word; and its parent's without its own."""
        weights, parent = self.weights, tree.parent
        own = [sum(weights[i] * x for i, x in f.items()) for f in tree.features]
        up = [0.0] * len(own)
        for i in range(len(own) - 1, 0, -1):
            up[i] = self._message(own[i])
            own[parent[i]] += up[i]
        full, above = own[:], [0.0] * len(own)
        for i in range(1, len(own)):
            above[i] = full[parent[i]] - up[i]
            full[i] = own[i] + self._message(above[i])
        return full, own, above

    def main_text(self, page: str) -> str:
        tree = page_tree(page)
        full, _, _ = self.beliefs(tree)
        return "\n".join(text for text, odds in zip(tree.text, full, strict=True) if text and odds > 0)


def fit_page_model(pages: tuple[str, ...] = PAGES, steps: int = 400, rate: float = 0.5) -> PageModel:
    """Raise the likelihood of the labels: observed minus expected features, expected ones from the messages."""
    trees = [page_tree(page) for page in pages]
    values, seen = np.zeros(len(FEATURES) + 2), np.full(len(FEATURES) + 2, 1e-8)
    for _ in range(steps):
        model = PageModel(tuple(values[:-2].tolist()), float(values[-2]), float(values[-1]))
        slope = -0.02 * values
        for tree in trees:
            full, own, above = model.beliefs(tree)
            for i, features in enumerate(tree.features):
                miss = tree.wanted[i] - 1 / (1 + math.exp(-max(-60.0, min(60.0, full[i]))))
                for f, x in features.items():
                    slope[f] += miss * x
                if i:
                    p, c = max(-30.0, min(30.0, above[i])), max(-30.0, min(30.0, own[i]))
                    both, neither = math.exp(model.both + p + c), math.exp(model.neither)
                    total = both + neither + math.exp(p) + math.exp(c)
                    above_wanted = tree.wanted[tree.parent[i]]
                    slope[-2] += (above_wanted and tree.wanted[i]) - both / total
                    slope[-1] += (not above_wanted and not tree.wanted[i]) - neither / total
        seen += slope**2
        values += rate * slope / np.sqrt(seen)
    return PageModel(tuple(values[:-2].tolist()), float(values[-2]), float(values[-1]))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return fit_page_model()


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", model: PageModel | None = None) -> DataFrame:
    """``pages`` with the main text of each in place of its html: blocks in page order, one a line.

    Null, empty and textless pages have an empty text.  Other columns pass through;
    one named ``text_col`` is replaced.  An empty table gives an empty table.
    """
    model = model or default_model()
    columns = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*[f"`{c}`" for c in columns], f"`{html_col}`")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.main_text(page.as_py() or "") for page in batch.column(len(columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string())], [*columns, text_col])

    return rows.mapInArrow(extract, StructType([*rows.schema.fields[:-1], StructField(text_col, StringType())]))
