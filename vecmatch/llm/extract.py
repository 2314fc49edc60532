"""Main text of web pages: flat text blocks, told apart by a decision tree.

A page is cut at block-level tags into text blocks.  Each block is described by its word
count and link density, those of the blocks before and after it, whether it lies in an
element whose tag, class, id or role names page furniture, and whether in an article.  A
decision tree, trained on the small table ``LABELLED``, keeps the blocks of the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vecmatch.llm.textbatch import output_schema
from vecmatch.session import ship_package

_PIECE = re.compile(
    r"""(?P<raw><(?P<name>script|style|noscript|template|svg|iframe|title|textarea|object|canvas)\b(?:[^>"']|"[^"]*"|'[^']*')*+(?:/>|>.*?(?:</(?P=name)\s*>|\Z)))"""
    r"""|(?P<comment><!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z))"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"""
    r"""|(?P<broken></?[a-zA-Z][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Tags that stay inside a text block; every other tag ends it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold article text.
FURNITURE_TAGS = frozenset("head nav footer aside form button select menu dialog fieldset".split())
#: Parts of class, id and role names of elements that hold page furniture.
FURNITURE_NAMES = frozenset(
    """ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb
    breadcrumbs footer contentinfo sidebar complementary aside widget cookie cookies consent gdpr notice alert popup modal overlay dialog
    newsletter subscribe signup login register share sharing social follow comment comments commentlist disqus respond reply replies related
    recommended recommendations pagination pager toolbar search copyright disclaimer skip""".split()
)
#: Those of them that may also name what an article is about: they count only beside words of layout.
TOPIC_NAMES = frozenset(
    """share sharing social follow search related recommended notice alert register promotion banner menu copyright respond reply consent skip
    sponsor sponsored subscribe advertising""".split()
)
LAYOUT_WORDS = frozenset(
    """area articles article bar block body bottom box button buttons col column container content form group header heading icon icons inner item
    items left line link links list main message module news outer page panel post posts right row section site stories story text this title
    tool tools top us wrap wrapper""".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Block(NamedTuple):
    text: str
    words: int
    linked: float  # share of the words that are link text
    furniture: bool
    article: bool


# Labelled blocks: words, link density, the same of the block before and after, in furniture, in an article -> main text.
# Made up for this table after common page layouts.
LABELLED = [
    # menus, adverts, footers and comments, short or long, whatever surrounds them
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 1, 0, 0), (6, 0.0, 1, 1.0, 12, 0.0, 1, 0, 0), (14, 0.0, 80, 0.0, 0, 0.0, 1, 0, 0),
    (45, 0.0, 60, 0.0, 30, 0.0, 1, 0, 0), (120, 0.0, 40, 0.0, 90, 0.0, 1, 0, 0), (9, 0.1, 70, 0.0, 5, 1.0, 1, 0, 0), (30, 0.0, 25, 0.0, 50, 0.0, 1, 1, 0),
    (4, 0.0, 55, 0.0, 60, 0.0, 1, 1, 0), (80, 0.1, 33, 0.0, 21, 0.0, 1, 1, 0), (3, 0.0, 9, 0.0, 1, 0.0, 1, 1, 0), (18, 0.5, 2, 0.0, 7, 0.0, 1, 1, 0),
    # headings and paragraphs of an article, however short
    (1, 0.0, 40, 0.0, 35, 0.0, 0, 1, 1), (2, 0.0, 1, 0.0, 3, 0.0, 0, 1, 1), (5, 0.0, 12, 0.0, 60, 0.0, 0, 1, 1), (8, 0.0, 6, 1.0, 50, 0.0, 0, 1, 1),
    (25, 0.0, 8, 0.0, 1, 0.0, 0, 1, 1), (60, 0.1, 30, 0.0, 45, 0.0, 0, 1, 1), (150, 0.0, 70, 0.0, 0, 0.0, 0, 1, 1), (12, 0.3, 40, 0.0, 9, 0.0, 0, 1, 1),
    (4, 1.0, 50, 0.0, 44, 0.0, 0, 1, 1), (35, 0.6, 20, 0.0, 30, 0.0, 0, 1, 1), (3, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (7, 0.0, 5, 0.0, 14, 0.0, 0, 1, 1),
    (4, 1.0, 10, 0.0, 5, 0.0, 0, 1, 1), (8, 1.0, 3, 0.0, 12, 0.0, 0, 1, 1), (15, 0.9, 0, 0.0, 9, 0.0, 0, 1, 1), (3, 1.0, 7, 0.1, 0, 0.0, 0, 1, 1),
    # lists of links inside an article
    (2, 1.0, 3, 1.0, 2, 1.0, 0, 1, 0), (4, 1.0, 2, 1.0, 5, 1.0, 0, 1, 0), (6, 1.0, 5, 1.0, 8, 1.0, 0, 1, 0),
    # pages without an article element: long paragraphs, and short ones between them
    (40, 0.0, 30, 0.0, 55, 0.0, 0, 0, 1), (22, 0.1, 5, 0.0, 60, 0.0, 0, 0, 1), (75, 0.0, 3, 1.0, 2, 1.0, 0, 0, 1), (18, 0.0, 25, 0.0, 3, 0.5, 0, 0, 1),
    (130, 0.1, 50, 0.0, 20, 0.0, 0, 0, 1), (28, 0.2, 16, 0.0, 31, 0.1, 0, 0, 1), (5, 0.0, 45, 0.0, 60, 0.0, 0, 0, 1), (2, 0.0, 38, 0.0, 41, 0.0, 0, 0, 1),
    (6, 0.0, 4, 1.0, 55, 0.0, 0, 0, 1), (7, 0.0, 2, 0.0, 70, 0.0, 0, 0, 1), (9, 0.0, 33, 0.0, 28, 0.0, 0, 0, 1), (16, 0.0, 0, 0.0, 48, 0.0, 0, 0, 1),
    # unmarked menus and small print of such pages
    (1, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (4, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0), (20, 1.0, 6, 1.0, 3, 1.0, 0, 0, 0),
    (12, 0.9, 40, 0.0, 15, 0.8, 0, 0, 0), (30, 0.8, 22, 0.9, 4, 1.0, 0, 0, 0), (3, 0.0, 2, 1.0, 4, 0.0, 0, 0, 0), (5, 0.0, 60, 0.0, 2, 1.0, 0, 0, 0),
    (4, 0.2, 3, 0.0, 5, 0.0, 0, 0, 0), (8, 0.0, 50, 0.0, 0, 0.0, 0, 0, 0), (2, 0.5, 1, 0.0, 3, 0.0, 0, 0, 0), (6, 0.7, 8, 0.5, 30, 0.0, 0, 0, 0),
]

# Paragraphs of an article with few links are main text at any length, whatever stands around them.
_AROUND = ((0, 0.0), (4, 1.0), (60, 0.0), (300, 0.0))
LABELLED += [(words, linked, *before, *after, 0, 1, 1) for words in (2, 9, 30, 120, 400) for linked in (0.0, 0.3) for before in _AROUND for after in _AROUND]


def grow(rows: np.ndarray, depth: int = 7):
    """A decision tree on the last column: (feature, limit, tree up to the limit, tree above it), or a label."""
    labels = rows[:, -1]
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(p.mean() * (1 - p.mean()) * len(p) for p in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return bool(share >= 0.5)
    _, feature, limit, low = best
    return feature, limit, grow(rows[low], depth - 1), grow(rows[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree():
    return grow(np.array(LABELLED, float))


@lru_cache(maxsize=4096)
def _names_furniture(attributes: str) -> bool:
    for attribute, *quoted in _NAMED.findall(attributes):
        value = "".join(quoted)
        for name in value.split() if attribute.lower() == "class" else [value]:
            parts = {part.lower() for part in _NAME_PART.findall(name)}
            found = parts & FURNITURE_NAMES
            if found - TOPIC_NAMES or found and parts <= FURNITURE_NAMES | LAYOUT_WORDS:
                return True
    return False


def text_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page, character references decoded and white space reduced to single spaces."""
    blocks: list[Block] = []
    open_elements: list[tuple[str, bool, bool]] = []  # tag, in furniture, in an article
    texts: list[str] = []
    linked: list[str] = []
    in_link, at = False, 0
    named = False  # the paragraph is furniture by its own name
    hidden: list[str] = []  # open inline elements from one that is furniture by its name

    def finish():
        hidden.clear()
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            words = text.count(" ") + 1
            links = len(html.unescape("".join(linked)).split())
            _, furniture, article = open_elements[-1] if open_elements else ("", False, False)
            blocks.append(Block(text, words, min(1.0, links / words), furniture or named, article))
        texts.clear()
        linked.clear()

    def add(text: str):
        if hidden:
            return
        texts.append(text)
        if in_link:
            linked.append(text)

    for m in _PIECE.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = m["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not m["close"]
                linked.append(" ")
            elif tag == "br":
                add(" ")
            if tag not in _VOID and (hidden or not m["close"] and _names_furniture(m["attributes"])):
                if not m["close"]:
                    hidden.append(tag)
                elif tag in hidden:
                    del hidden[len(hidden) - 1 - hidden[::-1].index(tag) :]
            continue
        finish()
        named = tag == "p" and not m["close"] and _names_furniture(m["attributes"])
        if m["close"]:
            depth = next((k for k in range(len(open_elements) - 1, -1, -1) if open_elements[k][0] == tag), None)
            if depth is not None:
                del open_elements[depth:]
        elif tag not in _VOID and tag not in ("p", "html"):
            in_link = False
            _, furniture, article = open_elements[-1] if open_elements else ("", False, False)
            if tag in ("article", "main"):
                # The names of a wrapper around the article say nothing about the article itself.
                furniture, article = furniture and article, True
            elif tag == "body":
                furniture = False
            elif not furniture:
                furniture = tag in FURNITURE_TAGS or tag == "header" and not article or _names_furniture(m["attributes"])
            open_elements.append((tag, furniture, article))
    if at < len(page):
        add(page[at:])
    finish()
    return blocks


def _article_blocks(blocks: list[Block]) -> list[str]:
    kept = []
    for k, b in enumerate(blocks):
        before = blocks[k - 1] if k else None
        after = blocks[k + 1] if k + 1 < len(blocks) else None
        near = [x for n in (before, after) for x in ((n.words, n.linked) if n else (0, 0.0))]
        features = (b.words, b.linked, *near, b.furniture, b.article)
        node = block_tree()
        while not isinstance(node, bool):
            feature, limit, low, high = node
            node = low if features[feature] <= limit else high
        if node:
            kept.append(b.text)
    return kept


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line.

    A page without an article element may be too short for any block to stand out; its
    blocks are then judged as those of an article.
    """
    blocks = text_blocks(page)
    kept = _article_blocks(blocks)
    if not kept and not any(b.article for b in blocks):
        kept = _article_blocks([b._replace(article=True) for b in blocks])
    return "\n".join(kept)


def _extractor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column("html")]
        yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` plus the main ``text`` of every whole ``html``; null and empty pages, and those of furniture alone, give an empty text."""
    ship_package(pages.sparkSession)
    rows = pages.select(*keep, "html")
    return rows.mapInArrow(_extractor, output_schema(rows, "html", "text string"))
