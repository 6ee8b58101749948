"""Main text of web pages.

A page becomes a flat list of text blocks. Each block is described by its number of words and its
share of linked text, the same of its neighbours, and by what it stands in; a small decision tree,
trained on the blocks of a few labelled pages (``extract_examples.html``), tells article text from
menus, adverts, notices and other surroundings.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Comments and elements whose content is never text; then any tag, with quoted values kept whole. Scripts and
# the like run to the page's end if nothing closes them; of other unclosed elements only the tag goes. An element
# closed in its own tag is empty; a slash that ends an unquoted value doesn't close it.
_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^>"'])*+"""
_OPEN = rf"""(?=[\s/>])(?!/>|{_ATTRIBUTES}>(?<=[\s"']/>))"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|textarea|title){_OPEN}.*?(?:</\1\s*>|\Z)"
    rf"|<(noscript|template|svg|iframe|select|button|object|annotation(?:-xml)?){_OPEN}"
    r"[^<]*+(?:<(?!/?\2[\s/>])[^<]*+)*+</\2\s*>"
    r"|<[!?][^>]*>"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags that stand inside a line of text; all others part blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub "
    "msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
# Left over where they are empty or unclosed.
NO_TEXT = frozenset(
    "script style textarea title noscript template svg iframe select button object annotation annotation-xml".split()
)
NEVER_CLOSED = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPTIONAL_END = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
ARTICLE = frozenset("article main".split())
SURROUNDINGS = frozenset("nav footer aside form dialog menu".split())
# The place of what surrounds an article, and of surroundings that may be wrapped around one, such as
# <div class="has-sidebar"> or a form around the whole page.
OUTSIDE, WRAPPER = -2, -1
# Parts of class, id and role names that mark what is not the article.
SURROUNDING_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination paywall popup "
    "promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)

# How the line at the foot of a page that names its owner begins or ends.
IMPRINT = re.compile(r"[^\w©]*(?:©|\(c\)|copyright\b)|.*\ball rights reserved\W*\Z", re.IGNORECASE | re.DOTALL)
PARAGRAPH = 10  # words from which a block outside any article may belong to one
ARTICLE_PLACE, UNKNOWN_PLACE, BESIDE_ARTICLE, SURROUNDING_PLACE = 1, 0, -0.5, -1

FEATURES = ("words", "links", "words before", "links before", "words after", "links after", "place", "heading", "imprint")


def _is_surrounding(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SURROUNDINGS or (tag == "header" and not in_article):
        return True
    named = (part for found in NAMES.findall(attributes) for part in NAME_PART.findall("".join(found)))
    return tag not in ("html", "body") and any(part.lower() in SURROUNDING_NAMES for part in named)


def blocks(page: str) -> tuple[list[str], np.ndarray]:
    """Text blocks of a page in order, white space made single spaces, and their ``FEATURES``. The
    place is 1 in an article, -1 in what surrounds one, -0.5 beside one, else 0. Unclosed tags end with the
    element they stand in."""
    texts: list[str] = []
    rows: list[tuple[int, float, int, bool, bool]] = []
    wrapped: list[int] = []  # for each block, how many wrappers it stands in
    parts: list[str] = []
    linked = links = 0  # letters in links of this block; links open
    heading = False
    open_tags: list[tuple[str, int, int]] = []  # with the place of their content and the wrappers around it

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            place = max(-1, open_tags[-1][1]) if open_tags else 0
            texts.append(text)
            rows.append((text.count(" ") + 1, min(1.0, linked / len(text)), place, heading, bool(IMPRINT.match(text))))
            wrapped.append(open_tags[-1][2] if open_tags else 0)
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            if links:
                linked += len(text.strip())

    at = 0
    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[4] or "").lower()
        if not tag or tag in NO_TEXT:
            continue
        closing = bool(found[3])
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            parts.append(" ")
        if tag in INLINE and not (tag == "span" and _is_surrounding(tag, found[5], False)):
            continue
        if tag in INLINE:
            parts.append(" ")
            continue
        end_block()
        heading = not closing and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        if tag in NEVER_CLOSED:
            continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
            continue
        if tag in OPTIONAL_END and open_tags and open_tags[-1][0] == tag:
            open_tags.pop()
        place, wrappers = open_tags[-1][1:] if open_tags else (0, 0)
        if tag in ARTICLE:
            place = 1 if place > OUTSIDE else OUTSIDE
        elif place > OUTSIDE and _is_surrounding(tag, found[5], place > 0):
            certain = place > 0 or (tag in SURROUNDINGS and tag != "form") or tag == "header"
            place = OUTSIDE if certain else WRAPPER
            wrappers += 1
        open_tags.append((tag, place, wrappers))
    add(page[at:])
    end_block()

    own = np.array(rows, dtype=float).reshape(-1, 5)
    own[:, 2] = _settled_places(own, np.array(wrapped, dtype=int))
    around = np.zeros((len(own) + 2, 2))
    around[1:-1] = own[:, :2]
    return texts, np.column_stack([own[:, :2], around[:-2], around[2:], own[:, 2:]])


def _settled_places(own: np.ndarray, wrapped: np.ndarray) -> np.ndarray:
    """The places of all blocks, seen together. Sites mark up comments and teasers as articles too, so only the
    articles in the fewest wrappers count, and those in wrappers only if they say more than the paragraphs
    outside. Text beside an article that says more than it does may belong to the page's main text."""
    place = own[:, 2].copy()
    inside = place == ARTICLE_PLACE
    if not inside.any():
        return place
    fewest = wrapped[inside].min()
    place[inside & (wrapped > fewest)] = SURROUNDING_PLACE
    inside = place == ARTICLE_PLACE
    unlinked = own[:, 0] * (1 - own[:, 1])
    outside = place == UNKNOWN_PLACE
    if unlinked[outside & (unlinked >= PARAGRAPH)].sum() <= unlinked[inside].sum():
        place[outside] = BESIDE_ARTICLE
    elif fewest:
        place[inside] = SURROUNDING_PLACE
    return place


class Tree:
    """A binary decision tree that splits where Gini impurity falls most."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 7):
        self.keep = bool(labels.mean() >= 0.5)
        self.feature: int | None = None
        best = len(labels) * _impurity(labels) - 1e-9
        if not depth or best <= 0:
            return
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] < limit
                left = sum(part.sum() * _impurity(labels[part]) for part in (low, ~low))
                if left < best:
                    best, self.feature, self.limit = left, feature, limit
        if self.feature is not None:
            low = rows[:, self.feature] < self.limit
            self.low = Tree(rows[low], labels[low], depth - 1)
            self.high = Tree(rows[~low], labels[~low], depth - 1)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(rows), self.keep)
        low = rows[:, self.feature] < self.limit
        return np.where(low, self.low.predict(rows), self.high.predict(rows))


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean()
    return 2 * share * (1 - share)


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the example pages, whose article blocks begin with "+"."""
    pages = Path(__file__).with_name("extract_examples.html").read_text("utf-8").split("<!-- page -->")
    found = [blocks(page) for page in pages if page.strip()]
    labels = [text.startswith("+") for texts, _ in found for text in texts]
    return np.concatenate([rows for _, rows in found]), np.array(labels)


@cache
def block_tree() -> Tree:
    return Tree(*labelled_blocks())


def main_text(page: str | None) -> str:
    """The article's blocks in page order, an empty line between them; empty for a null page and one
    without an article."""
    if not page:
        return ""
    texts, rows = blocks(page)
    return "\n\n".join(t for t, keep in zip(texts, block_tree().predict(rows), strict=True) if keep)


def extracted(page: Column | str = "html") -> Column:
    """Column form of ``main_text``. Each row is worked on alone, whatever else it holds."""

    @F.arrow_udf(StringType())
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(p.as_py()) for p in batch], pa.string())

    return extract.asNondeterministic()(page)
