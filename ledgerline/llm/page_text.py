"""Main text of web pages.

A page is read as a flat list of text blocks. Each block has its number of
words and the share of them in links, the same of the blocks before and after
it, and whether it stands in an article or in a part that pages keep for
other things. A decision tree, trained on the small labelled table below,
tells blocks of the article from the rest.
"""

from __future__ import annotations

import re
from functools import cache
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_batches

#: Elements whose text is never shown as prose.
HIDDEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "select", "button", "textarea", "object"}
#: Elements that stand within a line of text.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
MARGINS = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: What a head may contain; anything else begins the body, also without end tag of the head.
IN_HEAD = {"title", "meta", "link", "style", "script", "base", "noscript", "template"}
#: Words in class, id or role that name a part beside the article.
MARGIN_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside these in a name, as in "comment-list". With any
#: other, as in "social-history", a name tells about the content.
BESIDE_NAMES = set(
    "area bar block body bottom box button buttons container content end feed footer form global group header icons "
    "inner inline item items left link links list main outer page post posts right row section side site slot "
    "small text thread top unit wide wrap wrapper".split()
)
#: Elements whose names tell about the page, such as "has-sidebar", not about a part of it.
WHOLE = {"html", "body", "main", "article"}

#: words, link share, words before, link share before, words after, link share
#: after, in an article, in a margin; then 1 for a block of the main text.
LABELLED_BLOCKS = [
    (9, 0.0, 7, 0.0, 60, 0.0, 1, 0, 1),
    (60, 0.0, 9, 0.0, 80, 0.0, 1, 0, 1),
    (2, 0.0, 45, 0.0, 70, 0.0, 1, 0, 1),
    (35, 0.1, 2, 0.0, 12, 0.0, 1, 0, 1),
    (4, 1.0, 30, 0.0, 50, 0.0, 1, 0, 1),
    (6, 1.0, 5, 1.0, 4, 1.0, 1, 0, 0),
    (2, 1.0, 40, 0.0, 3, 1.0, 1, 0, 0),
    (3, 1.0, 2, 1.0, 70, 0.0, 1, 0, 0),
    (9, 1.0, 60, 0.0, 0, 0.0, 1, 0, 0),
    (2, 1.0, 3, 1.0, 0, 0.0, 1, 0, 0),
    (120, 0.02, 40, 0.0, 14, 0.0, 1, 0, 1),
    (1, 0.0, 8, 0.0, 14, 0.1, 1, 0, 1),
    (15, 0.0, 60, 0.0, 12, 0.1, 1, 0, 1),
    (3, 0.0, 80, 0.0, 15, 0.0, 1, 0, 1),
    (28, 0.0, 20, 0.0, 0, 0.0, 1, 0, 1),
    (200, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    (10, 0.0, 6, 0.0, 100, 0.0, 1, 0, 1),
    (12, 0.0, 3, 0.0, 4, 0.0, 1, 0, 1),
    (5, 0.0, 2, 1.0, 3, 0.0, 1, 0, 1),
    (16, 0.6, 12, 0.0, 9, 1.0, 1, 0, 1),
    (1, 0.0, 1, 0.0, 0, 0.0, 1, 0, 1),
    (90, 0.01, 6, 0.3, 75, 0.0, 0, 0, 1),
    (45, 0.05, 90, 0.0, 30, 0.0, 0, 0, 1),
    (22, 0.0, 60, 0.1, 3, 1.0, 0, 0, 1),
    (45, 0.0, 70, 0.0, 0, 0.0, 0, 0, 1),
    (19, 0.0, 30, 0.0, 0, 0.0, 0, 0, 1),
    (8, 0.0, 4, 1.0, 75, 0.0, 0, 0, 1),
    (6, 0.0, 80, 0.0, 66, 0.0, 0, 0, 1),
    (6, 0.0, 1, 0.0, 20, 0.0, 0, 0, 1),
    (5, 0.0, 3, 1.0, 24, 0.0, 0, 0, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0),
    (1, 1.0, 1, 1.0, 7, 0.0, 0, 1, 0),
    (7, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (40, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (15, 0.0, 70, 0.0, 0, 0.0, 0, 1, 0),
    (30, 0.1, 70, 0.0, 25, 0.0, 1, 1, 0),
    (25, 0.0, 30, 0.1, 14, 0.0, 1, 1, 0),
    (80, 0.0, 25, 0.0, 60, 0.0, 1, 1, 0),
    (5, 1.0, 3, 1.0, 4, 1.0, 0, 0, 0),
    (1, 0.0, 2, 1.0, 80, 0.0, 0, 0, 0),
    (2, 0.0, 1, 1.0, 9, 0.0, 0, 0, 0),
    (12, 0.9, 5, 1.0, 6, 0.8, 0, 0, 0),
    (3, 0.0, 4, 1.0, 5, 1.0, 0, 0, 0),
    (6, 0.0, 3, 0.0, 2, 0.0, 0, 0, 0),
    (9, 0.1, 40, 0.0, 0, 0.0, 0, 0, 0),
    (20, 0.7, 60, 0.0, 9, 0.5, 0, 0, 0),
]


class BlockReader(HTMLParser):
    """Collects (text, words in links, in an article, in a margin) of a page's blocks.

    An element named like a margin is none if the article turns out to be in it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, int, frozenset[int]]] = []
        # Element, hidden, in an article, in a margin, numbers of the elements around that are named like one.
        self.open: list[tuple[str, int, int, int, frozenset[int]]] = [("", 0, 0, 0, frozenset())]
        self.named = 0
        self.wrappers: frozenset[int] = frozenset()
        self.has_main = self.has_prose = False
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = self.in_head = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, self.linked, *self.open[-1][2:]))
        self.parts, self.linked = [], 0

    def blocks(self) -> list[tuple[str, int, int, int]]:
        return [(text, linked, article, int(margin or bool(named - self.wrappers))) for text, linked, article, margin, named in self.found]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        if tag == "br":
            self.parts.append("\n")
        if tag in INLINE:
            return
        self.end_block()
        self.in_link = False
        if self.in_head and tag not in IN_HEAD:
            self.handle_endtag("head")
        self.in_head = tag == "head" or (self.in_head and tag in IN_HEAD)
        if tag in VOID:
            return
        _, hidden, article, margin, named = self.open[-1]
        names = {word for name, value in attrs if name in ("class", "id", "role") and value for word in value.lower().split()}
        main = tag == "main" or any(name in ("id", "role") and value == "main" for name, value in attrs)
        if main and not self.has_main:
            self.has_main, self.has_prose, self.wrappers = True, False, named
        elif tag == "article" and not self.has_prose and not margin:
            # After prose, an article in a margin is a comment or a teaser.
            self.wrappers |= named
            self.has_prose = True
        article = int(article or tag in ("article", "main") or "main" in names)
        margin = int(margin or tag in MARGINS or (tag == "header" and not article))
        if any(map(names_margin, names)) and not main and tag not in WHOLE:
            self.named += 1
            named |= {self.named}
        if tag == "p" and article and not margin and named <= self.wrappers:
            self.has_prose = True
        if tag == "p" and self.open[-1][0] == "p":
            self.open.pop()
        self.open.append((tag, int(hidden or tag in HIDDEN), article, margin, named))

    def parse_html_declaration(self, i: int) -> int:
        """Skip what begins with ``<![``, which HTML has no meaning for."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            return
        self.end_block()
        # An end tag closes what was left open inside; one without a start is ignored.
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.split())


def names_margin(name: str) -> bool:
    """Whether a class, id or role names a part beside the article."""
    words = {word for word in re.split(r"[-_\d]+", name) if word}
    return bool(words & MARGIN_NAMES) and words <= MARGIN_NAMES | BESIDE_NAMES


def closed(html: str) -> str:
    """The page without comments and tags that begin but never end.

    The parser would look for their end from each start anew.
    """
    last = html.rfind("-->") + 3 if "-->" in html else 0
    html = html[:last] + html[last:].replace("<!--", "")
    last = html.rfind(">") + 1
    return html[:last] + re.sub(r"<[a-zA-Z/!?].*", "", html[last:], flags=re.DOTALL)


def read_blocks(html: str) -> list[tuple[str, int, int, int]]:
    reader = BlockReader()
    reader.feed(closed(html))
    reader.close()
    reader.end_block()
    return reader.blocks()


def features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """One row a block, with the columns of ``LABELLED_BLOCKS``."""
    words = np.array([text.count(" ") + 1 for text, *_ in blocks], dtype=np.float64)
    own = np.column_stack([words, np.array([linked for _, linked, *_ in blocks]) / words])
    none = np.zeros((1, 2))
    around = [np.vstack([none, own[:-1]]), np.vstack([own[1:], none])]
    return np.hstack([own, *around, np.array([block[2:] for block in blocks], dtype=np.float64)])


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree: a class, or (column, bound, tree up to the bound, tree above it)."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = (np.inf, 0, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for bound in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= bound
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (round(impurity, 9), column, bound))
    if best[0] == np.inf:
        return int(labels.mean() >= 0.5)
    _, column, bound = best
    low = rows[:, column] <= bound
    return (column, bound, grow(rows[low], labels[low]), grow(rows[~low], labels[~low]))


@cache
def block_tree() -> tuple | int:
    table = np.array(LABELLED_BLOCKS, dtype=np.float64)
    return grow(table[:, :-1], table[:, -1])


def classify(tree: tuple | int, rows: np.ndarray) -> np.ndarray:
    """The class of each row."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    column, bound, low, high = tree
    return np.where(rows[:, column] <= bound, classify(low, rows), classify(high, rows))


def main_text(html: str, tree: tuple | int) -> str:
    """The article's blocks, one a line; empty if there is none."""
    blocks = read_blocks(html)
    if not blocks:
        return ""
    return "\n".join(block[0] for block, kept in zip(blocks, classify(tree, features(blocks))) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; a NULL html counts as empty."""
    tree = block_tree()

    def start():
        def run(batch):
            texts = [main_text(html, tree) for html in batch.column("html").to_pylist()]
            return {
                "page_id": batch.column("page_id"),
                "url": batch.column("url"),
                "text": texts,
                "n_chars": list(map(len, texts)),
            }

        return run

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return map_batches(rows, start, "page_id long, url string, text string, n_chars long")
