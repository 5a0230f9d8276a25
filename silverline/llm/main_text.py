"""Extract the main text of web pages by tag-path ratios.

A page is read into text blocks, each with the path of tags from the root. For
every path of a page the text and punctuation of all its blocks are added up
and divided by their number. These ratios are smoothed along the page, fused
into one, and paths above a threshold are prose. The smallest container of all
prose is the content, with the lists, tables and headings in it. Parts whose tags
or names say what they are (menus, adverts, comments) are left out, unless such
a part is wrapped around the content itself.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose text is never shown as text.
SILENT = set("canvas iframe input noscript object script select style svg template textarea title".split())
#: Elements that stand beside the content; an article that starts in one is not part of it.
BESIDE = set("aside button dialog footer head menu nav".split())
#: Elements, beside those with a marked name, that hold no content unless they are wrapped around all of it.
WRAPPERS = {"fieldset", "form"}
#: Words that mark a part by its class, id or role, and words that may stand with them in one name.
MARKS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|menu|nav\w*|breadcrumbs?|sidebar|footer|complementary"
    r"|contentinfo|comments?|replies|respond|disqus|share|sharing|social|related|newsletter|subscribe|popup|modal|widget|login|search|pagination"
)
COMMENTS = re.compile(r"comments?|replies|reply")
NEUTRAL = set("area articles bar bottom body box buttons container form item items left links list main page posts primary right secondary section site top wrap wrapper".split())


def is_named(names: str, marks: re.Pattern) -> bool:
    """Whether one of ``names`` as a whole says it: "site-footer" is a footer, "has-sidebar" no sidebar."""
    for name in names.lower().split():
        words = [w for w in re.split("[_-]+", name) if w not in NEUTRAL and w]
        if words and all(map(marks.fullmatch, words)):
            return True
    return False


#: An element that ends when another of its group starts.
SIBLINGS = {t: g for g in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for t in g}
#: Elements that hold a text of their own; others are parts of the text around them.
CONTAINERS = set("article body center div html main td".split())
#: How much more a path counts in an article or main element if all text of the page is in such elements.
ARTICLE = 9
#: How much less a path counts for each form or marked part around it.
WRAPPED = 4
#: The weight of the paths around a path in its ratios.
SMOOTHING = 1 / 8
DEPTH = 12
PUNCTUATION = re.compile(r"[.,;:!?]")


class Block(NamedTuple):
    path: str
    element: int
    article: bool
    wraps: int
    text: str


class PageReader(HTMLParser):
    """Collects the blocks outside dropped parts, and the elements they lie in.

    Elements are numbered in page order, from 1; 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, bool, int]] = []  # tag, dropped (2: for good), wrappers around it, in an article, element
        self.blocks: list[Block] = []
        self.parents, self.containers = [0], [0]
        self.text: list[str] = []

    def flush(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                path = "/".join(t for t, *_ in self.open[-DEPTH:] if t in BLOCKS)
                _, _, wraps, article, element = self.open[-1] if self.open else ("", 0, 0, False, 0)
                self.blocks.append(Block(path, element, article, wraps, text))
            self.text = []

    def shut(self, at: int) -> None:
        if any(t in BLOCKS for t, *_ in self.open[at:]):
            self.flush()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        for i in range(len(self.open) - 1, max(-1, len(self.open) - 1 - DEPTH), -1):
            over = self.open[i][0]
            if over == "p" and tag in BLOCKS or over in SIBLINGS.get(tag, ()):
                self.shut(i)
                break
            if over in BLOCKS and over not in SIBLINGS:
                break
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        dropped, wraps, article, parent = self.open[-1][1:] if self.open else (0, 0, False, 0)
        element = len(self.parents)
        self.parents.append(parent)
        self.containers.append(element if tag in CONTAINERS and not article else self.containers[parent])
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag in SILENT or tag not in ("html", "body") and is_named(named, COMMENTS):
            dropped = 2
        elif tag in ("article", "main"):
            dropped, wraps, article = (0, wraps + 1, True) if dropped == 1 else (dropped, wraps, True)
        elif tag == "body":
            dropped = 0
        elif tag in BESIDE or tag == "header" and not article or any(k == "hidden" for k, _ in attrs):
            dropped = max(dropped, 1)
        elif tag in WRAPPERS or tag != "html" and is_named(named, MARKS):
            # text within a line has no wrapper
            dropped, wraps = (dropped, wraps + 1) if tag in BLOCKS else (max(dropped, 1), wraps)
        self.open.append((tag, dropped, wraps, article, element))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.shut(i)
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def read_page(html: str | None) -> PageReader:
    """A page's blocks and elements in order; none without html."""
    reader, html = PageReader(), html if isinstance(html, str) else ""
    cut = html.rfind("<")
    if cut >= 0 and ">" not in html[cut:] and re.match(r"</?[a-zA-Z]|<!|</?$", html[cut:]):
        html = html[:cut]  # a tag that the page's end cuts off
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader


def content_blocks(page: PageReader, threshold: float) -> list[str]:
    """The texts of a page's content blocks, in page order."""
    blocks = page.blocks
    sums: dict[tuple[str, bool, int], np.ndarray] = {}
    for b in blocks:
        key = b.path, b.article, b.wraps
        sums[key] = sums.get(key, 0) + np.array([len(b.text), len(PUNCTUATION.findall(b.text)), 1.0])
    if not sums:
        return []
    ratios = np.array(list(sums.values()))
    ratios = ratios[:, :2] / ratios[:, 2:]
    around = np.array([ratios[max(0, i - 1) : i + 2].mean(axis=0) for i in range(len(ratios))])
    # a weighted geometric mean, so that a short part beside the article stays short
    chars, marks = (ratios ** (1 - SMOOTHING) * around**SMOOTHING).T
    share = sum(len(b.text) for b in blocks if b.article) / sum(len(b.text) for b in blocks)
    fused = {}
    for key, score, sentences in zip(sums, chars * (1 + marks), ratios[:, 1]):
        _, article, wraps = key
        # a form or menu alone is no content
        if not wraps or article or sentences >= 1:
            fused[key] = score * (1 + ARTICLE * share * article) / WRAPPED ** min(wraps, 99)
    least = threshold * max(fused.values(), default=0)
    prose = [b for b in blocks if fused.get((b.path, b.article, b.wraps), -1) >= least]
    # a marked part counts only where no content is outside it
    wraps = min((b.wraps for b in prose), default=0)
    return [b.text for b in below(page, [b for b in prose if b.wraps == wraps]) if b.wraps <= wraps] if prose else []


def below(page: PageReader, prose: list[Block]) -> list[Block]:
    """All blocks in the smallest container that holds every block of ``prose``."""
    held = [0] * len(page.parents)
    for b in prose:
        held[b.element] += 1
    for element in range(len(held) - 1, 0, -1):
        if held[element] == len(prose):
            break
        held[page.parents[element]] += held[element]
    else:
        element = 0
    container = page.containers[element]
    inside = [container == 0] * len(held)
    for e in range(max(1, container), len(held)):
        inside[e] = e == container or inside[page.parents[e]]
    return [b for b in page.blocks if inside[b.element]]


def main_text(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html", threshold: float = 0.3) -> DataFrame:
    """One row per row of ``pages``: ``id_cols`` and text, the page's main text with its blocks parted by line breaks.

    A block is prose if the fused ratio of its path is at least ``threshold``
    times the page's greatest; in an ``article`` or ``main`` element a path
    counts more, by the share of the page's text that these hold. Every block in the smallest container of all prose is
    content, however short, but for menus, forms and the like inside it. NULL html
    is an empty page, whose text is empty. Repeated rows each get a row;
    other columns are ignored. Pages are read where they lie, without a shuffle.
    """
    @F.pandas_udf("string")
    def read(htmls: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(content_blocks(read_page(h), threshold)) for h in htmls], dtype=object)

    return pages.select(*id_cols, read(html_col).alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
