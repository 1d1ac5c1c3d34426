"""The main text of web pages, without menus, adverts and other surroundings.

The standard library's parser reads a page as a stream of tags and text, which
becomes lines: one per paragraph, heading, list item or the like.  Prose has
much text for its tags, menus have little.  That ratio, smoothed over
neighbouring lines with a Gaussian, tells which lines are content; the element
that holds them is the article, and all of its text is kept, short lines too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.token_ids import text_slices

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button canvas cite code data del dfn em font i iframe img ins kbd label mark noscript object q rp rt ruby s samp "
    "script select small span strike strong style sub sup svg td template th time tt u var wbr".split()
)
#: Elements that never hold an article's text.
SURROUNDINGS = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Words in an element's class, id or role that say the same.
SURROUNDING_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer disqus "
    "footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related reply respond search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: With one of these, the name tells of the layout: ``has-sidebar``, ``no-ads``.
LAYOUT_NAMES = frozenset("has no with without".split())
ARTICLE = frozenset(["article", "main"])
#: Paragraphs end where one of these starts.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Items that end where their like starts.
ENDS_LIKE = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "th", "th": "td", "option": "option"}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: What is left of a tag where a page breaks off.
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?][^>]*")
#: Standard deviation of the smoothing, in lines, and how far it reaches.
SIGMA, REACH = 1.0, 3


def names_surroundings(name: str) -> bool:
    """Whether a class, id or role, such as ``siteMenu`` or ``cookie-notice``, names an article's surroundings."""
    words = {word.lower() for word in NAME.findall(name)}
    return not words.isdisjoint(SURROUNDING_NAMES) and words.isdisjoint(LAYOUT_NAMES)


class PageLines(HTMLParser):
    """The lines of a page with their tags, the element they stand in, and whether that is an article's surroundings."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Elements by number: their parent, depth and article (the outermost one around them, -1 for none).
        self.parent, self.depth, self.article = [0], [0], [-1]
        self.open = [("", 0, False)]  # name, number, surroundings
        self.names: Counter[str] = Counter()
        self.lines: list[tuple[str, int, int, bool]] = []  # text, tags, element, surroundings
        self.text: list[str] = []
        self.aside = False  # whether there was text that belongs to the surroundings
        self.tags = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers of the source, which the parser would count, are not needed."""
        return j

    def end_line(self) -> None:
        """Close the line at hand; without text, its tags count for the next line."""
        text = " ".join("".join(self.text).split())
        if text or self.aside:
            self.lines.append((text, self.tags, self.open[-1][1], not text))
            self.tags, self.aside = 0, False
        self.text.clear()

    def leave(self, name: str) -> None:
        """Close the innermost element of that name and all within it, if there is one."""
        while self.names[name]:
            closed = self.open.pop()[0]
            self.names[closed] -= 1
            if closed == name:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            self.leave("p")
        if tag in ENDS_PARAGRAPH or tag == "body":
            self.leave("head")
        like = ENDS_LIKE.get(tag)
        if like and self.open[-1][0] in (tag, like):
            self.leave(self.open[-1][0])
        _, parent, surroundings = self.open[-1]
        if tag not in INLINE:
            number = len(self.parent)
            self.parent.append(parent)
            self.depth.append(self.depth[parent] + 1)
            inside = self.article[parent]
            self.article.append(number if inside < 0 and tag in ARTICLE else inside)
        else:
            number = parent
        if not surroundings and tag not in ("html", "body", *ARTICLE):
            names = [word for name, value in attrs if name in ("class", "id", "role") and value for word in value.split()] if attrs else []
            page_header = (tag == "header" or "header" in names) and self.article[number] < 0  # an article's own header holds its title
            surroundings = tag in SURROUNDINGS or page_header or any(map(names_surroundings, names))
        self.open.append((tag, number, surroundings))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag not in VOID:
            self.leave(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside of SVG, a slash does not close an element

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
        elif not data.isspace():
            self.aside = True


def content_lines(page: PageLines) -> list[str]:
    """The lines of the article.

    Lines whose smoothed ratio of text to tags reaches the mean are content.
    Where content stands in ``article`` or ``main`` elements, these are the
    article, else the smallest element that holds all content.
    """
    lines = page.lines
    free = np.array([not surroundings for *_, surroundings in lines], bool)
    if not free.any():
        return []
    ratio = np.array([len(text) / max(tags, 1) for text, tags, *_ in lines]) * free
    kernel = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratio, REACH, mode="edge"), kernel / kernel.sum(), "valid")
    content = np.flatnonzero(free & (smooth >= min(smooth.mean(), smooth[free].max())))
    elements = {lines[i][2] for i in content}
    articles = {page.article[e] for e in elements} - {-1}
    if articles:
        return [text for text, _, element, surroundings in lines if not surroundings and page.article[element] in articles]
    shared = elements.pop()
    for element in elements:
        while element != shared:
            if page.depth[element] >= page.depth[shared]:
                element = page.parent[element]
            else:
                shared = page.parent[shared]
    inside = [False] * len(page.parent)
    for element, parent in enumerate(page.parent):  # parents come before their children
        inside[element] = element == shared or (element > 0 and inside[parent])
    return [text for text, _, element, surroundings in lines if not surroundings and inside[element]]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, two line breaks between them; empty for a page without text."""
    html = html or ""
    cut_off = html.rfind("<")
    if cut_off >= 0 and UNFINISHED_TAG.fullmatch(html, cut_off):
        html = html[:cut_off]
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    return "\n\n".join(content_lines(page))


def extract(pages: DataFrame, html: str = "html", carry: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``carry`` columns with the page's main ``text`` and its length in characters, ``n_chars``.

    Pages are read one by one, whatever their length; null and empty pages give
    an empty text, repeated rows repeated results.
    """
    rows = pages.select(*carry, F.col(html).alias("__html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sources in text_slices(batches):
            texts = [main_text(source) for source in sources]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*carry, "text", "n_chars"]
            )

    schema = rows.drop("__html").schema.add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(read, schema)
