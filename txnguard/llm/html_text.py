"""Main text of web pages by the density of text between tags.

A streaming parser turns a page into lines, one per block of text, and counts
the tags in each. Article text has many characters per tag, menus and link
lists few. The ratios are smoothed along the page, so a short paragraph among
long long ones counts as text, and a threshold splits them into two clusters. The
articles that hold a dense line are the main text; on a page without articles,
it is the smallest container around all dense lines, but for its lists of links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnguard.llm.batches import map_batches, texts_of

#: Elements inside which a tag doesn't end the line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose text is never part of an article.
DROPPED = {"head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button",
           "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
#: Elements whose start ends an open paragraph, and those that keep a paragraph outside them open.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "div", "dl", "dt",
                  "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
                  "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary",
                  "table", "ul"}
AROUND_PARAGRAPH = {"button", "caption", "object", "table", "td", "template", "th"}
#: Elements that may be left open: what the start of each ends, and the elements whose inside is apart.
_LISTS, _TABLE = {"ul", "ol", "menu", "dl", "table", "article", "main", "section"}, {"table"}
ENDS = {"li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, _LISTS), "dd": ({"dt", "dd"}, _LISTS),
        "td": ({"td", "th"}, _TABLE), "th": ({"td", "th"}, _TABLE), "tr": ({"tr"}, _TABLE),
        **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr"}, _TABLE))}
#: Elements that open a region of their own.
REGIONS = {"body", "article", "main", "section", "div", "td"}
#: Names in a class, id or role that mark page furniture, adverts, notices and reader comments. A whole name counts, with
#: words for its place or form: ``sidebar-left`` does, but not ``with-sidebar`` or ``entry-header``.
FURNITURE = re.compile(
    r"(?<!\S)(?:(?:site|global|top|bottom|left|right|main|primary|secondary|mobile|footer|header|post|page)[_-]+)*"
    r"(?:(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notices?|popup|modal|overlay|"
    r"nav[a-z]*|menu[a-z]*|breadcrumbs?|footer|sidebar|widget[a-z]*|related|recommend[a-z]*|share|sharing|social|"
    r"comments?|replies|disqus|subscribe|newsletter|signup|login|search|pagination|pager|contentinfo|complementary|"
    r"skip)|(?<!post-)(?<!post_)(?<!page-)(?<!page_)(?P<top>header|masthead))"
    r"(?:[_-]+(?:ads?|banner|consent|notice|popup|nav|menu|widget|share|top|bottom|left|right|primary|secondary|bar|box|"
    r"block|slot|unit|area|list|links?|icons?|items?|buttons?|form|posts?|articles?|signup|\d+))*(?!\S)", re.I)
#: Furniture that has articles of its own: those of readers and of other pages.
OTHERS = re.compile(r"comment|repl|disqus|related|recommend|sponsor|promo|advert|(?<![a-z])ads?(?![a-z])", re.I)
#: Whether text is dropped: not, until an article opens, or wholly.
KEPT, UNTIL_ARTICLE, WHOLLY = range(3)


class PageLines(HTMLParser):
    """Collects (text, tags, region) for each block of a page outside furniture.

    End tags that may be left out are taken as given. ``parents`` has the region around each region,
    ``articles`` those of articles, and ``linked`` and ``written`` the characters of a region in links and in all.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int, int, bool]] = []  # block elements: name, region, dropped, within an article
        self.names: Counter[str] = Counter()  # of the open elements
        self.parts: list[str] = []
        self.parents, self.articles = [0], set()
        self.linked, self.written = Counter(), Counter()
        self.tags, self.in_link = 0, False

    def _state(self) -> tuple[int, int, bool]:
        return self.open[-1][1:] if self.open else (0, KEPT, False)

    def _end_open(self, names: set[str], apart: set[str]) -> None:
        """Ends the outermost open element of these names that is not outside one of ``apart``."""
        if not any(self.names[name] for name in names):
            return
        found = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in names:
                found = at
            elif self.open[at][0] in apart:
                break
        if found is not None:
            self._cut(found)

    def _cut(self, at: int) -> None:
        self._end_line()
        self.names.subtract(name for name, *_ in self.open[at:])
        del self.open[at:]

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self._state()[0]))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.tags += 1
            if tag == "br":
                self.parts.append(" ")
            self.in_link |= tag == "a"
            if tag in VOID or tag not in ("span", "a") or not _furniture(attrs, False):
                return
        self._end_line()
        if tag in ENDS_PARAGRAPH:
            self._end_open({"p"}, AROUND_PARAGRAPH)
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        self.tags += 1
        if tag in VOID:
            return
        region, dropped, within = self._state()
        if tag == "body" and dropped and all(name in ("html", "head", "title") for name, *_ in self.open):
            dropped = KEPT  # the head was never closed
        if tag in DROPPED or (tag == "header" and not within):
            dropped = WHOLLY
        elif tag in ("article", "main"):
            dropped = KEPT if dropped == UNTIL_ARTICLE else dropped
        elif tag not in ("html", "body"):
            dropped = max(dropped, _furniture(attrs, within))
        if tag in REGIONS and not within:
            self.parents.append(region)
            region = len(self.parents) - 1
            if tag in ("article", "main"):
                self.articles.add(region)
        self.open.append((tag, region, dropped, within or tag in ("article", "main")))
        self.names[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        self.in_link &= tag != "a"
        if self.names[tag]:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            self._cut(at)
        elif tag not in INLINE:
            self._end_line()

    def handle_data(self, data):
        region, dropped, _ = self._state()
        if not dropped:
            self.parts.append(data)
            size = len(data.strip())
            self.written[region] += size
            self.linked[region] += size * self.in_link

    def close(self):
        super().close()
        self._end_line()


def _furniture(attrs, within: bool) -> int:
    """How an element's names drop its text; ``within`` an article, a header holds its title."""
    found = [match for name, value in attrs if value and name in ("class", "id", "role")
             for match in FURNITURE.finditer(value) if not (within and match["top"])]
    if not found:
        return KEPT
    return WHOLLY if within or any(OTHERS.search(match[0]) for match in found) else UNTIL_ARTICLE


def _containers(parser: PageLines, dense: set[int]) -> set[int]:
    """The regions of the main text, given those with a dense line."""
    if dense & parser.articles:
        return dense
    # A region's number is above that of the one around it, so the highest moves outwards until all have met.
    meeting = set(dense)
    while len(meeting) > 1:
        highest = max(meeting)
        meeting.remove(highest)
        meeting.add(parser.parents[highest])
    inside = set(meeting)
    for region in range(max(meeting) + 1, len(parser.parents)):
        if parser.parents[region] in inside:
            inside.add(region)
    return {region for region in inside if region in dense or 2 * parser.linked[region] <= parser.written[region]}


def smooth(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Ratios under a Gaussian window; at the ends the weights inside the page count in full."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    pad = lambda values: np.convolve(values, weights)[reach:reach + len(values)]
    return pad(ratios) / pad(np.ones(len(ratios)))


def threshold(values: np.ndarray) -> float:
    """The value that splits a sequence in two clusters: the middle of their means, once that is stable."""
    middle = float(values.mean())
    while True:
        high = values >= middle
        if high.all():
            return middle
        moved = float(values[high].mean() + values[~high].mean()) / 2
        if abs(moved - middle) < 1e-6:
            return middle
        middle = moved


def main_text(html: str) -> str:
    """The article of a page: blocks in page order, joined by an empty line.

    White space inside a block becomes one space. An article or container with
    dense lines is kept whole, with its headings and short paragraphs. An empty page, or
    one of furniture only, gives an empty text. Markup that is cut off or not
    closed is read as far as it goes.
    """
    parser = PageLines()
    parser.feed(html)
    parser.close()
    if not parser.lines:
        return ""
    ratios = smooth(np.array([len(text) / max(1, tags) for text, tags, _ in parser.lines]))
    dense = ratios >= min(threshold(ratios), ratios.max())
    chosen = _containers(parser, {region for (_, _, region), is_dense in zip(parser.lines, dense) if is_dense})
    return "\n\n".join(text for text, _, region in parser.lines if region in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars, its characters.

    A null page counts as an empty one and gives an empty text.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def start():
        def extract(batch):
            texts = [main_text(html) for html in texts_of(batch, "html")]
            return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts,
                    "n_chars": [len(text) for text in texts]}
        return extract

    return map_batches(pages.select("page_id", "url", "html"), schema, start)
