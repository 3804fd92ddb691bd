"""Main text of web pages by text-to-tag ratio."""

from __future__ import annotations

import re
from collections.abc import Callable
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import Column

from parityflow.llm.batches import per_text

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn del em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that never hold an article's text.
ASIDE = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg canvas dialog menu".split()
)
#: Parts of class, id and role names that mark page furniture, unless they stand around the content.
FURNITURE = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices notification popup promo
    promoted recommended related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
NAME_PARTS = re.compile(r"[^a-z0-9]+")
#: Width of the smoothing in lines, and the share of the page's typical ratio that content reaches.
SIGMA = 1.0
CONTENT = 0.5


class Lines(HTMLParser):
    """Splits a page into blocks of text as the parser's events stream in.

    Each block has its pieces, the number of tags before its end and the region it belongs to: the
    enclosing article or main element, or else the nearest container. Each piece has the nearest
    box around it. Boxes are forms and elements with furniture names; ``boxes`` has the box around
    each, and ``around`` those with an article or main element inside. Box 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[list[tuple[str, int]], int, int]] = []
        self.open: list[tuple[str, bool, int, bool, int]] = [("", False, 0, False, 0)]
        self.boxes = [0]
        self.around: set[int] = set()
        self.parts: list[tuple[str, int]] = []
        self.tags = 0
        self.regions = 0

    def end_line(self) -> None:
        if self.parts:
            self.blocks.append((self.parts, self.tags, self.open[-1][2]))
            self.parts, self.tags = [], 0

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.parts.append(("\n", self.open[-1][4]))
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_line()
            if self.open[-1][0] == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or self.open[-1][0] == "p":
                self.open.pop()
        _, hidden, region, article, box = self.open[-1]
        names = {n for k, v in attrs if v and k in ("class", "id", "role") for n in NAME_PARTS.split(v.lower())}
        furniture = bool(names & FURNITURE)
        hidden = hidden or tag in ASIDE or tag == "header" and not article
        # Comments and teasers are often articles too, with names that say so.
        if tag in ("article", "main") and not furniture:
            outer = box
            while not (hidden or outer in self.around):
                self.around.add(outer)
                outer = self.boxes[outer]
        elif tag == "form" or furniture and tag not in ("body", "html"):
            self.boxes.append(box)
            box = len(self.boxes) - 1
        if tag in ("article", "main") and not article:
            article, self.regions = True, self.regions + 1
            region = self.regions
        elif not article and tag in ("div", "section", "table", "td", "ul", "ol", "blockquote"):
            self.regions += 1
            region = self.regions
        if tag not in INLINE or hidden or box != self.open[-1][4]:
            self.open.append((tag, hidden, region, article, box))

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.parts.append((data, self.open[-1][4]))

    def lines(self, shown: list[bool]) -> list[tuple[str, int, int]]:
        """Text, tags and region of each block with text in shown boxes; tags of others count for the next."""
        out, more = [], 0
        for parts, tags, region in self.blocks:
            more += tags
            if text := " ".join("".join(data for data, box in parts if shown[box]).split()):
                out.append((text, more, region))
                more = 0
        return out

    def content(self) -> list[tuple[str, int, int]]:
        """The lines outside furniture.

        A box around an article or main element isn't furniture. On a page without such elements,
        boxes that hold most of the text have names that say nothing, so all lines stay.
        """
        shown = [True]
        for box, outer in enumerate(self.boxes[1:], 1):
            shown.append(shown[outer] and box in self.around)
        kept = self.lines(shown)
        if self.around and kept or all(shown):
            return kept
        every = self.lines([True] * len(shown))
        size = lambda lines: sum(len(line[0]) for line in lines)
        return kept if 2 * size(kept) >= size(every) else every


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Gaussian smoothing along the lines; at the ends the weights are scaled to what is there."""
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    weigh = lambda x: np.convolve(x, kernel)[reach : reach + len(x)]
    return weigh(ratios) / weigh(np.ones(len(ratios)))


def main_text(page: str) -> str:
    """The text of the page's content regions, with one space between lines.

    Lines get the ratio of characters to tags, smoothed over their neighbours. The threshold
    is a share of the ratio around the page's average character. A region whose average
    character lies above it is content and keeps all its lines, the short ones too.
    """
    parser = Lines()
    parser.feed(page)
    parser.close()
    parser.end_line()
    if not (lines := parser.content()):
        return ""
    texts, tags, regions = zip(*lines)
    chars = np.array([len(t) for t in texts], np.float64)
    ratios = smooth(chars / np.maximum(tags, 1))
    threshold = CONTENT * (ratios @ chars) / chars.sum()
    mass, weight = np.bincount(regions, ratios * chars), np.bincount(regions, chars)
    return " ".join(t for t, r in zip(texts, regions) if mass[r] >= threshold * weight[r])


def extract() -> Callable[[Column], Column]:
    """A column function from a whole page to its main text; empty for null and for pages without any."""
    return per_text("string", lambda: lambda pages: [main_text(p) for p in pages])
