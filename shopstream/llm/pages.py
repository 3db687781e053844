"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's streaming parser turns a page into lines of text, one
per block element. Each line has a ratio of its characters to its tags. The
ratios are smoothed with a Gaussian and clustered by a threshold. The regions
of the page that reach the upper cluster are its content, together with their
neighbours in the same container, unless those are mostly links.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
SKIPPED = set("aside button canvas datalist dialog fieldset footer form head iframe menu nav noscript object "
              "script select style svg template textarea title".split())
BLOCKS = set("address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 "
             "h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
REGIONS = set("article body div html main section td".split())
MAIN = {"article", "main"}
# Names in a class, id or role that mark menus, notices, adverts and reader comments.
MARKS = set("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
            "commentlist complementary consent contentinfo cookie cookies copyright disqus footer gdpr header masthead menu modal "
            "navbar navigation nav newsletter notice notification pager pagination popup promo promoted promotion "
            "related replies respond search share sharing sidebar social sponsor sponsored subscribe subscription "
            "toolbar widget".split())
COMMENTS = set("comment comments commentlist disqus replies respond".split())
# First words of names that tell about the content of an element, not what the element is.
TELLING = {"has", "no", "with", "without"}
# Names of an article's own header, such as "entry-header".
OWN_HEADER = set("article content entry post story".split())
WORDS = re.compile(r"[a-z]+")
KERNEL = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
KERNEL /= KERNEL.sum()


@dataclass
class _Mark:
    """An element that is marked as no main text.

    It is kept after all if an article turns up in it, or most of the page's text.
    """

    outer: _Mark | None
    comments: bool
    kept: bool = False
    size: int = 0


@dataclass
class _Line:
    region: int
    main: bool
    parts: list[tuple[str, _Mark | None]] = field(default_factory=list)
    tags: int = 1
    linked: int = 0  # characters in links

    def text(self) -> str:
        return " ".join("".join(part for part, mark in self.parts if mark is None or mark.kept).split())


def _marks(attrs) -> set[str]:
    """The marks among the words of an element's class, id and role."""
    names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
    found = set()
    for name in names:
        words = WORDS.findall(name)
        if words and words[0] not in TELLING:
            found |= MARKS.intersection(words) - ({"header"} if OWN_HEADER.intersection(words) else set())
    return found


class _Reader(HTMLParser):
    """Collects the lines of a page outside skipped elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # tag, skipped, region, innermost main element around, innermost marked element around, in a link
        self.open: list[tuple[str, bool, int, str, _Mark | None, bool]] = []
        self.lines: list[_Line] = []
        self.marks: list[_Mark] = []
        self.around = [0]  # the region around each region; 0 is the page
        self.fresh = True

    def _state(self) -> tuple[bool, int, str, _Mark | None, bool]:
        return self.open[-1][1:] if self.open else (False, 0, "", None, False)

    def _mark(self, tag: str, attrs, main: str, mark: _Mark | None) -> _Mark | None:
        """The innermost marked element around the content of a new element.

        An article, and what is around it, counts whatever its marks are. Only
        reader comments and articles inside another article may be left out.
        """
        marks = _marks(attrs) if tag not in ("html", "body", "main") else set()
        if tag == "article" and main != "article":
            marks &= COMMENTS
        if main:  # an article has headers of its own
            marks -= {"header"}
        if marks:
            self.marks.append(_Mark(mark, not COMMENTS.isdisjoint(marks)))
            return self.marks[-1]
        around, outer = [], mark
        while outer and not outer.kept:
            around.append(outer)
            outer = outer.outer
        if tag == "main" or tag == "article" and main != "article" and not any(m.comments for m in around):
            for m in around:
                m.kept = True
        return mark

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.fresh = True
            self._close("p", stop=REGIONS)
        elif self.lines:
            self.lines[-1].tags += 1
        if tag == "br" and not self.fresh:
            self.lines[-1].parts.append((" ", None))
        if tag in VOID:
            return
        skipped, region, main, mark, link = self._state()
        skipped = skipped or tag in SKIPPED or tag == "header" and not main
        if not skipped:
            mark = self._mark(tag, attrs, main, mark)
        if tag in REGIONS:
            # blocks inside the main element belong to one region
            if not main:
                self.around.append(region)
                region = len(self.around) - 1
        self.open.append((tag, skipped, region, tag if tag in MAIN else main, mark, link or tag == "a"))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.fresh = True
        self._close(tag, stop=() if tag in REGIONS or tag in SKIPPED else REGIONS)

    def _close(self, tag, stop):
        """Close the innermost open ``tag`` and all within it, unless an element of ``stop`` is in between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in stop or self.open[i][0] in SKIPPED and tag not in BLOCKS | SKIPPED:
                return

    def handle_data(self, data):
        skipped, region, main, mark, link = self._state()
        if skipped:
            return
        if self.fresh:
            if not data.strip():
                return
            self.lines.append(_Line(region, bool(main)))
            self.fresh = False
        self.lines[-1].parts.append((data, mark))
        if link and (mark is None or mark.kept):
            self.lines[-1].linked += len(data.strip())


def _keep_large_marks(lines: list[_Line], marks: list[_Mark]) -> None:
    """Keep marked elements that hold most of the text of a page without an article."""
    total = 0
    for part, mark in (part for line in lines for part in line.parts):
        total += len(part.strip())
        if mark:
            mark.size += len(part.strip())
    for mark in reversed(marks):  # elements come after those around them
        mark.kept = mark.kept or 2 * mark.size > total
        if mark.outer:
            mark.outer.size += mark.size


def _with_neighbours(content: set[int], lines: list[tuple[_Line, str]], around: list[int]) -> set[int]:
    """``content`` and the regions beside it in the smallest container that has text of other regions too."""
    texts, linked = [0] * len(around), [0] * len(around)
    for line, text in lines:
        texts[line.region] += len(text)
        linked[line.region] += line.linked
    within = texts.copy()
    for region in range(len(around) - 1, 0, -1):  # regions come after the one around them
        within[around[region]] += within[region]
    containers = set()
    for region in content:
        inner = region
        while region and within[region] == within[inner]:
            region = around[region]
        containers.add(region)
    inside = [0 in containers]
    for region in range(1, len(around)):
        inside.append(region in containers or inside[around[region]])
    return content | {i for i, n in enumerate(texts) if inside[i] and 2 * linked[i] < n}


def main_text(html: str | None) -> str:
    """The main text of a page, one block per line; empty for NULL, empty pages and pages without text.

    Inside a block all white space counts as one space. Menus, page headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out. A region is kept or dropped as a whole, and stays if
    its neighbours do, so short paragraphs and sections of an article stay.
    """
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    if not any(line.main for line in reader.lines):
        _keep_large_marks(reader.lines, reader.marks)
    lines = [(line, text) for line in reader.lines if (text := line.text())]
    if any(line.main for line, _ in lines):
        lines = [x for x in lines if x[0].main]
    if not lines:
        return ""
    ratios = np.array([len(text) / line.tags for line, text in lines])
    edge = len(KERNEL) // 2
    smooth = np.convolve(np.pad(ratios, edge, mode="edge"), KERNEL, mode="valid")
    threshold = min(smooth.std(), smooth.max())
    content = {line.region for (line, _), ratio in zip(lines, smooth) if ratio >= threshold}
    content = _with_neighbours(content, lines, reader.around)
    return "\n".join(text for line, text in lines if line.region in content)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: ``(_id, _th, text)``; ``_th`` is the hash of the page's source."""
    def run(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["_id", "_th", "text"])

    rows = pages.select(F.col(id_col).alias("_id"), F.xxhash64(F.col(html_col)).alias("_th"), F.col(html_col))
    return rows.mapInArrow(run, f"_id {rows.schema['_id'].dataType.simpleString()}, _th bigint, text string")
