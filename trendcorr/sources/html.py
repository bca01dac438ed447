"""Text of HTML elements selected by tag and class, one parse per page.

Spark has no HTML parser (``xpath`` needs well-formed XML, which crawled
pages are not), so each page is parsed once with Python's standard
``html.parser`` inside ``mapInPandas``: Arrow hands whole batches of pages to
the Python worker and the extracted arrays come back the same way.  Only the
page id columns and the HTML go in; the arrays of short strings come out, so
the HTML never travels further down the plan.

Selection rules, for each ``(tag, class)`` selector:

* an element matches when its tag is ``tag`` and its ``class`` attribute is
  exactly the given string;
* its text is all descendant text in document order, entities decoded, white
  space unchanged; the content of ``script`` and ``style`` elements is neither
  text nor markup;
* an element still open at the end of truncated HTML gives the text it has
  so far; results are in document order of the start tags.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Functions of this module run inside Spark's Python workers; they are shipped
# by value so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content.
VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input",
                           "link", "meta", "param", "source", "track", "wbr"})

# Elements whose content no reader sees.
HIDDEN_ELEMENTS = frozenset({"script", "style"})

# Review body blocks and review date spans of a review listing page.
REVIEW_SELECTORS = {
    "texts": ("div", "a-row a-spacing-small review-data"),
    "dates": ("span", "a-size-base a-color-secondary review-date"),
}


class _SelectText(HTMLParser):
    def __init__(self, selectors: Sequence[tuple[str, str]]):
        super().__init__(convert_charrefs=True)
        self._selectors = list(selectors)
        self.results: list[list[list[str]]] = [[] for _ in self._selectors]
        self._stack: list[tuple[str, list[list[str]]]] = []
        self._open: list[list[str]] = []

    def _matches(self, tag, attrs) -> list[list[str]]:
        cls = None
        for name, value in attrs:
            if name == "class":
                cls = value
        buffers = []
        for i, (want_tag, want_class) in enumerate(self._selectors):
            if tag == want_tag and cls == want_class:
                buf: list[str] = []
                self.results[i].append(buf)
                buffers.append(buf)
        return buffers

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            self._matches(tag, attrs)
            return
        buffers = self._matches(tag, attrs)
        self._stack.append((tag, buffers))
        self._open.extend(buffers)

    def handle_startendtag(self, tag, attrs):
        # <tag/> is an element without content, whatever the tag.
        self._matches(tag, attrs)

    def handle_endtag(self, tag):
        for j in range(len(self._stack) - 1, -1, -1):
            if self._stack[j][0] == tag:
                closed = self._stack[j:]
                del self._stack[j:]
                gone = {id(b) for _, bufs in closed for b in bufs}
                if gone:
                    self._open = [b for b in self._open if id(b) not in gone]
                return

    def finish(self):
        """End of the page: an unclosed script or a tag cut off midway is no text."""
        if self.cdata_elem in HIDDEN_ELEMENTS or re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        self.close()

    def handle_data(self, data):
        if self.cdata_elem not in HIDDEN_ELEMENTS:
            for buf in self._open:
                buf.append(data)


class _SelectSections(_SelectText):
    """Also notes which selected elements lie inside each section that is closed."""

    def __init__(self, selectors: Sequence[tuple[str, str]], tag: str, hook: str):
        super().__init__(selectors)
        self._section = (tag, hook)
        self._unclosed: list[tuple[int, int]] = []   # depth and number of open sections
        self.sections: list[dict] = []

    def _begin(self, tag, attrs) -> bool:
        found = dict(attrs)
        if (tag, found.get("data-hook")) != self._section or not found.get("id"):
            return False
        self.sections.append({"id": found["id"], "begin": [len(r) for r in self.results], "end": None})
        return True

    def _finish(self, number: int) -> None:
        self.sections[number]["end"] = [len(r) for r in self.results]

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        if self._begin(tag, attrs):
            self._unclosed.append((len(self._stack), len(self.sections) - 1))

    def handle_startendtag(self, tag, attrs):
        super().handle_startendtag(tag, attrs)
        if self._begin(tag, attrs):
            self._finish(-1)

    def handle_endtag(self, tag):
        super().handle_endtag(tag)
        while self._unclosed and self._unclosed[-1][0] > len(self._stack):
            self._finish(self._unclosed.pop()[1])


def select_sections(html: str | None, selectors: Sequence[tuple[str, str]], tag: str = "div",
                    hook: str = "review") -> list[tuple[str, list[list[str]]]]:
    """Each closed ``tag`` element with this ``data-hook`` and an id: the id and, per selector, the texts inside it."""
    parser = _SelectSections(selectors, tag, hook)
    parser.feed(html or "")
    parser.finish()
    return [(s["id"], [["".join(parts) for parts in found[a:b]] for found, a, b in zip(parser.results, s["begin"], s["end"])])
            for s in parser.sections if s["end"]]


def html_reviews(pages: DataFrame) -> DataFrame:
    """One row per review element of ``pages(product_id, page_id, fetched_at, html)``.

    Columns: the page's without ``html``, review_id, position on the page, and the texts and date texts inside.
    """
    keys = ["product_id", "page_id", "fetched_at"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [*keys, "review_id", "position", "texts", "dates"]
        for pdf in batches:
            rows = [(*page, review, k, *found) for *page, html in pdf[[*keys, "html"]].itertuples(index=False)
                    for k, (review, found) in enumerate(select_sections(html, list(REVIEW_SELECTORS.values())))]
            yield pd.DataFrame(rows, columns=names)

    # As in html_select_text, pages are spread before they are parsed.
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pages.select(*keys, "html").where("html is not null").repartition(tasks, "page_id")
            .mapInPandas(parse, "product_id long, page_id long, fetched_at timestamp, review_id string, position int, "
                                "texts array<string>, dates array<string>"))


def select_text(html: str | None, selectors: Sequence[tuple[str, str]]) -> list[list[str]]:
    """For each selector, the texts of the matching elements of one page."""
    if html is None:
        return [[] for _ in selectors]
    parser = _SelectText(selectors)
    parser.feed(html)
    parser.finish()
    return [["".join(parts) for parts in found] for found in parser.results]


def html_select_text(df: DataFrame, html_col: str = "html",
                     keep: Sequence[str] = ("page_id",),
                     selectors: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add one ``ARRAY<STRING>`` column per selector and drop ``html_col``.

    ``keep`` names the columns passed through unchanged.  A NULL page gives
    empty arrays.
    """
    sel = dict(selectors or REVIEW_SELECTORS)
    names = list(sel)
    pairs = [sel[n] for n in names]
    keep = list(keep)
    in_schema = df.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + [
        T.StructField(n, T.ArrayType(T.StringType(), containsNull=False), False)
        for n in names])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            parsed = [select_text(h if isinstance(h, str) else None, pairs)
                      for h in pdf[html_col]]
            out = pdf[keep].copy()
            for k, n in enumerate(names):
                out[n] = [p[k] for p in parsed]
            yield out

    # Parsing takes far longer than moving a page, and a large file may be a single scan task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(*keep, html_col).repartition(tasks, *keep).mapInPandas(parse, out_schema)
