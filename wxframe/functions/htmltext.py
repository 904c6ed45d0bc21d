"""Character references in HTML attribute values.

HTML defines more than two thousand named references, some valid without the closing
semicolon, so decoding uses the standard library's table, in an Arrow-batched pandas UDF. Only
values that contain ``&`` are decoded; all others are returned as they are.
"""

from __future__ import annotations

import html
import html.parser
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's functions by value, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(T.StringType())
def _unescape(values: pd.Series) -> pd.Series:
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def unescape_entities(c: Column) -> Column:
    """Decode character references (``&amp;`` gives ``&``) in values that contain ``&``."""
    return F.when(c.contains("&"), _unescape(c)).otherwise(c)


class _Hrefs(html.parser.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            values = [v for k, v in attrs if k == "href"]
            if values:
                self.hrefs.append(values[-1] if values[-1] is not None else "")


class _HrefsWithNextCell(html.parser.HTMLParser):
    """Links of a page, each with the text of the table cell right after its own in the same row."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = []
        self.tables = []  # per open table: links of the cell before, links of the open cell, its text

    def _end_cell(self, same_row):
        before, own, text = self.tables[-1]
        if text is not None:
            for i in before:
                self.found[i]["next_cell"] = "".join(text).strip()
            before = own
        self.tables[-1] = [before if same_row else [], [], None]

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([[], [], None])
        elif self.tables and tag in ("tr", "td", "th"):
            self._end_cell(same_row=tag != "tr")
            if tag != "tr":
                self.tables[-1][2] = []
        elif tag == "a" and (values := [v for k, v in attrs if k == "href"]):
            if self.tables and self.tables[-1][2] is not None:
                self.tables[-1][1].append(len(self.found))
            self.found.append({"href": values[-1] or "", "next_cell": None})

    def handle_endtag(self, tag):
        if self.tables and tag in ("td", "th", "tr", "table"):
            self._end_cell(same_row=tag in ("td", "th"))
            if tag == "table":
                self.tables.pop()

    def handle_data(self, data):
        for _, _, text in self.tables:
            if text is not None:
                text.append(data)

    def close(self):
        super().close()
        while self.tables:
            self.handle_endtag("table")


def _page_cells(page):
    parser = _HrefsWithNextCell()
    parser.feed(page if isinstance(page, str) else "")
    parser.close()
    return parser.found


@pandas_udf(T.ArrayType(T.StructType().add("href", T.StringType()).add("next_cell", T.StringType())))
def _parse_cells(pages: pd.Series) -> pd.Series:
    return pages.map(_page_cells)


def hrefs_with_next_cell(html_col: Column) -> Column:
    """Decoded links of a page in order, each with the text of the table cell after its own.

    ``next_cell`` is NULL for links outside tables and in the last cell of a row.
    """
    return _parse_cells(html_col)


def _page_hrefs(page):
    if not isinstance(page, str):
        return []
    parser = _Hrefs()
    parser.feed(page)
    parser.close()
    return parser.hrefs


@pandas_udf(T.ArrayType(T.StringType()))
def _parse_hrefs(pages: pd.Series) -> pd.Series:
    return pages.map(_page_hrefs)


def parsed_hrefs(html_col: Column) -> Column:
    """Decoded href values of a page's ``<a>`` elements, found by the standard HTML parser.

    It follows the parser exactly (script and style bodies, malformed markup), one page per
    call, in Arrow batches.
    """
    return _parse_hrefs(html_col)
