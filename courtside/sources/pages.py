"""Saved HTML pages: game matchups and season statistics tables.

Pages are real-world HTML (unclosed void tags, entities, nested inline tags),
which Spark's XPath functions reject, so each page is parsed inside
``mapInPandas``: Arrow batches of pages go to Python workers, and only the few
extracted strings come back.  The page text itself never crosses a shuffle.
One pattern finds the tags; attributes and entities are read only where a rule
asks for them, which is a few times faster than a general HTML parser.  Marks
that make no sense are skipped, so a malformed page never stops a job.

Selection rules:

* text of an element is all its descendant text joined, entities decoded;
* class lists match as sets, in any order;
* the first match in document order wins.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# The parsing functions travel to Python workers with their code, so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content or a closing tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})

# Table parts that a new part of each kind closes when they were left open.
_CELLS = frozenset({"td", "th"})
_SECTIONS = _CELLS | {"tr", "thead", "tbody", "tfoot"}
IMPLIED_ENDS = {"td": _CELLS, "th": _CELLS, "tr": _CELLS | {"tr"},
                "thead": _SECTIONS, "tbody": _SECTIONS, "tfoot": _SECTIONS}

# Class sets of the two team blocks and their heading.
AWAY_BLOCK = frozenset({"col-lg-7", "col-12", "text-right", "align-self-center"})
HOME_BLOCK = frozenset({"col-lg-7", "col-12", "text-left", "align-self-center"})
TEAM_HEADING = frozenset({"pb-0", "mb-0", "mt-2", "fs14"})
STATS_TABLE_ID = "main-table"


# Elements whose content is text up to their own end tag, whatever it looks like.
RAW_ELEMENTS = frozenset({"script", "style", "textarea", "title"})

# A comment, a tag with its attributes (a ">" may stand in a quoted value), or any other mark,
# such as the beginning of a comment that never ends.  A tag that the page's end cuts short has
# no closing ">".
MARK = re.compile(r"""<(?:!--(?:-?>|.*?--!?>)
    |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
     (?P<attrs>(?:[^>=]|=(?:\s*(?:"[^"]*"|'[^']*'))?)*+)(?P<close>>|\Z)
    |[!?/][^>]*(?:>|\Z))""", re.DOTALL | re.VERBOSE)
ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# A slash at the end of a value without quotes belongs to the value.
OPEN_VALUE = re.compile(r"""=\s*[^\s"'][^\s]*/\Z""")


class Element:
    __slots__ = ("tag", "marks", "children", "parent")

    def __init__(self, tag: str, marks: str, parent: "Element | None"):
        self.tag, self.marks, self.children, self.parent = tag, marks, [], parent

    @property
    def attrs(self) -> dict[str, str]:
        """The attributes by name; of repeated ones the first counts."""
        found: dict[str, str] = {}
        for name, *values in ATTRIBUTE.findall(self.marks):
            found.setdefault(name.lower(), unescape("".join(values)))
        return found

    def classes(self) -> frozenset[str]:
        return frozenset(self.attrs.get("class", "").split())

    def text(self) -> str:
        parts: list[str] = []
        stack: list = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self) -> Iterator["Element"]:
        """Descendant elements in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find(self, tag: str, classes: frozenset[str] | None = None,
             id_: str | None = None) -> "Element | None":
        for el in self.iter():
            if el.tag != tag:
                continue
            if classes is not None and el.classes() != classes:
                continue
            if id_ is not None and el.attrs.get("id") != id_:
                continue
            return el
        return None

    def child_elements(self, tag: str) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element) and c.tag == tag]


def parse_html(html: str) -> Element:
    """A forgiving element tree: an end tag closes the nearest open element of that name, stray
    end tags are ignored, void tags never open, and a new table cell, row or section closes
    the open one before it."""
    root = current = Element("#document", "", None)
    at, size = 0, len(html)
    while at < size:
        mark = MARK.search(html, at)
        start = mark.start() if mark else size
        if start > at:
            current.children.append(unescape(html[at:start]))
        if mark is None:
            break
        at = mark.end()
        if not mark["close"]:
            continue
        tag = mark["tag"].lower()
        if mark["end"]:
            node = current
            while node is not root and node.tag != tag:
                node = node.parent
            current = node.parent or current
            continue
        if tag in IMPLIED_ENDS:
            node = current
            while node is not root and node.tag != "table":
                if node.tag in IMPLIED_ENDS[tag]:
                    current = node.parent
                node = node.parent
        marks = mark["attrs"]
        element = Element(tag, marks, current)
        current.children.append(element)
        if tag in VOID_ELEMENTS or marks.endswith("/") and not OPEN_VALUE.search(marks):
            continue
        if tag in RAW_ELEMENTS:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
            stop = end.start() if end else size
            element.children.append(html[at:stop])
            at = stop
        current = element
    return root


def strip_newlines_spaces(text: str) -> str:
    return text.strip("\n ")


def matchup(html: str | None) -> tuple[str | None, str | None]:
    """(home_team, away_team) of a game page; None where a block or heading is missing."""
    if not html:
        return None, None
    root = parse_html(html)

    def team(block_classes: frozenset[str]) -> str | None:
        block = root.find("div", block_classes)
        heading = block.find("h6", TEAM_HEADING) if block is not None else None
        return None if heading is None else strip_newlines_spaces(heading.text())

    return team(HOME_BLOCK), team(AWAY_BLOCK)


def stats_table(html: str | None) -> tuple[list[str] | None, list[dict] | None]:
    """(header labels, body rows) of the statistics table of a season page.

    ``header`` is None without the table or a header row.  Each row is
    ``{"row_no", "name", "cells"}``: the first ``th``'s text and the
    ``data-total`` attribute of every ``td`` that has one (visible text is
    ignored).  Texts are not trimmed.
    """
    if not html:
        return None, None
    root = parse_html(html)
    table = root.find("table", id_=STATS_TABLE_ID)
    if table is None:
        return None, None
    header = None
    thead = table.find("thead")
    if thead is not None:
        first_row = thead.find("tr")
        if first_row is not None:
            header = [th.text() for th in first_row.child_elements("th")]
    rows: list[dict] = []
    tbody = table.find("tbody")
    if tbody is not None:
        for row_no, tr in enumerate(tbody.child_elements("tr"), start=1):
            name_cell = tr.find("th")
            values = [td.attrs.get("data-total") for td in tr.child_elements("td")]
            cells = [value for value in values if value is not None]
            rows.append({"row_no": row_no,
                         "name": None if name_cell is None else name_cell.text(),
                         "cells": cells})
    return header, rows


MATCHUP_SCHEMA = ("fetch_id long, source_id long, fetched_us long, status int, "
                  "has_html boolean, home_team string, away_team string")
TABLE_SCHEMA = ("fetch_id long, season string, page_no int, fetched_us long, has_html boolean, "
                "has_table boolean, header array<string>, "
                "rows array<struct<row_no int, name string, cells array<string>>>")


def _matchup_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        teams = [matchup(h) for h in pdf["html"]]
        yield pd.DataFrame({
            "fetch_id": pdf["fetch_id"], "source_id": pdf["source_id"],
            "fetched_us": pdf["fetched_us"], "status": pdf["status"],
            "has_html": [bool(h) for h in pdf["html"]],
            "home_team": [t[0] for t in teams], "away_team": [t[1] for t in teams],
        })


def _table_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        parsed = [stats_table(h) for h in pdf["html"]]
        yield pd.DataFrame({
            "fetch_id": pdf["fetch_id"], "season": pdf["season"], "page_no": pdf["page_no"],
            "fetched_us": pdf["fetched_us"],
            "has_html": [bool(h) for h in pdf["html"]],
            "has_table": [p[1] is not None for p in parsed],
            "header": [p[0] for p in parsed],
            "rows": [p[1] for p in parsed],
        })


def _null_safe_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.coalesce(F.col("status"), F.lit(-1)))


def game_page_matchups(game_pages: DataFrame) -> DataFrame:
    """Home and away team names of every game-page fetch (one row per input row).

    Timestamps travel to Python as microseconds and come back unchanged.
    """
    slim = _null_safe_status(game_pages.select(
        "fetch_id", "source_id", F.unix_micros("fetched_at").alias("fetched_us"),
        "status", "html"))
    out = slim.mapInPandas(_matchup_batches, MATCHUP_SCHEMA)
    return out.select("fetch_id", "source_id",
                      F.timestamp_micros("fetched_us").alias("fetched_at"), "status",
                      "has_html", "home_team", "away_team")


def season_page_tables(season_pages: DataFrame) -> DataFrame:
    """Header labels and body rows of the statistics table of every season-page fetch."""
    slim = season_pages.select("fetch_id", "season", "page_no",
                               F.unix_micros("fetched_at").alias("fetched_us"), "html")
    out = slim.mapInPandas(_table_batches, TABLE_SCHEMA)
    return out.select("fetch_id", "season", "page_no",
                      F.timestamp_micros("fetched_us").alias("fetched_at"), "has_html",
                      "has_table", "header", "rows")
