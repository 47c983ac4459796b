"""Injury rows from stored player profile pages.

The injury history is the first ``table`` whose class list contains
``items``. Each body row with at least seven cells is one injury: season,
type, from, until, days and games missed, followed by an icon cell. Values are
kept as stripped text; typing is a separate step.

Parsing HTML is the one piece of per-record Python in the library. It runs in
``mapInPandas`` over Arrow batches of pages, so Spark still partitions the
pages and the parser is a small helper per page.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser travels with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_CELLS = 7
FIELDS = ["season", "injury_type", "date_start", "date_end", "days_missed", "matches_missed"]

EXTRACT_SCHEMA = (
    "page_id bigint, row_no int, player_id bigint, season string, injury_type string, "
    "date_start string, date_end string, days_missed string, matches_missed string"
)


class _InjuryTableParser(HTMLParser):
    """Collects the cell texts of the body rows of the first ``items`` table."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0          # nesting depth inside the target table, 0 = outside
        self.done = False
        self.in_head = False
        self.saw_body = False
        self.rows: list[list[str]] = []     # rows of <tbody>
        self.loose: list[list[str]] = []    # rows outside <thead>/<tbody>
        self.in_body = False
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
                return
            classes = (dict(attrs).get("class") or "").split()
            if "items" in classes:
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag == "thead":
            self.in_head = True
        elif tag == "tbody":
            self.in_body = True
            self.saw_body = True
        elif tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is not None and tag == "td":
                self.cell = []

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "thead":
            self._close_row()
            self.in_head = False
        elif tag == "tbody":
            self._close_row()
            self.in_body = False

    def handle_data(self, data):
        if self.cell is not None and self.depth >= 1:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            if self.in_body:
                self.rows.append(self.row)
            elif not self.in_head:
                self.loose.append(self.row)
        self.row = None

    def body_rows(self) -> list[list[str]]:
        return self.rows if self.saw_body else self.loose


def parse_injury_rows(html: str | None) -> list[tuple[int, list[str]]]:
    """(row_no, six stripped cell texts) for each qualifying body row."""
    if not html:
        return []
    parser = _InjuryTableParser()
    parser.feed(html)
    parser.close()
    out = []
    for i, cells in enumerate(parser.body_rows(), start=1):
        if len(cells) >= MIN_CELLS:
            vals = [c.strip() for c in cells[:6]]
            vals[4] = vals[4].replace("-", "0")
            vals[5] = vals[5].replace("-", "0")
            out.append((i, vals))
    return out


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["page_id", "row_no", "player_id", *FIELDS]
    for pdf in batches:
        out = []
        for page_id, player_id, html in zip(pdf["page_id"], pdf["player_id"], pdf["html"]):
            for row_no, vals in parse_injury_rows(html):
                out.append([page_id, row_no, player_id, *vals])
        frame = pd.DataFrame(out, columns=cols)
        frame["row_no"] = frame["row_no"].astype("int32")
        yield frame


def injury_page_rows(pages: DataFrame) -> DataFrame:
    """Raw-text injury rows of every stored profile page."""
    return pages.select("page_id", "player_id", "html").mapInPandas(_extract_batches, EXTRACT_SCHEMA)


def type_injury_rows(rows: DataFrame) -> DataFrame:
    """Dates from yyyy-MM-dd text and counts from the leading digits; NULL otherwise."""

    def leading_int(col: str):
        digits = F.regexp_extract(F.col(col), r"^(\d+)", 1)
        return F.when(digits != "", digits.try_cast("bigint"))

    return rows.select(
        "page_id", "row_no", "player_id", "season", "injury_type",
        F.try_to_date(F.col("date_start"), "yyyy-MM-dd").alias("date_start"),
        F.try_to_date(F.col("date_end"), "yyyy-MM-dd").alias("date_end"),
        leading_int("days_missed").alias("days_missed"),
        leading_int("matches_missed").alias("matches_missed"),
    )
