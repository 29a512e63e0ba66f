"""Parse the tables of an HTML page into rectangular grids of cell text.

This is the only ingestion step that runs in Python. It processes one page at a time from Arrow
batches, and tolerates the malformed markup that report generators produce.

With ``rowspan`` and ``colspan``, a small page can expand to arbitrarily many cells. Tables are
therefore sized without expanding them, and rows are generated lazily in size-bounded batches.
"""

import re
from collections.abc import Iterable, Iterator
from decimal import Decimal
from html import unescape
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Target size of an output batch, and the fixed per-cell overhead used to estimate it.
BATCH_BYTES = 2**22
CELL_BYTES = 16
# Spark's size limit for a single value.
SPARK_VALUE_BYTES = 2**31

_MARKUP = re.compile(
    r"""
      <(?P<raw>script|style)\b .*? (?:</(?P=raw)\s*>|\Z)
    | <(?P<tag>/?[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+) >
    | </?[a-z] .*
    | <!-- .*? (?:-->|\Z)
    | <[!?] [^>]* >?
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SPAN = re.compile(r"""["']?\s*\+?0*([1-9][0-9]*)""")

Line = list[str | None]
# (rowspan, colspan, text fragments)
_Cell = tuple[int, int, list[str]]


class Table:
    """A parsed HTML table with its spans left unexpanded.

    Adjacent columns with no cell boundary between them are merged into one band, so the number of
    bands is bounded by the number of cells, regardless of their spans.
    """

    def __init__(self) -> None:
        self.rows: list[list[_Cell]] = []
        self.in_row = False
        self._edges: list[int] = []

    def size(self) -> int:
        """Return the cell count (rows times columns) the table would have with spans expanded."""
        return len(self.rows) * self._band_edges()[-1]

    def band_widths(self) -> list[int]:
        """Return the number of columns in each band. The first two columns are never merged."""
        return [end - start for start, end in pairwise(self._band_edges())]

    def lines(self) -> Iterator[Line]:
        """Yield each row's text per band, clipping spans to the table and padding short rows."""
        edge_to_band = {edge: band for band, edge in enumerate(self._band_edges())}
        for row_cells in self._placed():
            line: Line = [None] * (len(edge_to_band) - 1)
            for start, end, _, texts in reversed(row_cells):
                text = " ".join(unescape("".join(texts)).split()) or None
                start_band = edge_to_band[start]
                end_band = edge_to_band[end]
                line[start_band:end_band] = [text] * (end_band - start_band)
            yield line

    def _band_edges(self) -> list[int]:
        if not self._edges:
            ends = {0, *(cell[1] for row_cells in self._placed() for cell in row_cells)}
            self._edges = sorted(ends.union(range(min(max(ends), 3))))
        return self._edges

    def _placed(self) -> Iterator[list[tuple[int, int, int, list[str]]]]:
        """Yield the cells covering each row as (start column, end column, end row, texts)."""
        row_cells: list[tuple[int, int, int, list[str]]] = []
        for row_idx, row in enumerate(self.rows):
            active_spans = [cell for cell in reversed(row_cells) if cell[2] > row_idx]
            row_cells, column = [], 0
            for rowspan, colspan, texts in row:
                while active_spans and active_spans[-1][0] <= column:
                    row_cells.append(active_spans.pop())
                    column = max(column, row_cells[-1][1])
                row_cells.append((column, column + colspan, row_idx + rowspan, texts))
                column += colspan
            row_cells += reversed(active_spans)
            yield row_cells


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract ``page_id``, ``table_idx``, ``row_idx`` and ``cells`` for each row in ``html``.

    Spark cannot represent a row over 2 GiB, so it gets null ``cells`` instead of failing the job.
    """

    def extract_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                _build_expanded_batch, batch_by_size(_iter_rows_with_size(batch))
            )

    schema = "page_id bigint, table_idx int, row_idx int, cells array<string>"
    return pages.select("page_id", "html").mapInArrow(extract_rows, schema)


def parse_tables(html: str) -> list[Table]:
    """Parse all tables in the page, in the order of their start tags."""
    tables: list[Table] = []
    open_tables: list[Table] = []
    cell_texts: list[str] | None = None
    # Drop end tags that the next cell makes redundant; they account for nearly half of all tags.
    tokens = _MARKUP.split(html.replace("</td><td", "<td").replace("</TD><TD", "<TD"))
    for tag, attributes, text in zip(tokens[2::4], tokens[3::4], tokens[4::4]):
        match tag and tag.lower():
            case "td" | "th" if open_tables:
                table = open_tables[-1]
                if not table.in_row:
                    table.rows.append([])
                    table.in_row = True
                cell_texts = []
                table.rows[-1].append((*_parse_spans(attributes.lower()), cell_texts))
            case "/td" | "/th":
                cell_texts = None
            case "tr" if open_tables:
                open_tables[-1].rows.append([])
                open_tables[-1].in_row, cell_texts = True, None
            case "/tr" | "/thead" | "/tbody" | "/tfoot" if open_tables:
                open_tables[-1].in_row, cell_texts = False, None
            case "table":
                tables.append(Table())
                open_tables.append(tables[-1])
                cell_texts = None
            case "/table" if open_tables:
                open_tables.pop()
                cell_texts = None
        if cell_texts is not None:
            cell_texts.append(text)
    return tables


def bytes_in(line: Line) -> int:
    """Estimate the size of a row's cells in bytes."""
    return CELL_BYTES * len(line) + sum(map(len, filter(None, line)))


def batch_by_size(sized_items: Iterable[tuple[int, object]]) -> Iterator[list]:
    """Group the items of ``(size, item)`` pairs into batches of about ``BATCH_BYTES``."""
    batch, batch_bytes = [], 0
    for size, item in sized_items:
        if batch and batch_bytes + size > BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += size
    if batch:
        yield batch


def _iter_rows_with_size(pages: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
    for page_id, html in zip(pages["page_id"].to_pylist(), pages["html"]):
        for table_idx, table in enumerate(parse_tables(html.as_py() or "")):
            widths = table.band_widths()
            extra_cols = [
                (band, width - 1) for band, width in enumerate(widths) if width > 1
            ]
            for row_idx, line in enumerate(table.lines()):
                size = bytes_in(line) + sum(
                    n * bytes_in([line[band]]) for band, n in extra_cols
                )
                cells = (line, widths) if size < SPARK_VALUE_BYTES else None
                yield CELL_BYTES + size, (page_id, table_idx, row_idx, cells)


def _build_expanded_batch(rows: list[tuple]) -> pa.RecordBatch:
    page_ids, table_indices, row_indices, cells = zip(*rows)
    lines, widths = zip(*(row or ([], []) for row in cells))
    texts = pa.array([text for line in lines for text in line], pa.string())
    repeats = np.array([width for row in widths for width in row], np.int64)
    offsets = pa.array(np.cumsum([0, *map(sum, widths)]), pa.int32())
    expanded_texts = texts.take(
        np.repeat(np.arange(len(texts), dtype=np.int32), repeats)
    )
    return pa.record_batch(
        {
            "page_id": pa.array(page_ids, pa.int64()),
            "table_idx": pa.array(table_indices, pa.int32()),
            "row_idx": pa.array(row_indices, pa.int32()),
            "cells": pa.ListArray.from_arrays(
                offsets, expanded_texts, mask=pa.array([row is None for row in cells])
            ),
        }
    )


def _parse_spans(attributes: str) -> tuple[int, ...]:
    """Parse a cell's ``(rowspan, colspan)``. Anything but a positive number defaults to 1."""
    if "span" not in attributes:
        return 1, 1
    values = dict(reversed(_ATTRIBUTE.findall(attributes)))
    matches = (_SPAN.match(values.get(name, "")) for name in ("rowspan", "colspan"))
    # Convert via Decimal because int() rejects strings with thousands of digits.
    return tuple(int(Decimal(match[1])) if match else 1 for match in matches)
