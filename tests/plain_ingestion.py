"""Naive reference implementation of ingestion, using the standard library's HTML parser and loops."""

import re
from calendar import monthrange
from collections import defaultdict
from datetime import date
from html.parser import HTMLParser
from itertools import groupby
from statistics import fmean


class _ReferenceTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables = []
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
            self.cell = None
        elif tag in ("td", "th"):
            spans = {
                name: int(value) for name, value in attrs if value and value.isdigit()
            }
            self.cell = {"rowspan": 1, "colspan": 1, "text": ""} | spans
            self.tables[-1][-1].append(self.cell)

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "thead", "table"):
            self.cell = None

    def handle_data(self, data):
        if self.cell:
            self.cell["text"] += data


def parse_html_tables(html: str | None) -> list[list[list[str | None]]]:
    parser = _ReferenceTableParser()
    parser.feed(html or "")
    grids = []
    for rows in parser.tables:
        texts = {}
        for y, row in enumerate(rows):
            for cell in row:
                x = next(x for x in range(len(texts) + 1) if (y, x) not in texts)
                for row_offset in range(cell["rowspan"]):
                    for col_offset in range(cell["colspan"]):
                        texts[y + row_offset, x + col_offset] = (
                            " ".join(cell["text"].split()) or None
                        )
        width = max((x + 1 for _, x in texts), default=0)
        grids.append(
            [[texts.get((y, x)) for x in range(width)] for y in range(len(rows))]
        )
    return grids


def validate_page(html: str | None) -> tuple[str, int | None, int | None]:
    """Return the page status, the index of the largest table and the index of its header row."""
    if html is None:
        return "no_body", None, None
    if len(html.encode()) < 1000:
        return "too_small", None, None
    if not (tables := parse_html_tables(html)):
        return "no_table", None, None
    largest_idx = max(range(len(tables)), key=lambda i: sum(map(len, tables[i])))
    for row_idx, row in enumerate(tables[largest_idx]):
        if [(cell or "").lower() for cell in row[:2]] == ["estado", "ciudad"]:
            return "accepted", largest_idx, row_idx
    return "no_header", largest_idx, None


def get_latest_accepted_pages(pages: list[dict]) -> list[dict]:
    """Return the latest accepted page for each (anio, mes, canal, source_url) key."""
    latest_by_key = {}
    for page in sorted(pages, key=lambda page: (page["scraped_at"], page["page_id"])):
        if validate_page(page["html"])[0] == "accepted":
            latest_by_key[
                page["anio"], page["mes"], page["canal"], page["source_url"]
            ] = page
    return list(latest_by_key.values())


def extract_page_rows(page: dict) -> list[dict]:
    """Return the price rows that ingestion writes to the store for an accepted page."""
    _, table_idx, header_idx = validate_page(page["html"])
    labels, *body = parse_html_tables(page["html"])[table_idx][header_idx:]
    cells = defaultdict(list)
    for state, city, *texts in _extract_city_rows(body):
        for label, text in zip(labels[2:], texts):
            day_match = re.search("[0-9]+", label or "")
            if (
                day_match
                and 1 <= int(day_match[0]) <= monthrange(page["anio"], page["mes"])[1]
            ):
                cells[
                    state, city, date(page["anio"], page["mes"], int(day_match[0]))
                ].append(text)
    lineage = {
        name: page[name]
        for name in ("canal", "anio", "mes", "scraped_at", "source_url")
    }
    return [
        {
            "estado": state,
            "ciudad": city,
            "fecha": day,
            "precio_kg": _mean_of_numeric_cells(texts),
        }
        | lineage
        for (state, city, day), texts in cells.items()
    ]


def build_store_rows(pages: list[dict]) -> list[dict]:
    return [
        row
        for page in get_latest_accepted_pages(pages)
        for row in extract_page_rows(page)
    ]


def _extract_city_rows(body: list[list]) -> list[list]:
    filled_rows, state = [], None
    for label, city, *texts in body:
        text = label or ""
        is_note = text.startswith(("ND:", "Nota:", "1/", "2/"))
        if city and not (is_note or "Precio PPP" in text or "Promedio" in text):
            if state := label or state:
                filled_rows.append([state, city, *texts])
    city_rows = []
    for state, rows in groupby(filled_rows, key=lambda row: row[0]):
        state_rows = list(rows)
        subtotal_indices = [
            index for index, row in enumerate(state_rows) if row[1] == state
        ]
        city_rows += [
            row
            for index, row in enumerate(state_rows)
            if [index] != subtotal_indices[-1:]
        ]
    return city_rows


def _mean_of_numeric_cells(texts: list[str | None]) -> float | None:
    numbers = [
        float(t) for t in texts if t and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t)
    ]
    return fmean(numbers) if numbers else None
