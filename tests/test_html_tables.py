"""Tests for HTML table parsing. All pages are synthetic, and many are deliberately malformed."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tianguis.operators.html_tables import parse_tables

CELLS = st.text(max_size=6).map(lambda text: " ".join(text.split()))
PRINTABLE_GRIDS = st.integers(1, 4).flatmap(
    lambda width: st.lists(st.lists(CELLS, min_size=width, max_size=width), max_size=4)
)
FRAGMENTS = (
    '<table>|</table>|<tr>|</tr>|<td|</td>|>|<!--|-->| rowspan=2| colspan=|"|x|&|<'
)


def parse_grids(html: str) -> list[list[list]]:
    return [
        [
            [
                text
                for text, width in zip(row, table.band_widths())
                for _ in range(width)
            ]
            for row in table.lines()
        ]
        for table in parse_tables(html)
    ]


@pytest.mark.parametrize(
    ("body", "grid"),
    [
        ("<tr><td rowspan=2>a<td>b<tr><td>c", [["a", "b"], ["a", "c"]]),
        ("<tr><td>a<td rowspan='2'>b<tr>", [["a", "b"], [None, "b"]]),
        (
            '<tr><td colspan="2" rowspan="2">a<td>b<tr><td>c',
            [["a", "a", "b"], ["a", "a", "c"]],
        ),
        ("<tr><td rowspan=99>a", [["a"]]),
        (
            "<tr><td colspan=0>a<td colspan=-2>b<td title='colspan=3'>c",
            [["a", "b", "c"]],
        ),
        (
            "<TR><TH> a&nbsp;\n b </TH>stray<TD>&#160;</TD><TD>1 < 2",
            [["a b", None, "1 < 2"]],
        ),
        ("<td>a</tr><td>b<td>c", [["a", None], ["b", "c"]]),
        ("<tr><td>1<b>7</b><!-- <td>x -->.5<style>td{}</style>", [["17.5"]]),
        ("<tr><td>&amp;lt;td&gt;", [["&lt;td>"]]),
    ],
)
def test_parses_malformed_markup(body, grid):
    assert parse_grids(f"<table>{body}</table>") == [grid]


def test_parses_page_truncated_inside_tag():
    assert parse_grids('<table><tr><td>a<td class="x') == [[["a"]]]


@pytest.mark.parametrize("digits", [4, 12, 5000])
def test_table_size_is_computed_without_expanding_spans(digits):
    (table,) = parse_tables(
        f"<table><tr><td rowspan=2 colspan=1{'0' * digits}>x<td>y<tr><tr>"
    )
    assert table.size() == 3 * (10**digits + 1)
    assert list(table.lines()) == [[*"xxxy"], [*"xxx", None], [None] * 4]


@settings(database=None, deadline=None)
@given(PRINTABLE_GRIDS, st.sampled_from(["", "</td>", "</TD>\n"]))
def test_grid_round_trips_through_html(grid, closing_tag):
    rows = (
        "<tr>" + "".join(f"<td>{escape(cell)}{closing_tag}" for cell in row)
        for row in grid
    )
    expected = [[cell or None for cell in row] for row in grid]
    assert parse_grids(f"<table>{''.join(rows)}</table>") == [expected]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS.split("|")), max_size=40))
def test_arbitrary_markup_yields_rectangular_grids(fragments):
    for grid in parse_grids("".join(fragments)):
        assert len({len(row) for row in grid}) <= 1
