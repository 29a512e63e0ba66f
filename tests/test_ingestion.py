"""Test page ingestion against a plain Python reference implementation, using synthetic pages."""

from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest

from tests import plain_ingestion as plain
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    make_html_page,
    append_input_file,
    make_page_row,
    price,
    read_input,
    to_tuples,
    write_inputs,
)
from tianguis.domain import CHANNELS
from tianguis.operators import html_tables
from tianguis.plans import grids, ingestion
from tianguis.sources.store import page_quarantine_table, open_price_store

HEADER = ["Estado", "Ciudad", "2"]


def report_of(row: dict) -> tuple:
    return row["anio"], row["mes"], row["canal"]


def values(rows: list[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def test_table_rows(spark, data_dir):
    expected = [
        (page["page_id"], table_idx, row_idx, cells)
        for page in read_input(data_dir, "price_pages")
        for table_idx, table in enumerate(plain.parse_html_tables(page["html"]))
        for row_idx, cells in enumerate(table)
    ]
    assert_same_rows(ingestion.html_table_rows(spark, data_dir), expected)


def test_quarantine_validates_every_page_and_stores_rejected_pages(
    spark, data_dir, tmp_path
):
    statuses, rejected = [], []
    for page in read_input(data_dir, "price_pages"):
        html = page["html"]
        validation = plain.validate_page(page["html"])
        n_bytes = None if html is None else len(html.encode())
        statuses.append((page["page_id"], *report_of(page), n_bytes, *validation))
        if validation[0] != "accepted":
            rejected.append((page["page_id"], html, validation[0]))

    assert_same_rows(
        ingestion.page_quarantine(spark, data_dir, out_dir=str(tmp_path)), statuses
    )
    quarantine_df = page_quarantine_table(spark, str(tmp_path)).read()
    assert_same_rows(quarantine_df.select("page_id", "html", "reason"), rejected)


def test_backfill(spark, data_dir):
    pages = read_input(data_dir, "price_pages")
    selected_pages = [
        p for p in pages if 2019 <= p["anio"] <= 2025 and p["canal"] in CHANNELS
    ]
    assert_same_rows(
        ingestion.ingest_backfill(spark, data_dir),
        values(plain.build_store_rows(selected_pages)),
    )


def test_latest_month(spark, data_dir):
    pages = read_input(data_dir, "price_pages")
    year, month, _ = max(map(report_of, pages))
    selected_pages = [
        p for p in pages if report_of(p) in [(year, month, c) for c in CHANNELS]
    ]
    written_df = ingestion.ingest_latest_month(spark, data_dir)
    assert_same_rows(written_df, values(plain.build_store_rows(selected_pages)))


def test_single_partition(spark, data_dir):
    target_partition = (2025, 6, "tortillerias")
    pages = [
        p
        for p in read_input(data_dir, "price_pages")
        if report_of(p) == target_partition
    ]
    other_rows = [
        row
        for row in read_input(data_dir, "raw_prices")
        if report_of(row) != target_partition
    ]
    prices_by_partition = defaultdict(list)
    for row in other_rows + plain.build_store_rows(pages):
        prices_by_partition[report_of(row)].append(row["precio_kg"])
    expected = [
        (*partition, len(prices), fmean(p for p in prices if p is not None))
        for partition, prices in prices_by_partition.items()
    ]
    assert_same_rows(ingestion.ingest_single_partition(spark, data_dir), expected)


@pytest.mark.parametrize(
    "wrong", [{"month": None}, {"month": 13}, {"channel": "mercados"}]
)
def test_single_partition_rejects_invalid_partition_values(spark, small_dir, wrong):
    with pytest.raises(ValueError):
        ingestion.ingest_single_partition(spark, small_dir, **wrong)


def test_latest_month_overwrites_only_partitions_with_an_accepted_page(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        raw_prices=[
            price("Vieja", "2025-05-02", 10.0),
            price("Vieja", "2025-06-02", 11.0),
            price("Vieja", "2025-06-02", 12.0, canal="autoservicios"),
        ],
        price_pages=[
            make_page_row(1, make_html_page(HEADER, ["Llano", "Nueva", "20"])),
            make_page_row(2, "Sin datos", scraped_at=at("2025-06-30")),
            make_page_row(3, None, canal="autoservicios"),
        ],
    )
    out_dir = str(tmp_path)
    year_dir = tmp_path / "store/anio=2025"
    untouched_dirs = [
        year_dir / "mes=05/canal=tortillerias",
        year_dir / "mes=06/canal=autoservicios",
    ]

    ingestion.ingest_latest_month(spark, data_dir, out_dir=out_dir)
    files_before = list(map(data_files, untouched_dirs))
    written_df = ingestion.ingest_latest_month(spark, data_dir, out_dir=out_dir)

    assert all(files_before) and files_before == list(map(data_files, untouched_dirs))
    assert to_tuples(written_df.select("ciudad", "fecha")) == [
        ("Nueva", date(2025, 6, 2))
    ]
    assert_same_rows(
        open_price_store(spark, out_dir).read().select("precio_kg"),
        [[10.0], [12.0], [20.0]],
    )
    quarantine_df = (
        page_quarantine_table(spark, out_dir).read().select("page_id", "reason")
    )
    assert_same_rows(quarantine_df, [(2, "too_small"), (3, "no_body")])


def test_accepted_page_without_cities_clears_its_partition(spark, tmp_path):
    archive = [price("Vieja", "2025-05-02", 10.0), price("Vieja", "2025-06-02", 11.0)]
    data_dir = write_inputs(
        tmp_path,
        raw_prices=archive,
        price_pages=[make_page_row(1, make_html_page(HEADER))],
    )
    summary_df = ingestion.ingest_single_partition(spark, data_dir)
    assert to_tuples(summary_df) == [(2025, 5, "tortillerias", 1, 10.0)]


def test_wide_colspans_are_fully_expanded_alongside_a_small_table(spark, tmp_path):
    large_table_html = "<table><tr>" + "<td colspan=1000>" * 60 + "<tr>" * 999
    pages = [
        make_page_row(1, "<table><tr><td colspan=1500>x<td>y"),
        make_page_row(2, f"<table><tr><td>small</table>{large_table_html}"),
        make_page_row(
            3, f"<table><tr><td colspan={10**12}>x</table><table><tr><td>small"
        ),
    ]
    rows_df = ingestion.html_table_rows(
        spark, write_inputs(tmp_path, price_pages=pages)
    )
    shapes_df = rows_df.selectExpr(
        "page_id", "array_size(cells)", "get(cells, 0)", "get(cells, 1500)"
    )
    assert_same_rows(
        shapes_df.toDF(*"abcd").groupBy(*"abcd").count(),
        [
            (1, 1501, "x", "y", 1),
            *((page_id, 1, "small", None, 1) for page_id in (2, 3)),
            (2, 60_000, None, None, 1000),
            (3, None, None, None, 1),
        ],
    )


def test_page_with_huge_colspans_is_validated_and_ingested(spark, tmp_path):
    n = 10**15
    huge_colspan_html = f"""{" " * 1000}<table><tr><td>Estado<td>Ciudad</table>
        <table><tr><td colspan={9 * n}>Precios<tr><td>Estado<td>Ciudad<td colspan={4 * n}>2<td>4
        <tr><td>Llano<td>Cima<td colspan={3 * n}>10<td colspan={n}>30<td>12"""
    no_header_html = "<table><tr>" + "<td colspan=1000>" * 1000 + "<tr>" * 1000
    data_dir = write_inputs(
        tmp_path,
        price_pages=[
            make_page_row(1, huge_colspan_html),
            make_page_row(2, no_header_html),
        ],
    )
    validation_results = [
        row[-3:] for row in ingestion.page_quarantine(spark, data_dir).collect()
    ]
    assert_same_rows(validation_results, [("accepted", 1, 1), ("no_header", 0, None)])
    stored_df = ingestion.ingest_backfill(spark, data_dir).select("fecha", "precio_kg")
    assert_same_rows(stored_df, [(date(2025, 6, 2), 15.0), (date(2025, 6, 4), 12.0)])


def test_splitting_a_grid_across_batches_does_not_change_the_store(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(html_tables, "BATCH_BYTES", 200)
    pages = read_input(awkward_dir, "price_pages")
    selected_pages = [
        p for p in pages if 2019 <= p["anio"] <= 2025 and p["canal"] in CHANNELS
    ]
    stored_df = ingestion.ingest_backfill(spark, awkward_dir)
    assert_same_rows(stored_df, values(plain.build_store_rows(selected_pages)))
    assert ingestion.page_quarantine(spark, awkward_dir).count() == len(pages)


@pytest.mark.parametrize("n_files", [31, 32])
def test_unsorted_archive_is_written_as_one_file_per_partition(
    spark, tmp_path, n_files
):
    for file_idx in range(n_files):
        rows = [
            price(f"Villa {file_idx}", date(2024, month, 1), 9.0)
            for month in range(1, 7)
        ]
        append_input_file(tmp_path, "raw_prices", rows)
    append_input_file(tmp_path, "price_pages", [])
    ingestion.ingest_latest_month(spark, str(tmp_path), out_dir=str(tmp_path))
    assert len(data_files(tmp_path / "store")) == 6


def test_scan_reflects_a_changed_archive(spark, tmp_path):
    def run_scan(city: str, *days: str) -> list[tuple]:
        data_dir = write_inputs(
            tmp_path / city, raw_prices=[price(city, d, 9.0) for d in days]
        )
        stored_df = ingestion.raw_store_scan(spark, data_dir, out_dir=str(tmp_path))
        return sorted(to_tuples(stored_df.select("ciudad", "mes")))

    assert run_scan("Vieja", "2024-01-05", "2024-02-05") == [("Vieja", 1), ("Vieja", 2)]
    assert run_scan("Nueva", "2024-02-05", "2024-03-05") == [("Nueva", 2), ("Nueva", 3)]


@pytest.mark.parametrize(
    ("strict", "cities"), [(False, ["Cima"]), (True, ["Cima", "Sierra"])]
)
def test_city_named_after_its_state_in_a_block_without_a_state_total(
    spark, tmp_path, strict, cities
):
    grid = [HEADER, ["Sierra", "Sierra", "11"], [None, "Cima", "12"]]
    table_metadata = {
        "grid_id": 1,
        "table_idx": 0,
        "anio": 2024,
        "mes": 2,
        "canal": "todos",
    }
    rows = [
        table_metadata | {"row_idx": index, "cells": cells}
        for index, cells in enumerate(grid)
    ]
    data_dir = write_inputs(tmp_path, grid_rows=rows)
    prices_df = grids.grid_to_long(spark, data_dir, closing_totals_only=strict)
    assert sorted(row.ciudad for row in prices_df.collect()) == cities
