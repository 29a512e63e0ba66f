"""Test that streaming output is the same regardless of micro-batch boundaries and restarts."""

import random
import shutil
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import plain_ingestion as plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    data_files,
    make_html_page,
    append_input_file,
    make_page_row,
    price,
    read_input,
)
from tianguis.sources.store import page_quarantine_table, open_price_store
from tianguis.streaming import boards, boards_sql, store, store_sql


@pytest.fixture
def bumpy_run(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that streams a table through a job in three shuffled micro-batches.

    The query fails just before the second batch is committed to the checkpoint, then restarts.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    input_dir = tmp_path / "in"

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, process_then_fail)

    def run_with_restart(job, table):
        def run_job():
            return job(spark, str(input_dir), out_dir=str(tmp_path), files_per_batch=1)

        shutil.copytree(
            awkward_dir, input_dir, ignore=shutil.ignore_patterns(f"{table}.*")
        )
        rows = read_input(awkward_dir, table)
        random.Random(1).shuffle(rows)
        append_input_file(input_dir, table, rows[0::3])
        run_job()
        append_input_file(input_dir, table, rows[1::3])
        append_input_file(input_dir, table, rows[2::3])
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_job()
        return run_job()

    return run_with_restart


def reference_sheet_summaries(pages: list[dict]) -> list[tuple]:
    summaries = []
    for page in plain.get_latest_accepted_pages(pages):
        rows = plain.extract_page_rows(page)
        prices = [row["precio_kg"] for row in rows if row["precio_kg"] is not None]
        page_metadata = [
            page[name] for name in ("anio", "mes", "canal", "source_url", "page_id")
        ]
        summaries.append((*page_metadata, len(rows), fmean(prices) if prices else None))
    return summaries


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_latest_price", "price_scrapes"),
        ("stream_monthly_prices", "raw_prices"),
        ("stream_revision_alerts", "price_scrapes"),
        ("stream_channel_gap", "price_scrapes"),
        ("stream_scrape_health", "price_scrapes"),
    ],
)
def test_stream_output_matches_reference_after_restart(
    bumpy_run, awkward_dir, name, table
):
    result_df = bumpy_run(getattr(boards, name), table)
    assert_matches_sql(result_df, getattr(boards_sql, name.upper()), awkward_dir)


def test_partition_refresh_matches_reference_after_restart(bumpy_run, awkward_dir):
    summary_df = bumpy_run(store.stream_partition_refresh, "price_scrapes")
    assert_matches_sql(summary_df, store_sql.STREAM_PARTITION_REFRESH, awkward_dir)


def test_page_ingest_matches_reference_after_restart(
    spark, bumpy_run, awkward_dir, tmp_path
):
    pages = read_input(awkward_dir, "price_pages")
    assert_same_rows(
        bumpy_run(store.stream_page_ingest, "price_pages"),
        reference_sheet_summaries(pages),
    )
    stored_df = open_price_store(spark, str(tmp_path)).read()
    assert_same_rows(stored_df, [row.values() for row in plain.build_store_rows(pages)])
    rejected_ids = [
        [page["page_id"]]
        for page in pages
        if plain.validate_page(page["html"])[0] != "accepted"
    ]
    assert_same_rows(
        page_quarantine_table(spark, str(tmp_path)).read().select("page_id"),
        rejected_ids,
    )


def test_pages_ingested_in_one_batch(spark, medium_dir):
    expected = reference_sheet_summaries(read_input(medium_dir, "price_pages"))
    assert_same_rows(store.stream_page_ingest(spark, medium_dir), expected)


def test_alert_is_retracted_without_rewriting_other_partitions(spark, tmp_path):
    def ingest_and_get_alerts(*rows):
        append_input_file(tmp_path, "price_scrapes", list(rows))
        alerts_df = boards.stream_revision_alerts(
            spark, str(tmp_path), out_dir=str(tmp_path)
        )
        return [(row.precio_inicial, row.precio_actual) for row in alerts_df.collect()]

    def make_june_row(value, scrape_date):
        return price("Cima", "2025-06-02", value, scraped_at=at(scrape_date))

    may_row = price("Cima", "2025-05-02", 9.0)
    assert ingest_and_get_alerts(
        may_row, make_june_row(10.0, "2025-06-03"), make_june_row(12.0, "2025-06-05")
    ) == [(10.0, 12.0)]
    may_state_dir = tmp_path / "state/revision_alerts/anio=2025/mes_del_ano=05"
    files_before = data_files(may_state_dir)
    assert ingest_and_get_alerts(make_june_row(10.0, "2025-06-07")) == []
    assert files_before and data_files(may_state_dir) == files_before


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (boards.stream_latest_price, "price_scrapes"),
        (boards.stream_monthly_prices, "raw_prices"),
        (boards.stream_revision_alerts, "price_scrapes"),
        (boards.stream_channel_gap, "price_scrapes"),
        (store.stream_page_ingest, "price_pages"),
    ],
)
def test_small_batch_rewrites_few_files_in_its_month_partition(
    spark, tmp_path, job, table
):
    def make_input_row(city_idx: int, value: float, day: int) -> dict:
        city = f"Villa {city_idx}"
        scraped_at = at(f"2025-06-{day}")
        if table != "price_pages":
            return price(city, "2025-06-02", value, scraped_at=scraped_at)
        html = make_html_page(["Estado", "Ciudad", "2"], ["Llano", city, str(value)])
        return make_page_row(
            100 * day + city_idx, html, source_url=city, scraped_at=scraped_at
        )

    def ingest_and_list_files(*rows: dict) -> set:
        append_input_file(tmp_path / "in", table, list(rows))
        job(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
        return data_files(tmp_path / "out")

    append_input_file(tmp_path / "in", "city_catalog", [])
    files_before = ingest_and_list_files(
        *(make_input_row(city_idx, 10.0, 10) for city_idx in range(60))
    )
    assert (
        0
        < len(files_before - ingest_and_list_files(make_input_row(7, 11.0, 12)))
        <= len(files_before) / 4
    )
