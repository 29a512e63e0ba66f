"""Test that jobs processing re-scrapes are idempotent and rewrite only affected partitions."""

from collections import defaultdict
from datetime import date, datetime
from statistics import fmean

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    data_files,
    price,
    read_input,
    to_tuples,
    write_inputs,
)
from tianguis.plans import revisions, revisions_sql
from tianguis.sources.tables import PartitionedTable

# The price first changes in March 2021, so the inflation mart includes the series from March 2022.
ARCHIVE = [
    price("Cima", date(year, month, 1), 11.0 if (year, month) == (2021, 3) else 10.0)
    for year in range(2020, 2025)
    for month in (3, 9)
]
LATER_SCRAPE = {"scraped_at": at("2025-06-20")}


def write_scrape_inputs(
    tmp_path, subdir: str, *scrapes: dict, archive: list[dict] = ARCHIVE
) -> str:
    return write_inputs(
        tmp_path / subdir, raw_prices=archive, price_scrapes=list(scrapes)
    )


@pytest.mark.parametrize(
    ("name", "untouched"),
    [
        ("partition_replace", "store/anio=2023"),
        ("revision_history", "revision_history/anio=2023"),
        ("fact_upsert", "current_prices/anio=2023"),
        (
            "incremental_inflation_refresh",
            "incremental/inflation/canal=tortillerias/anio=2023",
        ),
    ],
)
def test_incremental_runs_need_no_archive_and_skip_unaffected_partitions(
    spark, tmp_path, name, untouched
):
    job = getattr(revisions, name)
    out_dir = str(tmp_path)
    scrapes = [
        price("Cima", "2024-03-01", 12.0, **LATER_SCRAPE),
        price("Cima", "2025-01-01", 13.0),
    ]
    job(spark, write_scrape_inputs(tmp_path, "first"), out_dir=out_dir)
    files_before = data_files(tmp_path / untouched)

    scrapes_only_dir = write_scrape_inputs(tmp_path, "second", *scrapes, archive=[])
    result_df = job(spark, scrapes_only_dir, out_dir=out_dir)
    full_input_dir = write_scrape_inputs(tmp_path, "all", *scrapes)
    assert_matches_sql(result_df, getattr(revisions_sql, name.upper()), full_input_dir)

    rows_before_rerun = to_tuples(result_df.drop("accion"))
    assert_same_rows(
        job(spark, scrapes_only_dir, out_dir=out_dir).drop("accion"), rows_before_rerun
    )
    assert files_before and data_files(tmp_path / untouched) == files_before


@pytest.mark.parametrize("revised", [10.0, None])
def test_reverting_the_only_price_change_empties_the_mart(spark, tmp_path, revised):
    refresh = revisions.incremental_inflation_refresh
    out_dir = str(tmp_path)
    assert (
        refresh(spark, write_scrape_inputs(tmp_path, "first"), out_dir=out_dir).count()
        == 6
    )
    scrape = price("Cima", "2021-03-01", revised, **LATER_SCRAPE)
    assert refresh(
        spark, write_scrape_inputs(tmp_path, "second", scrape), out_dir=out_dir
    ).isEmpty()


def test_duplicate_scrapes_do_not_add_a_version(spark, tmp_path):
    scrape = price("Cima", "2024-03-01", 12.0, **LATER_SCRAPE)
    out_dir = str(tmp_path)
    history_df = revisions.revision_history(
        spark, write_scrape_inputs(tmp_path, "once", scrape), out_dir=out_dir
    )
    versions = to_tuples(history_df)
    duplicates_dir = write_scrape_inputs(tmp_path, "twice", scrape, scrape)
    assert len(versions) == len(ARCHIVE) + 1
    assert_same_rows(
        revisions.revision_history(spark, duplicates_dir, out_dir=out_dir), versions
    )


@pytest.mark.parametrize(
    ("moment", "known"), [("2025-06-19 23:59", 10.0), ("2025-06-20", 12.0)]
)
def test_naive_as_of_timestamp_is_treated_as_utc(spark, tmp_path, moment, known):
    data_dir = write_scrape_inputs(
        tmp_path, "in", price("Cima", "2024-03-01", 12.0, **LATER_SCRAPE)
    )
    prices_df = revisions.prices_as_of(
        spark, data_dir, moment=datetime.fromisoformat(moment)
    )
    assert prices_df.filter("fecha = '2024-03-01'").first().precio_kg == known


def test_history_merges_out_of_order_scrapes_across_runs(spark, tmp_path):
    def ingest_scrape(value: float, scrape_date: str) -> list[tuple]:
        scrape = price("Cima", "2024-03-01", value, scraped_at=at(scrape_date))
        data_dir = write_scrape_inputs(tmp_path, scrape_date, scrape)
        history_df = revisions.revision_history(spark, data_dir, out_dir=str(tmp_path))
        versions_df = history_df.filter("fecha = '2024-03-01'")
        return sorted(
            to_tuples(versions_df.select("version", "precio_kg", "is_current"))
        )

    assert ingest_scrape(12.0, "2025-06-22") == [(1, 10.0, False), (2, 12.0, True)]
    assert ingest_scrape(11.0, "2025-06-20") == [
        (1, 10.0, False),
        (2, 11.0, False),
        (3, 12.0, True),
    ]


def reference_snapshot(archive: list[dict], scrapes: list[dict]) -> list[tuple]:
    """Build the expected SCD Type 2 history by scanning the full store after each daily run."""

    def group_by_partition(rows: list[dict]) -> dict[tuple, list[dict]]:
        partitions = defaultdict(list)
        for row in rows:
            partitions[row["anio"], row["mes"], row["canal"]].append(row)
        return partitions

    store = group_by_partition(archive)
    versions = defaultdict(list)
    for run_date in [None, *sorted({row["scraped_at"].date() for row in scrapes})]:
        batch = [row for row in scrapes if row["scraped_at"].date() == run_date]
        for partition, rows in group_by_partition(batch).items():
            latest_scraped_at = max(row["scraped_at"] for row in rows)
            store[partition] = [
                row for row in rows if row["scraped_at"] == latest_scraped_at
            ]
        prices = defaultdict(list)
        for row in (row for rows in store.values() for row in rows):
            if 1 <= (row["precio_kg"] or 0) <= 100:
                city_key = (
                    row[name].replace("\xa0", " ").strip(" ")
                    for name in ("estado", "ciudad")
                )
                prices[*city_key, row["fecha"].date(), row["canal"]].append(
                    row["precio_kg"]
                )
        for key in {*prices, *versions}:
            history, mean = versions[key], fmean(prices[key]) if key in prices else None
            if (
                history
                and not history[-1][4]
                and (mean is None or abs(mean - history[-1][1]) > 1e-9)
            ):
                history[-1][3:] = run_date, "withdrawn" if mean is None else "revised"
            if mean is not None and (not history or history[-1][4]):
                history.append([len(history) + 1, mean, run_date, None, None])
    return [
        (*key, *version) for key, history in versions.items() for version in history
    ]


def test_snapshot_matches_full_scan_reference(spark, awkward_dir):
    tables = [read_input(awkward_dir, name) for name in ("raw_prices", "price_scrapes")]
    assert_same_rows(
        revisions.store_snapshot_runs(spark, awkward_dir), reference_snapshot(*tables)
    )


def test_snapshot_recovers_from_failure_and_is_idempotent(spark, tmp_path, monkeypatch):
    def run_snapshot(day: int, value: float | None) -> list[tuple]:
        scrape = price("Cima", "2024-03-01", value, scraped_at=at(f"2025-06-{day}"))
        data_dir = write_scrape_inputs(
            tmp_path, str(day), scrape, archive=ARCHIVE * (day == 20)
        )
        versions_df = revisions.store_snapshot_runs(
            spark, data_dir, out_dir=str(tmp_path)
        )
        return sorted(
            row[4:] for row in to_tuples(versions_df.filter("fecha = '2024-03-01'"))
        )

    def raise_interrupted(*_):
        raise InterruptedError

    run_snapshot(20, None)
    files_before = data_files(tmp_path / "snapshot/anio=2023")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_apply", raise_interrupted)
        run_snapshot(21, 11.0)
    expected = [
        (1, 10.0, None, date(2025, 6, 20), "withdrawn"),
        (2, 11.0, date(2025, 6, 21), None, None),
    ]
    assert run_snapshot(21, 11.0) == run_snapshot(20, None) == expected
    assert files_before and data_files(tmp_path / "snapshot/anio=2023") == files_before
