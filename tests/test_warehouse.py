"""Tests for the warehouse build, the quality gate and release publishing."""

from datetime import date, datetime, time

import duckdb
import pytest

from tests import plain_ingestion as plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    make_catalog_row,
    make_html_page,
    sum_plan_metric,
    make_page_row,
    price,
    read_input,
    to_tuples,
    run_sql,
    write_inputs,
)
from tianguis.domain import CHANNELS
from tianguis.jobs import JOBS
from tianguis.plans import (
    catalog_sql,
    dashboard,
    dashboard_sql,
    reports,
    reports_sql,
    warehouse,
    warehouse_sql,
)
from tianguis.sources.releases import DATASETS, get_latest_release

CLEAN_PRICES = [
    price("Cima", date(year, month, 1), year - 2010 + month / 20, canal=channel)
    for year in (2023, 2024)
    for month in range(1, 13)
    for channel in CHANNELS
]
REPORT_JOBS = [name for name, job in JOBS.items() if job.__module__ == reports.__name__]


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory) -> str:
    out_dir = str(tmp_path_factory.mktemp("published"))
    warehouse.publish_release(spark, awkward_dir, out_dir=out_dir)
    return out_dir


@pytest.fixture
def clean_dir(tmp_path) -> str:
    return write_inputs(
        tmp_path / "clean",
        raw_prices=CLEAN_PRICES,
        city_catalog=[make_catalog_row("Cima")],
    )


@pytest.mark.parametrize("name", DATASETS)
def test_release_dataset_matches_reference_sql(spark, awkward_dir, published, name):
    dataset_df = get_latest_release(spark, published).read(name)
    assert_matches_sql(dataset_df, getattr(warehouse_sql, name.upper()), awkward_dir)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_from_release_matches_report_from_raw_prices(
    spark, awkward_dir, published, name
):
    report_df = JOBS[name](spark, published)
    assert_matches_sql(report_df, getattr(reports_sql, name.upper()), awkward_dir)


def test_dashboard_export_writes_every_figure(spark, awkward_dir, published, tmp_path):
    dashboard.dashboard_export(spark, published, out_dir=str(tmp_path))
    release_dir = get_latest_release(spark, f"{tmp_path}/dashboard").folder
    for name, sql in dashboard_sql.FIGURES.items():
        assert_matches_sql(
            spark.read.parquet(f"{release_dir}/{name}"), sql, awkward_dir
        )


@pytest.mark.parametrize(("city", "n_ranked"), [("Cima", 0), ("Nueva", 1)])
def test_latest_month_is_computed_over_entire_mart(spark, tmp_path, city, n_ranked):
    later_price = price(city, "2025-01-01", 9.0, canal="autoservicios")
    data_dir = write_inputs(
        tmp_path,
        raw_prices=[*CLEAN_PRICES, later_price],
        city_catalog=[make_catalog_row("Cima")],
    )
    assert reports.current_ranking(spark, data_dir).count() == n_ranked
    assert_matches_sql(
        reports.current_gap(spark, data_dir), reports_sql.CURRENT_GAP, data_dir
    )


def test_string_parameters_are_safe_from_sql_injection(spark, awkward_dir):
    name = 'O\'Brien, "el Alto" 100%'
    names = [name, "' OR 1=1 --", "valdorrín"]
    result_df = reports.compare_cities(
        spark, awkward_dir, names=names, channel="autoservicios"
    )
    assert {row.ciudad_canonical for row in result_df.collect()} == {name}
    assert reports.city_price_history(spark, awkward_dir, name="%").isEmpty()


def test_quality_gate_publishes_clean_data_then_blocks_unmatched_city(
    spark, clean_dir, tmp_path
):
    out_dir = str(tmp_path)
    statuses_df = warehouse.quality_gate(spark, clean_dir, out_dir=out_dir)
    assert {(row.status, row.n_failed) for row in statuses_df.collect()} == {
        ("passed", 0)
    }
    release = get_latest_release(spark, out_dir)
    fact_dir = tmp_path / "warehouse/fact_prices_daily"
    assert release.read("fact_prices_daily").count() == len(CLEAN_PRICES)
    original_files = data_files(fact_dir)

    prices = [*CLEAN_PRICES, price("Nueva", "2024-01-01", 9.0)]
    dirty_dir = write_inputs(
        tmp_path / "dirty", raw_prices=prices, city_catalog=[make_catalog_row("Cima")]
    )
    statuses_df = warehouse.quality_gate(spark, dirty_dir, out_dir=out_dir)

    assert_same_rows(
        statuses_df.filter("status != 'skipped'"),
        [
            ("city_catalog", "passed", 0),
            ("staging_prices", "passed", 0),
            ("dim_city", "failed", 2),
        ],
    )
    assert data_files(fact_dir) == original_files
    assert get_latest_release(spark, out_dir) == release
    runs_df = spark.read.parquet(f"{out_dir}/runs").orderBy("finished_at")
    assert [run.successful for run in runs_df.collect()] == [True, False]


def test_rebuild_overwrites_tables(spark, awkward_dir, clean_dir, tmp_path):
    warehouse.warehouse_build(spark, awkward_dir, out_dir=str(tmp_path))
    table_sizes_df = warehouse.warehouse_build(spark, clean_dir, out_dir=str(tmp_path))
    assert_matches_sql(table_sizes_df, warehouse_sql.WAREHOUSE_BUILD, clean_dir)
    results_df = spark.read.parquet(f"{tmp_path}/warehouse/quality_results")
    assert [result.passed for result in results_df.collect()] == [True] * 38


def test_fact_has_referential_integrity_with_city_dimension(
    spark, awkward_dir, tmp_path
):
    fact_df = warehouse.fact_prices_daily(spark, awkward_dir, out_dir=str(tmp_path))
    dim_city_df = spark.read.parquet(f"{tmp_path}/warehouse/dim_city")
    assert fact_df.join(dim_city_df, "city_id", "anti").isEmpty()


def test_release_from_pages_matches_build_from_clean_rows(spark, medium_dir, tmp_path):
    pages = read_input(medium_dir, "price_pages")
    store_rows = plain.build_store_rows(
        [p for p in pages if p["anio"] >= 2019 and p["canal"] in CHANNELS]
    )
    in_range_rows = [row for row in store_rows if 1 <= (row["precio_kg"] or 0) <= 100]
    merged_catalog = run_sql(catalog_sql.CATALOG_MERGE, medium_dir).to_pylist()
    catalog_keys = {(row["estado_raw"], row["ciudad_raw"]) for row in merged_catalog}
    latest_by_key = {
        (row["estado"], row["ciudad"], row["fecha"], row["canal"]): row
        for row in sorted(
            in_range_rows, key=lambda row: (row["scraped_at"], row["precio_kg"])
        )
        if (row["estado"], row["ciudad"]) in catalog_keys
    }
    clean_rows = [
        row | {"fecha": datetime.combine(row["fecha"], time())}
        for row in latest_by_key.values()
    ]
    clean_dir = write_inputs(
        tmp_path / "clean", raw_prices=clean_rows, city_catalog=merged_catalog
    )

    mart_df = warehouse.backfill_to_release(spark, medium_dir, out_dir=str(tmp_path))
    sql = f"SELECT {', '.join(mart_df.columns)} FROM ({warehouse_sql.MART_PRICE_INFLATION})"
    assert_matches_sql(mart_df, sql, clean_dir)
    assert not mart_df.isEmpty() and all(
        "/latest/" in path for path in mart_df.inputFiles()
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/held_prices")
    assert quarantined_df.count() == len(in_range_rows) - len(clean_rows)


def test_failed_quality_check_blocks_backfill_release(spark, clean_dir, tmp_path):
    warehouse.publish_release(spark, clean_dir, out_dir=str(tmp_path))
    original_files = data_files(tmp_path / "latest")
    data_dir = write_inputs(
        tmp_path / "in", city_catalog=[make_catalog_row("Cima", region="Luna")]
    )
    assert warehouse.backfill_to_release(
        spark, data_dir, out_dir=str(tmp_path)
    ).isEmpty()
    assert original_files and data_files(tmp_path / "latest") == original_files


def test_catalog_rollout_is_idempotent(spark, tmp_path):
    edit = {"line_id": 1, "line": "Llano,Cima,Llano,Cima,01,0Cima,Norte,1000,true"}
    data_dir = write_inputs(
        tmp_path / "in",
        raw_prices=CLEAN_PRICES,
        city_catalog=[make_catalog_row("Cima")],
        catalog_lines=[edit],
    )
    first_run_rows = to_tuples(
        warehouse.catalog_rollout(spark, data_dir, out_dir=str(tmp_path))
    )
    assert {row[2:7] for row in first_run_rows} == {(1, 1, 0, 1, None)}
    original_files = data_files(tmp_path / "latest") | data_files(tmp_path / "catalog")
    assert_same_rows(
        warehouse.catalog_rollout(spark, data_dir, out_dir=str(tmp_path)),
        first_run_rows,
    )
    assert original_files and all(path.exists() for path in original_files)


def test_single_city_lookup_skips_most_fact_rows(spark, large_dir, tmp_path):
    fact_df = warehouse.fact_prices_daily(spark, large_dir, out_dir=str(tmp_path))
    city_df = fact_df.filter("ciudad_canonical = 'Mézcora'")
    assert 0 < sum_plan_metric(city_df, "Scan", "numOutputRows") < fact_df.count() / 5
