"""Tests that jobs bound the rows per task, regardless of compression ratio, and limit shuffles."""

from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests import support
from tests.support import (
    assert_matches_sql,
    data_files,
    make_catalog_row,
    append_input_file,
    sum_plan_metric,
    price,
    read_reference_sql,
)
from tianguis.domain import CHANNELS
from tianguis.jobs import JOBS
from tianguis.models import pages, staging
from tianguis.operators import joins
from tianguis.sources import sizing
from tianguis.sources.inputs import CITY_CATALOG, RAW_PRICES
from tianguis.sources.tables import PartitionedTable

ROWS_PER_TASK = 300
# Allow for skew from hash partitioning and unsplittable row groups.
MAX_ALLOWED_ROWS = 2 * ROWS_PER_TASK
CITIES = [f"Cima {number}" for number in range(200)]
DAYS = [date(2025, month, day) for month in (3, 4, 5) for day in range(11, 17)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def prices_dir(tmp_path_factory) -> str:
    """Write six reports of 1,200 rows each, with one file per day and channel."""
    data_dir = tmp_path_factory.mktemp("prices")
    for day in DAYS:
        for channel in CHANNELS:
            rows = [price(city, day, 10.0 + day.day, canal=channel) for city in CITIES]
            append_input_file(data_dir, "raw_prices", rows)
    scrape = price("Cima 0", DAYS[0], 9.0, scraped_at=support.at("2025-06-20"))
    append_input_file(data_dir, "price_scrapes", [scrape])
    append_input_file(data_dir, "price_pages", [])
    append_input_file(
        data_dir,
        "city_catalog",
        [make_catalog_row(city, estado_canonical=None) for city in CITIES[2:]],
    )
    edits = ["Llano,Cima 1,,Cima 1,01,02,Sur,,", "Llano,Cima 2,,Cima 2,01,03,Norte,,"]
    append_input_file(
        data_dir,
        "catalog_lines",
        [{"line_id": i, "line": line} for i, line in enumerate(edits)],
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory) -> str:
    """Write five years of one price per city and month, so partial aggregation merges no rows."""
    data_dir = tmp_path_factory.mktemp("sparse")
    for i in range(60):
        day = date(2020 + i // 12, 1 + i % 12, 14 + i % 2)
        append_input_file(
            data_dir, "raw_prices", [price(city, day, 10.0 + i // 3) for city in CITIES]
        )
    append_input_file(data_dir, "price_scrapes", [])
    return str(data_dir)


@pytest.fixture(scope="module")
def pages_dir(tmp_path_factory) -> str:
    """Write one report with a sheet of 20 prices for each city."""
    header = ["Estado", "Ciudad", *map(str, range(1, 21))]
    sheets = [
        support.make_page_row(
            i,
            support.make_html_page(header, ["Llano", city, *["20"] * 20]),
            source_url=city,
        )
        for i, city in enumerate(CITIES)
    ]
    return support.write_inputs(tmp_path_factory.mktemp("pages"), price_pages=sheets)


@pytest.fixture
def reshaped(monkeypatch) -> list[int]:
    """Record the row count of the largest output partition of each ``pages.daily_prices`` call."""
    max_row_counts = []
    original_daily_prices = pages.daily_prices

    def spy_daily_prices(accepted):
        daily_df = original_daily_prices(accepted)
        max_row_counts.append(get_max_partition_rows(daily_df))
        return daily_df

    monkeypatch.setattr(pages, "daily_prices", spy_daily_prices)
    return max_row_counts


@pytest.fixture
def run(spark, prices_dir):
    """Return a function that runs a job and checks the result against its reference SQL."""

    def run_and_verify(name: str, **options):
        result_df = JOBS[name](spark, prices_dir, **options)
        assert_matches_sql(result_df, read_reference_sql(name), prices_dir)
        return result_df

    return run_and_verify


def get_max_file_rows(table_dir) -> int:
    return max(pq.read_metadata(path).num_rows for path in data_files(table_dir))


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def measure_max_task_rows(spark, job_name: str, data_dir: str) -> float:
    """Run a job and return the maximum rows read by a task in any sort or aggregation stage."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        JOBS[job_name](spark, data_dir).collect()
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    summaries = (
        sc._jsc.sc().statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in stage_ids
    )
    return max(
        metrics.inputMetrics().recordsRead().head()
        + metrics.shuffleReadMetrics().readRecords().head()
        for metrics in (summary.get() for summary in summaries if summary.isDefined())
        if metrics.peakExecutionMemory().head() > 0
    )


def test_rollout_bounds_task_size_and_compares_without_shuffling_fact(run, tmp_path):
    months_df = run("catalog_rollout", out_dir=str(tmp_path))
    fact_dir = tmp_path / "latest/fact_prices_daily"
    assert get_max_file_rows(fact_dir) <= MAX_ALLOWED_ROWS
    assert (
        pq.read_metadata(min(data_files(fact_dir))).row_group(0).column(0).compression
        == "ZSTD"
    )
    assert sum_plan_metric(months_df, "Exchange", "shuffleRecordsWritten") < len(CITIES)


def test_upsert_write_bounds_task_size(run, tmp_path):
    run("fact_upsert", out_dir=str(tmp_path))
    assert (
        get_max_file_rows(tmp_path / "current_prices/anio=2025/mes_del_ano=04")
        <= MAX_ALLOWED_ROWS
    )


def test_repartition_sorts_before_single_shuffle_reused_by_group_by(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "nullif(int(id % 3), 0) AS mes", "id % 500 AS key"
    )
    table = PartitionedTable(spark, str(tmp_path), df.schema, ["mes"])
    counts_df = (
        table.deal(df, ["key"])
        .groupBy("mes", "key", sizing.TASK)
        .count()
        .drop(sizing.TASK)
    )
    plan = support.get_physical_plan(counts_df)
    assert plan.count(") Exchange") == 1 and plan.index(") Sort") < plan.index(
        ") Exchange"
    )
    support.assert_same_rows(counts_df, df.groupBy("mes", "key").count())


def test_store_and_initial_snapshot_writes_bound_task_size(spark, prices_dir, tmp_path):
    job = JOBS["store_snapshot_runs"]
    versions_df = job(spark, prices_dir, until=DAYS[-1], out_dir=str(tmp_path))
    assert versions_df.count() == len(CITIES) * len(DAYS) * len(CHANNELS)
    assert (
        max(get_max_file_rows(tmp_path / table) for table in ("store", "snapshot"))
        <= MAX_ALLOWED_ROWS
    )


def test_refresh_bounds_task_size_when_building_fact_from_store(
    spark, prices_dir, tmp_path
):
    gaps_df = JOBS["scheduled_refresh"](spark, prices_dir, out_dir=str(tmp_path))
    assert_matches_sql(gaps_df, read_reference_sql("mart_channel_gap"), prices_dir)
    assert get_max_file_rows(tmp_path / "latest/fact_prices_daily") <= 3 * ROWS_PER_TASK


def test_prices_as_of_bounds_task_size(run):
    assert get_max_partition_rows(run("prices_as_of")) <= MAX_ALLOWED_ROWS


def test_fact_sort_bounds_task_size_and_preserves_session_config(spark, run, tmp_path):
    original_conf = spark.conf.getAll
    fact_df = run("fact_prices_daily", out_dir=str(tmp_path))
    assert (
        get_max_file_rows(tmp_path / "warehouse/fact_prices_daily") <= MAX_ALLOWED_ROWS
    )
    assert fact_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_catalog_join_without_broadcast_bounds_task_size(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run("warehouse_build", out_dir=str(tmp_path))
    fact_dir = tmp_path / "warehouse/fact_prices_daily"
    assert get_max_file_rows(fact_dir) <= MAX_ALLOWED_ROWS
    assert pq.read_table(fact_dir)["region"].null_count == 2 * len(DAYS) * len(CHANNELS)


def test_streaming_page_unpivot_bounds_task_size(spark, pages_dir, reshaped):
    sheets_df = JOBS["stream_page_ingest"](spark, pages_dir)
    assert [sheet.n_rows for sheet in sheets_df.collect()] == [20] * len(CITIES)
    assert max(reshaped) <= MAX_ALLOWED_ROWS


def test_price_spells_bounds_task_size(run):
    # The price changes every day, so each daily row is its own spell.
    assert get_max_partition_rows(run("price_spells")) <= MAX_ALLOWED_ROWS


def test_quarantine_ranking_bounds_task_size(spark, prices_dir):
    raw_df, catalog_df = (
        table.read(spark, prices_dir) for table in (RAW_PRICES, CITY_CATALOG)
    )
    flagged_df = staging.with_quarantine_reason(raw_df, catalog_df)
    assert (
        get_max_partition_rows(flagged_df.filter("reason IS NULL")) <= MAX_ALLOWED_ROWS
    )


def test_backfill_page_unpivot_bounds_task_size(spark, pages_dir, reshaped):
    assert JOBS["ingest_backfill"](spark, pages_dir).count() == 20 * len(CITIES)
    assert max(reshaped) <= MAX_ALLOWED_ROWS


def test_revision_history_write_bounds_task_size(run, tmp_path):
    run("revision_history", out_dir=str(tmp_path))
    assert get_max_file_rows(tmp_path / "revision_history") <= MAX_ALLOWED_ROWS


def test_deduplication_bounds_task_size(run):
    assert get_max_partition_rows(run("duplicate_collapse")) <= MAX_ALLOWED_ROWS


def test_imputation_bounds_task_size(spark, prices_dir):
    imputed_df = JOBS["missing_price_imputation"](spark, prices_dir)
    # One of the six days in each month is masked and imputed.
    assert 6 * get_max_partition_rows(imputed_df) <= MAX_ALLOWED_ROWS


@pytest.mark.parametrize("name", ["price_spells", "daily_price_fill", "prices_as_of"])
def test_monthly_packing_and_merging_bound_task_size(spark, sparse_dir, name):
    original_conf = spark.conf.getAll
    assert measure_max_task_rows(spark, name, sparse_dir) <= 3 * ROWS_PER_TASK
    result_df = JOBS[name](spark, sparse_dir)
    assert_matches_sql(result_df, read_reference_sql(name), sparse_dir)
    assert result_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_backfill_store_write_bounds_task_size(spark, pages_dir, tmp_path):
    stored_df = JOBS["ingest_backfill"](spark, pages_dir, out_dir=str(tmp_path))
    expected = [
        (city, date(2025, 6, day), 20.0) for city in CITIES for day in range(1, 21)
    ]
    support.assert_same_rows(stored_df.select("ciudad", "fecha", "precio_kg"), expected)
    assert get_max_file_rows(tmp_path / "store") <= MAX_ALLOWED_ROWS


def test_parsing_pages_from_single_file_bounds_task_size(spark, pages_dir):
    assert get_max_partition_rows(JOBS["page_quarantine"](spark, pages_dir)) <= 10


def test_backfill_of_edge_case_pages_is_independent_of_task_size(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10**9)
    expected_df = JOBS["ingest_backfill"](spark, awkward_dir)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(sizing, "scan_tasks_for", lambda *_: num_tasks)
    support.assert_same_rows(JOBS["ingest_backfill"](spark, awkward_dir), expected_df)


def test_imputation_input_scan_bounds_task_size(spark, sparse_dir, monkeypatch):
    job_name = "missing_price_imputation"
    assert measure_max_task_rows(spark, job_name, sparse_dir) <= 3 * ROWS_PER_TASK
    imputed_df = JOBS[job_name](spark, sparse_dir)
    # Every other month has its price on the masked day.
    assert imputed_df.count() == 30 * len(CITIES)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10**9)
    support.assert_same_rows(imputed_df, JOBS[job_name](spark, sparse_dir))


def test_large_micro_batch_write_bounds_task_size(
    spark, pages_dir, tmp_path, monkeypatch
):
    # The batch must require more tasks than there are cores.
    num_cores = max(8, spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000 // num_cores)
    sheets_df = JOBS["stream_page_ingest"](
        spark, pages_dir, out_dir=str(tmp_path), buckets=1
    )
    assert [sheet.n_rows for sheet in sheets_df.collect()] == [20] * len(CITIES)
    assert get_max_file_rows(tmp_path / "store") <= MAX_ALLOWED_ROWS


def test_archive_write_bounds_task_size(run, tmp_path):
    run("raw_store_scan", out_dir=str(tmp_path))
    row_counts = [
        pq.read_metadata(path).num_rows for path in data_files(tmp_path / "archive")
    ]
    assert (
        sum(row_counts) == len(CITIES) * len(DAYS) * len(CHANNELS)
        and max(row_counts) <= MAX_ALLOWED_ROWS
    )
