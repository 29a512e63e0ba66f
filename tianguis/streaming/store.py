"""Streaming jobs that incrementally update the price store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from tianguis.domain import REPORT_KEY, SHEET_KEY
from tianguis.functions.prices import is_plausible_price
from tianguis.models import pages, revisions
from tianguis.plans.standing import open_current_store
from tianguis.session import run_concurrently
from tianguis.sources.inputs import PRICE_PAGES, PRICE_SCRAPES
from tianguis.sources.scratch import checkpoint_rows, resolve_output_root
from tianguis.sources.sizing import get_sized_session
from tianguis.sources.store import STORE_SCHEMA, open_price_store, quarantine_pages
from tianguis.sources.tables import PartitionedTable
from tianguis.streaming.runner import (
    BUCKETS,
    MAX_FILES_PER_BATCH,
    process_available_batches,
)

SHEETS_SCHEMA = "page_id bigint, anio int, mes int, canal string, source_url string, scraped_at timestamp"


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Ingest pages as they arrive, keeping the latest valid version of each sheet in the store.

    Only files that contain a replaced sheet are rewritten.
    Returns the current page ID, row count and mean price for each sheet.
    """
    root = resolve_output_root(spark, out_dir)
    sheets_table = PartitionedTable(spark, f"{root}/sheets", SHEETS_SCHEMA, REPORT_KEY)
    store = open_price_store(spark, root)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        inspected_df = checkpoint_rows(pages.inspect_pages(batch_df))
        run_concurrently(
            spark,
            lambda: quarantine_pages(pages.get_rejected_pages(inspected_df), root),
            lambda: _replace_sheets(
                pages.accepted(inspected_df), sheets_table, root, buckets
            ),
        )

    process_available_batches(
        PRICE_PAGES.stream(spark, data_dir, files_per_batch),
        root,
        "pages",
        ingest_batch,
    )
    agg_exprs = count("*").alias("n_rows"), avg("precio_kg").alias("precio_medio")
    sheet_stats_df = (
        store.read(sheets_table.folders()).groupBy(*SHEET_KEY).agg(*agg_exprs)
    )
    return (
        sheets_table.read()
        .select(*SHEET_KEY, "page_id")
        .join(sheet_stats_df, SHEET_KEY, "left")
        .fillna(0, "n_rows")
    )


def _replace_sheets(
    accepted_df: DataFrame, sheets_table: PartitionedTable, root: str, buckets: int
) -> None:
    """Overwrite each sheet whose latest page is in this batch, and record that page as current."""
    sheets_table.recover()
    incoming_df = pages.get_page_statuses(accepted_df).select(*pages.PAGE)
    existing_df = sheets_table.read(sheets_table.partitions_of(incoming_df)).join(
        incoming_df, SHEET_KEY, "semi"
    )
    latest_df = pages.get_latest_per_sheet(
        existing_df.unionByName(incoming_df).distinct()
    )
    current_pages_df = checkpoint_rows(latest_df.join(incoming_df, "page_id", "semi"))
    prices_df = pages.daily_prices(
        accepted_df.join(current_pages_df, "page_id", "semi")
    ).drop("page_id")
    store = open_price_store(
        get_sized_session(sheets_table.spark, pages.count_cells(accepted_df)), root
    )
    store.replace_groups(current_pages_df.select(*SHEET_KEY), prices_df, buckets)
    sheets_table.replace_groups(
        current_pages_df.select(*SHEET_KEY), current_pages_df, buckets
    )


def stream_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Overwrite a report's partition when a newer scrape arrives, and return per-report statistics.

    Streamed rows are tagged with their batch ID. This distinguishes them from archive rows, lets a
    scrape span multiple batches, and makes batch replays idempotent.
    """
    root = resolve_output_root(spark, out_dir)
    open_current_store(spark, data_dir, root)
    store = open_price_store(spark, root, f"{STORE_SCHEMA}, batch_id bigint")

    def refresh_partitions(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.drop("priced_at").withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )

        def merge_streamed_rows(existing_df: DataFrame) -> DataFrame:
            return existing_df.filter(col("batch_id") != batch_id).unionByName(
                incoming_df
            )

        store.update(
            store.partitions_of(incoming_df),
            lambda existing_df: revisions.get_latest_scrapes(
                merge_streamed_rows(existing_df)
            ),
        )

    process_available_batches(
        PRICE_SCRAPES.stream(spark, data_dir, files_per_batch),
        root,
        "scrapes",
        refresh_partitions,
    )
    plausible_price = when(is_plausible_price(col("precio_kg")), col("precio_kg"))
    grouped_by_report = store.read().groupBy(*REPORT_KEY)
    return grouped_by_report.agg(
        count("*").alias("n_rows"),
        count(plausible_price).alias("n_priced"),
        avg(plausible_price).alias("precio_medio"),
        F.max("scraped_at").alias("scraped_at"),
        (count("batch_id") > 0).alias("refreshed"),
    )
