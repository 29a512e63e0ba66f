"""Jobs that ingest landed report pages into the price store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from tianguis.domain import CHANNEL_CODES, CHANNELS, REPORT_KEY, SHOP_CHANNEL
from tianguis.models import backfill, pages
from tianguis.operators.html_tables import extract_table_rows
from tianguis.plans.standing import open_current_store
from tianguis.session import run_concurrently
from tianguis.sources.inputs import PRICE_PAGES, RAW_PRICES
from tianguis.sources.scratch import (
    checkpoint_rows,
    compute_with_sized_shuffle,
    resolve_output_root,
)
from tianguis.sources.store import CITY_SCRAPE_KEY, open_price_store, quarantine_pages
from tianguis.sources.tables import Partition, PartitionedTable


def _ingest_pages(
    landed_df: DataFrame, root: str, archive_dir: str | None = None
) -> list[Partition]:
    """Load pages into the store under ``root`` and return the overwritten report partitions.

    Each page is parsed once. Invalid pages are quarantined without failing the job. Each report
    with an accepted page is fully overwritten using the latest accepted page per sheet. If
    ``archive_dir`` contains an archive, the store is first seeded from it, unless already seeded.
    """
    spark = landed_df.sparkSession
    store = open_price_store(spark, root)
    seed_tasks = (
        [lambda: open_current_store(spark, archive_dir, root)] if archive_dir else []
    )
    inspected_df, *_ = run_concurrently(
        spark, lambda: checkpoint_rows(pages.inspect_pages(landed_df)), *seed_tasks
    )
    accepted_df = pages.accepted(inspected_df)
    partitions = store.partitions_of(accepted_df)
    run_concurrently(
        spark,
        lambda: quarantine_pages(pages.get_rejected_pages(inspected_df), root),
        lambda: store.replace(_extract_latest_prices(accepted_df, store), partitions),
    )
    return partitions


def _extract_latest_prices(
    accepted_df: DataFrame, store: PartitionedTable
) -> DataFrame:
    """Extract daily prices from each sheet's latest page, within the tasks that will write them."""
    latest_df = compute_with_sized_shuffle(
        pages.get_latest_per_sheet(accepted_df), pages.count_cells(accepted_df)
    )
    return pages.daily_prices(
        store.deal(latest_df, pages.PAGE, pages.record_cell_count())
    )


def _read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return PRICE_PAGES.read(spark, data_dir, spread=True, bounded=True)


def _read_latest_month_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both channels' pages for the latest month with any landed page."""
    latest_month_df = PRICE_PAGES.read(spark, data_dir).agg(
        F.max(struct("anio", "mes"))
    )
    # Filter on literals so that predicate pushdown skips the page bodies of other months.
    year, month = latest_month_df.first()[0] or (None, None)
    month_filter = (col("anio") == year) & (col("mes") == month)
    return _read_landed_pages(spark, data_dir).filter(
        month_filter & col("canal").isin(*CHANNELS)
    )


def ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2019,
    last_year: int = 2025,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest both channels' pages for a range of years and return all rows in the store."""
    root = resolve_output_root(spark, out_dir)
    page_filter = col("anio").between(first_year, last_year) & col("canal").isin(
        *CHANNELS
    )
    _ingest_pages(_read_landed_pages(spark, data_dir).filter(page_filter), root)
    return open_price_store(spark, root).read()


def ingest_latest_month(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the latest month's pages into the store and return the rows written."""
    root = resolve_output_root(spark, out_dir)
    partitions = _ingest_pages(
        _read_latest_month_pages(spark, data_dir), root, data_dir
    )
    return open_price_store(spark, root).read(partitions)


def ingest_single_partition(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2025,
    month: int = 6,
    channel: str = SHOP_CHANNEL,
    out_dir: str | None = None,
) -> DataFrame:
    """Re-ingest one report and return the row count and mean price of every stored report."""
    if year is None or month not in range(1, 13):
        raise ValueError(
            f"A year and a month from 1 to 12 are needed, not {year} and {month}"
        )
    if channel not in CHANNEL_CODES:
        raise ValueError(
            f"Unknown channel {channel!r}; choose from {', '.join(CHANNEL_CODES)}"
        )
    root = resolve_output_root(spark, out_dir)
    page_filter = (
        (col("anio") == year) & (col("mes") == month) & (col("canal") == channel)
    )
    _ingest_pages(
        _read_landed_pages(spark, data_dir).filter(page_filter), root, data_dir
    )
    by_report = open_price_store(spark, root).read().groupBy(*REPORT_KEY)
    return by_report.agg(
        count("*").alias("n_rows"), avg("precio_kg").alias("precio_medio")
    )


def page_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate all landed pages, quarantine the invalid ones and return each page's status."""
    inspected_df = checkpoint_rows(
        pages.inspect_pages(_read_landed_pages(spark, data_dir))
    )
    quarantine_pages(
        pages.get_rejected_pages(inspected_df), resolve_output_root(spark, out_dir)
    )
    return pages.get_page_statuses(inspected_df).drop("source_url", "scraped_at")


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all HTML table rows from each page, expanding row and column spans."""
    return extract_table_rows(_read_landed_pages(spark, data_dir).dropna(subset="html"))


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2019,
    last_year: int = 2025,
    today: date = date(2025, 8, 21),
    base_url: str = backfill.BASE_URL,
) -> DataFrame:
    """List the reports a backfill must cover, with their URLs, and flag the missing ones."""
    archive_df = RAW_PRICES.read(spark, data_dir)
    return backfill.compute_report_coverage(
        archive_df, first_year, last_year, today, base_url
    )


def report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored reports for missing publication days and flag those that need re-scraping.

    The regular run only fetches the current month, so a month's last days are easily missed.
    """
    return backfill.compute_report_completeness(RAW_PRICES.read(spark, data_dir))


def raw_store_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    channel: str = SHOP_CHANNEL,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the archive partitioned by report, then read back only one year and channel.

    Each run overwrites this copy. It is stored under ``archive``, separate from ingested data.
    """
    store = open_price_store(spark, f"{resolve_output_root(spark, out_dir)}/archive")
    archive_df = RAW_PRICES.read(spark, data_dir, bounded=True)
    store.replace(store.deal(archive_df, CITY_SCRAPE_KEY), store.folders())
    return store.read(
        (y, m, c) for y, m, c in store.folders() if (y, c) == (year, channel)
    )
