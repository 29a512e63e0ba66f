"""Tables that ingestion maintains under a job's output directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import month, year

from tianguis.domain import CITY_KEY, REPORT_KEY
from tianguis.sources.sizing import Partitioner
from tianguis.sources.tables import PartitionedTable

STORE_SCHEMA = """
    estado string, ciudad string, fecha date, precio_kg double, canal string,
    anio int, mes int, scraped_at timestamp, source_url string
"""
QUARANTINE_SCHEMA = """
    page_id bigint, anio int, mes int, canal string, source_url string, scraped_at timestamp,
    html string, reason string
"""
MONTH_PARTITION_COLUMNS = ["anio", "mes_del_ano"]
# Raw rows that share this key are nearly identical, so they compress best when stored together.
CITY_SCRAPE_KEY = ["estado", "ciudad", "scraped_at"]


def open_price_store(
    spark: SparkSession, root: str, schema: str = STORE_SCHEMA
) -> PartitionedTable:
    """Raw daily prices, with one folder per report: ``anio=2024/mes=03/canal=tortillerias``."""
    return PartitionedTable(spark, f"{root}/store", schema, REPORT_KEY)


def page_quarantine_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of pages that failed ingestion, with their HTML and rejection reason."""
    return PartitionedTable(
        spark, f"{root}/quarantine/pages", QUARANTINE_SCHEMA, REPORT_KEY
    )


def quarantine_pages(rejected_df: DataFrame, root: str) -> None:
    """Upsert rejected pages into the quarantine by ``page_id``, so reruns add no duplicates."""
    page_quarantine_table(rejected_df.sparkSession, root).upsert(
        rejected_df, ["page_id"]
    )


def month_partition_columns(date_col: str) -> dict[str, Column]:
    """Return the year and month partition columns derived from a date column."""
    return dict(zip(MONTH_PARTITION_COLUMNS, (year(date_col), month(date_col))))


def city_partitioner(table: PartitionedTable) -> Partitioner:
    """Return a partitioner for a month-partitioned table that co-locates each city's prices."""
    return lambda prices_df: table.deal(
        prices_df.withColumns(month_partition_columns("fecha")), CITY_KEY
    )
