"""Validate landed report pages and extract daily prices from the accepted ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    get,
    octet_length,
    posexplode,
    rank,
    zeroifnull,
)

from tianguis.domain import SHEET_KEY
from tianguis.operators import grids
from tianguis.operators.page_grids import ACCEPTED, find_grids
from tianguis.operators.windows import GroupWindow
from tianguis.sources.sizing import repartition_by_keys, get_task_columns

# For a month with no prices, the service returns a page smaller than this.
MIN_PAGE_BYTES = 1000
PAGE = ["page_id", *SHEET_KEY, "scraped_at"]


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and ``status`` to each page and locate its grid with ``find_grids``.

    Runs in a single pass with no shuffle. Malformed pages never fail the job.
    """
    n_bytes = octet_length("html").cast("bigint").alias("n_bytes")
    return find_grids(pages.select(*PAGE, n_bytes, "html"), MIN_PAGE_BYTES)


def get_page_statuses(inspected_df: DataFrame) -> DataFrame:
    """Return one status row per page, without the page contents."""
    first_records_df = inspected_df.filter(col("rows_before") == 0)
    return first_records_df.select(
        *PAGE, "n_bytes", "status", "table_idx", "header_idx"
    )


def accepted(inspected_df: DataFrame) -> DataFrame:
    """Return the pages that contain a price grid."""
    return inspected_df.filter(col("status") == ACCEPTED)


def get_rejected_pages(inspected_df: DataFrame) -> DataFrame:
    """Return the rejected pages with their HTML and rejection ``reason``."""
    rejected_df = inspected_df.filter(col("status") != ACCEPTED)
    return rejected_df.select(*PAGE, "html", col("status").alias("reason"))


def get_latest_per_sheet(pages: DataFrame) -> DataFrame:
    """Return all rows of each sheet's latest fetch. Tasks prune older fetches before the shuffle."""
    recency_window = Window.partitionBy(*SHEET_KEY).orderBy(
        desc("scraped_at"), desc("page_id")
    )
    return (
        pages.withColumn("nth", rank().over(recency_window))
        .filter("nth = 1")
        .drop("nth")
    )


def record_cell_count() -> Column:
    """Return the cell count of an accepted page record, an upper bound on its daily rows."""
    return array_size("rows").cast("bigint") * array_size("header")


def count_cells(pages: DataFrame) -> int:
    """Return the total number of cells in the given accepted pages."""
    return pages.agg(zeroifnull(F.sum(record_cell_count()))).first()[0]


def daily_prices(pages: DataFrame) -> DataFrame:
    """Return one row per accepted page, city and day, keeping the page columns for lineage.

    Each cell explodes into a row carrying all of those columns, so partitions are sized by cell
    count. Pages already assigned to a table's tasks keep their partitioning.
    """
    page_key = [*PAGE, *get_task_columns(pages)]
    if not get_task_columns(pages):
        pages = repartition_by_keys(pages, PAGE, count_cells(pages))
    header_dates = grids.parse_header_dates(col("header"), col("anio"), col("mes"))
    rows_df = pages.withColumn("days", header_dates).select(
        *(*page_key, "header_idx", "days", "widths", "rows_before"),
        posexplode("rows").alias("nth", "cells"),
    )
    row_idx = col("header_idx") + 1 + col("rows_before") + col("nth")
    rows_df = rows_df.withColumn("row_idx", row_idx).drop("rows_before", "nth")
    # Each page was parsed in a single task, so its window does not need splitting to handle skew.
    roles_df = grids.assign_roles(rows_df, GroupWindow(page_key, ["row_idx"]))
    return grids.unpivot_grid(roles_df, page_key, weight=get("widths", col("col_idx")))
