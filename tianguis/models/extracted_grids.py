"""Reshape and audit report pages that arrive as pre-extracted table rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from tianguis.functions.text import clean_cells, first_number, parse_decimal
from tianguis.operators import grids
from tianguis.operators.windows import apply_skew_aware_window

TABLE_KEY = ["grid_id", "table_idx"]


def with_row_roles(
    rows_df: DataFrame,
    keep_other_tables: bool = False,
    closing_totals_only: bool = False,
) -> DataFrame:
    """Return the rows of each page's largest table with their roles and the header's ``days``."""
    cleaned_df = rows_df.select(
        *TABLE_KEY, "row_idx", clean_cells("cells").alias("cells")
    )
    # The per-table window functions reuse the shuffle from this join.
    joined_df = cleaned_df.join(
        _detect_layouts(rows_df).hint("merge"), TABLE_KEY, "left"
    )
    min_row_idx, max_row_idx = (
        rows_df.agg(F.min("row_idx"), F.max("row_idx")).fillna(0).first()
    )
    roles_df = apply_skew_aware_window(
        joined_df if keep_other_tables else joined_df.filter("is_grid"),
        TABLE_KEY,
        ["row_idx"],
        partial(grids.assign_roles, closing_totals_only=closing_totals_only),
        at_most=max_row_idx - min_row_idx + 1,
    )
    role = when(col("is_grid"), col("role")).otherwise("other_table")
    return roles_df.withColumn("role", role)


def classify_rows(rows_df: DataFrame) -> DataFrame:
    """Return the role, state and block of every row, including rows outside the price grid."""
    roles_df = with_row_roles(rows_df, keep_other_tables=True)
    return roles_df.select(*TABLE_KEY, "row_idx", "role", "estado", "block_no")


def daily_prices(rows_df: DataFrame, closing_totals_only: bool = False) -> DataFrame:
    """Unpivot the grids into one price per page, city and day."""
    roles_df = with_row_roles(rows_df, closing_totals_only=closing_totals_only)
    prices_df = grids.unpivot_grid(roles_df, [*TABLE_KEY, "canal"])
    return prices_df.select(
        "grid_id", "estado", "ciudad", "fecha", "precio_kg", "canal"
    )


def find_rejected_cells(rows_df: DataFrame) -> DataFrame:
    """Return city-row cells that yield no price, each with the first matching rejection reason."""
    cell = col("cell")
    reason = (
        when(col("day_number").isNull(), "no_day")
        .when(get("days", col("col_idx")).isNull(), "bad_date")
        .when(cell.isNull(), "empty")
        .when(cell == "ND", "nd")
        .when(parse_decimal(cell).isNull(), "not_number")
    )
    city_rows_df = with_row_roles(rows_df).filter(col("role") == "city")
    return (
        grids.explode_day_cells(city_rows_df, "day_numbers", "day_number")
        .select("grid_id", "row_idx", "col_idx", "cell", reason.alias("reason"))
        .dropna(subset="reason")
    )


def reconcile_state_rows(rows_df: DataFrame) -> DataFrame:
    """Compare each published state average with the mean of the cities in its block."""
    is_state_row = col("role") == "state_row"
    price = col("price")
    block_rows_df = with_row_roles(rows_df).filter(col("block_no").isNotNull())
    block_stats_df = (
        grids.explode_day_cells(block_rows_df, "cells", "untrimmed")
        .withColumn("price", parse_decimal(col("cell")))
        .groupBy(*TABLE_KEY, "block_no", "estado", "col_idx")
        .agg(
            F.max(when(is_state_row, col("row_idx"))).alias("row_idx"),
            F.max(when(is_state_row, price)).alias("precio_publicado"),
            count(when(~is_state_row, price)).alias("n_ciudades"),
            avg(when(~is_state_row, price)).alias("precio_calculado"),
        )
    )
    return block_stats_df.filter(col("precio_publicado").isNotNull()).select(
        *("grid_id", "row_idx", "col_idx", "estado"),
        *("precio_publicado", "n_ciudades", "precio_calculado"),
        (col("precio_publicado") - col("precio_calculado")).alias("diferencia"),
    )


def _detect_layouts(rows_df: DataFrame) -> DataFrame:
    """Return one row per page with its largest table and that table's parsed first header row."""
    header_candidate = struct("row_idx", "anio", "mes", "canal", "cells")
    is_header = grids.is_header(
        clean_cells(F.slice("cells", 1, grids.FIRST_DAY_COLUMN))
    )
    tables_df = rows_df.groupBy(*TABLE_KEY).agg(
        (count("*") * F.max(size("cells"))).alias("size"),
        F.min(when(is_header, header_candidate)).alias("header"),
    )
    largest_table = F.min(struct(-col("size"), "table_idx", "header"))
    header = col("largest.header")
    return (
        tables_df.groupBy("grid_id")
        .agg(largest_table.alias("largest"))
        .select(
            "grid_id",
            "largest.table_idx",
            lit(True).alias("is_grid"),
            header.row_idx.alias("header_idx"),
            header.canal.alias("canal"),
            transform(header.cells, first_number).alias("day_numbers"),
            grids.parse_header_dates(header.cells, header.anio, header.mes).alias(
                "days"
            ),
        )
    )
