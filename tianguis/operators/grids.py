"""Unpivot wide price grids (one row per city, one column per day) into long daily rows.

A grid contains title rows, a header (``Estado``, ``Ciudad``, day labels), one block of cities per
state ending with the state average, and footnotes. Input rows have ``row_idx`` and ``cells``
columns. Each cell is trimmed, and empty cells are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    posexplode,
    struct,
    transform,
    when,
)

from tianguis.functions.dates import date_or_null
from tianguis.functions.text import first_number, parse_decimal
from tianguis.operators.windows import GroupWindow

# Matches the first cell of a footnote or national average row.
NOTE_PATTERN = r"Precio PPP|^ND:|^Nota:|^1/|^2/|Promedio"
FIRST_DAY_COLUMN = 2


def is_header(cells: Column) -> Column:
    """Return whether a row starts with the state and city column labels (case-insensitive)."""
    return get(cells, 0).rlike(r"(?i)\Aestado\z") & get(cells, 1).rlike(
        r"(?i)\Aciudad\z"
    )


def parse_header_dates(labels: Column, year: Column, month: Column) -> Column:
    """Parse the first number in each header label as a day of the given month (null if invalid)."""
    return transform(
        labels,
        lambda label: date_or_null(year, month, first_number(label).try_cast("int")),
    )


def assign_roles(
    rows: DataFrame, downwards: GroupWindow, closing_totals_only: bool = False
) -> DataFrame:
    """Add a ``role`` to each row, plus ``estado``, ``ciudad`` and ``block_no`` for location rows.

    ``downwards`` orders each grid top to bottom, and ``header_idx`` is its header's row index. The
    state name is forward-filled. In each block, the last row whose city equals the state name is
    the state average, because a capital with the same name comes earlier. If a block may lack its
    average, set ``closing_totals_only`` to treat that row as a city unless it ends the block.
    """
    label = col("label")
    city = col("ciudad")
    row_idx = col("row_idx")
    rows = rows.withColumns(
        {"label": get("cells", 0), "ciudad": get("cells", 1)}
    ).withColumn(
        "role",
        when(col("header_idx").isNull(), "no_header")
        .when(row_idx < col("header_idx"), "title")
        .when(row_idx == col("header_idx"), "header")
        .when(label.rlike(NOTE_PATTERN), "note")
        .when(city.isNull(), "no_city"),
    )

    is_location = col("role").isNull()
    has_state = is_location & label.isNotNull()
    rows = downwards.max_before(
        rows, "last_named", when(has_state, struct(row_idx, label))
    )
    previous_state = col("last_named.label")
    is_block_start = (has_state & ~label.eqNullSafe(previous_state)).cast("int")
    rows = downwards.sum_before(rows, "block_no", is_block_start).withColumns(
        {
            "block_no": (col("block_no") + is_block_start).cast("int"),
            "estado": when(is_location, coalesce(label, previous_state)),
        }
    )

    city_matches_state = city == col("estado")
    candidate_idx = when(
        is_location if closing_totals_only else city_matches_state, row_idx
    )
    rows = downwards.within("block_no").overall(
        rows, "last_contender", candidate_idx, F.max
    )
    role = (
        when(~is_location, col("role"))
        .when(col("estado").isNull(), "no_state")
        .when(city_matches_state & (row_idx == col("last_contender")), "state_row")
        .otherwise("city")
    )
    block_no = when(col("estado").isNotNull(), col("block_no"))
    labelled = rows.withColumns({"role": role, "block_no": block_no})
    return labelled.drop("label", "last_named", "last_contender")


def explode_day_cells(rows: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode to one row per day column, with ``col_idx``, the ``array_col`` item and ``cell``."""
    return (
        rows.select("*", posexplode(array_col).alias("col_idx", item_col))
        .filter(col("col_idx") >= FIRST_DAY_COLUMN)
        .withColumn("cell", get("cells", col("col_idx")))
    )


def unpivot_grid(
    rows: DataFrame, grid_keys: Sequence[str], weight: Column | float = 1.0
) -> DataFrame:
    """Unpivot rows with ``role`` and ``days`` to one ``precio_kg`` per grid, city and ``fecha``.

    Duplicate cities and days within a grid are averaged, with each cell counted as ``weight``
    columns. A day with no numeric value is kept with a null price, to record that the report had
    no price for it.
    """
    price = col("price")
    weighted_mean = F.sum(price * weight) / F.sum(when(price.isNotNull(), weight))
    return (
        explode_day_cells(rows.filter(col("role") == "city"), "days", "fecha")
        .filter(col("fecha").isNotNull())
        .withColumn("price", parse_decimal(col("cell")))
        .groupBy(*grid_keys, "estado", "ciudad", "fecha")
        .agg(weighted_mean.alias("precio_kg"))
    )
