"""Jobs that process table rows already extracted from report pages."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.models import extracted_grids
from tianguis.sources.inputs import GRID_ROWS


def grid_to_long(
    spark: SparkSession, data_dir: str, *, closing_totals_only: bool = False
) -> DataFrame:
    """Unpivot wide price grids into one row per city and day.

    With ``closing_totals_only``, a row whose city name matches its state is treated as the state
    average and dropped only if it is the last row of that state's block.
    """
    grid_df = GRID_ROWS.read(spark, data_dir, spread=True)
    return extracted_grids.daily_prices(grid_df, closing_totals_only)


def grid_row_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row by role, such as title, header, note, state average or city."""
    return extracted_grids.classify_rows(GRID_ROWS.read(spark, data_dir, spread=True))


def grid_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected city cells with their rejection reason, to detect source format changes."""
    return extracted_grids.find_rejected_cells(
        GRID_ROWS.read(spark, data_dir, spread=True)
    )


def state_row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dropped state averages with the mean of their cities' prices.

    A large difference indicates an incorrect average, or a city misclassified as a state average.
    """
    return extracted_grids.reconcile_state_rows(
        GRID_ROWS.read(spark, data_dir, spread=True)
    )
