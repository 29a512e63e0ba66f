"""Jobs that clean the raw prices and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.models import staging
from tianguis.plans.prepared import read_staged
from tianguis.sources.inputs import RAW_PRICES
from tianguis.sources.scratch import resolve_output_root
from tianguis.sources.tables import write_table


def staging_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the valid prices, add surrogate keys and register the ``staging_prices`` temp view."""
    staged = read_staged(spark, data_dir)
    staged.createOrReplaceTempView("staging_prices")
    return staged


def staging_rejects(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows with a missing or out-of-range price, along with the rejection reason."""
    rejects = staging.get_rejected_rows(RAW_PRICES.read(spark, data_dir))
    return write_table(
        rejects, resolve_output_root(spark, out_dir), "quarantine/prices"
    )


def staging_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate price keys and unknown channels that fail the staging checks."""
    return staging.find_violations(read_staged(spark, data_dir))


def duplicate_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average duplicate observations into one row per city, day and channel."""
    return staging.collapse_duplicates(RAW_PRICES.read(spark, data_dir))
