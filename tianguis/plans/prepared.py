"""Shared readers that load, stage and aggregate raw prices for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.domain import SERIES_KEY
from tianguis.models.staging import stage_prices
from tianguis.operators.series import compute_daily_means, compute_monthly_means
from tianguis.sources.inputs import RAW_PRICES


def read_staged(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the archive's valid prices with cleaned city names."""
    return stage_prices(RAW_PRICES.read(spark, data_dir, spread))


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per city, channel and day."""
    return compute_daily_means(
        stage_prices(RAW_PRICES.read(spark, data_dir, bounded=True)), SERIES_KEY
    )


def read_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per city, channel and month."""
    return compute_monthly_means(read_staged(spark, data_dir), SERIES_KEY)
