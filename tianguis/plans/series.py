"""Jobs that analyse the coverage and dynamics of each city's price series."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.models import coverage, dynamics
from tianguis.plans.prepared import read_daily, read_monthly, read_staged


def monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly price per city and channel, with its range, counts and change flag."""
    return coverage.summarise_monthly_prices(read_staged(spark, data_dir))


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each series becomes eligible for the inflation mart, or why it is excluded."""
    return coverage.compute_eligibility(read_monthly(spark, data_dir))


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities covered, added and dropped per channel and year."""
    return coverage.compute_yearly_coverage(read_staged(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing months in each series, distinguishing outages from missing reports."""
    return coverage.gaps(read_staged(spark, data_dir))


def daily_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each price series over the publication calendar."""
    return coverage.forward_fill_publication_days(read_daily(spark, data_dir))


def yoy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare calendar year-over-year inflation with the mart's row-based lag, which gaps shift."""
    return dynamics.compute_calendar_inflation(read_monthly(spark, data_dir))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into constant-price spells, to study stickiness and detect stale reports."""
    return dynamics.find_price_spells(read_daily(spark, data_dir))


def inflation_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.10
) -> DataFrame:
    """Find each series' runs of consecutive months with annual inflation above ``threshold``."""
    return dynamics.inflation_episodes(read_monthly(spark, data_dir), threshold)


def long_run_growth(
    spark: SparkSession, data_dir: str, *, min_months: int = 24
) -> DataFrame:
    """Compute each series' final-to-initial price ratio and annual growth rate."""
    return dynamics.compute_long_run_growth(read_monthly(spark, data_dir), min_months)


def price_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.25
) -> DataFrame:
    """Flag likely data entry errors: in-range prices far from their series' monthly median."""
    return dynamics.find_outliers(read_staged(spark, data_dir), threshold)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise month-over-month price changes by channel and calendar month."""
    return dynamics.compute_seasonality(read_monthly(spark, data_dir))


def channel_comovement(
    spark: SparkSession, data_dir: str, *, min_months: int = 12
) -> DataFrame:
    """Measure the correlation between shop and supermarket price changes in each city."""
    return dynamics.compute_comovement(read_monthly(spark, data_dir), min_months)
