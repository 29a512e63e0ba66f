"""Jobs that compare prices across locations and measure the national price level."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.models import geography, indices, sketches
from tianguis.plans.prepared import read_monthly, read_staged
from tianguis.sources.inputs import CITY_CATALOG, RAW_PRICES
from tianguis.sources.scratch import resolve_output_root
from tianguis.sources.tables import write_table


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly prices by state, region and nation without double-counting metro zones."""
    return geography.rollup_prices(
        read_monthly(spark, data_dir), CITY_CATALOG.read(spark, data_dir)
    )


def population_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted and unweighted national mean price per month."""
    monthly_df = read_monthly(spark, data_dir)
    return geography.compute_population_weighted_price(
        monthly_df, CITY_CATALOG.read(spark, data_dir)
    )


def state_median_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly price with its state's median and rank it within the state."""
    return geography.rank_within_state(read_monthly(spark, data_dir))


def metro_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metropolitan zone's price with that of its core city."""
    monthly_df = read_monthly(spark, data_dir)
    return geography.metro_premium(monthly_df, CITY_CATALOG.read(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a national index, chained monthly so that sample changes do not affect it."""
    return indices.compute_chained_index(read_monthly(spark, data_dir))


def city_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a national fixed-effects index that separates month effects from city price levels."""
    return indices.compute_fixed_effects_index(read_monthly(spark, data_dir))


def clipped_national_mean(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0
) -> DataFrame:
    """Compute a monthly mean, removing outliers by sigma clipping instead of a fixed valid range."""
    return indices.compute_clipped_national_mean(
        RAW_PRICES.read(spark, data_dir), sigmas
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily prices per channel and month."""
    return sketches.estimate_price_quantiles(read_staged(spark, data_dir))


def approx_city_coverage(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write monthly city sketches and estimate distinct cities per month and trailing year."""
    sketches_df = sketches.city_sketches(read_staged(spark, data_dir))
    stored_df = write_table(
        sketches_df, resolve_output_root(spark, out_dir), "city_sketches"
    )
    return sketches.estimate_trailing_city_counts(stored_df)


def approx_common_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent price points per channel and year."""
    return sketches.find_common_prices(read_staged(spark, data_dir))
