"""Jobs that produce the datasets for the dashboard figures.

``data_dir`` contains either input tables or a published release. The result is the same, but
using a release avoids scanning the daily prices.

"Latest month" means the latest month across the whole mart, so a lagging channel returns no rows
instead of stale data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tianguis.domain import SHOP_CHANNEL
from tianguis.models import reports
from tianguis.plans.mart_readers import open_marts


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean price per channel and month."""
    marts = open_marts(spark, data_dir)
    return reports.national_trend(marts.describe(marts.inflation()))


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's headline price and year-over-year inflation for the latest month."""
    return reports.compute_headline_figures(_read_latest_inflation(spark, data_dir))


def municipality_price(
    spark: SparkSession, data_dir: str, *, channel: str = SHOP_CHANNEL
) -> DataFrame:
    """Return the latest price per municipality code, for the price map."""
    return reports.compute_price_by_municipality(
        _read_latest_inflation(spark, data_dir, channel), channel
    )


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of cities with inflation data, for the city picker."""
    marts = open_marts(spark, data_dir)
    return reports.list_city_names(marts.describe(marts.inflation()))


def compare_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = ("Valdorrín", "Ciudad Brumaleja", "Mézcora"),
    channel: str = SHOP_CHANNEL,
) -> DataFrame:
    """Return the monthly prices of the selected cities for one channel."""
    marts = open_marts(spark, data_dir, names)
    return reports.get_city_trends(marts.describe(marts.inflation()), names, channel)


def current_ranking(
    spark: SparkSession, data_dir: str, *, channel: str = SHOP_CHANNEL
) -> DataFrame:
    """Rank all catalog cities by descending price in the latest month, with their inflation."""
    return reports.rank_cities_by_price(
        _read_latest_inflation(spark, data_dir, channel), channel
    )


def top_priced_cities(
    spark: SparkSession, data_dir: str, *, channel: str = SHOP_CHANNEL, k: int = 10
) -> DataFrame:
    """Return the ``k`` most expensive cities in the latest month."""
    return reports.get_most_expensive_cities(
        _read_latest_inflation(spark, data_dir, channel), channel, k
    )


def smoothed_yoy(
    spark: SparkSession, data_dir: str, *, channel: str = SHOP_CHANNEL
) -> DataFrame:
    """Return national year-over-year inflation by month, with a three-month moving average."""
    return reports.compute_smoothed_inflation(
        open_marts(spark, data_dir).inflation(), channel
    )


def top_inflation(
    spark: SparkSession, data_dir: str, *, channel: str = SHOP_CHANNEL, k: int = 10
) -> DataFrame:
    """Return the ``k`` cities with the highest peak inflation, each with its peak month."""
    marts = open_marts(spark, data_dir)
    return reports.get_top_inflation_peaks(
        marts.describe(marts.inflation()), channel, k
    )


def inflation_peak_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cities' inflation peaks by year, to distinguish national shocks from local ones."""
    marts = open_marts(spark, data_dir)
    return reports.summarise_peak_years(marts.describe(marts.inflation()))


def channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both channels' monthly prices and their gap, across cities with data for both."""
    return reports.channel_trend(open_marts(spark, data_dir).gaps())


def gap_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly price premium of shops over supermarkets, where 1.0 means double."""
    return reports.compute_gap_trend(open_marts(spark, data_dir).gaps())


def current_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by the price gap between shops and supermarkets in the latest month."""
    marts = open_marts(spark, data_dir)
    return reports.rank_cities_by_gap(marts.describe(marts.latest_gaps()))


def city_price_history(
    spark: SparkSession, data_dir: str, *, name: str = "Valdorrín"
) -> DataFrame:
    """Return all daily prices for one city, with their scrape metadata."""
    return reports.get_city_history(open_marts(spark, data_dir, [name]).fact(), name)


def _read_latest_inflation(
    spark: SparkSession, data_dir: str, channel: str | None = None
) -> DataFrame:
    marts = open_marts(spark, data_dir)
    return marts.describe(marts.latest_inflation(channel))
