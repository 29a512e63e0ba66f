"""Machine learning jobs: similarity search, clustering, forecasting and imputation."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.domain import SHOP_CHANNEL
from tianguis.models import forecast, imputation, profiles, rises
from tianguis.models.staging import with_city_key
from tianguis.plans.prepared import read_staged
from tianguis.sources.inputs import RAW_PRICES


def similar_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    channel: str = SHOP_CHANNEL,
    first_year: int = 2020,
    last_year: int = 2024,
    k: int = 5,
) -> DataFrame:
    """Find each city's ``k`` nearest neighbours by price profile over the given years."""
    years = range(first_year, last_year + 1)
    profiles_df = profiles.build_price_profiles(
        read_staged(spark, data_dir), channel, years
    )
    return profiles.find_similar_cities(profiles_df, len(years), k)


def price_path_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    channel: str = SHOP_CHANNEL,
    first_year: int = 2020,
    last_year: int = 2024,
    k: int = 5,
) -> DataFrame:
    """Cluster cities by the shape of their price profile."""
    years = range(first_year, last_year + 1)
    profiles_df = profiles.build_price_profiles(
        read_staged(spark, data_dir), channel, years
    )
    return profiles.cluster_profiles(profiles_df, len(years), k)


def price_forecast(
    spark: SparkSession, data_dir: str, *, holdout_months: int = 12
) -> DataFrame:
    """Forecast each series twelve months ahead, with actual prices for the holdout period.

    With ``holdout_months=0``, the forecast starts from the latest month.
    """
    return forecast.forecast_prices(read_staged(spark, data_dir), holdout_months)


def missing_price_imputation(
    spark: SparkSession, data_dir: str, *, hidden_day: int = 15
) -> DataFrame:
    """Impute missing and out-of-range prices, plus masked known prices to measure accuracy.

    Set ``hidden_day`` to 0 to disable masking.
    """
    return imputation.impute_missing_prices(
        with_city_key(RAW_PRICES.read(spark, data_dir, bounded=True)), hidden_day
    )


def price_rise_model(
    spark: SparkSession, data_dir: str, *, holdout_months: int = 12
) -> DataFrame:
    """Predict the probability of a price rise above 1% for each series and holdout month."""
    return rises.predict_rise_probabilities(
        read_staged(spark, data_dir), holdout_months
    )
