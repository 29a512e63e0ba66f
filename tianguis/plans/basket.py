"""Batch jobs for the other staples in the basic food basket."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.models import basket
from tianguis.plans.prepared import read_staged
from tianguis.sources.inputs import BASKET_PRICES, CITY_CATALOG


def basket_goods_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inflation mart's metrics for the other staples, by product, city and channel."""
    return basket.compute_goods_inflation(
        basket.stage_goods(BASKET_PRICES.read(spark, data_dir))
    )


def basket_goods_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion mart's metrics for the other staples, with min and max price city."""
    goods = basket.stage_goods(BASKET_PRICES.read(spark, data_dir))
    return basket.compute_goods_dispersion(goods, CITY_CATALOG.read(spark, data_dir))


def basket_goods_forecast(
    spark: SparkSession, data_dir: str, *, holdout_months: int = 12
) -> DataFrame:
    """Forecast the other staples 12 months ahead, alongside actuals for the holdout period."""
    goods = basket.stage_goods(BASKET_PRICES.read(spark, data_dir))
    return basket.forecast_goods(goods, holdout_months)


def basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cost of all five staples per city, and the main staple's share of it."""
    goods = basket.stage_goods(BASKET_PRICES.read(spark, data_dir))
    return basket.compute_basket_cost(goods, read_staged(spark, data_dir))
