"""Apply the main staple's price models to the other goods in the basic basket."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from tianguis.domain import BASKET_GOODS, SERIES_KEY
from tianguis.functions.dates import month_start
from tianguis.functions.prices import is_finite
from tianguis.models.forecast import MONTHS_PER_YEAR, forecast_prices
from tianguis.models.marts import build_dispersion_mart
from tianguis.models.staging import with_city_key
from tianguis.operators.joins import broadcast_if_small
from tianguis.operators.series import (
    INFLATION_FIGURES,
    inflation,
    compute_monthly_means,
)

PRODUCT_SERIES = ["producto", *SERIES_KEY]


def stage_goods(basket: DataFrame) -> DataFrame:
    """Keep rows with a positive, finite price and normalise their city names."""
    price = col("precio")
    return with_city_key(basket.filter((price > 0) & is_finite(price)))


def compute_goods_inflation(goods: DataFrame) -> DataFrame:
    """Compute inflation for each good's eligible months."""
    monthly = compute_monthly_means(goods, PRODUCT_SERIES, "precio")
    return inflation(monthly, PRODUCT_SERIES).select(
        *PRODUCT_SERIES, "mes", *INFLATION_FIGURES
    )


def compute_goods_dispersion(goods: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute price dispersion across cities per good, channel and month."""
    monthly = compute_monthly_means(goods, PRODUCT_SERIES, "precio")
    return build_dispersion_mart(monthly, catalog, market=["producto", "canal"])


def forecast_goods(goods: DataFrame, holdout_months: int) -> DataFrame:
    """Forecast each good 12 months ahead. Their history is short, so only 13 months are required."""
    prices = goods.withColumnRenamed("precio", "precio_kg")
    return forecast_prices(
        prices,
        holdout_months,
        market=["producto", "canal"],
        min_history=MONTHS_PER_YEAR + 1,
    )


def compute_basket_cost(goods: DataFrame, staple: DataFrame) -> DataFrame:
    """Compute the monthly cost of one unit of every good, and the main staple's share of it.

    Only series and months in which every good has a price are returned.
    """
    month = month_start("fecha")
    # Prefilter the staple, since the other goods cover far fewer months and channels.
    covered_months = broadcast_if_small(
        goods.select("canal", month.alias("month")).distinct()
    )
    staple = staple.withColumn("month", month).join(
        covered_months, ["canal", "month"], "semi"
    )

    avg_prices = [
        avg(when(col("producto") == good, col("precio"))) for good in BASKET_GOODS
    ]
    total_cost = sum(avg_prices, avg("precio_kg"))
    return (
        goods.unionByName(staple, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, month.alias("mes"))
        .agg(
            total_cost.alias("costo"),
            (avg("precio_kg") / total_cost).alias("participacion"),
        )
        .filter(col("costo").isNotNull())
    )
