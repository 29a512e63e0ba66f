"""Imputation of missing or implausible daily prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    expr,
    greatest,
    least,
    struct,
    when,
    year,
)

from tianguis.domain import SERIES_KEY
from tianguis.functions.prices import is_plausible_price
from tianguis.operators.series import compute_daily_means, series_window


def impute_missing_prices(reported_df: DataFrame, holdout_day: int | None) -> DataFrame:
    """Impute each reported day that has no valid price from neighbouring days in its series.

    Prices are sticky, so the estimate is clamped between the nearest known price on either side.
    It starts from the mean of the second-nearest prices, which makes it robust to a single mistyped
    neighbour. Prices on ``holdout_day`` of the month are masked and returned as ``precio_real``.
    """
    price, day = col("precio_kg"), col("fecha")
    cleaned_df = reported_df.withColumn(
        "precio_kg", when(is_plausible_price(price), price)
    )
    daily_df = compute_daily_means(cleaned_df, SERIES_KEY)
    is_known = price.isNotNull() & ~dayofmonth(day).eqNullSafe(holdout_day)
    known_observation = when(
        is_known, struct(price.alias("price"), year(day).alias("year"))
    )

    def get_nth_known(function: str, n: int) -> Column:
        return expr(f"{function}(known, {n}) IGNORE NULLS").over(
            series_window(SERIES_KEY, "fecha")
        )

    neighbours_df = daily_df.withColumn("known", known_observation).withColumns(
        {
            "before": get_nth_known("lag", 1),
            "after": get_nth_known("lead", 1),
            "earlier": get_nth_known("lag", 2),
            "later": get_nth_known("lead", 2),
        }
    )
    prev_price = coalesce("before.price", "after.price")
    next_price = coalesce("after.price", "before.price")
    outer_mean = (
        coalesce("earlier.price", prev_price) + coalesce("later.price", next_price)
    ) / 2
    estimate = least(
        greatest(outer_mean, least(prev_price, next_price)),
        greatest(prev_price, next_price),
    )
    has_price_in_year = year(day).isin(col("before.year"), col("after.year"))
    return neighbours_df.filter(col("known").isNull() & has_price_in_year).select(
        *SERIES_KEY, day, price.alias("precio_real"), estimate.alias("precio_estimado")
    )
