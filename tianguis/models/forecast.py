"""Twelve-month price forecasts per series, with holdout actuals for evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    exp,
    explode,
    least,
    lit,
    log,
    max_by,
    median,
    pmod,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tianguis.domain import CITY_KEY
from tianguis.functions.dates import months_since_year_zero
from tianguis.functions.prices import prices_differ
from tianguis.operators.joins import broadcast_if_small
from tianguis.operators.series import compute_monthly_means
from tianguis.sources.scratch import checkpoint_rows

MONTHS_PER_YEAR = 12
MIN_HISTORY_MONTHS = 24
# At this precision, log changes between plausible prices have under 100,000 distinct values. This
# bounds the median's aggregation buffer regardless of the number of cities.
RISE_DECIMALS = 4


def forecast_prices(
    staged_df: DataFrame,
    holdout_months: int,
    market: Sequence[str] = ("canal",),
    min_history: int = MIN_HISTORY_MONTHS,
) -> DataFrame:
    """Forecast each series from a cutoff ``holdout_months`` before the latest month.

    A city's own history is a weak predictor, so its cutoff price is projected along the typical
    growth path of its ``market``. Series with no price change in the past year get a flat forecast,
    and series with fewer than ``min_history`` observed months are excluded.
    """
    series_key = [*CITY_KEY, *market]
    month_offset = col("ahead")
    price = col("precio_mensual")
    monthly_df = checkpoint_rows(
        _align_to_cutoff(staged_df, series_key, holdout_months)
    )
    growth_paths_df = broadcast_if_small(
        _compute_median_paths(monthly_df.filter(month_offset <= 0), market)
    )
    cutoff_prices_df = monthly_df.filter(
        (month_offset == 0) & (col("n_months") >= min_history)
    )
    log_change = zeroifnull(when(col("moves"), col("typical_rise")))
    actuals_df = monthly_df.filter(month_offset > 0).select(
        *series_key, "mes", price.alias("precio_real")
    )
    return (
        cutoff_prices_df.withColumn(
            "horizonte", explode(sequence(lit(1), lit(MONTHS_PER_YEAR)))
        )
        .join(growth_paths_df, [*market, "horizonte"], "left")
        .withColumn("precio_previsto", price * exp(log_change))
        .withColumn("mes", add_months("mes", col("horizonte")))
        .join(actuals_df, [*series_key, "mes"], "left")
        .select(*series_key, "mes", "horizonte", "precio_real", "precio_previsto")
    )


def _align_to_cutoff(
    staged_df: DataFrame, series_key: Sequence[str], holdout_months: int
) -> DataFrame:
    """Return monthly prices with their offset in months from the cutoff (``ahead``).

    ``horizonte`` is the number of months since the previous anniversary of the cutoff, and ``rise``
    is the log price change over that period.
    """
    cutoff_month = staged_df.agg(
        months_since_year_zero(F.max("fecha")) - holdout_months
    ).scalar()
    price = col("precio_mensual")
    horizon = col("horizonte")
    month_window = Window.partitionBy(*series_key).orderBy("ahead")
    past_year_window = month_window.rangeBetween(-MONTHS_PER_YEAR, 0)
    base_price = F.max(when(horizon == MONTHS_PER_YEAR, price)).over(
        month_window.rangeBetween(-MONTHS_PER_YEAR, -1)
    )
    return (
        compute_monthly_means(staged_df, series_key)
        .withColumn("ahead", months_since_year_zero("mes") - cutoff_month)
        .withColumn("horizonte", pmod(col("ahead") - 1, MONTHS_PER_YEAR) + 1)
        .withColumns(
            {
                "n_months": row_number().over(month_window),
                "moves": prices_differ(
                    F.max(price).over(past_year_window),
                    F.min(price).over(past_year_window),
                ),
                "rise": log(price / base_price),
            }
        )
    )


def _compute_median_paths(history_df: DataFrame, market: Sequence[str]) -> DataFrame:
    """Compute the median log change across cities per market and horizon, based on past years.

    This captures trend, seasonality and price stickiness together. Inflation spikes are temporary,
    so the path uses the lower of the latest year's value and the median across years.
    """
    log_change = col("rise")
    return (
        history_df.dropna(subset="rise")
        .groupBy(*market, "horizonte", "ahead")
        .agg(median(F.round(log_change, RISE_DECIMALS)).alias("rise"))
        .groupBy(*market, "horizonte")
        .agg(
            least(median(log_change), max_by(log_change, "ahead")).alias("typical_rise")
        )
    )
