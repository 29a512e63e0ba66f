"""Monthly price series for any product: means, price changes, eligibility and inflation.

A series is identified by the ``series_keys`` columns. Observations are averaged per day or month
before any window function is applied, so a window partition holds at most one row per calendar
day, regardless of how many observations the series has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, first, lag, when

from tianguis.functions.dates import months_since_year_zero, month_start
from tianguis.functions.prices import prices_differ, relative_change
from tianguis.operators.days import aggregate_per_day

WARM_UP_MONTHS = 12
INFLATION_FIGURES = [
    "precio_mensual",
    "precio_promedio_12m",
    "inflacion_mom",
    "inflacion_yoy",
]


def series_window(series_keys: Sequence[str], time_col: str = "mes") -> WindowSpec:
    """Return a window partitioned by series and ordered by time, ascending."""
    return Window.partitionBy(*series_keys).orderBy(time_col)


def compute_daily_means(
    prices: DataFrame, series_keys: Sequence[str], price_col: str = "precio_kg"
) -> DataFrame:
    """Compute the mean ``precio_kg`` per series and ``fecha``, ready for per-series windows."""
    return aggregate_per_day(
        prices, series_keys, col(price_col), together=series_keys
    ).drop("mes")


def compute_monthly_means(
    prices: DataFrame, series_keys: Sequence[str], price_col: str = "precio_kg"
) -> DataFrame:
    """Compute the mean ``precio_mensual`` and the count ``n_obs`` per series and month ``mes``."""
    return prices.groupBy(*series_keys, month_start("fecha").alias("mes")).agg(
        avg(price_col).alias("precio_mensual"), count(price_col).alias("n_obs")
    )


def compute_pooled_means(monthly: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Roll monthly means up to coarser series, weighted by ``n_obs``, and add ``n_series``."""
    weighted_sum = F.sum(col("precio_mensual") * col("n_obs"))
    return monthly.groupBy(*series_keys, "mes").agg(
        (weighted_sum / F.sum("n_obs")).alias("precio_mensual"),
        count("*").alias("n_series"),
    )


def with_change_flag(monthly: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``changed``: 1 if the price differs from the previous month with a price, else 0."""
    price_changed = prices_differ(
        col("precio_mensual"), lag("precio_mensual").over(series_window(series_keys))
    )
    return monthly.withColumn("changed", when(price_changed, 1).otherwise(0))


def with_eligibility(monthly: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``primer_cambio`` (the series' first price change) and ``elegible_desde`` (a year later).

    Series often start with a constant placeholder price. The first real price then looks like an
    inflation spike, so months only become eligible a year after it.
    """
    first_change = F.min(when(col("changed") == 1, col("mes")))
    return (
        with_change_flag(monthly, series_keys)
        .withColumn(
            "primer_cambio", first_change.over(Window.partitionBy(*series_keys))
        )
        .withColumn("elegible_desde", add_months("primer_cambio", WARM_UP_MONTHS))
    )


def filter_eligible_months(monthly: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Keep the months eligible for inflation metrics. A series with a constant price has none."""
    eligible = with_eligibility(monthly, series_keys).filter(
        col("mes") >= col("elegible_desde")
    )
    return eligible.select(*monthly.columns)


def inflation(monthly: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute MoM and YoY inflation and a 12-row rolling mean over the eligible months.

    The lags are 1 and 12 rows rather than calendar months, so a gap in a series moves the
    comparison further back.
    """
    window = series_window(series_keys)
    price = col("precio_mensual")
    lagged = filter_eligible_months(monthly, series_keys).withColumns(
        {
            "precio_mes_anterior": lag(price, 1).over(window),
            "precio_ano_anterior": lag(price, 12).over(window),
            "precio_promedio_12m": avg(price).over(window.rowsBetween(-11, 0)),
        }
    )
    return lagged.withColumns(
        {
            "inflacion_mom": relative_change(price, col("precio_mes_anterior")),
            "inflacion_yoy": relative_change(price, col("precio_ano_anterior")),
        }
    )


def calendar_lag(
    value: Column | str, months: int, series_keys: Sequence[str]
) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or null if it is missing."""
    window = Window.partitionBy(*series_keys).orderBy(months_since_year_zero("mes"))
    return first(value).over(window.rangeBetween(-months, -months))


def months_since_previous(series_keys: Sequence[str], rows_back: int = 1) -> Column:
    """Return the number of calendar months since the row ``rows_back`` earlier in the series."""
    return months_since_year_zero("mes") - months_since_year_zero(
        lag("mes", rows_back).over(series_window(series_keys))
    )


def with_run_number(
    df: DataFrame, is_run_start: Column, window: WindowSpec
) -> DataFrame:
    """Add a 1-based ``run`` number that increments wherever ``is_run_start`` is true or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flagged = df.withColumn("run", when(~is_run_start, 0).otherwise(1))
    return flagged.withColumn("run", F.sum("run").over(cumulative_window))


def filter_latest_month(df: DataFrame) -> DataFrame:
    """Keep only the rows with the latest ``mes``."""
    return df.filter(col("mes") == df.agg(F.max("mes")).scalar())
