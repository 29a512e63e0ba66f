"""Per-series price dynamics: price spells, inflation episodes, trends, seasonality and outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expm1,
    lag,
    lead,
    log,
    max_by,
    min_by,
    month,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from tianguis.domain import (
    CHANNELS,
    CITY_KEY,
    SERIES_KEY,
    SHOP_CHANNEL,
    SUPERMARKET_CHANNEL,
)
from tianguis.functions.dates import months_since_year_zero, month_start
from tianguis.functions.prices import (
    PRICE_TOLERANCE,
    round_for_comparison,
    prices_differ,
    relative_change,
)
from tianguis.operators.joins import broadcast_if_small, join_aggregate
from tianguis.operators.ranking import medians
from tianguis.operators.series import (
    calendar_lag,
    series_window,
    inflation,
    months_since_previous,
    with_run_number,
)
from tianguis.sources.scratch import checkpoint_rows


def compute_calendar_inflation(monthly_df: DataFrame) -> DataFrame:
    """Return year-over-year inflation using both the mart's 12-row lag and a calendar lag."""
    price = col("precio_mensual")
    return inflation(monthly_df, SERIES_KEY).select(
        *SERIES_KEY,
        "mes",
        price,
        "inflacion_yoy",
        months_since_previous(SERIES_KEY, rows_back=12).alias("meses_atras"),
        relative_change(price, calendar_lag(price, 12, SERIES_KEY)).alias(
            "inflacion_yoy_calendario"
        ),
    )


def find_price_spells(daily_df: DataFrame) -> DataFrame:
    """Return one row per price spell: a run of observed days with an unchanged price in a series."""
    day_window = series_window(SERIES_KEY, "fecha")
    price = col("precio_kg")
    spells_df = (
        with_run_number(
            daily_df, prices_differ(price, lag(price).over(day_window)), day_window
        )
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("fecha").alias("desde"),
            F.max("fecha").alias("hasta"),
            count("*").alias("n_dias"),
            min_by(price, "fecha").alias("precio"),
        )
    )
    spell_window = series_window(SERIES_KEY, "desde")
    return spells_df.drop("run").withColumns(
        {
            "cambio_relativo": relative_change(
                col("precio"), lag("precio").over(spell_window)
            ),
            "es_ultimo": lead("desde").over(spell_window).isNull(),
        }
    )


def inflation_episodes(monthly_df: DataFrame, threshold: float) -> DataFrame:
    """Return each series' runs of consecutive months with annual inflation above ``threshold``."""
    high_inflation_df = inflation(monthly_df, SERIES_KEY).filter(
        round_for_comparison("inflacion_yoy") > threshold
    )
    return (
        with_run_number(
            high_inflation_df,
            months_since_previous(SERIES_KEY) > 1,
            series_window(SERIES_KEY),
        )
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("mes").alias("desde"),
            F.max("mes").alias("hasta"),
            count("*").cast("int").alias("n_meses"),
            F.max("inflacion_yoy").alias("yoy_maximo"),
            avg("inflacion_yoy").alias("yoy_promedio"),
        )
        .drop("run")
    )


def compute_long_run_growth(monthly_df: DataFrame, min_months: int) -> DataFrame:
    """Compute total growth and the log-linear annual rate of series with at least ``min_months``."""
    price = col("precio_mensual")
    years = months_since_year_zero("mes") / 12
    log_price = log(price)
    first_price = min_by(price, "mes")
    last_price = max_by(price, "mes")
    regression_df = monthly_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_meses"),
        first_price.alias("precio_inicial"),
        last_price.alias("precio_final"),
        (last_price / first_price).alias("multiplo"),
        expm1(regr_slope(log_price, years)).alias("tasa_anual"),
        when(_has_variation(price), _safe_corr(log_price, years) ** 2).alias("r2"),
    )
    return regression_df.filter(col("n_meses") >= min_months)


def find_outliers(
    staged_df: DataFrame, threshold: float, min_rows: int = 3
) -> DataFrame:
    """Return prices that deviate from their series' monthly median by more than ``threshold``."""
    price = col("precio_kg")
    month_key = [*SERIES_KEY, "mes"]
    prices_df = staged_df.select(
        *SERIES_KEY, month_start("fecha").alias("mes"), "fecha", price, "scraped_at"
    )
    # The median lies between the min and max, so only months with a wide range can contain outliers.
    has_wide_range = (count("*") >= min_rows) & (
        F.max(price) / F.min(price) - 1 > threshold - PRICE_TOLERANCE
    )
    candidate_months_df = (
        prices_df.groupBy(*month_key).agg(has_wide_range.alias("wide")).filter("wide")
    )
    candidates_df = checkpoint_rows(
        prices_df.join(broadcast_if_small(candidate_months_df), month_key, "semi")
    )
    return (
        join_aggregate(
            candidates_df,
            medians(candidates_df, month_key, "precio_kg", "mediana"),
            month_key,
        )
        .withColumn("desviacion", price / col("mediana") - 1)
        .filter(round_for_comparison(F.abs("desviacion")) > threshold)
        .select(*SERIES_KEY, "fecha", price, "scraped_at", "mediana", "desviacion")
    )


def compute_seasonality(monthly_df: DataFrame) -> DataFrame:
    """Aggregate month-over-month changes across cities and years by channel and calendar month."""
    season_key = ["canal", "mes_del_ano"]
    change = col("change")
    changes_df = checkpoint_rows(
        _compute_monthly_ratios(monthly_df).select(
            "canal",
            month("mes").alias("mes_del_ano"),
            (col("ratio") - 1).alias("change"),
        )
    )
    stats_df = changes_df.groupBy(*season_key).agg(
        count("*").alias("n_pasos"),
        avg(change).alias("cambio_promedio"),
        count_if(change > PRICE_TOLERANCE).alias("n_subidas"),
        count_if(change < -PRICE_TOLERANCE).alias("n_bajadas"),
    )
    return stats_df.join(
        medians(changes_df, season_key, "change", "cambio_mediano"), season_key
    ).select(
        *season_key,
        "n_pasos",
        "cambio_promedio",
        "cambio_mediano",
        "n_subidas",
        "n_bajadas",
    )


def compute_comovement(monthly_df: DataFrame, min_months: int) -> DataFrame:
    """Correlate and regress monthly log price changes of shops against supermarkets, per city."""

    def channel_log_change(channel: str) -> Column:
        return F.max(when(col("canal") == channel, log("ratio"))).alias(channel)

    # Repartition by city so the window and both aggregations share a single shuffle.
    pivoted_df = (
        _compute_monthly_ratios(
            monthly_df.filter(col("canal").isin(*CHANNELS)).repartition(*CITY_KEY)
        )
        .groupBy(*CITY_KEY, "mes")
        .agg(*map(channel_log_change, CHANNELS))
        .dropna(subset=CHANNELS)
    )
    shop_change = col(SHOP_CHANNEL)
    supermarket_change = col(SUPERMARKET_CHANNEL)
    both_vary = _has_variation(shop_change) & _has_variation(supermarket_change)
    regression_df = pivoted_df.groupBy(*CITY_KEY).agg(
        count("*").alias("n_meses"),
        when(both_vary, _safe_corr(shop_change, supermarket_change)).alias(
            "correlacion"
        ),
        when(both_vary, regr_slope(shop_change, supermarket_change)).alias("traspaso"),
    )
    return regression_df.filter(col("n_meses") >= min_months)


def _compute_monthly_ratios(monthly_df: DataFrame) -> DataFrame:
    """Add the price ``ratio`` to the previous calendar month, dropping rows that have none."""
    price = col("precio_mensual")
    ratio = price / calendar_lag(price, 1, SERIES_KEY)
    return monthly_df.withColumn("ratio", ratio).dropna(subset="ratio")


def _has_variation(value: Column) -> Column:
    return prices_differ(F.max(value), F.min(value))


def _safe_corr(y: Column, x: Column) -> Column:
    """Return the Pearson correlation, or null for a constant series, where ``corr`` would fail."""
    return try_divide(covar_pop(y, x), stddev_pop(y) * stddev_pop(x))
