"""Dashboard queries over the inflation and channel gap marts.

Reports that name cities expect mart rows joined to the city dimension. Snapshot reports expect only
the rows of the mart's latest month. National figures are unweighted means across cities.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, year

from tianguis.domain import CITY_KEY
from tianguis.functions.prices import round_for_comparison
from tianguis.models.marts import GAP_MEASURES
from tianguis.operators.ranking import first_per_group, top, with_position
from tianguis.operators.series import series_window

_NAME_COLUMNS = ["ciudad_canonical", "estado_canonical", "region"]


def national_trend(inflation_df: DataFrame) -> DataFrame:
    """Compute the mean price of catalog cities per month and channel."""
    grouped = _filter_listed_cities(inflation_df).groupBy("mes", "canal")
    return grouped.agg(avg("precio_mensual").alias("precio")).orderBy("mes", "canal")


def compute_headline_figures(latest_df: DataFrame) -> DataFrame:
    """Compute the mean price and annual inflation of catalog cities per channel."""
    aggregations = avg("precio_mensual").alias("precio"), avg("inflacion_yoy").alias(
        "inflacion_yoy"
    )
    return _filter_listed_cities(latest_df).groupBy("canal").agg(*aggregations)


def compute_price_by_municipality(latest_df: DataFrame, channel: str) -> DataFrame:
    """Average prices by municipality code and name. A metro zone and its core city share a code."""
    return (
        _filter_listed_cities(_filter_by_channel(latest_df, channel))
        .groupBy(col("inegi_municipio_code").alias("cvegeo"), "ciudad_canonical")
        .agg(avg("precio_mensual").alias("precio"))
    )


def list_city_names(inflation_df: DataFrame) -> DataFrame:
    """Return the distinct canonical city names, sorted."""
    names_df = _filter_listed_cities(inflation_df).select(
        col("ciudad_canonical").alias("value")
    )
    return names_df.distinct().orderBy("value")


def get_city_trends(
    inflation_df: DataFrame, city_names: Sequence[str], channel: str
) -> DataFrame:
    """Return monthly prices for the cities with the given canonical names."""
    return (
        _filter_by_channel(inflation_df, channel)
        .filter(col("ciudad_canonical").isin(list(city_names)))
        .select("mes", "city_id", "ciudad_canonical", "precio_mensual")
        .orderBy("mes", "ciudad_canonical", "city_id")
    )


def rank_cities_by_price(latest_df: DataFrame, channel: str) -> DataFrame:
    """Rank all catalog cities by descending price."""
    order_by = [round_for_comparison("precio_mensual").desc(), *CITY_KEY]
    ranked_df = with_position(
        _filter_listed_cities(_filter_by_channel(latest_df, channel)), ["mes"], order_by
    )
    return ranked_df.select(
        "posicion", *_NAME_COLUMNS, "precio_mensual", "inflacion_yoy"
    )


def get_most_expensive_cities(latest_df: DataFrame, channel: str, k: int) -> DataFrame:
    """Return the ``k`` most expensive cities, including those missing from the catalog."""
    order_by = [round_for_comparison("precio_mensual").desc(), *CITY_KEY]
    top_cities_df = top(_filter_by_channel(latest_df, channel), order_by, k)
    return top_cities_df.select("posicion", "ciudad_canonical", "precio_mensual")


def compute_smoothed_inflation(inflation_df: DataFrame, channel: str) -> DataFrame:
    """Compute mean annual inflation per month and its trailing three-month moving average."""
    national_df = (
        _filter_by_channel(inflation_df, channel)
        .dropna(subset="inflacion_yoy")
        .groupBy("mes", "canal")
        .agg(avg("inflacion_yoy").alias("yoy_raw"))
    )
    moving_avg = avg("yoy_raw").over(series_window(["canal"]).rowsBetween(-2, 0))
    return national_df.withColumn("inflacion_yoy_nacional", moving_avg).orderBy("mes")


def get_top_inflation_peaks(inflation_df: DataFrame, channel: str, k: int) -> DataFrame:
    """Return the top ``k`` canonical names by peak annual inflation, each with its peak month."""
    peaks_df = _get_peak_months(_filter_by_channel(inflation_df, channel))
    return top(
        peaks_df, [round_for_comparison("inflacion_yoy").desc(), "ciudad_canonical"], k
    ).select(
        *("posicion", "ciudad_canonical", "estado_canonical", "mes", "canal"),
        *("precio_mensual", "inflacion_yoy"),
    )


def summarise_peak_years(inflation_df: DataFrame) -> DataFrame:
    """Summarise the count and size of canonical names' inflation peaks per channel and year."""
    yearly_df = (
        _get_peak_months(inflation_df)
        .groupBy("canal", year("mes").alias("anio"))
        .agg(
            count("*").alias("n_ciudades"),
            avg("inflacion_yoy").alias("yoy_promedio"),
            F.max("inflacion_yoy").alias("yoy_maximo"),
        )
    )
    share = col("n_ciudades") / F.sum("n_ciudades").over(Window.partitionBy("canal"))
    return yearly_df.withColumn("participacion", share).orderBy("canal", "anio")


def channel_trend(gaps_df: DataFrame) -> DataFrame:
    """Compute each channel's mean price and the mean relative gap per month."""
    national_df = gaps_df.groupBy("mes").agg(
        avg("precio_tortilleria").alias("precio_tortilleria"),
        avg("precio_autoservicio").alias("precio_autoservicio"),
        avg("gap_relativo").alias("gap_promedio"),
    )
    return national_df.orderBy("mes")


def compute_gap_trend(gaps_df: DataFrame) -> DataFrame:
    """Compute the mean relative gap per month."""
    return channel_trend(gaps_df).select("mes", "gap_promedio")


def rank_cities_by_gap(latest_gaps_df: DataFrame) -> DataFrame:
    """Rank all cities by descending relative gap."""
    ranked_df = with_position(
        latest_gaps_df,
        ["mes"],
        [round_for_comparison("gap_relativo").desc(), *CITY_KEY],
    )
    return ranked_df.select("posicion", *_NAME_COLUMNS, *GAP_MEASURES)


def get_city_history(fact_df: DataFrame, city_name: str) -> DataFrame:
    """Return all daily prices for the cities with the given canonical name."""
    history_df = fact_df.filter(col("ciudad_canonical") == city_name)
    return history_df.select(
        *_NAME_COLUMNS, "fecha", "canal", "precio_kg", "scraped_at", "source_url"
    )


def _get_peak_months(inflation_df: DataFrame) -> DataFrame:
    """Return the row with the highest annual inflation per canonical name and channel."""
    order_by = [round_for_comparison("inflacion_yoy").desc(), "mes", *CITY_KEY]
    valid_df = _filter_listed_cities(inflation_df).dropna(subset="inflacion_yoy")
    return first_per_group(valid_df, ["ciudad_canonical", "canal"], order_by)


def _filter_listed_cities(df: DataFrame) -> DataFrame:
    return df.filter(col("ciudad_canonical").isNotNull())


def _filter_by_channel(df: DataFrame, channel: str) -> DataFrame:
    return df.filter(col("canal") == channel)
