"""The three monthly marts: inflation, dispersion and channel gap.

Each joins the catalog only after aggregation, when even a heavily skewed city is reduced to one
row per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    isnull,
    min_by,
    stddev_samp,
    struct,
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
from tianguis.functions.dates import month_start
from tianguis.functions.prices import round_for_comparison, relative_change
from tianguis.models.star import CITY_LABELS, describe
from tianguis.operators.joins import join_aggregate
from tianguis.operators.series import inflation, compute_pooled_means

INFLATION_MEASURES = [
    "precio_mensual",
    "precio_mes_anterior",
    "precio_ano_anterior",
    "precio_promedio_12m",
    "inflacion_mom",
    "inflacion_yoy",
]
GAP_MEASURES = [
    "precio_tortilleria",
    "precio_autoservicio",
    "gap_absoluto",
    "gap_relativo",
]


def compute_city_inflation(monthly_df: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year inflation for each series' eligible months."""
    # Partition by city rather than series so the catalog join can reuse the shuffle at any size.
    return inflation(monthly_df.repartition(*CITY_KEY), SERIES_KEY)


def build_inflation_mart(monthly_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Enrich the output of ``compute_city_inflation`` with each city's key and names."""
    mart_df = describe(compute_city_inflation(monthly_df), cities_df)
    return mart_df.select(*CITY_LABELS, "canal", "mes", *INFLATION_MEASURES)


def filter_core_cities(cities_df: DataFrame) -> DataFrame:
    """Keep cities known not to be metropolitan zones, since zones double-count their core city."""
    return cities_df.filter(~col("is_zona_metropolitana"))


def build_dispersion_mart(
    monthly_df: DataFrame, cities_df: DataFrame, market: Sequence[str] = ("canal",)
) -> DataFrame:
    """Compute price dispersion across core cities per ``market`` and month.

    Observations are pooled across spellings that share a region and a canonical name.
    """
    price = col("precio_mensual")
    city_name = col("ciudad_canonical")
    core_cities_df = filter_core_cities(cities_df)
    pooled_df = compute_pooled_means(
        monthly_df.join(core_cities_df, CITY_KEY),
        ["region", "ciudad_canonical", *market],
    )
    # Only names that appear in multiple regions need to be shuffled for the distinct count.
    name_flags_df = core_cities_df.groupBy(city_name).agg(
        (F.min("region") != F.max("region")).alias("recurs")
    )
    flagged_df = join_aggregate(
        pooled_df, name_flags_df.filter("recurs"), ["ciudad_canonical"], "left"
    )
    n_distinct_names = count_if(isnull("recurs")) + count_distinct(
        when(col("recurs"), city_name)
    )
    return flagged_df.groupBy(*market, "mes").agg(
        n_distinct_names.alias("n_ciudades"),
        avg(price).alias("precio_promedio"),
        F.min(price).alias("precio_minimo"),
        F.max(price).alias("precio_maximo"),
        (F.max(price) - F.min(price)).alias("rango"),
        stddev_samp(price).alias("desviacion_estandar"),
        try_divide(stddev_samp(price), avg(price)).alias("coeficiente_variacion"),
        min_by(city_name, struct(round_for_comparison(price), city_name)).alias(
            "ciudad_mas_barata"
        ),
        min_by(city_name, struct(-round_for_comparison(price), city_name)).alias(
            "ciudad_mas_cara"
        ),
    )


def with_channel_gap(pivoted_df: DataFrame) -> DataFrame:
    """Keep rows with a price in both channels and add the shop premium over supermarkets."""
    shop_price = col("precio_tortilleria")
    supermarket_price = col("precio_autoservicio")
    return pivoted_df.filter(
        shop_price.isNotNull() & supermarket_price.isNotNull()
    ).withColumns(
        {
            "gap_absoluto": shop_price - supermarket_price,
            "gap_relativo": relative_change(shop_price, supermarket_price),
        }
    )


def pivot_channels(
    prices_df: DataFrame, date_col: str = "fecha", price_col: str = "precio_kg"
) -> DataFrame:
    """Pivot daily or monthly prices into per-city monthly means, with one column per channel."""

    def channel_mean(channel: str) -> Column:
        return avg(when(col("canal") == channel, col(price_col)))

    pivoted_df = (
        prices_df.filter(col("canal").isin(*CHANNELS))
        .groupBy(*CITY_KEY, month_start(date_col).alias("mes"))
        .agg(
            channel_mean(SHOP_CHANNEL).alias("precio_tortilleria"),
            channel_mean(SUPERMARKET_CHANNEL).alias("precio_autoservicio"),
        )
    )
    return with_channel_gap(pivoted_df)


def build_channel_gap_mart(pivoted_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Enrich the output of ``pivot_channels`` with each city's key and names."""
    return describe(pivoted_df, cities_df).select(*CITY_LABELS, "mes", *GAP_MEASURES)
