"""Monthly prices compared across states, regions, municipalities and metropolitan zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping, when

from tianguis.domain import CITY_KEY, SERIES_KEY
from tianguis.models.marts import filter_core_cities
from tianguis.operators.ranking import with_standing


def rollup_prices(monthly_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Roll up core city prices to the state, regional and national levels."""
    national_key = ["canal", "mes"]
    region_key = ["region", *national_key]
    state_key = ["region", "estado_canonical", *national_key]
    level = (
        when(grouping("region") == 1, "nacional")
        .when(grouping("estado_canonical") == 1, "region")
        .otherwise("estado")
    )
    measures = {
        "n_ciudades": count("*"),
        "precio_promedio": avg("precio_mensual"),
        "precio_minimo": F.min("precio_mensual"),
        "precio_maximo": F.max("precio_mensual"),
    }
    return (
        monthly_df.join(filter_core_cities(catalog_df), CITY_KEY)
        .groupingSets([state_key, region_key, national_key], *state_key)
        .agg(
            level.alias("nivel"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("nivel", *state_key, *measures)
    )


def compute_population_weighted_price(
    monthly_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Compute the population-weighted and unweighted national mean of municipality prices."""
    populated_cities_df = filter_core_cities(catalog_df).filter(
        col("population_2020") > 0
    )
    price = col("price")
    population = col("people")
    return (
        monthly_df.join(populated_cities_df, CITY_KEY)
        .groupBy("canal", "mes", "inegi_municipio_code")
        .agg(
            avg("precio_mensual").alias("price"),
            F.max("population_2020").alias("people"),
        )
        .groupBy("canal", "mes")
        .agg(
            count("*").alias("n_municipios"),
            F.sum(population).alias("poblacion"),
            (F.sum(price * population) / F.sum(population)).alias("precio_ponderado"),
            avg(price).alias("precio_simple"),
        )
    )


def rank_within_state(monthly_df: DataFrame) -> DataFrame:
    """Rank cities within each state by descending price, with their deviation from its median."""
    state_key = ["estado_raw", "canal", "mes"]
    price = col("precio_mensual")
    city_prices_df = monthly_df.select(*SERIES_KEY, "mes", price)
    return with_standing(
        city_prices_df, state_key, "precio_mensual", "ciudad_raw"
    ).select(
        *city_prices_df.columns,
        col("group_size").alias("n_ciudades"),
        col("median").alias("mediana_estatal"),
        (price / col("median") - 1).alias("desviacion"),
        col("rank").alias("posicion"),
    )


def metro_premium(monthly_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute each metro zone's price premium over the core city with the same municipality code."""
    is_metro_zone = col("is_zona_metropolitana")
    price = col("precio_mensual")
    return (
        monthly_df.join(catalog_df.filter(is_metro_zone.isNotNull()), CITY_KEY)
        .groupBy("inegi_municipio_code", "canal", "mes")
        .agg(
            avg(when(is_metro_zone, price)).alias("precio_zona"),
            avg(when(~is_metro_zone, price)).alias("precio_ciudad"),
        )
        .withColumn("prima", col("precio_zona") / col("precio_ciudad") - 1)
        .dropna(subset="prima")
    )
