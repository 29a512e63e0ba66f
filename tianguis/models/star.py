"""The star schema: the city dimension and the daily price fact table.

The catalog grows with the data, so no join forces a broadcast. Spark broadcasts it while it is
under the session's broadcast threshold. Above that, it shuffles and splits skewed city partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, quarter

from tianguis.domain import CITY_KEY, PRICE_KEY
from tianguis.functions.dates import weekday_from_sunday
from tianguis.functions.text import surrogate_key
from tianguis.operators.joins import lookup_join

CITY_LABELS = ["city_id", "ciudad_canonical", "estado_canonical", "region"]


def describe(df: DataFrame, cities: DataFrame, bounded: bool = False) -> DataFrame:
    """Add ``city_id`` and the catalog or dimension attributes, which are null for unmatched cities.

    For daily prices from a ``bounded`` scan, task size stays bounded for any number of cities.
    """
    city_id = surrogate_key(*CITY_KEY)
    # Hash before the join so that matched cities are hashed once each, not once per row.
    cities = cities.withColumn("city_id", city_id)
    if bounded:
        joined = lookup_join(df, cities, CITY_KEY, ["anio"], bounded=True)
    else:
        joined = df.join(cities, CITY_KEY, "left")
    return joined.withColumn("city_id", coalesce("city_id", city_id))


def build_city_dimension(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per city that has a price, including cities missing from the catalog."""
    return describe(prices.select(*CITY_KEY).distinct(), catalog).select(
        "city_id", *catalog.columns
    )


def build_daily_fact(
    staged: DataFrame, cities: DataFrame, bounded: bool = False
) -> DataFrame:
    """Enrich each staged price with its city key and attributes, quarter and weekday."""
    attributes = cities.select(
        *CITY_KEY, "ciudad_canonical", "estado_canonical", "region", "inegi_state_code"
    )
    return describe(staged.drop("price_id"), attributes, bounded).select(
        # Hash after the join, since digests do not compress and would double the shuffle size.
        surrogate_key(*PRICE_KEY).alias("price_id"),
        *CITY_LABELS,
        "inegi_state_code",
        "fecha",
        "canal",
        "precio_kg",
        "is_zona_metropolitana",
        "anio",
        "mes",
        quarter("fecha").cast("bigint").alias("trimestre"),
        weekday_from_sunday("fecha").cast("bigint").alias("dia_semana"),
        "scraped_at",
        "source_url",
    )
