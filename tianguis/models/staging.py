"""Staging layer: clean names, filter out implausible prices and add a surrogate key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    count_distinct,
    dayofmonth,
    desc,
    isnull,
    lit,
    when,
    xxhash64,
)

from tianguis.domain import CHANNELS, CITY_KEY, MIN_PRICE, PRICE_KEY
from tianguis.functions import bitsets
from tianguis.functions.dates import month_start
from tianguis.functions.prices import is_missing, is_plausible_price, known
from tianguis.functions.text import clean_name, concat_key_columns, surrogate_key
from tianguis.operators.joins import filter_by_keys
from tianguis.operators.ranking import with_position
from tianguis.sources.sizing import repartition_by_keys

# Name prefix that identifies a metropolitan zone.
METRO_PREFIX = "ZM "


def with_city_key(raw: DataFrame) -> DataFrame:
    """Add the cleaned state and city names that form the city key downstream of ingestion."""
    return raw.withColumns(
        {"estado_raw": clean_name("estado"), "ciudad_raw": clean_name("ciudad")}
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """Filter to rows with a plausible price, clean their names and add a surrogate key.

    Duplicates are retained so that data quality checks can report them. The metropolitan flag is
    derived from the original city name, before cleaning.
    """
    return with_city_key(raw.filter(is_plausible_price(col("precio_kg")))).select(
        surrogate_key(*PRICE_KEY).alias("price_id"),
        *CITY_KEY,
        "fecha",
        "precio_kg",
        "canal",
        "anio",
        "mes",
        col("ciudad")
        .startswith(METRO_PREFIX)
        .eqNullSafe(True)
        .alias("is_zona_metropolitana"),
        "scraped_at",
        "source_url",
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that ``stage_prices`` drops, with the rejection ``reason``."""
    price = col("precio_kg")
    reason = when(is_missing(price), "missing").when(price < MIN_PRICE, "too_low")
    # Check for NaN explicitly: Parquet statistics omit it, so a range filter alone could skip it.
    return raw.filter(is_missing(price) | ~is_plausible_price(price)).select(
        *(
            "estado",
            "ciudad",
            "fecha",
            "canal",
            "precio_kg",
            "scraped_at",
            "source_url",
        ),
        reason.otherwise("too_high").alias("reason"),
    )


def with_quarantine_reason(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rows with a plausible price, adding the ``reason`` a validated build quarantines them.

    The reason is ``unlisted_city`` for a city missing from the catalog, ``displaced_repeat`` for a
    superseded duplicate, and null for a valid row. Deduplication keeps the latest row per city, day
    and channel, breaking ties by highest price.
    """
    df = with_city_key(raw.filter(is_plausible_price(col("precio_kg"))))
    df = df.join(catalog.select(*CITY_KEY, lit(True).alias("listed")), CITY_KEY, "left")
    order_by = [
        desc("scraped_at"),
        desc("precio_kg"),
        "source_url",
        "anio",
        "mes",
        "ciudad",
    ]
    reason = when(isnull("listed"), "unlisted_city")
    reason = reason.when(col("posicion") > 1, "displaced_repeat")
    return with_position(df, PRICE_KEY, order_by).select(
        *raw.columns, reason.alias("reason")
    )


def collapse_duplicates(raw: DataFrame) -> DataFrame:
    """Deduplicate to one row per city, day and channel, averaging the non-missing prices.

    Duplicates are rare, so map-side aggregation would only make each scan task buffer all its rows.
    """
    prices = with_city_key(raw).select(*PRICE_KEY, "precio_kg", "scraped_at")
    return (
        repartition_by_keys(prices, PRICE_KEY, raw.count())
        .groupBy(*PRICE_KEY)
        .agg(
            avg(known(col("precio_kg"))).alias("precio_kg"),
            F.max("scraped_at").alias("scraped_at"),
            count("*").alias("n_rows"),
        )
    )


def find_violations(staged: DataFrame) -> DataFrame:
    """Find duplicate price keys and unknown channels, with row and distinct price counts."""

    def count_by_value(df: DataFrame, check_name: str, column: str) -> DataFrame:
        keys = lit(check_name).alias("check_name"), col(column).alias("value")
        return df.groupBy(*keys).agg(
            count("*").alias("n_rows"), count_distinct("precio_kg").alias("n_prices")
        )

    duplicate_keys = count_by_value(
        _filter_months_with_duplicates(staged), "unique", "price_id"
    ).filter("n_rows > 1")
    unknown_channels = count_by_value(
        staged.filter(~col("canal").isin(*CHANNELS)), "accepted_values", "canal"
    )
    return duplicate_keys.union(unknown_channels)


def series_month_key() -> Column:
    """Return a hash of a staged row's series and month."""
    # Concatenate the names as the surrogate key does, where ("a-b", "c") and ("a", "b-c") collide.
    return xxhash64(concat_key_columns(*CITY_KEY), "canal", month_start("fecha"))


def day_bitmask() -> Column:
    """Return a bitmask with only the bit for the row's day of the month set."""
    return bitsets.of(dayofmonth("fecha"))


def _filter_months_with_duplicates(staged: DataFrame) -> DataFrame:
    """Filter to the few months in which a series has more rows than distinct days."""
    df = staged.withColumn("month", series_month_key())
    has_duplicates = count("*") > bitsets.size(bit_or(day_bitmask()))
    duplicate_months = (
        df.groupBy("month").agg(has_duplicates.alias("repeats")).filter("repeats")
    )
    return filter_by_keys(df, col("month"), duplicate_months.select("month"))
