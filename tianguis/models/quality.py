"""Data quality checks for each warehouse relation."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tianguis.domain import CHANNELS, CITY_KEY, MAX_PRICE, MIN_PRICE, REGIONS
from tianguis.models.staging import day_bitmask, series_month_key
from tianguis.operators.checks import (
    AcceptedValues,
    Between,
    Check,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    find_offenders,
)
from tianguis.session import run_concurrently
from tianguis.sources.literals import create_literal_df

# Key columns used to identify failing rows in each relation.
ROW_KEYS = {
    "city_catalog": CITY_KEY,
    "staging_prices": ["price_id"],
    "dim_city": CITY_KEY,
    "fact_prices_daily": ["price_id"],
    "mart_price_inflation": ["city_id", "canal", "mes"],
    "mart_price_dispersion": ["canal", "mes"],
    "mart_channel_gap": ["city_id", "mes"],
}


def _build_not_null_checks(*columns: str) -> list[NotNull]:
    return [NotNull(column) for column in columns]


CATALOG_ROW_CHECKS = [
    *_build_not_null_checks(
        *CITY_KEY,
        "ciudad_canonical",
        "inegi_state_code",
        "inegi_municipio_code",
        "region",
    ),
    AcceptedValues("region", REGIONS),
]
CATALOG_KEY_CHECK = UniqueCombination(*CITY_KEY)


def get_checks(relation: str, relations: Mapping[str, DataFrame]) -> list[Check]:
    """Return the checks for a relation. ``relations`` supplies parent tables for foreign keys."""
    match relation:
        case "city_catalog":
            return [*CATALOG_ROW_CHECKS, CATALOG_KEY_CHECK]
        case "staging_prices":
            return [
                *_build_not_null_checks(
                    "price_id", *CITY_KEY, "fecha", "precio_kg", "canal"
                ),
                Unique("price_id", series_month_key(), day_bitmask()),
                AcceptedValues("canal", CHANNELS),
            ]
        case "dim_city":
            return [
                *_build_not_null_checks(
                    "city_id", *CITY_KEY, "ciudad_canonical", "inegi_state_code"
                ),
                Unique("city_id"),
            ]
        case "fact_prices_daily":
            return [
                *_build_not_null_checks(
                    "price_id", "city_id", "fecha", "canal", "precio_kg"
                ),
                Unique("price_id"),
                Relationship("city_id", relations["dim_city"]),
                Between("precio_kg", MIN_PRICE, MAX_PRICE),
            ]
        case "mart_price_inflation":
            return _build_not_null_checks("city_id", "mes", "precio_mensual")
        case "mart_price_dispersion":
            return _build_not_null_checks("mes", "canal", "n_ciudades")
        case "mart_channel_gap":
            return _build_not_null_checks("city_id", "mes")
    raise KeyError(f"No checks are declared for {relation}")


def failures(
    relations: Mapping[str, DataFrame], relation_names: Iterable[str]
) -> DataFrame:
    """Run the checks for the named relations and return all violations."""

    def find_violations(name: str) -> DataFrame:
        violations_df = find_offenders(
            relations[name], ROW_KEYS[name], get_checks(name, relations)
        )
        return violations_df.select(lit(name).alias("relation"), "*")

    spark = next(iter(relations.values())).sparkSession
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(find_violations, name) for name in relation_names)
        ),
    )


def results(relations: Mapping[str, DataFrame], violations_df: DataFrame) -> DataFrame:
    """Return one row per declared check with its ``violations`` count and whether it passed."""
    checks_df = create_literal_df(
        violations_df.sparkSession,
        "relation string, check_name string, column_name string, violations bigint",
        [
            (r, c.name, c.column_name, 0)
            for r in relations
            for c in get_checks(r, relations)
        ],
    )
    return (
        checks_df.union(violations_df.select(*checks_df.columns))
        .groupBy("relation", "check_name", "column_name")
        .agg(F.sum("violations").alias("violations"))
        .withColumn("passed", col("violations") == 0)
    )
