"""Entity resolution for city spellings and catalog entries that refer to the same place."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from tianguis.domain import CITY_KEY
from tianguis.functions.text import normalise_name
from tianguis.operators.components import find_connected_components
from tianguis.operators.fuzzy import fuzzy_join_names
from tianguis.operators.joins import join_aggregate
from tianguis.operators.series import INFLATION_FIGURES, inflation, compute_pooled_means
from tianguis.sources.scratch import checkpoint_rows


def suggest_spellings(staged_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Suggest the closest same-state catalog name, within two edits, for each unmatched city."""
    unmatched_df = checkpoint_rows(
        staged_df.select(*CITY_KEY).distinct().join(catalog_df, CITY_KEY, "anti")
    )
    states_df = unmatched_df.select("estado_raw").distinct()
    candidates_df = join_aggregate(
        catalog_df, states_df, ["estado_raw"], "semi"
    ).select(
        "estado_raw", col("ciudad_raw").alias("ciudad_sugerida"), "ciudad_canonical"
    )
    matches_df = fuzzy_join_names(
        unmatched_df, "ciudad_raw", candidates_df, "ciudad_sugerida", ["estado_raw"]
    )
    best_match = F.min(struct("distance", "ciudad_sugerida", "ciudad_canonical"))
    return unmatched_df.join(
        matches_df.groupBy(*CITY_KEY).agg(best_match.alias("best")), CITY_KEY, "left"
    ).select(
        *CITY_KEY,
        "best.ciudad_sugerida",
        "best.ciudad_canonical",
        col("best.distance").alias("distancia"),
    )


def group_places(reported_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Label every reported or catalog name with its group's first name and size.

    Two names are linked if they share a municipality code or, within a state, a canonical or
    normalised name. Groups are the connected components of these links.
    """
    members_df = checkpoint_rows(
        reported_df.select(*CITY_KEY)
        .distinct()
        .join(catalog_df, CITY_KEY, "full")
        .select(struct(*CITY_KEY).alias("member"), _build_link_keys().alias("links"))
    )
    edges_df = members_df.select("member", explode("links").alias("link"))
    non_root_members_df = find_connected_components(edges_df, "member", "link")
    non_root_counts_df = non_root_members_df.groupBy("root").agg(
        count("*").alias("n_followers")
    )
    components_df = members_df.join(non_root_members_df, "member", "left")
    components_df = components_df.withColumn("root", coalesce("root", "member"))
    return join_aggregate(components_df, non_root_counts_df, ["root"], "left").select(
        "member.*",
        col("root.estado_raw").alias("estado_grupo"),
        col("root.ciudad_raw").alias("ciudad_grupo"),
        (zeroifnull("n_followers") + 1).alias("n_miembros"),
    )


def spliced_inflation(monthly_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute inflation after pooling a state's spellings of each canonical name into one series.

    Spellings missing from the catalog fall back to their raw name. ``n_grafias`` counts the
    spellings with a price in each month.
    """
    series_key = ["estado_raw", "ciudad", "canal"]
    joined_df = monthly_df.join(catalog_df, CITY_KEY, "left")
    resolved_df = joined_df.withColumn(
        "ciudad", coalesce("ciudad_canonical", "ciudad_raw")
    )
    return inflation(compute_pooled_means(resolved_df, series_key), series_key).select(
        *series_key, "mes", col("n_series").alias("n_grafias"), *INFLATION_FIGURES
    )


def _build_link_keys() -> Column:
    def build_key(kind: str, scope: Column, value: Column) -> Column:
        fields = lit(kind).alias("kind"), scope.alias("scope"), value.alias("value")
        return when(value.isNotNull(), struct(*fields))

    state = col("estado_raw")
    return array_compact(
        array(
            build_key("code", lit(""), col("inegi_municipio_code")),
            build_key("canonical", state, col("ciudad_canonical")),
            build_key("letters", state, nullif(normalise_name("ciudad_raw"), lit(""))),
        )
    )
