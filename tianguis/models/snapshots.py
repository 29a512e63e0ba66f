"""SCD Type 2 history of the stored prices, built from successive snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tianguis.domain import PRICE_KEY
from tianguis.functions.prices import prices_differ
from tianguis.models.staging import stage_prices
from tianguis.sources.sizing import Partitioner, get_task_columns

VERSIONS_SCHEMA = """
    estado_raw string, ciudad_raw string, fecha date, canal string, version int, precio_kg double,
    valid_from date, valid_to date, cierre string
"""
_VERSION_FIELDS = ["version", "precio_kg", "valid_from", "valid_to", "cierre"]


def extend(
    versions: DataFrame,
    stored: DataFrame,
    snapshot_date: date | None,
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Update the version history from a snapshot of all stored rows for the same months.

    An open version is closed as ``withdrawn`` if its key no longer has a plausible price, or as
    ``revised`` if the mean price changed. A key with a price but no open version gets a new one.
    Changes from an earlier run on the same date are rolled back first, so reruns are idempotent.
    """
    as_of = lit(snapshot_date).cast("date")
    prior_versions = versions.filter(
        col("valid_from").isNull() | (col("valid_from") < as_of)
    )
    is_closed = coalesce(col("valid_to") < as_of, lit(False))
    open_version = when(~is_closed, struct("precio_kg", "valid_from"))
    combined = prior_versions.select(
        *PRICE_KEY, "version", open_version.alias("open")
    ).unionByName(
        stage_prices(stored).select(*PRICE_KEY, "precio_kg"), allowMissingColumns=True
    )
    combined = partitioner(combined) if partitioner else combined
    keys = [*PRICE_KEY, *get_task_columns(combined)]
    comparison = combined.groupBy(*keys).agg(
        zeroifnull(F.max("version")).alias("last"),
        F.max("open.precio_kg").alias("old"),
        F.max("open.valid_from").alias("since"),
        avg("precio_kg").alias("new"),
    )
    old_price = col("old")
    new_price = col("new")
    last_version = col("last")
    close_reason = when(new_price.isNull(), "withdrawn").when(
        prices_differ(old_price, new_price), "revised"
    )
    existing_row = (
        last_version,
        old_price,
        col("since"),
        when(close_reason.isNotNull(), as_of),
        close_reason,
    )
    new_row = last_version + 1, new_price, as_of, lit(None), lit(None)
    existing_row, new_row = (
        struct(*(value.alias(name) for value, name in zip(values, _VERSION_FIELDS)))
        for values in (existing_row, new_row)
    )
    version_rows = array(
        existing_row, when(old_price.isNull() | close_reason.isNotNull(), new_row)
    )
    updated_versions = comparison.select(*keys, inline(version_rows)).dropna(
        subset="precio_kg"
    )
    closed_versions = prior_versions.filter(is_closed).select(
        *PRICE_KEY, *_VERSION_FIELDS
    )
    return closed_versions.unionByName(updated_versions, allowMissingColumns=True)
