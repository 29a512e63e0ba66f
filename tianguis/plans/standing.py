"""Access to the store and catalog written by earlier jobs, with fallbacks to the input data."""

from pyspark.sql import DataFrame, SparkSession

from tianguis.sources.files import HadoopFiles
from tianguis.sources.inputs import CITY_CATALOG, RAW_PRICES
from tianguis.sources.store import CITY_SCRAPE_KEY, open_price_store
from tianguis.sources.tables import PartitionedTable, read_table

MERGED_CATALOG_PATH = "catalog/merged"


def open_current_store(
    spark: SparkSession, data_dir: str, root: str
) -> PartitionedTable:
    """Open the price store, recovering any pending write and seeding it from the archive, if any."""
    store = open_price_store(spark, root)
    if RAW_PRICES.exists(spark, data_dir) and not store.is_seeded():
        store.seed(
            store.deal(RAW_PRICES.read(spark, data_dir, bounded=True), CITY_SCRAPE_KEY)
        )
    else:
        store.recover()
    return store


def read_current_prices(
    spark: SparkSession,
    data_dir: str,
    root: str,
    spread: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Read the price store, falling back to the raw archive if nothing has been ingested."""
    if open_price_store(spark, root).exists():
        return open_current_store(spark, data_dir, root).read(bounded=bounded)
    return RAW_PRICES.read(spark, data_dir, spread, bounded)


def read_current_catalog(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Read the merged catalog, falling back to the input catalog before the first merge."""
    path = f"{root}/{MERGED_CATALOG_PATH}"
    if HadoopFiles(spark).exists(path):
        return read_table(spark, path, CITY_CATALOG.schema)
    return CITY_CATALOG.read(spark, data_dir)
