"""Mart readers for reports, backed by a published release or derived from raw prices."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from tianguis.domain import CITY_KEY, SERIES_KEY
from tianguis.functions.dates import month_start
from tianguis.models import marts, star
from tianguis.operators.joins import broadcast_if_small
from tianguis.operators.series import (
    filter_latest_month,
    series_window,
    compute_monthly_means,
)
from tianguis.plans.prepared import read_staged
from tianguis.sources.inputs import CITY_CATALOG
from tianguis.sources.releases import Release, has_release, get_latest_release
from tianguis.sources.scratch import checkpoint_rows


class Marts(Protocol):
    """Read interface for the marts used by reports."""

    def fact(self) -> DataFrame:
        """Return the daily price fact table."""

    def inflation(self) -> DataFrame:
        """Return the inflation mart."""

    def gaps(self) -> DataFrame:
        """Return the channel gap mart."""

    def latest_inflation(self, channel: str | None = None) -> DataFrame:
        """Return the inflation mart's latest month. With ``channel``, other channels may be omitted."""

    def latest_gaps(self) -> DataFrame:
        """Return the channel gap mart's latest month."""

    def describe(self, mart_df: DataFrame) -> DataFrame:
        """Enrich a mart with all columns of the city dimension."""


def open_marts(
    spark: SparkSession, data_dir: str, city_names: Sequence[str] | None = None
) -> Marts:
    """Open the latest release in ``data_dir``, falling back to marts derived from its raw prices.

    Pass canonical ``city_names`` to avoid deriving rows for cities that the report does not need.
    """
    if has_release(spark, data_dir):
        return PublishedMarts(get_latest_release(spark, data_dir))
    staged_df = read_staged(spark, data_dir)
    read_catalog = partial(CITY_CATALOG.read, spark, data_dir)
    if city_names is not None:
        city_keys_df = (
            read_catalog()
            .filter(col("ciudad_canonical").isin(list(city_names)))
            .select(*CITY_KEY)
        )
        staged_df = staged_df.join(broadcast_if_small(city_keys_df), CITY_KEY, "semi")
    return DerivedMarts(staged_df, read_catalog)


class PublishedMarts(Marts):
    """Marts read from a published release."""

    def __init__(self, release: Release):
        self.release = release

    def fact(self) -> DataFrame:
        return self.release.read("fact_prices_daily")

    def inflation(self) -> DataFrame:
        return self.release.read("mart_price_inflation")

    def gaps(self) -> DataFrame:
        return self.release.read("mart_channel_gap")

    def latest_inflation(self, channel: str | None = None) -> DataFrame:
        return filter_latest_month(self.inflation())

    def latest_gaps(self) -> DataFrame:
        return filter_latest_month(self.gaps())

    def describe(self, mart_df: DataFrame) -> DataFrame:
        cities_df = self.release.read("dim_city")
        missing_columns = [
            name for name in cities_df.columns if name not in mart_df.columns
        ]
        return mart_df.join(cities_df.select("city_id", *missing_columns), "city_id")


class DerivedMarts(Marts):
    """Marts derived lazily from staged prices, so a report computes only what it needs.

    A mart's latest month is never later than the latest month with a price, and is nearly always
    the same. Latest-month lookups therefore try that month first, reading as little data as
    possible, before falling back to a full scan of the mart.
    """

    def __init__(self, staged_df: DataFrame, read_catalog: Callable[[], DataFrame]):
        self.staged = staged_df
        self.catalog = read_catalog

    def fact(self) -> DataFrame:
        return star.build_daily_fact(self.staged, self.catalog())

    def inflation(self) -> DataFrame:
        return marts.compute_city_inflation(
            compute_monthly_means(self.staged, SERIES_KEY)
        )

    def gaps(self) -> DataFrame:
        return marts.pivot_channels(self.staged)

    def latest_inflation(self, channel: str | None = None) -> DataFrame:
        if channel is not None:
            latest_filter = (col("canal") == channel) & (
                col("mes") == self._last_priced_month()
            )
            if not (
                latest_df := checkpoint_rows(self.inflation().filter(latest_filter))
            ).isEmpty():
                return latest_df
        is_last = lead("mes").over(series_window(SERIES_KEY)).isNull()
        last_per_series_df = (
            self.inflation().withColumn("is_last", is_last).filter("is_last")
        )
        return filter_latest_month(checkpoint_rows(last_per_series_df))

    def latest_gaps(self) -> DataFrame:
        latest_prices_df = self.staged.filter(col("fecha") >= self._last_priced_month())
        gaps_df = checkpoint_rows(marts.pivot_channels(latest_prices_df))
        return (
            filter_latest_month(checkpoint_rows(self.gaps()))
            if gaps_df.isEmpty()
            else gaps_df
        )

    def describe(self, mart_df: DataFrame) -> DataFrame:
        return star.describe(mart_df, self.catalog())

    def _last_priced_month(self) -> date | None:
        return self.staged.agg(month_start(F.max("fecha"))).first()[0]
