"""Streaming jobs that maintain live tables of prices, revisions and scrape health."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    dayofmonth,
    lit,
    negative,
    struct,
    when,
    xxhash64,
)

from tianguis.domain import (
    CHANNELS,
    CITY_KEY,
    PRICE_KEY,
    REPORT_KEY,
    SERIES_KEY,
    SHOP_CHANNEL,
    SUPERMARKET_CHANNEL,
)
from tianguis.functions import bitsets
from tianguis.functions.dates import month_start, to_utc_date
from tianguis.functions.prices import prices_differ, is_missing, is_plausible_price
from tianguis.models.marts import with_channel_gap
from tianguis.models.staging import stage_prices, with_city_key
from tianguis.sources.inputs import CITY_CATALOG, PRICE_SCRAPES, RAW_PRICES
from tianguis.sources.scratch import resolve_output_root
from tianguis.sources.store import month_partition_columns
from tianguis.streaming.live_tables import (
    city_partition_columns,
    aggregate_stream_by_partition,
    upsert_streaming_aggregate,
)
from tianguis.streaming.runner import BUCKETS, MAX_FILES_PER_BATCH

_HEALTH_COUNTS = ["n_rows", "n_missing", "n_implausible", "n_unlisted", "n_backdated"]


def stream_latest_price(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain a table of the latest plausible price for each city and channel.

    A revision to an earlier date never overwrites the price for a later date.
    """
    catalog = CITY_CATALOG.read(spark, data_dir)

    def enrich_with_catalog(series_df: DataFrame) -> DataFrame:
        enriched_df = series_df.select(*SERIES_KEY, "latest.*").join(
            catalog, CITY_KEY, "left"
        )
        return enriched_df.select(
            *SERIES_KEY,
            "ciudad_canonical",
            "region",
            "fecha",
            "precio_kg",
            "scraped_at",
        )

    latest_df = (
        stage_prices(PRICE_SCRAPES.stream(spark, data_dir, files_per_batch))
        .groupBy(*SERIES_KEY)
        .agg(F.max(struct("fecha", "scraped_at", "precio_kg")).alias("latest"))
    )
    root = resolve_output_root(spark, out_dir)
    table_name = "latest_prices"
    return upsert_streaming_aggregate(
        latest_df,
        root,
        table_name,
        SERIES_KEY,
        city_partition_columns(spark, root, table_name, buckets),
        enrich_with_catalog,
    )


def stream_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    buckets: int = BUCKETS // 2,
) -> DataFrame:
    """Maintain monthly mean prices per city, deduplicating rows however late they arrive.

    Prices rarely change within a month, so rows that differ only by day are stored as a single
    state row with a bitset of those days.
    """
    raw_df = with_city_key(RAW_PRICES.stream(spark, data_dir, files_per_batch))
    time_of_day = col("priced_at") - col("fecha").cast("timestamp_ntz")
    # The hash only needs to distinguish the few rows that share a series, month and price.
    origin_hash = xxhash64(
        "estado", "ciudad", time_of_day, *REPORT_KEY, "scraped_at", "source_url"
    )
    prices_df = raw_df.filter(is_plausible_price(col("precio_kg"))).select(
        *SERIES_KEY,
        "precio_kg",
        origin_hash.alias("origin"),
        month_start("fecha").alias("mes"),
        bitsets.of(dayofmonth("fecha")).alias("days"),
    )
    root = resolve_output_root(spark, out_dir)
    table_name = "monthly_prices"
    partition_cols = month_partition_columns("mes") | city_partition_columns(
        spark, root, table_name, buckets
    )
    return aggregate_stream_by_partition(
        prices_df,
        root,
        table_name,
        partition_cols,
        {"days": bit_or},
        _compute_monthly_means,
    )


def _compute_monthly_means(state: DataFrame) -> DataFrame:
    n_days = bitsets.size("days")
    return state.groupBy(*SERIES_KEY, "mes").agg(
        F.sum(n_days).alias("n_obs"),
        (F.sum(col("precio_kg") * n_days) / F.sum(n_days)).alias("precio_mensual"),
        date_add("mes", bitsets.highest_set_bit(bit_or("days")) - 1).alias(
            "ultima_fecha"
        ),
    )


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain a table of daily prices revised by later scrapes, removing reverted revisions."""
    # Ties within a scrape resolve to the highest price, so negate it in the struct passed to min.
    prices_df = stage_prices(
        PRICE_SCRAPES.stream(spark, data_dir, files_per_batch)
    ).select(
        *PRICE_KEY,
        struct("scraped_at", negative("precio_kg").alias("negated")).alias("first"),
        struct("scraped_at", "precio_kg").alias("last"),
    )
    root = resolve_output_root(spark, out_dir)
    table_name = "revision_alerts"
    partition_cols = month_partition_columns("fecha") | city_partition_columns(
        spark, root, table_name, buckets
    )
    return aggregate_stream_by_partition(
        prices_df,
        root,
        table_name,
        partition_cols,
        {"first": F.min, "last": F.max},
        _detect_price_changes,
    )


def _detect_price_changes(state: DataFrame) -> DataFrame:
    initial_price = -col("first.negated")
    current_price = col("last.precio_kg")
    return state.filter(prices_differ(initial_price, current_price)).select(
        *PRICE_KEY,
        initial_price.alias("precio_inicial"),
        current_price.alias("precio_actual"),
        col("first.scraped_at").alias("primer_scrape"),
        col("last.scraped_at").alias("ultimo_scrape"),
        (current_price / initial_price - 1).alias("cambio_relativo"),
    )


def stream_channel_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain the shop-supermarket price gap per city and day, however late either arrives."""

    def build_channel_struct(channel: str) -> Column:
        in_channel = col("canal") == channel
        return when(in_channel, struct("scraped_at", "precio_kg")).alias(channel)

    prices_df = (
        stage_prices(PRICE_SCRAPES.stream(spark, data_dir, files_per_batch))
        .filter(col("canal").isin(*CHANNELS))
        .select(*CITY_KEY, "fecha", *map(build_channel_struct, CHANNELS))
    )
    root = resolve_output_root(spark, out_dir)
    table_name = "daily_channel_gap"
    partition_cols = month_partition_columns("fecha") | city_partition_columns(
        spark, root, table_name, buckets
    )
    return aggregate_stream_by_partition(
        prices_df,
        root,
        table_name,
        partition_cols,
        dict.fromkeys(CHANNELS, F.max),
        _compute_price_gaps,
    )


def _compute_price_gaps(state: DataFrame) -> DataFrame:
    shop_price = col(SHOP_CHANNEL).precio_kg.alias("precio_tortilleria")
    supermarket_price = col(SUPERMARKET_CHANNEL).precio_kg.alias("precio_autoservicio")
    return with_channel_gap(
        state.select(*CITY_KEY, "fecha", shop_price, supermarket_price)
    )


def stream_scrape_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Count total, missing, implausible, unlisted and backdated rows per scrape day and channel.

    Duplicate rows are counted, so the state stores counts per batch ID to keep replays idempotent.
    """
    scrapes_df = with_city_key(PRICE_SCRAPES.stream(spark, data_dir, files_per_batch))
    prices_df = scrapes_df.select(
        to_utc_date("scraped_at").alias("dia"), *PRICE_KEY, "precio_kg"
    )
    count_batch = partial(_compute_batch_counts, CITY_CATALOG.read(spark, data_dir))
    agg_funcs = dict.fromkeys([*_HEALTH_COUNTS, "ultima_fecha"], F.max)
    root = resolve_output_root(spark, out_dir)
    partition_cols = month_partition_columns("dia")
    return aggregate_stream_by_partition(
        prices_df,
        root,
        "scrape_health",
        partition_cols,
        agg_funcs,
        _compute_daily_totals,
        count_batch,
    )


def _compute_batch_counts(
    catalog: DataFrame, batch: DataFrame, batch_id: int
) -> DataFrame:
    price = col("precio_kg")
    # Aggregate before the join so the catalog lookup runs per city and day rather than per row.
    city_counts_df = batch.groupBy("dia", *SERIES_KEY).agg(
        count("*").alias("n_rows"),
        count_if(is_missing(price)).alias("n_missing"),
        count_if(~is_missing(price) & ~is_plausible_price(price)).alias(
            "n_implausible"
        ),
        count_if(col("fecha") < month_start("dia")).alias("n_backdated"),
        F.max("fecha").alias("ultima_fecha"),
    )
    joined_df = city_counts_df.join(
        catalog.select(*CITY_KEY, lit(0).alias("n_unlisted")), CITY_KEY, "left"
    )
    totals_df = _compute_daily_totals(
        joined_df.withColumn("n_unlisted", coalesce("n_unlisted", "n_rows"))
    )
    return totals_df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def _compute_daily_totals(counts: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(col_name).alias(col_name) for col_name in _HEALTH_COUNTS]
    return counts.groupBy("dia", "canal").agg(
        *sum_exprs, F.max("ultima_fecha").alias("ultima_fecha")
    )
