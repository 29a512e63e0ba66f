"""Jobs that ingest re-scrapes and report the resulting price revisions."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tianguis.domain import CITY_KEY, PRICE_KEY, REPORT_KEY, SERIES_KEY
from tianguis.functions.dates import to_utc_date
from tianguis.functions.text import surrogate_key
from tianguis.models import revisions
from tianguis.models.staging import stage_prices
from tianguis.operators.series import INFLATION_FIGURES, inflation
from tianguis.plans.prepared import read_staged
from tianguis.plans.snapshot import Snapshot
from tianguis.plans.standing import open_current_store
from tianguis.sources.inputs import PRICE_SCRAPES, RAW_PRICES
from tianguis.sources.scratch import checkpoint_rows, resolve_output_root
from tianguis.sources.store import (
    CITY_SCRAPE_KEY,
    MONTH_PARTITION_COLUMNS,
    city_partitioner,
    month_partition_columns,
)
from tianguis.sources.tables import PartitionedTable


def partition_replace(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each re-scraped report's partition with its latest scrape and return the store."""
    store = open_current_store(spark, data_dir, resolve_output_root(spark, out_dir))
    store.replace(revisions.get_latest_scrapes(PRICE_SCRAPES.read(spark, data_dir)))
    return store.read()


def revision_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain every version of each daily price with its validity interval (SCD Type 2).

    All ingested scrapes are logged in monthly partitions, so a batch only needs the new ones and
    late-arriving scrapes are ordered correctly. Only months with prices in the batch are recomputed.
    """
    root = resolve_output_root(spark, out_dir)
    partition_cols = [*MONTH_PARTITION_COLUMNS, "canal"]
    observation_key = ["estado", "ciudad", "fecha", "canal", "scraped_at", "archived"]

    def to_observations(df: DataFrame, archived: bool) -> DataFrame:
        flagged = df.withColumn("archived", lit(archived))
        return _with_month_partitions(flagged.select(*observation_key, "precio_kg"))

    incoming = to_observations(PRICE_SCRAPES.read(spark, data_dir), archived=False)
    scrape_log = PartitionedTable(
        spark, f"{root}/scrape_log", incoming.schema, partition_cols
    )
    schema = f"{revisions.VERSIONS_SCHEMA}, anio int, mes_del_ano int"
    history = PartitionedTable(
        spark, f"{root}/revision_history", schema, partition_cols
    )
    if RAW_PRICES.exists(spark, data_dir) and not scrape_log.is_seeded():
        archive = to_observations(
            RAW_PRICES.read(spark, data_dir, bounded=True), archived=True
        )
        scrape_log.seed(scrape_log.deal(archive, CITY_SCRAPE_KEY))
    updated_partitions = scrape_log.upsert(incoming, observation_key)
    stale_partitions = {
        *updated_partitions,
        *(scrape_log.folders().keys() - history.folders().keys()),
    }
    versions = revisions.history(
        scrape_log.read(stale_partitions, bounded=True), city_partitioner(history)
    )
    history.replace(_with_month_partitions(versions))
    return history.read().drop(*MONTH_PARTITION_COLUMNS)


def store_snapshot_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    until: date = date.max,
    out_dir: str | None = None,
) -> DataFrame:
    """Snapshot the store to retain the prices that re-scrapes overwrite or delete.

    Each UTC day of scrapes is one run, which updates the store and then the snapshot. A scheduled
    run only needs that day's scrapes and only rewrites the affected months.
    """
    root = resolve_output_root(spark, out_dir)
    scrapes = PRICE_SCRAPES.read(spark, data_dir)
    snapshot = Snapshot(open_current_store(spark, data_dir, root), f"{root}/snapshot")
    snapshot.start()
    scrape_dates = scrapes.select(to_utc_date("scraped_at")).distinct().collect()
    for day in sorted(day for (day,) in scrape_dates if day <= until):
        # Filter on a timestamp range so that the predicate is pushed down to the scan.
        day_start, day_end = (
            datetime.combine(day, bound, UTC) for bound in (time.min, time.max)
        )
        snapshot.run(day, scrapes.filter(col("scraped_at").between(day_start, day_end)))
    return snapshot.read()


def prices_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = datetime(2025, 6, 25, tzinfo=UTC),
) -> DataFrame:
    """Return the daily prices known as of ``moment``. A naive datetime is treated as UTC."""
    moment = moment.replace(tzinfo=moment.tzinfo or UTC)
    return revisions.get_prices_as_of(_read_all_scrapes(spark, data_dir), moment)


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the prices that the latest re-scrapes would add, remove or change."""
    scrapes = PRICE_SCRAPES.read(spark, data_dir)
    return revisions.diff_latest_scrapes(RAW_PRICES.read(spark, data_dir), scrapes)


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of the latest re-scrapes on the national monthly prices."""
    return revisions.compute_revision_impact(
        RAW_PRICES.read(spark, data_dir), PRICE_SCRAPES.read(spark, data_dir)
    )


def fact_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert new scrapes into a table with one price per key, rewriting only the affected months.

    ``accion`` records the action applied to a row by the last merge into its month. Re-merging the
    same scrapes leaves prices and timestamps unchanged, but marks previously inserted rows updated.
    """
    partition_cols = [*MONTH_PARTITION_COLUMNS, "canal"]
    archive = stage_prices(RAW_PRICES.read(spark, data_dir, bounded=True))
    schema = _with_price_id(
        _with_month_partitions(revisions.deduplicate_prices(archive))
    ).schema
    path = f"{resolve_output_root(spark, out_dir)}/current_prices"
    table = PartitionedTable(spark, path, schema, partition_cols)
    if not table.is_seeded():
        deduplicated = revisions.deduplicate_prices(archive, city_partitioner(table))
        table.seed(_with_price_id(_with_month_partitions(deduplicated)))
    source = stage_prices(PRICE_SCRAPES.read(spark, data_dir, spread=True))
    table.merge(
        _with_month_partitions(source.select(*PRICE_KEY, "precio_kg", "scraped_at")),
        lambda target, changes: _with_price_id(
            _with_month_partitions(revisions.upsert(target, changes))
        ),
    )
    return table.read().drop(*MONTH_PARTITION_COLUMNS)


def incremental_inflation_refresh(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the inflation mart from re-scrapes, without reading old daily rows.

    The first run stores the archive's monthly sums and mart. The sums of re-scraped reports are
    then replaced. A month only affects itself and later months, so the mart is rewritten for the
    revised channels from the earliest revised year onward.
    """
    root = f"{resolve_output_root(spark, out_dir)}/incremental"
    archive_sums = revisions.monthly_sums(read_staged(spark, data_dir))
    sums_table = PartitionedTable(
        spark, f"{root}/monthly_sums", archive_sums.schema, REPORT_KEY
    )
    sums_table.seed(archive_sums)
    old_sums = sums_table.read()
    archive_mart = _compute_inflation_by_year(old_sums)
    mart = PartitionedTable(
        spark, f"{root}/inflation", archive_mart.schema, ["canal", "anio"]
    )
    mart.seed(archive_mart)

    scrapes = PRICE_SCRAPES.read(spark, data_dir)
    latest_times = revisions.get_latest_scrape_times(scrapes)
    report_partitions = sums_table.partitions_of(latest_times)
    new_sums = checkpoint_rows(
        revisions.monthly_sums(
            stage_prices(revisions.get_latest_scrapes(scrapes, latest_times))
        )
    )
    affected_sums = sums_table.read(report_partitions).unionByName(new_sums)
    if revised_partitions := mart.partitions_of(
        affected_sums.withColumn("anio", F.year("priced_month"))
    ):
        channels = {c for c, _ in revised_partitions}
        first_year = min(year for _, year in revised_partitions)
        current_sums = old_sums.join(latest_times, REPORT_KEY, "anti").unionByName(
            new_sums
        )
        recomputed = _compute_inflation_by_year(
            current_sums.filter(col("canal").isin(*channels))
        )
        stale_partitions = [
            (c, year)
            for c, year in mart.folders()
            if c in channels and year >= first_year
        ]
        mart.replace(recomputed.filter(col("anio") >= first_year), stale_partitions)
    # Write the sums last, so that a restart can still see which months the old sums covered.
    sums_table.replace(new_sums, report_partitions)
    return mart.read().drop("anio")


def _with_month_partitions(prices: DataFrame) -> DataFrame:
    return prices.withColumns(month_partition_columns("fecha"))


def _with_price_id(prices: DataFrame) -> DataFrame:
    return prices.select(surrogate_key(*PRICE_KEY).alias("price_id"), "*")


def _compute_inflation_by_year(sums: DataFrame) -> DataFrame:
    return inflation(revisions.compute_monthly_from_sums(sums), SERIES_KEY).select(
        surrogate_key(*CITY_KEY).alias("city_id"),
        *("canal", "mes", *INFLATION_FIGURES),
        F.year("mes").alias("anio"),
    )


def _read_all_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = RAW_PRICES.read(spark, data_dir, bounded=True)
    return archive.unionByName(PRICE_SCRAPES.read(spark, data_dir, bounded=True))
