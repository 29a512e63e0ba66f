"""Price revisions: track what changes when the service republishes a month.

Each scrape contains the full report to date, so a report's latest scrape supersedes earlier ones.
Datasets are compared with a union and a single aggregation, which avoids a join on the price key.
"""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, lit, max_by, struct, when

from tianguis.domain import CITY_KEY, PRICE_KEY, REPORT_KEY, SERIES_KEY
from tianguis.functions.dates import month_start
from tianguis.functions.prices import (
    prices_differ,
    is_plausible_price,
    is_revised,
    known,
)
from tianguis.models.staging import with_city_key
from tianguis.operators.days import aggregate_per_day
from tianguis.operators.joins import broadcast_if_small
from tianguis.operators.windows import (
    GroupWindow,
    fits_one_task,
    apply_skew_aware_window,
)
from tianguis.sources.sizing import Partitioner, get_task_columns

MAX_PUSHDOWN_REPORTS = 50
VERSIONS_SCHEMA = """
    estado_raw string, ciudad_raw string, fecha date, canal string, version int, precio_kg double,
    valid_from timestamp, valid_to timestamp, is_current boolean
"""

_MONTH_KEY = [*SERIES_KEY, "mes"]
_DAY_KEY = [*_MONTH_KEY, "fecha"]


def get_latest_scrape_times(scrapes: DataFrame) -> DataFrame:
    """Return the latest ``scraped_at`` per report, with a broadcast hint if the result is small."""
    return broadcast_if_small(
        scrapes.groupBy(*REPORT_KEY).agg(F.max("scraped_at").alias("scraped_at"))
    )


def get_latest_scrapes(
    scrapes: DataFrame, latest_times: DataFrame | None = None
) -> DataFrame:
    """Return all rows from the latest scrape of each report."""
    latest_times = (
        get_latest_scrape_times(scrapes) if latest_times is None else latest_times
    )
    return scrapes.join(latest_times, [*REPORT_KEY, "scraped_at"], "semi").select(
        *scrapes.columns
    )


def history(df: DataFrame, partitioner: Partitioner | None = None) -> DataFrame:
    """Return every version of each daily price with its validity interval (SCD Type 2)."""
    n_scrapes = _count_scrapes(df)
    observed = _get_observations(df, n_scrapes, partitioner)
    day_key = [*_DAY_KEY, *get_task_columns(observed)]
    return apply_skew_aware_window(
        observed, day_key, ["scraped_at"], _versions, at_most=n_scrapes
    )


def get_prices_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest observation of each daily price at or before ``as_of``."""
    as_of_df = df.filter(col("scraped_at") <= lit(as_of))
    return (
        _get_observations(as_of_df, _count_scrapes(as_of_df))
        .groupBy(*PRICE_KEY, "mes")
        .agg(
            max_by("precio_kg", "scraped_at").alias("precio_kg"),
            F.max("scraped_at").alias("scraped_at"),
            count("*").alias("n_observations"),
        )
        .drop("mes")
    )


def _count_scrapes(df: DataFrame) -> int:
    """Count distinct scrape times, an upper bound on the number of observations per price."""
    return df.select("scraped_at").distinct().count()


def _get_observations(
    df: DataFrame, n_scrapes: int, partitioner: Partitioner | None = None
) -> DataFrame:
    """Aggregate to one nullable price per scrape, city, day and channel."""
    df = with_city_key(df).select(*PRICE_KEY, "scraped_at", "precio_kg")
    partition_cols = _MONTH_KEY if fits_one_task(n_scrapes) else ()
    if partitioner and partition_cols:
        df, partition_cols = partitioner(df), ()
    keys = [*SERIES_KEY, "scraped_at", *get_task_columns(df)]
    return aggregate_per_day(df, keys, known(col("precio_kg")), partition_cols)


def _versions(observed: DataFrame, by_scrape: GroupWindow) -> DataFrame:
    price = col("precio_kg")
    scraped_at = col("scraped_at")
    previous = col("before")
    lagged = by_scrape.previous(observed, "before", struct(scraped_at, price))
    changes = lagged.filter(
        previous.isNull() | is_revised(previous.precio_kg, price)
    ).drop("before")
    changes = by_scrape.following(
        by_scrape.sum_before(changes, "older", lit(1)), "valid_to", scraped_at
    )
    return changes.select(
        *PRICE_KEY,
        (col("older") + 1).cast("int").alias("version"),
        price,
        scraped_at.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *get_task_columns(observed),
    )


def diff_latest_scrapes(stored: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Return the daily prices that the latest scrapes would add, remove or change."""
    latest_times = get_latest_scrape_times(scrapes)
    old_df = _filter_by_reports(stored, latest_times).withColumn("is_new", lit(False))
    new_df = get_latest_scrapes(scrapes, latest_times).withColumn("is_new", lit(True))
    is_new = col("is_new")
    price = known(col("precio_kg"))
    keys = [*REPORT_KEY, *CITY_KEY, "fecha"]
    comparison = (
        with_city_key(old_df.unionByName(new_df))
        .groupBy(*keys)
        .agg(
            bool_and(is_new).alias("only_new"),
            bool_and(~is_new).alias("only_old"),
            avg(when(~is_new, price)).alias("precio_anterior"),
            avg(when(is_new, price)).alias("precio_nuevo"),
        )
    )
    change_type = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(is_revised(col("precio_anterior"), col("precio_nuevo")), "changed")
    )
    labelled = comparison.select(
        *keys, change_type.alias("cambio"), "precio_anterior", "precio_nuevo"
    )
    return labelled.dropna(subset="cambio")


def _filter_by_reports(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Filter to the given reports, pushing their months down to the scan if there are few."""
    months = reports.select("anio", "mes").take(MAX_PUSHDOWN_REPORTS + 1)
    if len(months) <= MAX_PUSHDOWN_REPORTS:
        predicates = [
            (col("anio") == year) & (col("mes") == month) for year, month in set(months)
        ]
        df = df.filter(reduce(or_, predicates, lit(False)))
    return df.join(reports, REPORT_KEY, "semi")


def compute_revision_impact(stored: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Compare national monthly prices before and after the latest scrapes, in a single pass."""
    latest_times = get_latest_scrape_times(scrapes)
    replaced_reports = latest_times.withColumnRenamed("scraped_at", "replaced_at")
    old_df = stored.join(replaced_reports, REPORT_KEY, "left").withColumns(
        {"before": lit(True), "after": col("replaced_at").isNull()}
    )
    new_df = get_latest_scrapes(scrapes, latest_times).withColumns(
        {"before": lit(False), "after": lit(True)}
    )
    price = col("precio_kg")
    before = col("before")
    after = col("after")
    city_prices = (
        with_city_key(old_df.drop("replaced_at").unionByName(new_df))
        .filter(is_plausible_price(price))
        .groupBy(*SERIES_KEY, month_start("fecha").alias("mes"))
        .agg(*(avg(when(col(side), price)).alias(side) for side in ("before", "after")))
    )
    abs_revision = when(prices_differ(before, after), F.abs(after - before))
    return city_prices.groupBy("canal", "mes").agg(
        count(before).alias("n_antes"),
        count(after).alias("n_despues"),
        avg(before).alias("precio_antes"),
        avg(after).alias("precio_despues"),
        count(abs_revision).alias("n_revisadas"),
        F.max(abs_revision).alias("mayor_revision"),
    )


def deduplicate_prices(
    staged: DataFrame, partitioner: Partitioner | None = None
) -> DataFrame:
    """Build a merge target with the latest price per key, breaking ties by highest price."""
    prices = _tag_merge_side(staged, is_source=False)
    return _resolve_merge(partitioner(prices) if partitioner else prices)


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the latest price per key and its merge action (``accion``). The source wins ties."""
    return _resolve_merge(
        _tag_merge_side(target, is_source=False).union(
            _tag_merge_side(source, is_source=True)
        )
    )


def _tag_merge_side(prices: DataFrame, is_source: bool) -> DataFrame:
    return prices.select(
        *PRICE_KEY, "scraped_at", lit(is_source).alias("is_source"), "precio_kg"
    )


def _resolve_merge(prices: DataFrame) -> DataFrame:
    task_cols = get_task_columns(prices)
    latest = prices.groupBy(*PRICE_KEY, *task_cols).agg(
        F.max(struct("scraped_at", "is_source", "precio_kg")).alias("winner"),
        bool_and("is_source").alias("is_new"),
    )
    change_type = when(col("is_new"), "inserted").when(
        col("winner.is_source"), "updated"
    )
    action = change_type.otherwise("kept").alias("accion")
    return latest.select(
        *PRICE_KEY, "winner.precio_kg", "winner.scraped_at", action, *task_cols
    )


def monthly_sums(staged: DataFrame) -> DataFrame:
    """Compute monthly price sums and counts per report, so each report can be replaced alone."""
    return staged.groupBy(
        *REPORT_KEY, *CITY_KEY, month_start("fecha").alias("priced_month")
    ).agg(F.sum("precio_kg").alias("total"), count("*").alias("n_obs"))


def compute_monthly_from_sums(sums: DataFrame) -> DataFrame:
    """Compute monthly mean prices, partitioned by series for downstream window functions."""
    return (
        sums.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, col("priced_month").alias("mes"))
        .agg((F.sum("total") / F.sum("n_obs")).alias("precio_mensual"))
    )
