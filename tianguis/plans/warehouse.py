"""Jobs that build, validate and publish the star schema and its marts.

They read the store and the merged catalog that earlier jobs wrote to ``out_dir``. If either is
missing, they fall back to the archive or the catalog in ``data_dir``.
"""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tianguis.domain import SERIES_KEY
from tianguis.functions.dates import month_start
from tianguis.models import marts, restatements, star
from tianguis.models.staging import stage_prices, with_quarantine_reason
from tianguis.operators.series import compute_monthly_means
from tianguis.plans.build import LAYERS, Build, write_relation
from tianguis.plans.catalog import catalog_merge
from tianguis.plans.ingestion import ingest_backfill, ingest_latest_month
from tianguis.plans.standing import read_current_catalog, read_current_prices
from tianguis.session import run_concurrently
from tianguis.sources.files import HadoopFiles
from tianguis.sources.literals import create_literal_df
from tianguis.sources.releases import (
    DATASETS,
    Release,
    create_draft_release,
    has_release,
    get_latest_release,
    new_release,
)
from tianguis.sources.scratch import (
    drop_materialised,
    resolve_output_root,
    rescan_bounded,
    materialise,
)
from tianguis.sources.tables import write_table

log = logging.getLogger(__name__)


def dim_city(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the dimension of all cities with prices, with their catalog names, codes and region."""
    staged, catalog, warehouse_dir = _load_inputs(spark, data_dir, out_dir)
    return write_relation(
        star.build_city_dimension(staged, catalog), warehouse_dir, "dim_city"
    )


def fact_prices_daily(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the daily price fact table with its calendar columns, and the city dimension."""
    root = resolve_output_root(spark, out_dir)
    staged, catalog, warehouse_dir = _load_inputs(spark, data_dir, root, for_fact=True)
    fact = star.build_daily_fact(staged, catalog, bounded=True)
    written_fact, _ = run_concurrently(
        spark,
        lambda: write_relation(fact, warehouse_dir, "fact_prices_daily"),
        lambda: dim_city(spark, data_dir, out_dir=root),
    )
    return written_fact


def mart_price_inflation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of monthly prices per city and channel, with monthly and annual inflation."""
    staged, catalog, warehouse_dir = _load_inputs(spark, data_dir, out_dir)
    mart = marts.build_inflation_mart(
        compute_monthly_means(staged, SERIES_KEY), catalog
    )
    return write_relation(mart, warehouse_dir, "mart_price_inflation")


def mart_price_dispersion(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of monthly price dispersion, with the cheapest and most expensive cities."""
    staged, catalog, warehouse_dir = _load_inputs(spark, data_dir, out_dir)
    mart = marts.build_dispersion_mart(
        compute_monthly_means(staged, SERIES_KEY), catalog
    )
    return write_relation(mart, warehouse_dir, "mart_price_dispersion")


def mart_channel_gap(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of monthly gaps between shop and supermarket prices in each city."""
    staged, catalog, warehouse_dir = _load_inputs(spark, data_dir, out_dir)
    mart = marts.build_channel_gap_mart(marts.pivot_channels(staged), catalog)
    return write_relation(mart, warehouse_dir, "mart_channel_gap")


def warehouse_build(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build and validate the whole warehouse, and return each relation's row count.

    Failed checks are recorded in ``quality_results`` and do not block the build.
    """
    build = _build_with_checks(spark, data_dir, out_dir)
    row_counts = [
        build.relations[name].agg(
            lit(name).alias("relation"),
            lit(layer).alias("layer"),
            count("*").alias("n_rows"),
        )
        for name, layer in LAYERS.items()
    ]
    return reduce(DataFrame.union, row_counts)


def quality_suite(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and count the violations of each data quality check."""
    return _build_with_checks(spark, data_dir, out_dir).results


def quality_failures(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and list every row or value that fails a data quality check."""
    return _build_with_checks(spark, data_dir, out_dir).failures


def quality_gate(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build each relation only if its upstream checks pass, and publish only if all checks pass.

    Returns each relation's status. A skipped relation keeps its existing table, and the outcome of
    the run is appended to the ``runs`` table.
    """
    root = resolve_output_root(spark, out_dir)
    build = _create_build(spark, data_dir, root)
    if _run_quality_gate(build, root):
        with new_release(spark, root) as release:
            build.copy_published(release)

    relations = create_literal_df(
        spark, "relation string", [(name,) for name in LAYERS]
    )
    n_failed = count_if(~col("passed")).cast("int")
    statuses = build.results.groupBy("relation").agg(
        when(n_failed == 0, "passed").otherwise("failed").alias("status"),
        n_failed.alias("n_failed"),
    )
    return relations.join(statuses, "relation", "left").fillna({"status": "skipped"})


def publish_release(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the dimension, fact and marts, and return row counts and month ranges."""
    root = resolve_output_root(spark, out_dir)
    _build_and_publish(spark, data_dir, root)
    release = get_latest_release(spark, root)
    return reduce(
        DataFrame.union,
        [_summarise_dataset(name, release.read(name)) for name in DATASETS],
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the latest month, then rebuild the warehouse from the store, validate and publish it.

    Failed checks are treated as warnings. Returns the published channel gap mart.
    """
    root = resolve_output_root(spark, out_dir)
    ingest_latest_month(spark, data_dir, out_dir=root)
    with new_release(spark, root) as release:
        _create_build(spark, data_dir, root, release).run().check()
    return get_latest_release(spark, root).read("mart_channel_gap")


def backfill_to_release(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2019,
    last_year: int = 2025,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a validated release from landed pages and catalog edits, without requiring an archive.

    Superseded duplicates and rows for cities missing from the catalog would fail the checks, so
    they are written to ``quarantine/held_prices``. Returns the published inflation mart, or an
    empty DataFrame if a check fails.
    """
    root = resolve_output_root(spark, out_dir)
    year_range = {"first_year": first_year, "last_year": last_year}
    ingested, merged_catalog = run_concurrently(
        spark,
        lambda: ingest_backfill(spark, data_dir, **year_range, out_dir=root),
        lambda: catalog_merge(spark, data_dir, out_dir=root).drop("accion"),
    )
    flagged = materialise(with_quarantine_reason(ingested, merged_catalog))
    write_table(flagged.dropna(subset="reason"), root, "quarantine/held_prices")
    draft = create_draft_release(spark, root)
    scans = (flagged, rescan_bounded(flagged))
    valid, bounded_valid = (df.filter("reason IS NULL").drop("reason") for df in scans)
    passed = _run_quality_gate(
        Build(valid, merged_catalog, f"{root}/warehouse", draft.folder, bounded_valid),
        root,
    )
    spark.catalog.dropTempView("staging_prices")
    drop_materialised(flagged)
    if passed:
        draft.publish()
    name = "mart_price_inflation"
    mart = draft.read(name) if passed else create_literal_df(spark, DATASETS[name])
    return mart.drop("precio_mes_anterior", "precio_ano_anterior", "inflacion_yoy")


def catalog_rollout(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply the catalog edits in a new release and report which published figures they restate.

    If no release exists, a baseline is first published from the unedited catalog. If the latest
    release already includes all the edits, the build is skipped and the rollout that produced it is
    reported again. Failed checks are treated as warnings.
    """
    root = resolve_output_root(spark, out_dir)
    files = HadoopFiles(spark)
    monthly = (
        None
        if has_release(spark, root)
        else _build_and_publish(spark, data_dir, root).monthly
    )
    before = after = get_latest_release(spark, root)
    merged_catalog = catalog_merge(spark, data_dir, out_dir=root).drop("accion")
    cities = before.read("dim_city")
    if (
        not star.build_city_dimension(cities, merged_catalog)
        .exceptAll(cities)
        .isEmpty()
    ):
        after = create_draft_release(spark, root)
        _create_build(spark, data_dir, root, after.folder, monthly).run().check()
        files.write_text(f"{after.folder}/_RESTATES", before.id)
        after.publish()
    elif files.exists(f"{after.folder}/_RESTATES"):
        before = Release(spark, root, files.read_text(f"{after.folder}/_RESTATES"))

    def read_before_and_after(dataset: str) -> tuple[DataFrame, DataFrame]:
        return before.read(dataset), after.read(dataset)

    restated_counts = restatements.restated_rows(
        *read_before_and_after("fact_prices_daily")
    )
    return restatements.with_dispersion(
        restated_counts, *read_before_and_after("mart_price_dispersion")
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None, for_fact: bool = False
) -> tuple[DataFrame, DataFrame, str]:
    """Return the staged prices, the current catalog and the warehouse directory."""
    root = resolve_output_root(spark, out_dir)
    staged = stage_prices(
        read_current_prices(spark, data_dir, root, spread=for_fact, bounded=for_fact)
    )
    return staged, read_current_catalog(spark, data_dir, root), f"{root}/warehouse"


def _create_build(
    spark: SparkSession,
    data_dir: str,
    root: str,
    release: str | None = None,
    monthly: DataFrame | None = None,
) -> Build:
    raw = read_current_prices(spark, data_dir, root, spread=True)
    bounded_raw = read_current_prices(spark, data_dir, root, spread=True, bounded=True)
    catalog = read_current_catalog(spark, data_dir, root)
    return Build(raw, catalog, f"{root}/warehouse", release, bounded_raw, monthly)


def _build_and_publish(spark: SparkSession, data_dir: str, root: str) -> Build:
    with new_release(spark, root) as release:
        return _create_build(spark, data_dir, root, release).run()


def _build_with_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Build:
    build = _create_build(spark, data_dir, resolve_output_root(spark, out_dir)).run()
    build.check()
    return build


def _run_quality_gate(build: Build, root: str) -> bool:
    """Run the gated build, append the outcome to the ``runs`` table and return whether it passed."""
    if not (passed := build.run_gated()):
        log.error("The build failed its checks, so nothing is published")
    schema = "finished_at timestamp, successful boolean"
    outcome = (datetime.now(UTC), passed)
    create_literal_df(build.raw.sparkSession, schema, [outcome]).write.parquet(
        f"{root}/runs", "append"
    )
    return passed


def _summarise_dataset(name: str, df: DataFrame) -> DataFrame:
    date_col = next((col(c) for c in ("fecha", "mes") if c in df.columns), lit(None))
    return df.agg(
        lit(name).alias("dataset"),
        count("*").alias("n_rows"),
        month_start(F.min(date_col.cast("date"))).alias("primer_mes"),
        month_start(F.max(date_col.cast("date"))).alias("ultimo_mes"),
    )
