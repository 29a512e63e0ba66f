"""Job that exports all dashboard datasets in a single run."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tianguis.domain import CHANNELS, SHOP_CHANNEL
from tianguis.models import reports
from tianguis.operators.series import filter_latest_month
from tianguis.plans.mart_readers import open_marts
from tianguis.session import run_concurrently
from tianguis.sources.releases import get_latest_release, new_release
from tianguis.sources.scratch import drop_materialised, resolve_output_root, materialise
from tianguis.sources.tables import read_table, write_table

TOP_CITIES = 10


def dashboard_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the dataset for each dashboard figure, for both channels, and return the row counts.

    The marts are read once and shared by all figures. The datasets are published atomically as a
    release under ``dashboard``, so a page never mixes data from before and after a refresh.
    """
    marts = open_marts(spark, data_dir)
    inflation_df, gaps_df = run_concurrently(
        spark,
        lambda: materialise(marts.describe(marts.inflation())),
        lambda: materialise(marts.describe(marts.gaps())),
    )
    figures = _build_figures(inflation_df, gaps_df)
    root = f"{resolve_output_root(spark, out_dir)}/dashboard"
    with new_release(spark, root) as release_dir:
        write_tasks = [
            partial(write_table, df, release_dir, name) for name, df in figures.items()
        ]
        run_concurrently(spark, *write_tasks)
    drop_materialised(inflation_df, gaps_df)
    published_dir = get_latest_release(spark, root).folder
    row_counts = [
        read_table(spark, f"{published_dir}/{name}", df.schema).agg(
            lit(name).alias("figure"), count("*").alias("n_rows")
        )
        for name, df in figures.items()
    ]
    return reduce(DataFrame.union, row_counts)


def _build_figures(inflation_df: DataFrame, gaps_df: DataFrame) -> dict[str, DataFrame]:
    latest_df = filter_latest_month(inflation_df)
    figures = {
        "national_trend": reports.national_trend(inflation_df),
        "current_snapshot": reports.compute_headline_figures(latest_df),
        "municipality_price": reports.compute_price_by_municipality(
            latest_df, SHOP_CHANNEL
        ),
        "city_list": reports.list_city_names(inflation_df),
        "channel_trend": reports.channel_trend(gaps_df),
        "gap_over_time": reports.compute_gap_trend(gaps_df),
        "current_gap": reports.rank_cities_by_gap(filter_latest_month(gaps_df)),
    }
    for channel in CHANNELS:
        figures |= {
            f"current_ranking_{channel}": reports.rank_cities_by_price(
                latest_df, channel
            ),
            f"smoothed_yoy_{channel}": reports.compute_smoothed_inflation(
                inflation_df, channel
            ),
            f"top_inflation_{channel}": reports.get_top_inflation_peaks(
                inflation_df, channel, TOP_CITIES
            ),
        }
    return figures
