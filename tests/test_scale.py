"""Test large-data code paths by forcing them on small inputs, and check key physical plans."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, md5, repeat, when

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    settings,
    read_reference_sql,
)
from tianguis.domain import CITY_KEY
from tianguis.jobs import JOBS
from tianguis.models import marts, star
from tianguis.operators import joins, windows
from tianguis.plans import reports, revisions, series
from tianguis.plans.prepared import read_monthly
from tianguis.sources import inputs
from tianguis.sources.inputs import CITY_CATALOG

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(windows, "MAX_WINDOW_ROWS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(inputs, "MANY_FILES", 1)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


def hot_keys(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    return spark.range(30_000, numPartitions=8).select(
        key, md5(col("id").cast("string"))
    )


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "grid_row_roles",
            "grid_to_long",
            "revision_history",
            "prices_as_of",
            "revision_diff",
        ),
        *(
            "mart_price_dispersion",
            "staging_violations",
            "series_gaps",
            "compare_cities",
        ),
    ],
)
def test_results_match_with_split_windows_and_no_broadcasts(
    spark, awkward_dir, nothing_is_small, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), read_reference_sql(name), awkward_dir
    )


def test_skewed_window_partition_is_split_across_tasks(spark, nothing_is_small):
    def count_rows_per_section(df, window):
        section = col("section") if window.in_sections else lit(0)
        return df.groupBy("key", section.alias("part")).count()

    skewed_df = hot_keys(spark).toDF("key", "value")
    sizes_df = windows.apply_skew_aware_window(
        skewed_df, ["key"], ["value"], count_rows_per_section
    ).filter("key = 0")
    counts = [row["count"] for row in sizes_df.collect()]
    assert sum(counts) == 10_000 and max(counts) < 2_500


def test_aggregate_join_uses_skew_join_for_hot_key(spark, nothing_is_small):
    skewed_df = hot_keys(spark)
    joined_df = joins.join_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_large_catalog_join_uses_skew_join_for_hot_city_key(
    spark, medium_dir, nothing_is_small
):
    skewed_df = hot_keys(spark).withColumns(
        dict.fromkeys(CITY_KEY, col("key").cast("string"))
    )
    joined_df = star.describe(skewed_df, CITY_CATALOG.read(spark, medium_dir))
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("width", "join"), [(1, "BroadcastHashJoin"), (50_000, "SortMergeJoin")]
)
def test_broadcast_depends_on_byte_size_not_row_count(spark, width, join):
    lookup_df = spark.range(1000).withColumn("name", repeat(lit("x"), width))
    assert join in get_physical_plan(
        spark.range(10**9).join(joins.broadcast_if_small(lookup_df), "id")
    )


def test_inflation_mart_prunes_columns_scans_once_and_aggregates_before_shuffle(
    spark, medium_dir
):
    catalog_df = CITY_CATALOG.read(spark, medium_dir)
    plan = get_physical_plan(
        marts.build_inflation_mart(read_monthly(spark, medium_dir), catalog_df)
    )
    assert "GreaterThanOrEqual(precio_kg,1.0), LessThanOrEqual(precio_kg,100.0)" in plan
    assert "source_url" not in plan and "scraped_at" not in plan
    assert count_plan_nodes(plan, "Scan") == 2
    assert count_plan_nodes(plan, "Exchange") == 2
    assert plan.index("partial_avg") < plan.index("hashpartitioning")


def test_large_catalog_adds_no_price_shuffle_to_inflation_mart(spark, medium_dir):
    catalog_df = CITY_CATALOG.read(spark, medium_dir)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = get_physical_plan(
            marts.build_inflation_mart(read_monthly(spark, medium_dir), catalog_df)
        )
    assert len(re.findall(r"\) Exchange\nInput .* canal#", plan)) == 2


def test_revision_diff_pushes_down_scraped_month_filter(spark, medium_dir):
    plan = get_physical_plan(revisions.revision_diff(spark, medium_dir))
    assert re.search(
        r"raw_prices.*\nPushedFilters: .*EqualTo\(anio,2025\),EqualTo\(mes,6\)", plan
    )


def test_daily_series_are_shuffled_at_monthly_grain(
    spark, medium_dir, nothing_is_small
):
    plan = get_physical_plan(series.price_spells(spark, medium_dir))
    shuffles = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(shuffles) == 2 and not any("fecha" in shuffle for shuffle in shuffles)


def test_top_inflation_pushes_down_channel_filter_and_avoids_global_sort(
    spark, medium_dir
):
    plan = get_physical_plan(reports.top_inflation(spark, medium_dir))
    assert "EqualTo(canal,tortillerias)" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(("small_bytes", "shuffles"), [(10**9, 1), (1000, 0)])
def test_only_small_inputs_are_repartitioned(spark, medium_dir, small_bytes, shuffles):
    input_table = replace(inputs.RAW_PRICES, small_bytes=small_bytes)
    plan = get_physical_plan(input_table.read(spark, medium_dir, spread=True))
    assert count_plan_nodes(plan, "Exchange") == shuffles
