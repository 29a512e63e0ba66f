"""Test that approximate jobs stay within their error bounds relative to exact results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, make_date

from tests.support import assert_same_rows, query_prepared_prices
from tianguis.models import sketches
from tianguis.plans import national


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, folder):
    groups = query_prepared_prices(folder, "SELECT canal, month, precio_kg FROM staged")
    groups = groups.groupby(["canal", "month"])["precio_kg"]
    rows = national.approx_price_quantiles(spark, folder).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        prices = groups.get_group((row.canal, row.mes)).to_numpy()
        assert row.n_obs == len(prices)
        for col_name, quantile in sketches.QUANTILES.items():
            assert row[col_name] in prices
            assert (prices < row[col_name]).mean() <= quantile + 0.01
            assert (prices <= row[col_name]).mean() >= quantile - 0.01


def test_common_prices_include_all_heavy_hitters_and_exclude_rare_prices(spark, folder):
    exact = query_prepared_prices(
        folder,
        """SELECT *, sum(n) OVER (PARTITION BY canal, anio)::BIGINT AS total
        FROM (SELECT canal, year(fecha) AS anio, precio_kg, count(*) AS n
              FROM staged GROUP BY 1, 2, 3)""",
    )
    approx = national.approx_common_prices(spark, folder).toArrow().to_pandas()
    joined = exact.merge(approx, "outer", validate="one_to_one")
    detected = joined.dropna(subset="n_estimado")
    assert joined[joined.n >= 0.01 * joined.total].n_estimado.notna().all()
    assert (detected.n >= 0.005 * detected.total).all() and (
        detected.n_obs == detected.total
    ).all()
    assert ((detected.n_estimado - detected.n).abs() <= 0.005 * detected.total).all()


def test_distinct_city_counts_are_within_five_percent(spark, folder):
    exact = query_prepared_prices(
        folder,
        """SELECT a.canal, month AS mes, n_obs, count(*) FILTER (b.mes = month) AS in_month,
                  count(DISTINCT (estado_raw, ciudad_raw)) AS in_year
        FROM (SELECT canal, month, count(*) AS n_obs FROM staged GROUP BY ALL) a
        JOIN monthly b ON a.canal = b.canal AND date_diff('month', b.mes, month) BETWEEN 0 AND 11
        GROUP BY 1, 2, 3""",
    )
    approx = national.approx_city_coverage(spark, folder).toArrow().to_pandas()
    joined = exact.merge(approx, "outer", validate="one_to_one")
    for estimate, expected in [
        (joined.ciudades_mes, joined.in_month),
        (joined.ciudades_12m, joined.in_year),
    ]:
        assert ((estimate - expected).abs() <= (0.05 * expected).clip(lower=2)).all()


def test_high_cardinality_city_counts_ignore_duplicates_and_row_order(spark):
    staged_df = spark.range(60_000, numPartitions=1).select(
        lit("Llano").alias("estado_raw"),
        (col("id") % 40_000).cast("string").alias("ciudad_raw"),
        lit("todos").alias("canal"),
        make_date(lit(2024), (col("id") / 30_000 + 1).cast("int"), lit(1)).alias(
            "fecha"
        ),
    )
    baseline_sketches_df = sketches.city_sketches(staged_df)
    for variant_df in staged_df.union(staged_df), staged_df.sortWithinPartitions(
        "ciudad_raw"
    ):
        assert_same_rows(
            sketches.estimate_trailing_city_counts(
                sketches.city_sketches(variant_df)
            ).drop("n_obs"),
            sketches.estimate_trailing_city_counts(baseline_sketches_df).drop("n_obs"),
        )
    two_month_counts_df = sketches.estimate_city_counts_between(
        baseline_sketches_df, date(2024, 1, 1), date(2024, 2, 1)
    )
    assert two_month_counts_df.first().ciudades == pytest.approx(40_000, rel=0.05)
