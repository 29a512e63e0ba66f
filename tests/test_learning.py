"""Test nearest neighbours and clustering against brute force, and predictions on holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests import awkward
from tests.support import (
    assert_same_rows,
    query_prepared_prices,
    price,
    settings,
    write_derived_archive,
    write_inputs,
)
from tianguis.domain import CITY_KEY, SERIES_KEY
from tianguis.models.basket import forecast_goods
from tianguis.operators.neighbours import find_nearest_neighbours
from tianguis.plans import basket, learning
from tianguis.plans.prepared_sql import cleaned_rows_sql
from tianguis.sources.literals import create_literal_df

CUTOFF_MONTH_SQL = "(SELECT max(mes) - INTERVAL 12 MONTH FROM monthly)"
SERIES_KEY_SQL = ", ".join(SERIES_KEY)


@pytest.fixture(params=["awkward_dir", "medium_dir", "large_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_frames_match_on_key(
    actual: pd.DataFrame, expected: pd.DataFrame, key_cols: list[str]
) -> pd.DataFrame:
    """Assert that both frames have the same keys and match on shared columns; return their join."""
    actual, expected = (
        pdf.sort_values(key_cols, ignore_index=True) for pdf in (actual, expected)
    )
    shared_cols = [name for name in actual.columns if name in expected.columns]
    pd.testing.assert_frame_equal(
        actual[shared_cols], expected[shared_cols], check_dtype=False, rtol=1e-10
    )
    return actual.join(expected.drop(columns=shared_cols))


def load_centred_profiles(data_dir: str) -> pd.DataFrame:
    log_prices = query_prepared_prices(
        data_dir,
        """SELECT estado_raw, ciudad_raw, year(fecha) AS y, ln(avg(precio_kg)) AS level FROM staged
        WHERE canal = 'tortillerias' AND y BETWEEN 2020 AND 2024 GROUP BY ALL""",
    )
    pivoted = log_prices.pivot(index=CITY_KEY, columns="y", values="level").dropna()
    return pivoted.sub(pivoted.mean(axis=1), axis=0)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right, axis=2)


def assert_nearest_neighbours(
    points: np.ndarray, query_idx, neighbour_idx, rank, distance
) -> None:
    """Assert that each point has its five distinct nearest neighbours, ranked by distance."""
    distances = pairwise_distances(points, points)
    np.fill_diagonal(distances, np.inf)
    assert (
        len(query_idx)
        == len(set(zip(query_idx, neighbour_idx)))
        == len(set(zip(query_idx, rank)))
        == 5 * len(points)
    )
    np.testing.assert_allclose(
        distance, distances[query_idx, neighbour_idx], atol=1e-10
    )
    np.testing.assert_allclose(
        distance, np.sort(distances)[query_idx, rank - 1], atol=1e-10
    )


def test_similar_cities_are_the_nearest_neighbours(spark, folder):
    profiles = load_centred_profiles(folder)
    actual = to_pandas(learning.similar_cities(spark, folder))
    query_idx, neighbour_idx = (
        profiles.index.get_indexer(pd.MultiIndex.from_frame(actual[key_cols]))
        for key_cols in (CITY_KEY, ["estado_vecino", "ciudad_vecina"])
    )
    assert_nearest_neighbours(
        profiles.to_numpy(), query_idx, neighbour_idx, actual.posicion, actual.distancia
    )


def test_nearest_neighbours_across_many_cells_with_duplicate_points(spark, monkeypatch):
    monkeypatch.setattr("tianguis.operators.neighbours.VISITORS_PER_TASK", 40)
    rng = np.random.default_rng(2)
    grid_points = rng.integers(-2, 3, (200, 3))
    points = np.vstack(
        [np.zeros((300, 3)), rng.normal(size=(399, 3)), grid_points, [[99] * 3]]
    )
    points_df = create_literal_df(
        spark, "id int, vector array<double>", enumerate(points.tolist())
    )
    actual = to_pandas(
        find_nearest_neighbours(points_df, dimensions=3, k=5, cell_size=24)
    )
    assert_nearest_neighbours(
        points, actual["id"], actual["neighbour"], actual["rank"], actual["distance"]
    )


def test_clusters_are_compact_and_converged(spark, folder):
    profiles = load_centred_profiles(folder)
    actual = to_pandas(learning.price_path_clusters(spark, folder))
    assert len(actual) == len(profiles)
    actual = actual.set_index(CITY_KEY).loc[profiles.index]
    centroids = profiles.groupby(actual.grupo).mean()
    distances = pairwise_distances(profiles.to_numpy(), centroids.to_numpy())
    assigned_distances = distances[
        np.arange(len(actual)), centroids.index.get_indexer(actual.grupo)
    ]
    np.testing.assert_allclose(actual.distancia, assigned_distances, atol=1e-10)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clusters_do_not_depend_on_row_order_or_partitions(spark, medium_dir, tmp_path):
    expected = learning.price_path_clusters(spark, medium_dir).collect()
    reordered_dir = write_derived_archive(
        tmp_path, medium_dir, "FROM raw_prices ORDER BY precio_kg"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(learning.price_path_clusters(spark, reordered_dir), expected)


def test_forecast_beats_naive_baseline(spark, folder):
    expected = query_prepared_prices(
        folder,
        f"""SELECT {SERIES_KEY_SQL}, mes, horizonte, precio_mensual AS precio_real, last_price
        FROM (
            SELECT {SERIES_KEY_SQL}, precio_mensual AS last_price, horizonte,
                   (mes + to_months(horizonte))::DATE AS mes
            FROM (FROM monthly
                  QUALIFY count(*) OVER (PARTITION BY {SERIES_KEY_SQL} ORDER BY mes) >= 24
                      AND mes = {CUTOFF_MONTH_SQL}), range(1, 13) AS ahead(horizonte))
        LEFT JOIN monthly USING ({SERIES_KEY_SQL}, mes)""",
    )
    actual = to_pandas(learning.price_forecast(spark, folder))
    joined = assert_frames_match_on_key(actual, expected, [*SERIES_KEY, "mes"])
    assert joined.precio_previsto.between(0, np.inf, inclusive="neither").all()
    mae = (
        joined[["precio_previsto", "last_price"]]
        .sub(joined.precio_real, axis=0)
        .abs()
        .mean()
    )
    assert len(joined) < 1200 or mae.precio_previsto <= 0.9 * mae.last_price


def test_forecast_reproduces_monthly_seasonality(spark, tmp_path):
    archive = [
        price(
            "Cima",
            date(year, month, 1),
            10 * 1.1 ** (year - 2020) * (1.05 if month > 3 else 1),
        )
        for year in range(2020, 2025)
        for month in range(1, 13)
    ]
    data_dir = write_inputs(tmp_path, raw_prices=archive[:-3])
    actual = to_pandas(learning.price_forecast(spark, data_dir))
    assert len(actual) == 12
    np.testing.assert_allclose(actual.precio_previsto, actual.precio_real, rtol=1e-4)


def test_basket_goods_forecast_beats_naive_baseline(spark, medium_dir):
    expected = query_prepared_prices(
        medium_dir,
        f"""SELECT producto, {SERIES_KEY_SQL}, last_price, (mes + to_months(horizonte))::DATE AS mes
        FROM (
            SELECT producto, {SERIES_KEY_SQL}, month AS mes, avg(precio) AS last_price
            FROM (SELECT *, date_trunc('month', fecha) AS month FROM {cleaned_rows_sql("basket_prices")})
            WHERE precio > 0
            GROUP BY producto, {SERIES_KEY_SQL}, month
            QUALIFY count(*) OVER (PARTITION BY producto, {SERIES_KEY_SQL} ORDER BY month) >= 13
                AND month = max(month) OVER () - INTERVAL 12 MONTH
        ), range(1, 13) AS ahead(horizonte)""",
    )
    actual = to_pandas(basket.basket_goods_forecast(spark, medium_dir))
    joined = actual.merge(
        expected, on=["producto", *SERIES_KEY, "mes"], validate="one_to_one"
    )
    assert len(joined) == len(actual) == len(expected) > 1200
    mae = (
        joined[["precio_previsto", "last_price"]]
        .sub(joined.precio_real, axis=0)
        .abs()
        .mean()
    )
    assert mae.precio_previsto <= 0.9 * mae.last_price


def test_forecast_fits_a_separate_trend_per_product(spark):
    months = [date(2023 + n // 12, n % 12 + 1, 1) for n in range(25)]
    rows = [
        (product, "Llano", "Cima", "autoservicios", month, 30 * growth**n)
        for product, growth in (("huevo", 1.02), ("leche", 0.99))
        for n, month in enumerate(months)
    ]
    short_series = [
        ("huevo", "Llano", "Faro", "autoservicios", month, 9.0) for month in months[1:]
    ]
    schema = """producto string, estado_raw string, ciudad_raw string, canal string, fecha date,
        precio double"""
    actual = to_pandas(
        forecast_goods(
            create_literal_df(spark, schema, rows + short_series), holdout_months=12
        )
    )
    assert actual.groupby("producto").size().to_dict() == {"huevo": 12, "leche": 12}
    np.testing.assert_allclose(actual.precio_previsto, actual.precio_real, rtol=1e-4)


def test_imputation_beats_the_yearly_mean(spark, folder, awkward_dir, tmp_path):
    if folder == awkward_dir:
        folder = write_inputs(
            tmp_path, raw_prices=awkward.generate_archive_with_noise_free_day(15)
        )
    expected = query_prepared_prices(
        folder,
        f"""SELECT {SERIES_KEY_SQL}, fecha, price AS precio_real,
               avg(price) FILTER (day(fecha) <> 15) OVER (PARTITION BY {SERIES_KEY_SQL}, year(fecha))
                   AS yearly_mean
        FROM (SELECT DISTINCT {SERIES_KEY_SQL}, fecha FROM {cleaned_rows_sql("raw_prices")})
        LEFT JOIN daily USING ({SERIES_KEY_SQL}, fecha)
        QUALIFY yearly_mean IS NOT NULL AND (price IS NULL OR day(fecha) = 15)""",
    )
    actual = to_pandas(learning.missing_price_imputation(spark, folder))
    joined = assert_frames_match_on_key(actual, expected, [*SERIES_KEY, "fecha"])
    assert joined.precio_estimado.between(1, 100).all()
    mae = (
        joined[["precio_estimado", "yearly_mean"]]
        .sub(joined.precio_real, axis=0)
        .abs()
        .mean()
    )
    assert mae.precio_estimado <= 0.4 * mae.yearly_mean


def test_rise_model_beats_the_base_rate(spark, folder):
    monthly_labels = query_prepared_prices(
        folder,
        f"""SELECT {SERIES_KEY_SQL}, mes, round(precio_mensual / earlier - 1, 9) > 0.01 AS subio,
               mes > {CUTOFF_MONTH_SQL} AS held_out
        FROM monthly JOIN (
            SELECT {SERIES_KEY_SQL}, (mes + INTERVAL 1 MONTH)::DATE AS mes, precio_mensual AS earlier
            FROM monthly) USING ({SERIES_KEY_SQL}, mes)""",
    )
    actual = to_pandas(learning.price_rise_model(spark, folder))
    joined = assert_frames_match_on_key(
        actual, monthly_labels[monthly_labels.held_out], [*SERIES_KEY, "mes"]
    )
    y_true, y_prob = joined.subio, joined.probabilidad
    assert y_prob.between(0, 1).all()
    if len(joined) >= 1000:
        roc_auc = (y_prob.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (
            ~y_true
        ).sum()
        base_rate = monthly_labels[~monthly_labels.held_out].subio.mean()
        assert roc_auc >= 0.56
        assert ((y_prob - y_true) ** 2).mean() < ((base_rate - y_true) ** 2).mean()


@pytest.mark.parametrize(
    ("name", "unseen", "truth", "judged"),
    [
        ("price_forecast", "fecha >= DATE '2024-07-01'", "precio_real", "true"),
        ("missing_price_imputation", "day(fecha) = 15", "precio_real", "true"),
        (
            "price_rise_model",
            "fecha >= DATE '2025-01-01'",
            "subio",
            "mes <= DATE '2025-01-01'",
        ),
    ],
)
def test_holdout_prices_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, name, unseen, truth, judged
):
    perturbed_price_sql = (
        f"if({unseen} AND precio_kg BETWEEN 1 AND 100, 101 - precio_kg, precio_kg)"
    )
    sql = f"SELECT * REPLACE ({perturbed_price_sql} AS precio_kg) FROM raw_prices"
    before, after = (
        getattr(learning, name)(spark, data_dir).where(judged).drop(truth).collect()
        for data_dir in (small_dir, write_derived_archive(tmp_path, small_dir, sql))
    )
    assert before
    assert_same_rows(after, before)
