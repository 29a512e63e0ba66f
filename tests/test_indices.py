"""Test the iterative and least-squares jobs against NumPy reference implementations."""

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    query_prepared_prices,
    price,
    run_sql,
    write_inputs,
)
from tianguis.operators import windows
from tianguis.plans import national


@pytest.fixture(params=[windows.MAX_WINDOW_ROWS, 2], ids=["in_tasks", "pass_by_pass"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(windows, "MAX_WINDOW_ROWS", request.param)


def reference_clipped_stats(prices: np.ndarray) -> tuple:
    inliers, n_passes = prices, 0
    while len(inliers) > 1:
        is_inlier = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-9
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        n_passes = n_passes + 1
    return (
        len(prices),
        len(inliers),
        n_passes,
        *map(float, (inliers.mean(), inliers.min(), inliers.max())),
    )


def assert_clipped_mean_matches_reference(spark, data_dir: str) -> None:
    groups = run_sql(
        """SELECT canal, date_trunc('month', fecha)::DATE AS month, list(precio_kg) AS prices
        FROM raw_prices WHERE isfinite(precio_kg) GROUP BY ALL""",
        data_dir,
    ).to_pylist()
    expected = [
        (g["canal"], g["month"], *reference_clipped_stats(np.array(g["prices"])))
        for g in groups
    ]
    assert_same_rows(national.clipped_national_mean(spark, data_dir), expected)


def test_clipped_mean(spark, data_dir, either_way):
    assert_clipped_mean_matches_reference(spark, data_dir)


def test_sigma_clipping_iterates_until_convergence(spark, tmp_path, either_way):
    values = [20.1] * 30 + [(-100.0) ** power for power in range(1, 26)]
    archive = [price("Cima", "2024-01-01", value) for value in values]
    assert_clipped_mean_matches_reference(
        spark, write_inputs(tmp_path, raw_prices=archive)
    )


def test_city_month_index_matches_least_squares_solution(spark, data_dir):
    expected = []
    for channel, panel in query_prepared_prices(data_dir, "FROM monthly").groupby(
        "canal"
    ):
        city_idx = panel.groupby(["estado_raw", "ciudad_raw"]).ngroup().to_numpy()
        months, month_idx = np.unique(panel["mes"], return_inverse=True)
        dummies = np.hstack(
            [np.eye(len(months))[month_idx], np.eye(city_idx.max() + 1)[city_idx]]
        )
        effects = np.linalg.lstsq(dummies, np.log(panel["precio_mensual"]))[0]
        connected_months = np.array([0])
        for _ in months:
            connected_months = np.unique(
                month_idx[
                    np.isin(city_idx, city_idx[np.isin(month_idx, connected_months)])
                ]
            )
        for m, month in enumerate(months):
            price_index = (
                float(100 * np.exp(effects[m] - effects[0]))
                if m in connected_months
                else None
            )
            expected.append((channel, month, int((month_idx == m).sum()), price_index))
    assert_same_rows(national.city_month_index(spark, data_dir), expected)
