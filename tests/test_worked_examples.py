"""Tests of marts, reports and series on a small dataset with hand-calculated expected values.

Cima's shops charge 10 in January 2022 and 12 from February 2022, so that series is eligible from
February 2023. They charge 15 in February 2024, and 17 and 19 in March 2024, for a mean of 18.
Cima's supermarkets have a single price, 9, in March 2024. Faro, Loma, a metro area and a city
missing from the catalog each have one shop price in that month. Faro also has one in December 2023.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    make_catalog_row,
    price,
    to_tuples,
    write_inputs,
)
from tianguis.jobs import JOBS

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
SHOPS = "tortillerias"
SUPERMARKETS = "autoservicios"
PRICES = [
    price("Cima", "2022-01-01", 10.0),
    *(price("Cima", date(2022 + i // 12, 1 + i % 12, 1), 12.0) for i in range(1, 25)),
    price("Cima", FEBRUARY, 15.0),
    price("Cima", MARCH, 17.0),
    price(" Cima\N{NO-BREAK SPACE}", "2024-03-04", 19.0),
    price("Cima", "2024-03-06", 1900.0),
    price("Cima", MARCH, 9.0, canal=SUPERMARKETS),
    price("Faro", "2023-12-01", 10.0),
    price("Faro", MARCH, 10.0),
    price("Loma", MARCH, 14.0),
    price("ZM Cima", MARCH, 45.0),
    price("Nueva", MARCH, 2.0),
]
CATALOG = [
    make_catalog_row("Cima"),
    make_catalog_row("Faro", population_2020=2000),
    make_catalog_row("Loma"),
    make_catalog_row(
        "ZM Cima", inegi_municipio_code="0Cima", is_zona_metropolitana=True
    ),
]

# Job name -> (filter condition, columns to select, expected rows).
CASES = {
    "mart_price_inflation": (
        "mes < '2023-04-01' OR mes >= '2024-01-01'",
        "mes precio_mensual precio_promedio_12m inflacion_mom inflacion_yoy",
        [
            (date(2023, 2, 1), 12.0, 12.0, None, None),
            (date(2023, 3, 1), 12.0, 12.0, 0.0, None),
            (date(2024, 1, 1), 12.0, 12.0, 0.0, None),
            (FEBRUARY, 15.0, 12.25, 0.25, 0.25),
            (MARCH, 18.0, 12.75, 0.2, 0.5),
        ],
    ),
    "mart_price_dispersion": (
        "mes >= '2024-02-01' AND canal = 'tortillerias'",
        """n_ciudades precio_promedio rango desviacion_estandar coeficiente_variacion
        ciudad_mas_barata ciudad_mas_cara""",
        [
            (1, 15.0, 0.0, None, None, "Cima", "Cima"),
            (3, 14.0, 8.0, 4.0, 4 / 14, "Faro", "Cima"),
        ],
    ),
    "mart_channel_gap": (
        "true",
        "mes precio_tortilleria precio_autoservicio gap_absoluto gap_relativo",
        [(MARCH, 18.0, 9.0, 9.0, 1.0)],
    ),
    "fact_prices_daily": (
        "fecha = '2024-03-04'",
        "ciudad_canonical precio_kg trimestre dia_semana",
        [("Cima", 19.0, 1, 1)],
    ),
    "dim_city": ("ciudad_canonical IS NULL", "ciudad_raw region", [("Nueva", None)]),
    "national_trend": (
        "mes >= '2024-02-01'",
        "mes precio",
        [(FEBRUARY, 15.0), (MARCH, 18.0)],
    ),
    "current_snapshot": ("true", "canal precio inflacion_yoy", [(SHOPS, 18.0, 0.5)]),
    "municipality_price": ("true", "cvegeo precio", [("0Cima", 18.0)]),
    "city_list": ("true", "value", [("Cima",)]),
    "current_ranking": (
        "true",
        "posicion precio_mensual inflacion_yoy",
        [(1, 18.0, 0.5)],
    ),
    "top_priced_cities": ("true", "posicion ciudad_canonical", [(1, "Cima")]),
    "top_inflation": ("true", "posicion mes inflacion_yoy", [(1, MARCH, 0.5)]),
    "smoothed_yoy": (
        "true",
        "yoy_raw inflacion_yoy_nacional",
        [(0.25, 0.25), (0.5, 0.375)],
    ),
    "channel_trend": (
        "true",
        "mes precio_tortilleria gap_promedio",
        [(MARCH, 18.0, 1.0)],
    ),
    "gap_over_time": ("true", "mes gap_promedio", [(MARCH, 1.0)]),
    "current_gap": ("true", "posicion gap_absoluto gap_relativo", [(1, 9.0, 1.0)]),
    "monthly_prices": (
        "changed = 1",
        "precio_mensual n_obs precio_minimo precio_maximo",
        [(12.0, 1, 12.0, 12.0), (15.0, 1, 15.0, 15.0), (18.0, 2, 17.0, 19.0)],
    ),
    "series_eligibility": (
        "ciudad_raw = 'Cima'",
        "n_meses elegible_desde n_elegibles status",
        [(27, date(2023, 2, 1), 14, "eligible"), (1, None, 0, "frozen")],
    ),
    "coverage_by_year": (
        "canal = 'tortillerias'",
        "anio n_obs n_ciudades n_meses n_nuevas n_perdidas",
        [(2022, 12, 1, 12, 1, 0), (2023, 13, 2, 12, 1, 0), (2024, 8, 5, 3, 3, 0)],
    ),
    "series_gaps": (
        "true",
        "ciudad_raw desde hasta n_meses n_sin_reporte",
        [("Faro", date(2024, 1, 1), FEBRUARY, 2, 0)],
    ),
    "yoy_calendar": (
        "meses_atras IS NOT NULL",
        "mes meses_atras inflacion_yoy_calendario",
        [(FEBRUARY, 12, 0.25), (MARCH, 12, 0.5)],
    ),
    "price_spells": (
        "ciudad_raw = 'Cima' AND cambio_relativo IS NOT NULL",
        "precio n_dias cambio_relativo",
        [(12.0, 24, 0.2), (15.0, 1, 0.25), (17.0, 1, 2 / 15), (19.0, 1, 2 / 17)],
    ),
    "daily_price_fill": (
        "ciudad_raw = 'Cima' AND canal = 'tortillerias' AND fecha >= '2024-02-27'",
        "fecha precio_kg dias_antiguedad",
        [(date(2024, 2, 28), 15.0, 27), (MARCH, 17.0, 0), (date(2024, 3, 4), 19.0, 0)],
    ),
    "inflation_episodes": (
        "true",
        "desde hasta yoy_maximo yoy_promedio",
        [(FEBRUARY, MARCH, 0.5, 0.375)],
    ),
    "long_run_growth": ("true", "n_meses precio_inicial multiplo", [(27, 10.0, 1.8)]),
    "seasonal_profile": (
        "n_subidas > 0",
        "mes_del_ano n_pasos cambio_promedio cambio_mediano n_subidas",
        [(2, 3, 0.15, 0.2, 2), (3, 3, 0.2 / 3, 0.0, 1)],
    ),
    "state_median_gap": (
        "n_ciudades = 5 AND posicion IN (2, 5)",
        "ciudad_raw mediana_estatal desviacion",
        [("Cima", 14.0, 4 / 14), ("Nueva", 14.0, -12 / 14)],
    ),
    "metro_premium": (
        "true",
        "mes precio_zona precio_ciudad prima",
        [(MARCH, 45.0, 18.0, 1.5)],
    ),
    "chained_price_index": (
        "mes = '2024-03-01'",
        "canal n_pares eslabon indice",
        [(SHOPS, 1, 1.2, 180.0), (SUPERMARKETS, 0, None, 100.0)],
    ),
    "region_rollup": (
        "n_ciudades = 3",
        "nivel precio_promedio precio_maximo",
        [(level, 14.0, 18.0) for level in ("estado", "region", "nacional")],
    ),
    "population_weighted_price": (
        "n_municipios = 3",
        "poblacion precio_ponderado precio_simple",
        [(4000, 13.0, 14.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("worked")
    data_dir = write_inputs(tmp_dir, raw_prices=PRICES, city_catalog=CATALOG)

    def run_case(name: str) -> list[tuple]:
        condition, columns, _ = CASES[name]
        return to_tuples(
            JOBS[name](spark, data_dir).filter(condition).select(*columns.split())
        )

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_case, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_values(results, name):
    assert_same_rows(results[name].result(), CASES[name][2])
