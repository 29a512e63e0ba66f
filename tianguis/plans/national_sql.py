"""DuckDB SQL equivalents of the exact, non-iterative national jobs."""

from tianguis.plans.prepared_sql import PREPARED_CTES, JOIN_CATALOG

_SUMMARY_COLUMNS = """canal, mes, count(*) AS n_ciudades, avg(precio_mensual) AS precio_promedio,
       min(precio_mensual) AS precio_minimo, max(precio_mensual) AS precio_maximo"""

REGION_ROLLUP = f"""
WITH {PREPARED_CTES},
cores AS (FROM monthly {JOIN_CATALOG} WHERE is_zona_metropolitana IS FALSE)
SELECT 'estado' AS nivel, region, estado_canonical, {_SUMMARY_COLUMNS} FROM cores GROUP BY ALL
UNION ALL SELECT 'region', region, NULL, {_SUMMARY_COLUMNS} FROM cores GROUP BY ALL
UNION ALL SELECT 'nacional', NULL, NULL, {_SUMMARY_COLUMNS} FROM cores GROUP BY ALL
"""

POPULATION_WEIGHTED_PRICE = f"""
WITH {PREPARED_CTES},
municipalities AS (
    SELECT canal, mes, inegi_municipio_code, avg(precio_mensual) AS price,
           max(population_2020) AS people
    FROM monthly {JOIN_CATALOG}
    WHERE is_zona_metropolitana IS FALSE AND population_2020 > 0 GROUP BY ALL)
SELECT canal, mes, count(*) AS n_municipios, sum(people)::BIGINT AS poblacion,
       weighted_avg(price, people) AS precio_ponderado, avg(price) AS precio_simple
FROM municipalities GROUP BY canal, mes
"""

STATE_MEDIAN_GAP = f"""
WITH {PREPARED_CTES}
SELECT *, count(*) OVER peers AS n_ciudades, median(precio_mensual) OVER peers AS mediana_estatal,
       precio_mensual / mediana_estatal - 1 AS desviacion,
       rank() OVER (peers ORDER BY round(precio_mensual, 9) DESC) AS posicion
FROM monthly WINDOW peers AS (PARTITION BY estado_raw, canal, mes)
"""

METRO_PREMIUM = f"""
WITH {PREPARED_CTES},
means AS (
    SELECT inegi_municipio_code, canal, mes, is_zona_metropolitana AS is_zone,
           avg(precio_mensual) AS price
    FROM monthly {JOIN_CATALOG} GROUP BY ALL)
SELECT inegi_municipio_code, canal, mes, metro.price AS precio_zona, core.price AS precio_ciudad,
       metro.price / core.price - 1 AS prima
FROM means metro JOIN means core USING (inegi_municipio_code, canal, mes)
WHERE metro.is_zone AND NOT core.is_zone
"""

CHAINED_PRICE_INDEX = f"""
WITH {PREPARED_CTES},
calendar AS (
    SELECT canal, mes, lag(mes) OVER (PARTITION BY canal ORDER BY mes) AS previous
    FROM monthly GROUP BY canal, mes),
links AS (
    SELECT canal, mes, count(earlier) AS n_pares, geomean(precio_mensual / earlier) AS eslabon
    FROM monthly JOIN calendar USING (canal, mes)
    LEFT JOIN (SELECT estado_raw, ciudad_raw, canal, mes AS previous, precio_mensual AS earlier
               FROM monthly) USING (estado_raw, ciudad_raw, canal, previous)
    GROUP BY canal, mes)
SELECT *, 100 * product(coalesce(eslabon, 1)) OVER (PARTITION BY canal ORDER BY mes) AS indice
FROM links
"""
