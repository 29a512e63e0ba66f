"""DuckDB SQL equivalents of the report jobs."""

from tianguis.plans.prepared_sql import CITY_ID, PREPARED_CTES, JOIN_CATALOG

_LATEST = "(FROM inflation QUALIFY mes = max(mes) OVER ())"
_DEAREST_FIRST = "ORDER BY round(precio_mensual, 9) DESC, estado_raw, ciudad_raw"

NATIONAL_TREND = f"""
WITH {PREPARED_CTES}
SELECT mes, canal, mean(precio_mensual) AS precio FROM inflation {JOIN_CATALOG} GROUP BY ALL
"""

CURRENT_SNAPSHOT = f"""
WITH {PREPARED_CTES}
SELECT canal, mean(precio_mensual) AS precio, mean(inflacion_yoy) AS inflacion_yoy
FROM {_LATEST} {JOIN_CATALOG} GROUP BY ALL
"""

MUNICIPALITY_PRICE = f"""
WITH {PREPARED_CTES}
SELECT inegi_municipio_code AS cvegeo, ciudad_canonical, mean(precio_mensual) AS precio
FROM {_LATEST} {JOIN_CATALOG} WHERE canal = 'tortillerias' GROUP BY ALL
"""

CITY_LIST = f"""
WITH {PREPARED_CTES}
SELECT ciudad_canonical AS value FROM inflation {JOIN_CATALOG} GROUP BY ALL
"""

COMPARE_CITIES = f"""
WITH {PREPARED_CTES}
SELECT mes, {CITY_ID} AS city_id, ciudad_canonical, precio_mensual FROM inflation {JOIN_CATALOG}
WHERE canal = 'tortillerias' AND ciudad_canonical IN ('Valdorrín', 'Ciudad Brumaleja', 'Mézcora')
"""

CURRENT_RANKING = f"""
WITH {PREPARED_CTES}
SELECT row_number() OVER ({_DEAREST_FIRST}) AS posicion,
       ciudad_canonical, estado_canonical, region, precio_mensual, inflacion_yoy
FROM {_LATEST} {JOIN_CATALOG} WHERE canal = 'tortillerias'
"""

TOP_PRICED_CITIES = f"""
WITH {PREPARED_CTES}
SELECT (row_number() OVER ({_DEAREST_FIRST}))::INT AS posicion, ciudad_canonical, precio_mensual
FROM {_LATEST} LEFT {JOIN_CATALOG} WHERE canal = 'tortillerias' QUALIFY posicion <= 10
"""

SMOOTHED_YOY = f"""
WITH {PREPARED_CTES}
SELECT mes, canal, mean(inflacion_yoy) AS yoy_raw,
       mean(mean(inflacion_yoy)) OVER (ORDER BY mes ROWS 2 PRECEDING) AS inflacion_yoy_nacional
FROM inflation WHERE canal = 'tortillerias' GROUP BY mes, canal HAVING count(inflacion_yoy) > 0
"""

TOP_INFLATION = f"""
WITH {PREPARED_CTES},
worst AS (
    SELECT DISTINCT ON (ciudad_canonical) *, round(inflacion_yoy, 9) AS ratio
    FROM inflation {JOIN_CATALOG} WHERE canal = 'tortillerias' AND ratio IS NOT NULL
    ORDER BY ratio DESC, mes, estado_raw, ciudad_raw)
SELECT (row_number() OVER (ORDER BY ratio DESC, ciudad_canonical))::INT AS posicion,
       ciudad_canonical, estado_canonical, mes, canal, precio_mensual, inflacion_yoy
FROM worst QUALIFY posicion <= 10
"""

INFLATION_PEAK_YEARS = f"""
WITH {PREPARED_CTES},
worst AS (
    SELECT DISTINCT ON (ciudad_canonical, canal) canal, year(mes)::INT AS anio, inflacion_yoy
    FROM inflation {JOIN_CATALOG} WHERE inflacion_yoy IS NOT NULL
    ORDER BY round(inflacion_yoy, 9) DESC, mes, estado_raw, ciudad_raw)
SELECT canal, anio, count(*) AS n_ciudades, avg(inflacion_yoy) AS yoy_promedio,
       max(inflacion_yoy) AS yoy_maximo,
       count(*) / sum(count(*)) OVER (PARTITION BY canal) AS participacion
FROM worst GROUP BY canal, anio
"""

CHANNEL_TREND = f"""
WITH {PREPARED_CTES}
SELECT mes, mean(precio_tortilleria) AS precio_tortilleria,
       mean(precio_autoservicio) AS precio_autoservicio, mean(gap_relativo) AS gap_promedio
FROM gaps GROUP BY ALL
"""

GAP_OVER_TIME = f"SELECT mes, gap_promedio FROM ({CHANNEL_TREND})"

CURRENT_GAP = f"""
WITH {PREPARED_CTES}
SELECT row_number() OVER (ORDER BY round(gap_relativo, 9) DESC, estado_raw, ciudad_raw) AS posicion,
       ciudad_canonical, estado_canonical, region,
       precio_tortilleria, precio_autoservicio, gap_absoluto, gap_relativo
FROM (FROM gaps QUALIFY mes = max(mes) OVER ()) LEFT {JOIN_CATALOG}
"""

CITY_PRICE_HISTORY = f"""
WITH {PREPARED_CTES}
SELECT ciudad_canonical, estado_canonical, region, fecha, canal, precio_kg, scraped_at, source_url
FROM staged {JOIN_CATALOG} WHERE ciudad_canonical = 'Valdorrín'
"""
