"""DuckDB SQL reference queries for the series jobs."""

from tianguis.plans.prepared_sql import PREPARED_CTES, change_flag_sql

_SERIES = "estado_raw, ciudad_raw, canal"
_MONTHLY_RATIOS = f"""(
    SELECT {_SERIES}, mes, precio_mensual / earlier AS ratio
    FROM monthly JOIN (
        SELECT {_SERIES}, (mes + INTERVAL 1 MONTH)::DATE AS mes, precio_mensual AS earlier
        FROM monthly) USING ({_SERIES}, mes))"""

MONTHLY_PRICES = f"""
WITH {PREPARED_CTES},
summary AS (
    SELECT {_SERIES}, month AS mes, avg(precio_kg) AS precio_mensual, count(*) AS n_obs,
           count(DISTINCT fecha) AS n_dias, min(precio_kg) AS precio_minimo,
           max(precio_kg) AS precio_maximo
    FROM staged GROUP BY {_SERIES}, month)
SELECT * EXCLUDE (moved), moved::INT AS changed FROM {change_flag_sql("summary")}
"""

SERIES_ELIGIBILITY = f"""
WITH {PREPARED_CTES}
SELECT {_SERIES}, min(mes) AS primer_mes, max(mes) AS ultimo_mes, count(*) AS n_meses,
       min(mes) FILTER (m.moved) AS primer_cambio,
       (primer_cambio + INTERVAL 1 YEAR)::DATE AS elegible_desde,
       count(inflation.precio_mensual) AS n_elegibles,
       CASE WHEN primer_cambio IS NULL THEN 'frozen'
            WHEN n_elegibles = 0 THEN 'too_short' ELSE 'eligible' END AS status
FROM {change_flag_sql("monthly")} m LEFT JOIN inflation USING ({_SERIES}, mes) GROUP BY {_SERIES}
"""

COVERAGE_BY_YEAR = f"""
WITH {PREPARED_CTES},
seen AS (SELECT DISTINCT canal, year(fecha) AS y, [estado_raw, ciudad_raw] AS city FROM staged),
totals AS (
    SELECT canal, year(fecha)::INT AS anio, count(*) AS n_obs,
           count(DISTINCT [estado_raw, ciudad_raw]) AS n_ciudades,
           count(DISTINCT estado_raw) AS n_estados, count(DISTINCT month) AS n_meses
    FROM staged GROUP BY canal, year(fecha))
SELECT *,
       (SELECT count(*) FROM (
            SELECT city FROM seen WHERE seen.canal = totals.canal AND y = anio
            EXCEPT SELECT city FROM seen WHERE seen.canal = totals.canal AND y < anio)) AS n_nuevas,
       (SELECT count(*) FROM (
            SELECT city FROM seen WHERE seen.canal = totals.canal AND y = anio - 1
            EXCEPT SELECT city FROM seen WHERE seen.canal = totals.canal AND y = anio))
           AS n_perdidas
FROM totals
"""

SERIES_GAPS = f"""
WITH {PREPARED_CTES},
runs AS (
    SELECT {_SERIES}, (mes + INTERVAL 1 MONTH)::DATE AS desde,
           (lead(mes) OVER (PARTITION BY {_SERIES} ORDER BY mes) - INTERVAL 1 MONTH)::DATE AS hasta
    FROM monthly),
lacking AS (
    SELECT *, unnest(generate_series(desde, hasta, INTERVAL 1 MONTH))::DATE AS mes FROM runs)
SELECT {_SERIES}, desde, hasta, count(*)::INT AS n_meses,
       (count(*) - count(reported))::INT AS n_sin_reporte
FROM lacking LEFT JOIN (SELECT DISTINCT canal, mes, 1 AS reported FROM monthly) USING (canal, mes)
GROUP BY ALL
"""

DAILY_PRICE_FILL = f"""
WITH {PREPARED_CTES},
calendar AS (
    SELECT {_SERIES}, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM daily GROUP BY {_SERIES})
SELECT calendar.*, price AS precio_kg, daily.fecha AS fecha_observada,
       (calendar.fecha - daily.fecha)::INT AS dias_antiguedad
FROM calendar ASOF JOIN daily USING ({_SERIES}, fecha)
WHERE dayname(calendar.fecha) IN ('Monday', 'Wednesday', 'Friday')
"""

YOY_CALENDAR = f"""
WITH {PREPARED_CTES}
SELECT {_SERIES}, mes, precio_mensual, inflacion_yoy,
       date_diff('month', lag(mes, 12) OVER (PARTITION BY {_SERIES} ORDER BY mes), mes)::INT
           AS meses_atras,
       precio_mensual / year_ago - 1 AS inflacion_yoy_calendario
FROM inflation LEFT JOIN (
    SELECT {_SERIES}, (mes + INTERVAL 1 YEAR)::DATE AS mes, precio_mensual AS year_ago
    FROM inflation) USING ({_SERIES}, mes)
"""

PRICE_SPELLS = f"""
WITH {PREPARED_CTES},
marked AS (
    SELECT *, abs(price - lag(price) OVER (PARTITION BY {_SERIES} ORDER BY fecha)) > 1e-9 AS moved
    FROM daily),
spells AS (
    SELECT {_SERIES}, min(fecha) AS desde, max(fecha) AS hasta, count(*) AS n_dias,
           arg_min(price, fecha) AS precio
    FROM (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY {_SERIES} ORDER BY fecha) AS spell
          FROM marked)
    GROUP BY {_SERIES}, spell)
SELECT *, precio / lag(precio) OVER (PARTITION BY {_SERIES} ORDER BY desde) - 1 AS cambio_relativo,
       desde = max(desde) OVER (PARTITION BY {_SERIES}) AS es_ultimo
FROM spells
"""

INFLATION_EPISODES = f"""
WITH {PREPARED_CTES},
high AS (
    SELECT *, 12 * year(mes) + month(mes) - row_number() OVER (PARTITION BY {_SERIES} ORDER BY mes)
              AS island
    FROM inflation WHERE round(inflacion_yoy, 9) > 0.1::DOUBLE)
SELECT {_SERIES}, min(mes) AS desde, max(mes) AS hasta, count(*)::INT AS n_meses,
       max(inflacion_yoy) AS yoy_maximo, avg(inflacion_yoy) AS yoy_promedio
FROM high GROUP BY {_SERIES}, island
"""

LONG_RUN_GROWTH = f"""
WITH {PREPARED_CTES}
SELECT {_SERIES}, count(*) AS n_meses, arg_min(precio_mensual, mes) AS precio_inicial,
       arg_max(precio_mensual, mes) AS precio_final, precio_final / precio_inicial AS multiplo,
       exp(regr_slope(y, x)) - 1 AS tasa_anual,
       if(max(precio_mensual) - min(precio_mensual) > 1e-9, regr_r2(y, x), NULL) AS r2
FROM (SELECT *, ln(precio_mensual) AS y, year(mes) - 2020 + month(mes) / 12 AS x FROM monthly)
GROUP BY {_SERIES} HAVING n_meses >= 24
"""

PRICE_OUTLIERS = f"""
WITH {PREPARED_CTES}
SELECT {_SERIES}, fecha, precio_kg, scraped_at, median(precio_kg) OVER peers AS mediana,
       precio_kg / mediana - 1 AS desviacion
FROM staged WINDOW peers AS (PARTITION BY {_SERIES}, month)
QUALIFY count(*) OVER peers >= 3 AND round(abs(desviacion), 9) > 0.25
"""

SEASONAL_PROFILE = f"""
WITH {PREPARED_CTES}
SELECT canal, month(mes)::INT AS mes_del_ano, count(*) AS n_pasos,
       avg(ratio - 1) AS cambio_promedio, median(ratio - 1) AS cambio_mediano,
       count(*) FILTER (ratio - 1 > 1e-9) AS n_subidas,
       count(*) FILTER (ratio - 1 < -1e-9) AS n_bajadas
FROM {_MONTHLY_RATIOS} GROUP BY ALL
"""

CHANNEL_COMOVEMENT = f"""
WITH {PREPARED_CTES},
pairs AS (
    SELECT estado_raw, ciudad_raw, ln(shop.ratio) AS y, ln(market.ratio) AS x
    FROM {_MONTHLY_RATIOS} shop JOIN {_MONTHLY_RATIOS} market USING (estado_raw, ciudad_raw, mes)
    WHERE shop.canal = 'tortillerias' AND market.canal = 'autoservicios')
SELECT estado_raw, ciudad_raw, count(*) AS n_meses,
       if(least(max(x) - min(x), max(y) - min(y)) > 1e-9, corr(y, x), NULL) AS correlacion,
       if(correlacion IS NULL, NULL, regr_slope(y, x)) AS traspaso
FROM pairs GROUP BY estado_raw, ciudad_raw HAVING n_meses >= 12
"""
