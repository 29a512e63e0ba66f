"""DuckDB SQL equivalents of the ingestion jobs that do not require HTML parsing."""

BACKFILL_PLAN = """
WITH months AS (
    SELECT year(day)::INT AS anio, month(day)::INT AS mes,
           unnest(['tortillerias', 'autoservicios']) AS canal, unnest([1, 2]) AS code
    FROM generate_series(DATE '2019-01-01', DATE '2025-08-21', INTERVAL 1 MONTH) AS calendar(day))
SELECT anio, mes, canal, count(fecha) AS n_rows, count(precio_kg) AS n_priced,
       max(scraped_at) AS last_scraped_at, count(fecha) = 0 AS is_missing,
       'https://precios.example/reporte?Cons=D&prod=' || code || '&dqMesMes=' || mes
           || '&dqAnioMes=' || anio || '&preEdo=Ciu&Formato=Xls&submit=Ver Resultados' AS source_url
FROM months LEFT JOIN raw_prices USING (anio, mes, canal)
GROUP BY anio, mes, canal, code
"""

RAW_STORE_SCAN = """
SELECT * REPLACE (fecha::DATE AS fecha) FROM raw_prices WHERE anio = 2024 AND canal = 'tortillerias'
"""

REPORT_COMPLETENESS = """
WITH due AS (
    SELECT *, unnest(generate_series(opening, last_day(opening), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT anio, mes, canal, make_date(anio, mes, 1) AS opening,
                 max(scraped_at) AS last_scraped_at
          FROM raw_prices GROUP BY ALL))
SELECT anio, mes, canal, count(*)::INT AS n_days_due,
       (count(*) - count(seen))::INT AS n_days_missing,
       min(day) FILTER (seen IS NULL) AS first_missing, last_scraped_at,
       bool_or(seen IS NULL AND epoch(day + 1) > epoch(last_scraped_at)) AS needs_rescrape
FROM due
LEFT JOIN (SELECT DISTINCT anio, mes, canal, fecha::DATE AS day, 1 AS seen FROM raw_prices)
    USING (anio, mes, canal, day)
WHERE isodow(day) IN (1, 3, 5) GROUP BY anio, mes, canal, last_scraped_at
"""
