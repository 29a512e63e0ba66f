"""DuckDB SQL reference queries for the staging jobs."""

from tianguis.plans.prepared_sql import PREPARED_CTES, PRICE_ID, cleaned_rows_sql

STAGING_PRICES = f"""
WITH {PREPARED_CTES}
SELECT {PRICE_ID} AS price_id, estado_raw, ciudad_raw, fecha, precio_kg, canal, anio, mes,
       starts_with(ciudad, 'ZM ') AS is_zona_metropolitana, scraped_at, source_url
FROM staged
"""

STAGING_REJECTS = """
SELECT estado, ciudad, fecha::DATE AS fecha, canal, precio_kg, scraped_at, source_url,
       CASE WHEN precio_kg IS NULL OR isnan(precio_kg) THEN 'missing'
            WHEN precio_kg < 1 THEN 'too_low'
            WHEN precio_kg > 100 THEN 'too_high' END AS reason
FROM raw_prices WHERE reason IS NOT NULL
"""

STAGING_VIOLATIONS = f"""
WITH {PREPARED_CTES}
SELECT 'unique' AS check_name, {PRICE_ID} AS value,
       count(*) AS n_rows, count(DISTINCT precio_kg) AS n_prices
FROM staged GROUP BY ALL HAVING n_rows > 1
UNION ALL
SELECT 'accepted_values', canal, count(*), count(DISTINCT precio_kg)
FROM staged WHERE canal NOT IN ('tortillerias', 'autoservicios') GROUP BY canal
"""

DUPLICATE_COLLAPSE = f"""
SELECT estado_raw, ciudad_raw, fecha, canal,
       avg(precio_kg) FILTER (NOT isnan(precio_kg)) AS precio_kg,
       max(scraped_at) AS scraped_at, count(*) AS n_rows
FROM {cleaned_rows_sql("raw_prices")} GROUP BY ALL
"""
