"""DuckDB SQL reference queries for the revision jobs."""

from tianguis.plans.prepared_sql import (
    CITY_ID,
    LATEST_SCRAPES,
    PRICE_ID,
    REFRESHED_STORE,
    eligible,
    monthly_means_sql,
    cleaned_rows_sql,
    valid_prices_sql,
)

_KNOWN_MEAN = "avg(precio_kg) FILTER (NOT isnan(precio_kg))"
_KEY = "estado_raw, ciudad_raw, fecha, canal"
_OBSERVATIONS = f"""(
    SELECT {_KEY}, {_KNOWN_MEAN} AS precio_kg, scraped_at
    FROM {cleaned_rows_sql("(FROM raw_prices UNION ALL FROM price_scrapes)")} GROUP BY ALL)"""

PARTITION_REPLACE = f"SELECT * REPLACE (fecha::DATE AS fecha) FROM {REFRESHED_STORE}"

REVISION_HISTORY = f"""
WITH starts AS (
    FROM {_OBSERVATIONS}
    WINDOW w AS (PARTITION BY {_KEY} ORDER BY scraped_at)
    QUALIFY row_number() OVER w = 1
         OR abs(precio_kg - lag(precio_kg) OVER w) > 1e-9
         OR (precio_kg IS NULL) <> (lag(precio_kg) OVER w IS NULL))
SELECT {_KEY}, (row_number() OVER v)::INT AS version, precio_kg, scraped_at AS valid_from,
       lead(scraped_at) OVER v AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW v AS (PARTITION BY {_KEY} ORDER BY scraped_at)
"""

PRICES_AS_OF = f"""
SELECT *, count(*) OVER (PARTITION BY {_KEY}) AS n_observations
FROM {_OBSERVATIONS} WHERE scraped_at <= TIMESTAMPTZ '2025-06-25 00:00:00+00'
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY {_KEY})
"""

REVISION_DIFF = f"""
WITH stored AS (
    SELECT anio, mes, {_KEY}, {_KNOWN_MEAN} AS precio_anterior, count(*) AS n_old
    FROM {cleaned_rows_sql("raw_prices")} SEMI JOIN price_scrapes USING (anio, mes, canal) GROUP BY ALL),
scraped AS (
    SELECT anio, mes, {_KEY}, {_KNOWN_MEAN} AS precio_nuevo, count(*) AS n_new
    FROM {cleaned_rows_sql(LATEST_SCRAPES)} GROUP BY ALL)
SELECT anio, mes, canal, estado_raw, ciudad_raw, fecha,
       CASE WHEN n_old IS NULL THEN 'added'
            WHEN n_new IS NULL THEN 'removed'
            WHEN abs(precio_nuevo - precio_anterior) > 1e-9
              OR (precio_nuevo IS NULL) <> (precio_anterior IS NULL) THEN 'changed' END AS cambio,
       precio_anterior, precio_nuevo
FROM stored FULL JOIN scraped USING (anio, mes, {_KEY}) WHERE cambio IS NOT NULL
"""

REVISION_IMPACT = f"""
WITH sides AS (
    SELECT canal, mes, a.precio_mensual AS antes, b.precio_mensual AS despues,
           abs(despues - antes) AS moved
    FROM {monthly_means_sql("raw_prices")} a
    FULL JOIN {monthly_means_sql(REFRESHED_STORE)} b USING (estado_raw, ciudad_raw, canal, mes))
SELECT canal, mes, count(antes) AS n_antes, count(despues) AS n_despues,
       avg(antes) AS precio_antes, avg(despues) AS precio_despues,
       count(*) FILTER (moved > 1e-9) AS n_revisadas,
       max(moved) FILTER (moved > 1e-9) AS mayor_revision
FROM sides GROUP BY ALL
"""

FACT_UPSERT = f"""
SELECT {PRICE_ID} AS price_id, {_KEY}, precio_kg, scraped_at,
       CASE WHEN min(side) OVER (PARTITION BY {_KEY}) = 1 THEN 'inserted'
            WHEN side = 1 THEN 'updated' ELSE 'kept' END AS accion
FROM (SELECT *, 0 AS side FROM {valid_prices_sql("raw_prices")}
      UNION ALL SELECT *, 1 FROM {valid_prices_sql("price_scrapes")})
QUALIFY 1 = row_number() OVER (
    PARTITION BY {_KEY} ORDER BY scraped_at DESC, side DESC, precio_kg DESC)
"""

INCREMENTAL_INFLATION_REFRESH = f"""
SELECT {CITY_ID} AS city_id, canal, mes, precio_mensual, precio_promedio_12m,
       inflacion_mom, inflacion_yoy
FROM {eligible(monthly_means_sql(REFRESHED_STORE))}
"""
