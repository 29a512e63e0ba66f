"""DuckDB SQL query for the expected final state of the price store after streaming updates."""

from tianguis.plans.prepared_sql import REFRESHED_STORE

STREAM_PARTITION_REFRESH = f"""
SELECT anio, mes, canal, count(*) AS n_rows,
       count(*) FILTER (precio_kg BETWEEN 1 AND 100) AS n_priced,
       avg(precio_kg) FILTER (precio_kg BETWEEN 1 AND 100) AS precio_medio,
       max(scraped_at) AS scraped_at, count(streamed) > 0 AS refreshed
FROM {REFRESHED_STORE}
LEFT JOIN (SELECT DISTINCT anio, mes, canal, 1 AS streamed FROM price_scrapes)
    USING (anio, mes, canal)
GROUP BY anio, mes, canal
"""
