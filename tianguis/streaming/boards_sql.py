"""DuckDB SQL queries for the expected final state of the live tables."""

from tianguis.plans.prepared_sql import JOIN_CATALOG, cleaned_rows_sql, valid_prices_sql

_KEY = "estado_raw, ciudad_raw, fecha, canal"

STREAM_LATEST_PRICE = f"""
SELECT DISTINCT ON (estado_raw, ciudad_raw, canal)
       estado_raw, ciudad_raw, canal, ciudad_canonical, region, fecha, precio_kg, scraped_at
FROM {valid_prices_sql("price_scrapes")} LEFT {JOIN_CATALOG}
ORDER BY fecha DESC, scraped_at DESC, precio_kg DESC
"""

STREAM_MONTHLY_PRICES = f"""
SELECT estado_raw, ciudad_raw, canal, month AS mes, count(*) AS n_obs,
       avg(precio_kg) AS precio_mensual, max(fecha) AS ultima_fecha
FROM {valid_prices_sql("(SELECT DISTINCT * FROM raw_prices)")} GROUP BY estado_raw, ciudad_raw, canal, month
"""

STREAM_REVISION_ALERTS = f"""
SELECT {_KEY}, arg_min(reading, scraped_at) AS precio_inicial,
       arg_max(reading, scraped_at) AS precio_actual, min(scraped_at) AS primer_scrape,
       max(scraped_at) AS ultimo_scrape, precio_actual / precio_inicial - 1 AS cambio_relativo
FROM (SELECT {_KEY}, scraped_at, max(precio_kg) AS reading
      FROM {valid_prices_sql("price_scrapes")} GROUP BY ALL)
GROUP BY {_KEY} HAVING abs(precio_actual - precio_inicial) > 1e-9
"""

STREAM_CHANNEL_GAP = f"""
WITH newest AS (
    SELECT DISTINCT ON ({_KEY}) * FROM {valid_prices_sql("price_scrapes")}
    ORDER BY scraped_at DESC, precio_kg DESC)
SELECT estado_raw, ciudad_raw, fecha, shop.precio_kg AS precio_tortilleria,
       market.precio_kg AS precio_autoservicio, shop.precio_kg - market.precio_kg AS gap_absoluto,
       shop.precio_kg / market.precio_kg - 1 AS gap_relativo
FROM newest shop JOIN newest market USING (estado_raw, ciudad_raw, fecha)
WHERE shop.canal = 'tortillerias' AND market.canal = 'autoservicios'
"""

STREAM_SCRAPE_HEALTH = f"""
SELECT dia, canal, count(*) AS n_rows,
       count(*) FILTER (precio_kg IS NULL OR isnan(precio_kg)) AS n_missing,
       count(*) FILTER (NOT isnan(precio_kg) AND precio_kg NOT BETWEEN 1 AND 100) AS n_implausible,
       count(*) FILTER (region IS NULL) AS n_unlisted,
       count(*) FILTER (date_diff('month', fecha, dia) > 0) AS n_backdated,
       max(fecha) AS ultima_fecha
FROM (SELECT *, make_timestamp(epoch_us(scraped_at))::DATE AS dia FROM {cleaned_rows_sql("price_scrapes")})
LEFT {JOIN_CATALOG} GROUP BY dia, canal
"""
