"""DuckDB common table expressions shared by the other ``*_sql`` modules."""


def cleaned_rows_sql(table: str) -> str:
    """Build a subquery that cleans a price table's names, casts its date and adds ``month``."""
    return f"""(
    SELECT * REPLACE (fecha::DATE AS fecha),
           date_trunc('month', fecha)::DATE AS month,
           trim(translate(estado, chr(160), ' '), ' ') AS estado_raw,
           trim(translate(ciudad, chr(160), ' '), ' ') AS ciudad_raw
    FROM {table})"""


def valid_prices_sql(table: str) -> str:
    """Build a subquery of the cleaned rows whose price is within the valid range."""
    return f"(FROM {cleaned_rows_sql(table)} WHERE precio_kg >= 1 AND precio_kg <= 100)"


def eligible(
    monthly_table: str, series_key: str = "estado_raw, ciudad_raw, canal"
) -> str:
    """Build a subquery of a monthly table's eligible rows with their inflation metrics."""
    return f"""(
    SELECT *,
           lag(precio_mensual) OVER w AS precio_mes_anterior,
           lag(precio_mensual, 12) OVER w AS precio_ano_anterior,
           avg(precio_mensual) OVER (w ROWS 11 PRECEDING) AS precio_promedio_12m,
           precio_mensual / precio_mes_anterior - 1 AS inflacion_mom,
           precio_mensual / precio_ano_anterior - 1 AS inflacion_yoy
    FROM (
        FROM {change_flag_sql(monthly_table, series_key)}
        QUALIFY date_diff('month', min(mes) FILTER (moved) OVER (PARTITION BY {series_key}), mes) >= 12)
    WINDOW w AS (PARTITION BY {series_key} ORDER BY mes))"""


def change_flag_sql(
    monthly_table: str, series_key: str = "estado_raw, ciudad_raw, canal"
) -> str:
    """Build a subquery that flags a monthly table's price changes in a ``moved`` column."""
    previous_price = (
        f"lag(precio_mensual) OVER (PARTITION BY {series_key} ORDER BY mes)"
    )
    return f"(SELECT *, (abs(precio_mensual - {previous_price}) > 1e-9) IS TRUE AS moved FROM {monthly_table})"


def monthly_means_sql(table: str) -> str:
    """Build a subquery of a price table's monthly means."""
    return f"""(
    SELECT estado_raw, ciudad_raw, canal, month AS mes, avg(precio_kg) AS precio_mensual
    FROM {valid_prices_sql(table)} GROUP BY estado_raw, ciudad_raw, canal, month)"""


def dispersion_sql(table: str, price_col: str, market_key: str) -> str:
    """Build a query of price dispersion across core cities, per market and month."""
    return f"""
    SELECT {market_key}, month AS mes, count(DISTINCT name) AS n_ciudades, mean(x) AS precio_promedio,
           min(x) AS precio_minimo, max(x) AS precio_maximo, precio_maximo - precio_minimo AS rango,
           stddev_samp(x) AS desviacion_estandar,
           desviacion_estandar / precio_promedio AS coeficiente_variacion,
           first(name ORDER BY round(x, 9), name) AS ciudad_mas_barata,
           first(name ORDER BY round(x, 9) DESC, name) AS ciudad_mas_cara
    FROM (
        SELECT {market_key}, month, ciudad_canonical AS name, mean({price_col}) AS x
        FROM {table} {JOIN_CATALOG} WHERE is_zona_metropolitana IS FALSE
        GROUP BY {market_key}, month, region, name)
    GROUP BY {market_key}, month"""


CITY_ID = "md5(estado_raw || '-' || ciudad_raw)"
PRICE_ID = (
    "md5(concat_ws('-', estado_raw, ciudad_raw, strftime(fecha, '%Y-%m-%d'), canal))"
)
JOIN_CATALOG = "JOIN city_catalog USING (estado_raw, ciudad_raw)"

PREPARED_CTES = f"""
staged AS {valid_prices_sql("raw_prices")},
daily AS (
    SELECT estado_raw, ciudad_raw, canal, fecha, avg(precio_kg) AS price FROM staged GROUP BY ALL),
monthly AS {monthly_means_sql("raw_prices")},
inflation AS {eligible("monthly")},
gaps AS (
    SELECT estado_raw, ciudad_raw, mes,
           shop.precio_mensual AS precio_tortilleria,
           market.precio_mensual AS precio_autoservicio,
           shop.precio_mensual - market.precio_mensual AS gap_absoluto,
           shop.precio_mensual / market.precio_mensual - 1 AS gap_relativo
    FROM monthly shop JOIN monthly market USING (estado_raw, ciudad_raw, mes)
    WHERE shop.canal = 'tortillerias' AND market.canal = 'autoservicios')
"""

LATEST_SCRAPES = """(
    FROM price_scrapes QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY anio, mes, canal))"""

REFRESHED_STORE = f"""(
    FROM raw_prices ANTI JOIN price_scrapes USING (anio, mes, canal)
    UNION ALL BY NAME FROM {LATEST_SCRAPES})"""
