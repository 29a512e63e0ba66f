"""DuckDB SQL reference queries for the warehouse jobs."""

from tianguis.plans.catalog_sql import CATALOG_MERGE, REGION_LIST
from tianguis.plans.prepared_sql import (
    CITY_ID,
    PREPARED_CTES,
    PRICE_ID,
    JOIN_CATALOG,
    dispersion_sql,
)
from tianguis.plans.staging_sql import STAGING_PRICES

_LABELS = f"{CITY_ID} AS city_id, ciudad_canonical, estado_canonical, region"

DIM_CITY = f"""
WITH {PREPARED_CTES}
SELECT {CITY_ID} AS city_id, *
FROM (SELECT estado_raw, ciudad_raw FROM staged GROUP BY ALL) LEFT {JOIN_CATALOG}
"""

FACT_PRICES_DAILY = f"""
WITH {PREPARED_CTES}
SELECT {PRICE_ID} AS price_id, {_LABELS}, inegi_state_code, fecha, canal, precio_kg,
       starts_with(ciudad, 'ZM ') AS is_zona_metropolitana, anio, mes,
       quarter(fecha) AS trimestre, isodow(fecha) % 7 AS dia_semana, scraped_at, source_url
FROM staged LEFT {JOIN_CATALOG}
"""

MART_PRICE_INFLATION = f"""
WITH {PREPARED_CTES}
SELECT {_LABELS}, inflation.* EXCLUDE (estado_raw, ciudad_raw, moved)
FROM inflation LEFT {JOIN_CATALOG}
"""

MART_PRICE_DISPERSION = (
    f"WITH {PREPARED_CTES} {dispersion_sql('staged', 'precio_kg', 'canal')}"
)

MART_CHANNEL_GAP = f"""
WITH {PREPARED_CTES}
SELECT {_LABELS}, gaps.* EXCLUDE (estado_raw, ciudad_raw) FROM gaps LEFT {JOIN_CATALOG}
"""

_RELATIONS = f"""
staging_prices AS ({STAGING_PRICES}),
dim_city AS ({DIM_CITY}),
fact_prices_daily AS ({FACT_PRICES_DAILY}),
mart_price_inflation AS ({MART_PRICE_INFLATION}),
mart_price_dispersion AS ({MART_PRICE_DISPERSION}),
mart_channel_gap AS ({MART_CHANNEL_GAP})
"""

WAREHOUSE_BUILD = f"""
WITH {_RELATIONS}
SELECT 'city_catalog' AS relation, 'catalog' AS layer, count(*) AS n_rows FROM city_catalog
UNION ALL SELECT 'staging_prices', 'staging', count(*) FROM staging_prices
UNION ALL SELECT 'dim_city', 'marts', count(*) FROM dim_city
UNION ALL SELECT 'fact_prices_daily', 'marts', count(*) FROM fact_prices_daily
UNION ALL SELECT 'mart_price_inflation', 'marts', count(*) FROM mart_price_inflation
UNION ALL SELECT 'mart_price_dispersion', 'marts', count(*) FROM mart_price_dispersion
UNION ALL SELECT 'mart_channel_gap', 'marts', count(*) FROM mart_channel_gap
"""

PUBLISH_RELEASE = f"""
WITH {_RELATIONS}
SELECT 'fact_prices_daily' AS dataset, count(*) AS n_rows,
       date_trunc('month', min(fecha))::DATE AS primer_mes,
       date_trunc('month', max(fecha))::DATE AS ultimo_mes
FROM fact_prices_daily
UNION ALL SELECT 'dim_city', count(*), NULL, NULL FROM dim_city
UNION ALL SELECT 'mart_price_inflation', count(*), min(mes), max(mes) FROM mart_price_inflation
UNION ALL SELECT 'mart_price_dispersion', count(*), min(mes), max(mes) FROM mart_price_dispersion
UNION ALL SELECT 'mart_channel_gap', count(*), min(mes), max(mes) FROM mart_channel_gap
"""

_REQUIRED = {
    "staging_prices": "price_id estado_raw ciudad_raw fecha precio_kg canal",
    "dim_city": "city_id estado_raw ciudad_raw ciudad_canonical inegi_state_code",
    "fact_prices_daily": "price_id city_id fecha canal precio_kg",
    "mart_price_inflation": "city_id mes precio_mensual",
    "mart_price_dispersion": "mes canal n_ciudades",
    "mart_channel_gap": "city_id mes",
    "city_catalog": "estado_raw ciudad_raw ciudad_canonical inegi_state_code "
    "inegi_municipio_code region",
}
_CHANNEL_LIST = "('tortillerias', 'autoservicios')"
_REPEATED = "GROUP BY {} HAVING count(*) > 1"
# Each entry is (relation, check name, column, SQL clause that returns one row per violation).
_CHECKS = [
    *(
        (r, "not_null", c, "WHERE {} IS NULL")
        for r, cols in _REQUIRED.items()
        for c in cols.split()
    ),
    ("staging_prices", "unique", "price_id", _REPEATED),
    ("fact_prices_daily", "unique", "price_id", _REPEATED),
    ("dim_city", "unique", "city_id", _REPEATED),
    ("city_catalog", "unique_combination", "estado_raw,ciudad_raw", _REPEATED),
    (
        "staging_prices",
        "accepted_values",
        "canal",
        f"WHERE {{}} NOT IN {_CHANNEL_LIST} GROUP BY 1",
    ),
    (
        "city_catalog",
        "accepted_values",
        "region",
        f"WHERE {{}} NOT IN {REGION_LIST} GROUP BY 1",
    ),
    ("fact_prices_daily", "relationships", "city_id", "ANTI JOIN dim_city USING ({})"),
    ("fact_prices_daily", "between", "precio_kg", "WHERE {} NOT BETWEEN 1 AND 100"),
]

QUALITY_SUITE = f"WITH {_RELATIONS}" + "UNION ALL".join(f"""
    SELECT '{relation}' AS relation, '{check}' AS check_name, '{column}' AS column_name,
           count(*) AS violations, count(*) = 0 AS passed
    FROM (SELECT {column} FROM {relation} {clause.format(column)})
    """ for relation, check, column, clause in _CHECKS)

# These are the only checks that can fail when the tables' required columns are populated.
QUALITY_FAILURES = f"""
WITH {_RELATIONS}
SELECT unnest(['staging_prices', 'fact_prices_daily']) AS relation, 'unique' AS check_name,
       'price_id' AS column_name, price_id AS offender, count(*) AS n_rows, 1::BIGINT AS violations
FROM staging_prices GROUP BY price_id HAVING count(*) > 1
UNION ALL
SELECT 'staging_prices', 'accepted_values', 'canal', canal, count(*), 1
FROM staging_prices WHERE canal NOT IN {_CHANNEL_LIST} GROUP BY canal
UNION ALL
SELECT 'city_catalog', 'accepted_values', 'region', region, count(*), 1
FROM city_catalog WHERE region NOT IN {REGION_LIST} GROUP BY region
UNION ALL
SELECT 'dim_city', 'unique', 'city_id', city_id, count(*), 1
FROM dim_city GROUP BY city_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_city', 'not_null', unnest(['ciudad_canonical', 'inegi_state_code']),
       estado_raw || ' | ' || ciudad_raw, 1, 1
FROM dim_city WHERE ciudad_canonical IS NULL
"""

QUALITY_GATE = f"""
WITH failures AS (
    SELECT relation, (count(*) FILTER (NOT passed))::INT AS failed,
           CASE WHEN relation IN ('city_catalog', 'staging_prices') THEN 1
                WHEN relation = 'dim_city' THEN 2 ELSE 3 END AS step
    FROM ({QUALITY_SUITE}) GROUP BY relation)
SELECT relation,
       CASE WHEN step > (SELECT min(step) FROM failures WHERE failed > 0) THEN 'skipped'
            WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(step > (SELECT min(step) FROM failures WHERE failed > 0), NULL, failed) AS n_failed
FROM failures
"""

_LISTED = "(ciudad_canonical, estado_canonical, region, inegi_state_code)"

CATALOG_ROLLOUT = f"""
WITH {PREPARED_CTES},
merged AS (SELECT * EXCLUDE (accion) FROM ({CATALOG_MERGE})),
months AS (
    SELECT canal, month AS mes, count(*) AS n_rows,
           count(*) FILTER (was IS DISTINCT FROM now) AS n_restated,
           count(*) FILTER (now IS NULL) AS n_unlisted
    FROM staged
    LEFT JOIN (SELECT estado_raw, ciudad_raw, {_LISTED} AS was FROM city_catalog)
        USING (estado_raw, ciudad_raw)
    LEFT JOIN (SELECT estado_raw, ciudad_raw, {_LISTED} AS now FROM merged)
        USING (estado_raw, ciudad_raw)
    GROUP BY canal, month),
old AS ({dispersion_sql("staged", "precio_kg", "canal")}),
new AS (WITH city_catalog AS (FROM merged) {dispersion_sql("staged", "precio_kg", "canal")})
SELECT months.*, old.n_ciudades AS n_ciudades_antes, new.n_ciudades AS n_ciudades_despues,
       old.precio_promedio AS precio_antes, new.precio_promedio AS precio_despues,
       old.desviacion_estandar AS desviacion_antes, new.desviacion_estandar AS desviacion_despues
FROM months LEFT JOIN old USING (canal, mes) LEFT JOIN new USING (canal, mes)
"""
