"""DuckDB reference queries for the catalog jobs."""

from tianguis.plans.prepared_sql import (
    PREPARED_CTES,
    JOIN_CATALOG,
    eligible,
    cleaned_rows_sql,
)

REGION_LIST = "('Norte', 'Centro-Norte', 'Centro', 'Occidente', 'Sur')"

_PARSED_LINES_CTES = """
split AS (
    SELECT line_id,
           [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM catalog_lines WHERE line <> ''),
records AS (
    SELECT *, (len(f) = 9
               AND (f[8] IS NULL
                    OR regexp_full_match(f[8], '[+-]?[0-9]+') AND try_cast(f[8] AS INT) IS NOT NULL)
               AND (f[9] IS NULL OR lower(f[9]) IN ('true', 'false'))) AS well_formed
    FROM split WHERE f[1] IS DISTINCT FROM 'estado_raw'),
entries AS (
    SELECT line_id, f[1] AS estado_raw, f[2] AS ciudad_raw, f[3] AS estado_canonical,
           f[4] AS ciudad_canonical, f[5] AS inegi_state_code, f[6] AS inegi_municipio_code,
           f[7] AS region, try_cast(f[8] AS INT) AS population_2020,
           lower(f[9]) = 'true' AS is_zona_metropolitana
    FROM records WHERE well_formed)
"""

_FIELD_VIOLATIONS_CTE = f"""
faults AS (
    SELECT line_id, 'not_null' AS check_name, column_name
    FROM entries UNPIVOT INCLUDE NULLS (field FOR column_name IN (
        estado_raw, ciudad_raw, ciudad_canonical, inegi_state_code, inegi_municipio_code, region))
    WHERE field IS NULL
    UNION ALL
    SELECT line_id, 'accepted_values', 'region' FROM entries WHERE region NOT IN {REGION_LIST})
"""

CATALOG_LOAD = f"WITH {_PARSED_LINES_CTES} FROM entries"

CATALOG_VIOLATIONS = f"""
WITH {_PARSED_LINES_CTES}, {_FIELD_VIOLATIONS_CTE}
FROM faults
UNION ALL
SELECT line_id, 'malformed', 'line' FROM records WHERE NOT well_formed
UNION ALL
SELECT line_id, 'unique_combination', 'estado_raw,ciudad_raw' FROM entries
QUALIFY count(*) OVER (PARTITION BY estado_raw, ciudad_raw) > 1
"""

CATALOG_MERGE = f"""
WITH {_PARSED_LINES_CTES}, {_FIELD_VIOLATIONS_CTE},
edits AS (
    SELECT * EXCLUDE (line_id) FROM entries ANTI JOIN faults USING (line_id)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY estado_raw, ciudad_raw)),
changes AS (FROM edits EXCEPT FROM city_catalog)
SELECT *, 'kept' AS accion FROM city_catalog ANTI JOIN changes USING (estado_raw, ciudad_raw)
UNION ALL SELECT *, 'updated' FROM changes SEMI {JOIN_CATALOG}
UNION ALL SELECT *, 'inserted' FROM changes ANTI {JOIN_CATALOG}
"""

CATALOG_COVERAGE = f"""
WITH {PREPARED_CTES}
SELECT estado_raw, ciudad_raw, 'unlisted' AS status, count(*) AS n_rows,
       min(fecha) AS primera_fecha, max(fecha) AS ultima_fecha
FROM staged ANTI {JOIN_CATALOG} GROUP BY ALL
UNION ALL
SELECT estado_raw, ciudad_raw, 'unused', 0, NULL, NULL
FROM city_catalog ANTI JOIN staged USING (estado_raw, ciudad_raw)
"""

METRO_FLAG_CONFLICTS = f"""
WITH {PREPARED_CTES}
SELECT estado_raw, ciudad_raw, is_zona_metropolitana, count(*) AS n_rows,
       count(*) FILTER (starts_with(ciudad, 'ZM ') IS DISTINCT FROM is_zona_metropolitana)
           AS n_conflicts
FROM staged {JOIN_CATALOG} GROUP BY ALL HAVING n_conflicts > 0
"""

PLACE_GROUPS = f"""
WITH RECURSIVE members AS (
    SELECT *, row_number() OVER (ORDER BY estado_raw, ciudad_raw) AS id,
           regexp_replace(lower(strip_accents(ciudad_raw)), '[^a-z]', '', 'g') AS folded
    FROM (SELECT DISTINCT estado_raw, ciudad_raw FROM {cleaned_rows_sql("raw_prices")}) FULL {JOIN_CATALOG}),
links AS (
    SELECT a.id AS one, b.id AS other FROM members a JOIN members b USING (inegi_municipio_code)
    UNION SELECT a.id, b.id FROM members a JOIN members b USING (estado_raw, ciudad_canonical)
    UNION SELECT a.id, b.id FROM members a JOIN members b USING (estado_raw, folded)
    WHERE folded <> ''),
reach AS (
    SELECT id, id AS reached FROM members
    UNION SELECT id, other FROM reach JOIN links ON reached = one),
closed AS (SELECT id, min(reached) AS root, count(*) AS n_miembros FROM reach GROUP BY id)
SELECT m.estado_raw, m.ciudad_raw, r.estado_raw AS estado_grupo, r.ciudad_raw AS ciudad_grupo,
       n_miembros
FROM closed JOIN members m USING (id) JOIN members r ON r.id = root
"""

PLACE_INFLATION = f"""
WITH {PREPARED_CTES},
places AS (
    SELECT estado_raw, place, canal, month AS mes, count(DISTINCT ciudad_raw) AS n_grafias,
           avg(precio_kg) AS precio_mensual
    FROM (SELECT *, coalesce(ciudad_canonical, ciudad_raw) AS place FROM staged LEFT {JOIN_CATALOG})
    GROUP BY estado_raw, place, canal, month)
SELECT estado_raw, place AS ciudad, canal, mes, n_grafias, precio_mensual, precio_promedio_12m,
       inflacion_mom, inflacion_yoy
FROM {eligible("places", "estado_raw, place, canal")}
"""
