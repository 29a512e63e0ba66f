"""DuckDB SQL equivalents of the grid jobs."""

_ROW_ROLES_CTES = r"""
trimmed AS (
    SELECT * REPLACE ([nullif(regexp_replace(c, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') FOR c IN cells]
                      AS cells)
    FROM grid_rows),
largest AS (
    SELECT grid_id, table_idx FROM grid_rows GROUP BY grid_id, table_idx
    QUALIFY 1 = row_number() OVER (
        PARTITION BY grid_id ORDER BY count(*) * max(len(cells)) DESC, table_idx)),
headers AS (
    SELECT grid_id, row_idx AS header_idx, cells AS labels, anio, mes, canal
    FROM trimmed JOIN largest USING (grid_id, table_idx)
    WHERE lower(cells[1]) = 'estado' AND lower(cells[2]) = 'ciudad'
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY grid_id)),
sorted AS (
    SELECT grid_id, t.table_idx, row_idx, cells,
           CASE WHEN t.table_idx <> largest.table_idx THEN 'other_table'
                WHEN header_idx IS NULL THEN 'no_header'
                WHEN row_idx < header_idx THEN 'title'
                WHEN row_idx = header_idx THEN 'header'
                WHEN regexp_matches(cells[1], 'Precio PPP|^ND:|^Nota:|^1/|^2/|Promedio') THEN 'note'
                WHEN cells[2] IS NULL THEN 'no_city' END AS early_role
    FROM trimmed t JOIN largest USING (grid_id) LEFT JOIN headers USING (grid_id)),
filled AS (
    SELECT *, last_value(cells[1] IGNORE NULLS) OVER (PARTITION BY grid_id ORDER BY row_idx)
              AS estado
    FROM sorted WHERE early_role IS NULL),
blocks AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY grid_id ORDER BY row_idx))::INT
              AS block_no
    FROM (
        SELECT *, estado IS DISTINCT FROM lag(estado) OVER (PARTITION BY grid_id ORDER BY row_idx)
                  AS opens
        FROM filled WHERE estado IS NOT NULL)),
places AS (
    SELECT grid_id, table_idx, row_idx, cells, estado, cells[2] AS ciudad, block_no,
           if(row_idx = max(row_idx) FILTER (cells[2] = estado)
                        OVER (PARTITION BY grid_id, block_no),
              'state_row', 'city') AS role
    FROM blocks),
city_cells AS (
    SELECT *, cells[col_idx + 1] AS cell, regexp_extract(label, '[0-9]+') AS digits,
           try(make_date(anio, mes, digits::INT)) AS fecha
    FROM (
        SELECT *, unnest(labels) AS label, (generate_subscripts(labels, 1) - 1)::INT AS col_idx
        FROM places JOIN headers USING (grid_id) WHERE role = 'city')
    WHERE col_idx >= 2)
"""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_PRICE_EXPR = (
    f"if(regexp_full_match(cell, '{_DECIMAL_PATTERN}'), try_cast(cell AS DOUBLE), NULL)"
)

GRID_ROW_ROLES = f"""
WITH {_ROW_ROLES_CTES}
SELECT grid_id, table_idx, row_idx, coalesce(early_role, role, 'no_state') AS role, estado, block_no
FROM sorted LEFT JOIN places USING (grid_id, table_idx, row_idx)
"""

GRID_TO_LONG = f"""
WITH {_ROW_ROLES_CTES}
SELECT grid_id, estado, ciudad, fecha, avg({_PRICE_EXPR}) AS precio_kg, canal
FROM city_cells WHERE fecha IS NOT NULL GROUP BY ALL
"""

GRID_CELL_REJECTS = f"""
WITH {_ROW_ROLES_CTES}
SELECT grid_id, row_idx, col_idx, cell,
       CASE WHEN coalesce(digits, '') = '' THEN 'no_day'
            WHEN fecha IS NULL THEN 'bad_date'
            WHEN cell IS NULL THEN 'empty'
            WHEN cell = 'ND' THEN 'nd'
            WHEN {_PRICE_EXPR} IS NULL THEN 'not_number' END AS reason
FROM city_cells WHERE reason IS NOT NULL
"""

STATE_ROW_RECONCILE = f"""
WITH {_ROW_ROLES_CTES},
numbers AS (
    SELECT *, {_PRICE_EXPR} AS price
    FROM (SELECT *, unnest(cells) AS cell, (generate_subscripts(cells, 1) - 1)::INT AS col_idx
          FROM places)
    WHERE col_idx >= 2 AND price IS NOT NULL)
SELECT grid_id, total.row_idx, col_idx, total.estado, total.price AS precio_publicado,
       count(city.price) AS n_ciudades, avg(city.price) AS precio_calculado,
       total.price - avg(city.price) AS diferencia
FROM (FROM numbers WHERE role = 'state_row') total
LEFT JOIN (FROM numbers WHERE role = 'city') city USING (grid_id, block_no, col_idx)
GROUP BY grid_id, total.row_idx, col_idx, total.estado, total.price
"""
