"""DuckDB reference queries for the basket jobs."""

from tianguis.plans.prepared_sql import (
    PREPARED_CTES,
    dispersion_sql,
    eligible,
    cleaned_rows_sql,
)

_SERIES = "producto, estado_raw, ciudad_raw, canal"
_VALID_PRICES = (
    f"(FROM {cleaned_rows_sql('basket_prices')} WHERE precio > 0 AND isfinite(precio))"
)
_MONTHLY_GOODS = f"""(
    SELECT {_SERIES}, month AS mes, avg(precio) AS precio_mensual
    FROM {_VALID_PRICES} GROUP BY {_SERIES}, month)"""

BASKET_GOODS_INFLATION = f"""
SELECT {_SERIES}, mes, precio_mensual, precio_promedio_12m, inflacion_mom, inflacion_yoy
FROM {eligible(_MONTHLY_GOODS, _SERIES)}
"""

BASKET_GOODS_DISPERSION = dispersion_sql(_VALID_PRICES, "precio", "producto, canal")

BASKET_COST = f"""
WITH {PREPARED_CTES},
complete AS (
    SELECT estado_raw, ciudad_raw, canal, mes, sum(precio_mensual) AS rest FROM {_MONTHLY_GOODS}
    WHERE producto IN ('huevo', 'frijol', 'leche', 'aceite') GROUP BY ALL HAVING count(*) = 4)
SELECT estado_raw, ciudad_raw, canal, mes, precio_mensual + rest AS costo,
       precio_mensual / costo AS participacion
FROM monthly JOIN complete USING (estado_raw, ciudad_raw, canal, mes)
"""
