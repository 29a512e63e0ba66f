"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tianguis.jobs import JOBS
from tianguis.plans.prepared_sql import PREPARED_CTES

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
INSTANT = pa.timestamp("us", "UTC")
_LOCATION_DATE_FIELDS = {"estado": TEXT, "ciudad": TEXT, "fecha": pa.timestamp("us")}
_SOURCE_FIELDS = {
    "canal": TEXT,
    "anio": INT,
    "mes": INT,
    "scraped_at": INSTANT,
    "source_url": TEXT,
}
_REPORT_FIELDS = {"anio": INT, "mes": INT, "canal": TEXT}
_PRICE_FIELDS = _LOCATION_DATE_FIELDS | {"precio_kg": pa.float64()} | _SOURCE_FIELDS
_CATALOG_STRING_COLUMNS = """estado_raw ciudad_raw estado_canonical ciudad_canonical inegi_state_code
    inegi_municipio_code region"""
SCHEMAS = {
    "raw_prices": _PRICE_FIELDS,
    "price_scrapes": _PRICE_FIELDS,
    "basket_prices": {"producto": TEXT}
    | _LOCATION_DATE_FIELDS
    | {"precio": pa.float64()}
    | _SOURCE_FIELDS,
    "city_catalog": dict.fromkeys(_CATALOG_STRING_COLUMNS.split(), TEXT)
    | {"population_2020": INT, "is_zona_metropolitana": pa.bool_()},
    "catalog_lines": {"line_id": LONG, "line": TEXT},
    "price_pages": {"page_id": LONG}
    | _REPORT_FIELDS
    | {"source_url": TEXT, "scraped_at": INSTANT, "html": TEXT},
    "grid_rows": {"grid_id": LONG, "table_idx": INT, "row_idx": INT}
    | _REPORT_FIELDS
    | {"cells": pa.list_(TEXT)},
}


def at(day: str) -> datetime:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def price(city: str, day: str | date, value: float | None, **overrides) -> dict:
    """Build a raw price row, using defaults for unspecified columns."""
    price_date = datetime.fromisoformat(str(day))
    return {
        "estado": "Llano",
        "ciudad": city,
        "fecha": price_date,
        "precio_kg": value,
        "canal": "tortillerias",
        "anio": price_date.year,
        "mes": price_date.month,
        "scraped_at": at("2025-06-01"),
        "source_url": "report",
    } | overrides


def make_catalog_row(city: str, **overrides) -> dict:
    """Build a city catalog row, using defaults for unspecified columns."""
    return {
        "estado_raw": "Llano",
        "ciudad_raw": city,
        "estado_canonical": "Llano",
        "ciudad_canonical": city,
        "inegi_state_code": "01",
        "inegi_municipio_code": f"0{city}",
        "region": "Sur",
        "population_2020": 1000,
        "is_zona_metropolitana": False,
    } | overrides


def make_page_row(page_id: int, html: str | None, **overrides) -> dict:
    """Build a ``price_pages`` row, using defaults for unspecified columns."""
    report_fields = {
        "anio": 2025,
        "mes": 6,
        "canal": "tortillerias",
        "source_url": "sheet-1",
    }
    return (
        {"page_id": page_id, "scraped_at": at("2025-06-20"), "html": html}
        | report_fields
        | overrides
    )


def make_html_page(*rows: Iterable[str]) -> str:
    """Build an HTML page with one table of the given rows, padded to pass the minimum size check."""
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return (
        f"<html><body><p>{'Aviso. ' * 150}</p><table>{rows_html}</table></body></html>"
    )


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables to a data directory. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def append_input_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"arrival-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_derived_archive(folder: Path, data_dir: str, sql: str) -> str:
    """Run ``sql`` on ``data_dir`` and write the result as ``raw_prices``, the only output table."""
    archive = run_sql(sql, data_dir).cast(pa.schema(SCHEMAS["raw_prices"]))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(archive, folder / "raw_prices.parquet")
    return str(folder)


def read_input(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_reference_sql(job: str) -> str | None:
    """Return a job's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job].__module__}_sql"
    return (
        getattr(import_module(module_name), job.upper(), None)
        if find_spec(module_name)
        else None
    )


def query_prepared_prices(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query against the ``staged``, ``daily`` and ``monthly`` price CTEs for ``data_dir``."""
    return run_sql(f"WITH {PREPARED_CTES} {query}", data_dir).to_pandas()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*" if path.is_dir() else str(path)
            connection.read_parquet(file_pattern).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = _sort_table(result_df.toArrow())
    expected = _sort_table(run_sql(sql, data_dir))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=5e-11, atol=5e-11, err_msg=name
            )
        else:
            (
                actual_col,
                expected_col,
            ) = actual_col.combine_chunks(), expected_col.combine_chunks().cast(
                actual_col.type
            )
            assert (
                actual_col == expected_col
            ), f"{name}: {expected_col.diff(actual_col)[:500]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Collect ``df`` and sum a metric over the plan nodes whose name starts with ``node_prefix``."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def data_files(folder: Path | str) -> set[Path]:
    """Return the Parquet part files under a directory. Each write produces new file names."""
    return set(Path(folder).rglob("part-*.parquet"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(exact_cols + float_cols, table.column_names)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    float_keys = [
        (1, 0) if math.isnan(v) else (0, round(v, 7)) for v in row if type(v) is float
    ]
    return repr(exact_keys), float_keys


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
    return one == other
