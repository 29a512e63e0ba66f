"""Test reading input tables in each supported format and layout, using synthetic files."""

import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    assert_same_rows,
    make_html_page,
    price,
    to_tuples,
    write_inputs,
)
from tianguis.plans import ingestion, staging
from tianguis.sources.inputs import CITY_CATALOG, RAW_PRICES
from tianguis.streaming import store

CSV_HEADER = (
    "estado_raw,ciudad_raw,estado_canonical,ciudad_canonical,inegi_state_code,"
    "inegi_municipio_code,region,population_2020,is_zona_metropolitana\n"
)


def test_jobs_do_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    ingestion.ingest_backfill(session, small_dir).count()
    assert session.conf.getAll == conf_before


def test_partitioned_archive_reads_partition_values_from_the_path(spark, tmp_path):
    partition_dir = tmp_path / "raw_prices.parquet/anio=2024/mes=03/canal=autoservicios"
    partition_dir.mkdir(parents=True)
    row = price("Cima", "2024-03-04", 12.5, anio=1999, mes=1, canal="todos")
    pq.write_table(pa.Table.from_pylist([row]), partition_dir / "data.parquet")

    staging.staging_prices(spark, str(tmp_path))
    staged_df = spark.sql("SELECT fecha, anio, mes, canal FROM staging_prices")
    assert to_tuples(staged_df) == [(date(2024, 3, 4), 2024, 3, "autoservicios")]


def test_csv_catalog_preserves_leading_zeros(spark, tmp_path):
    line = 'Llano,"Cima, la ""alta""",,Cima,01,01002,Sur,,FALSE\n'
    (tmp_path / "city_catalog.csv").write_text(CSV_HEADER + line)
    expected = (
        "Llano",
        'Cima, la "alta"',
        None,
        "Cima",
        "01",
        "01002",
        "Sur",
        None,
        False,
    )
    assert to_tuples(CITY_CATALOG.read(spark, str(tmp_path))) == [expected]


def test_malformed_catalog_file_raises(spark, tmp_path):
    (tmp_path / "city_catalog.csv").write_text(
        CSV_HEADER + "Llano,Cima,,Cima,01,02,Sur,many,\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        CITY_CATALOG.read(spark, str(tmp_path)).collect()


def test_ingests_pages_from_raw_files(spark, tmp_path):
    partition_dir = tmp_path / "price_pages/anio=2025/mes=06/canal=tortillerias"
    partition_dir.mkdir(parents=True)
    page_files = [
        ("north@monday.html", "Mézcora", "10", "utf-8"),
        ("north@friday.html", "Mézcora", "11", "utf-8"),
        ("south.xls", "Peñón", "12", "latin-1"),
    ]
    for i, (filename, city, cell, encoding) in enumerate(page_files, start=1):
        html = make_html_page(["Estado", "Ciudad", "2"], ["Llano", city, cell])
        (partition_dir / filename).write_bytes(html.encode(encoding))
        mtime = datetime(2025, 6, 10 * i).timestamp()
        os.utime(partition_dir / filename, (mtime, mtime))

    stored_df = ingestion.ingest_backfill(spark, str(tmp_path))
    assert_same_rows(
        stored_df.select("ciudad", "precio_kg"), [("Mézcora", 11.0), ("Peñón", 12.0)]
    )
    streamed_df = store.stream_page_ingest(spark, str(tmp_path))
    assert_same_rows(streamed_df.select("mes", "precio_medio"), [(6, 11.0), (6, 12.0)])
