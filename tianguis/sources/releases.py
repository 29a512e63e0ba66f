"""Versioned releases: complete sets of Parquet datasets, with the latest at a fixed path.

``<root>/latest/<dataset>`` is plain Parquet that any reader can use. A release is staged under
``<root>/releases/<id>``, swapped into ``latest`` once complete, and moved back when superseded. The
fixed path therefore never exposes a partial release or a mix of two.

The one-line pointer file ``<root>/releases/LATEST`` holds the current release ID. If a job fails
between the two renames, it still points to the previous release, which the next job restores.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tianguis.sources.files import HadoopFiles
from tianguis.sources.inputs import CITY_CATALOG
from tianguis.sources.tables import generate_sortable_id, read_table

_CITY_LABELS = (
    "city_id string, ciudad_canonical string, estado_canonical string, region string"
)

# Schema contract for consumers of a warehouse release.
DATASETS = {
    "dim_city": f"city_id string, {CITY_CATALOG.schema}",
    "fact_prices_daily": f"""
        price_id string, {_CITY_LABELS}, inegi_state_code string, fecha date, canal string,
        precio_kg double, is_zona_metropolitana boolean, anio int, mes int, trimestre bigint,
        dia_semana bigint, scraped_at timestamp, source_url string""",
    "mart_price_inflation": f"""
        {_CITY_LABELS}, canal string, mes date, precio_mensual double, precio_mes_anterior double,
        precio_ano_anterior double, precio_promedio_12m double, inflacion_mom double,
        inflacion_yoy double""",
    "mart_price_dispersion": """
        canal string, mes date, n_ciudades bigint, precio_promedio double, precio_minimo double,
        precio_maximo double, rango double, desviacion_estandar double,
        coeficiente_variacion double, ciudad_mas_barata string, ciudad_mas_cara string""",
    "mart_channel_gap": f"""
        {_CITY_LABELS}, mes date, precio_tortilleria double, precio_autoservicio double,
        gap_absoluto double, gap_relativo double""",
}


@dataclass(frozen=True)
class Release:
    """A single release. It stays readable once superseded, but its datasets must be reloaded."""

    spark: SparkSession
    root: str
    id: str

    @property
    def folder(self) -> str:
        """The directory that currently holds this release."""
        is_latest = _read_fixed_path_release_id(self.spark, self.root) == self.id
        return f"{self.root}/latest" if is_latest else f"{self.root}/releases/{self.id}"

    def read(self, dataset: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{dataset}", DATASETS[dataset])

    def create_views(self) -> None:
        """Register each dataset as a temporary view of the same name."""
        for dataset in DATASETS:
            self.read(dataset).createOrReplaceTempView(dataset)

    def publish(self) -> None:
        """Promote this draft to the latest release."""
        fs = HadoopFiles(self.spark)
        draft_dir = self.folder
        fs.write_text(f"{draft_dir}/_RELEASE", self.id)
        if previous_id := _read_fixed_path_release_id(self.spark, self.root):
            fs.write_text(_get_pointer_path(self.root), previous_id)
        fs.swap(
            draft_dir,
            f"{self.root}/latest",
            f"{self.root}/releases/{previous_id or generate_sortable_id()}",
        )
        fs.write_text(_get_pointer_path(self.root), self.id)


def create_draft_release(spark: SparkSession, root: str) -> Release:
    """Create an empty draft release, which is not visible to readers until it is published."""
    fs = HadoopFiles(spark)
    if has_release(spark, root) and not fs.exists(f"{root}/latest"):
        get_latest_release(spark, root).publish()
    return Release(spark, root, generate_sortable_id())


@contextmanager
def new_release(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a staging directory for datasets, and publish it if the block succeeds."""
    draft = create_draft_release(spark, root)
    yield draft.folder
    draft.publish()


def has_release(spark: SparkSession, root: str) -> bool:
    return (
        HadoopFiles(spark).exists(_get_pointer_path(root))
        or _read_fixed_path_release_id(spark, root) is not None
    )


def get_latest_release(spark: SparkSession, root: str) -> Release:
    """Return the most recently published release under ``root``."""
    if not has_release(spark, root):
        raise FileNotFoundError(f"No release has been published under {root}")
    release_id = (
        _read_fixed_path_release_id(spark, root)
        or HadoopFiles(spark).read_text(_get_pointer_path(root)).strip()
    )
    return Release(spark, root, release_id)


def _read_fixed_path_release_id(spark: SparkSession, root: str) -> str | None:
    fs = HadoopFiles(spark)
    marker_path = f"{root}/latest/_RELEASE"
    return fs.read_text(marker_path) if fs.exists(marker_path) else None


def _get_pointer_path(root: str) -> str:
    return f"{root}/releases/LATEST"
