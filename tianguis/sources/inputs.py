"""Input tables in a data directory, each read with an explicit schema.

Table ``name`` is read from the Parquet file or directory ``<data_dir>/<name>.parquet``. If that is
missing, the catalog falls back to ``city_catalog.csv`` and the pages fall back to a ``price_pages``
directory of saved files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tianguis.domain import REPORT_KEY
from tianguis.sources.files import HadoopFiles
from tianguis.sources.formats import CSV, PAGE_FILES, PARQUET, Format
from tianguis.sources.sizing import bounded_scan, scan_tasks_for

MIB = 2**20
MANY_FILES = 32
# By default, a file stream ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class InputTable:
    """An input table definition. The price date arrives as a midnight timestamp, cast to a date.

    A table with few files totalling less than ``small_bytes`` has too few row groups to use every
    core, so it is repartitioned by ``spread_by`` before expensive per-row work. This only improves
    parallelism: a store's layout comes from a separate shuffle, regardless of size. When tasks are
    sized by row count, each row of this table counts as ``weight`` price rows.
    """

    name: str
    schema: str
    spread_by: Sequence[str] = ()
    small_bytes: int = 16 * MIB
    other_format: Format | None = None
    weight: int = 1

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return HadoopFiles(spark).exists(self._locate(spark, data_dir)[0])

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        spread: bool = False,
        bounded: bool = False,
    ) -> DataFrame:
        """Read the whole table as a batch DataFrame.

        Set ``spread`` to repartition a small table before expensive per-row work. Set ``bounded``
        to limit the rows per task when tasks will hold their rows in memory.
        """
        path, file_format = self._locate(spark, data_dir)

        def load(session: SparkSession) -> DataFrame:
            return _cast_date_column(file_format.load(session.read, path, self.schema))

        df = bounded_scan(spark, load, self.weight) if bounded else load(spark)
        return self._spread_if_small(df, path, bounded) if spread else df

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a file stream.

        The original ``fecha`` timestamp is kept in ``priced_at`` to identify exact duplicates.
        """
        path, file_format = self._locate(spark, data_dir)
        # A file stream rejects a path to a single file, but accepts a glob that matches one.
        source = (
            f"{path[:-1]}[{path[-1]}]" if HadoopFiles(spark).is_file(path) else path
        )
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE}
        df = file_format.load(spark.readStream.options(**options), source, self.schema)
        if "fecha" in df.columns:
            df = _cast_date_column(df.withColumn("priced_at", col("fecha")))
        return self._spread_if_small(df, path)

    def _locate(self, spark: SparkSession, data_dir: str) -> tuple[str, Format]:
        base_path = f"{data_dir}/{self.name}"
        file_format = PARQUET
        if self.other_format and not HadoopFiles(spark).exists(
            base_path + file_format.suffix
        ):
            file_format = self.other_format
        return base_path + file_format.suffix, file_format

    def _spread_if_small(
        self, rows: DataFrame, path: str, bounded: bool = False
    ) -> DataFrame:
        spark = rows.sparkSession
        file_sizes = list(islice(HadoopFiles(spark).sizes(path), MANY_FILES))
        if len(file_sizes) == MANY_FILES or sum(file_sizes) >= self.small_bytes:
            return rows
        min_tasks = scan_tasks_for(spark, rows.count() * self.weight) if bounded else 1
        return rows.repartition(
            max(min_tasks, spark.sparkContext.defaultParallelism), *self.spread_by
        )


def _cast_date_column(rows: DataFrame) -> DataFrame:
    if "fecha" not in rows.columns:
        return rows
    return rows.withColumn("fecha", col("fecha").cast("date"))


_PRICE_COLUMNS = """
    estado string, ciudad string, fecha timestamp_ntz, precio_kg double, canal string,
    anio int, mes int, scraped_at timestamp, source_url string
"""

RAW_PRICES = InputTable("raw_prices", _PRICE_COLUMNS, spread_by=REPORT_KEY)
PRICE_SCRAPES = InputTable(
    "price_scrapes", _PRICE_COLUMNS, spread_by=["fecha", "canal"]
)
BASKET_PRICES = InputTable(
    "basket_prices",
    """producto string, estado string, ciudad string, fecha timestamp_ntz, precio double,
    canal string, anio int, mes int, scraped_at timestamp, source_url string""",
)
CITY_CATALOG = InputTable(
    "city_catalog",
    """estado_raw string, ciudad_raw string, estado_canonical string, ciudad_canonical string,
    inegi_state_code string, inegi_municipio_code string, region string, population_2020 int,
    is_zona_metropolitana boolean""",
    other_format=CSV,
)
CATALOG_LINES = InputTable("catalog_lines", "line_id bigint, line string")
PRICE_PAGES = InputTable(
    "price_pages",
    """page_id bigint, anio int, mes int, canal string, source_url string, scraped_at timestamp,
    html string""",
    spread_by=["page_id"],
    small_bytes=1024 * MIB,
    other_format=PAGE_FILES,
    weight=200,
)
GRID_ROWS = InputTable(
    "grid_rows",
    """grid_id bigint, table_idx int, row_idx int, anio int, mes int, canal string,
    cells array<string>""",
    spread_by=["grid_id"],
)
NEWS = InputTable(
    "news", "news_id bigint, published_on date, text string", spread_by=["news_id"]
)
