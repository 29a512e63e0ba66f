"""Supported input file formats. Each works with both batch and streaming readers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    regexp_replace,
    try_validate_utf8,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

Reader = DataFrameReader | DataStreamReader

_PAGE_FILE_SCHEMA = """
    path string, modificationTime timestamp, length bigint, content binary,
    anio int, mes int, canal string
"""


class Format(NamedTuple):
    """A file format: its path suffix and the function that loads a path with a given schema."""

    suffix: str
    load: Callable[[Reader, str, str], DataFrame]


def _read_parquet(reader: Reader, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory. Partition values like ``mes=03`` override file columns."""
    return reader.schema(schema).parquet(path)


def _read_csv(reader: Reader, path: str, schema: str) -> DataFrame:
    """Read a CSV file with a header. The explicit schema preserves leading zeros in codes."""
    return reader.csv(
        path, schema, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def _read_page_files(reader: Reader, path: str, schema: str) -> DataFrame:
    """Read scraped pages saved as ``anio=2025/mes=06/canal=todos/<sheet>[@<fetch>].html``.

    ``scraped_at`` is the file's modification time. Content that is not valid UTF-8 is decoded as
    Latin-1.
    """
    utf8_content = try_validate_utf8(col("content").cast("string"))
    files_df = reader.format("binaryFile").schema(_PAGE_FILE_SCHEMA).load(path)
    pages_df = files_df.withColumns(
        {
            "page_id": xxhash64("path", "modificationTime"),
            "source_url": regexp_replace("path", r"(@[^/]*|\.[^./]*)$", ""),
            "scraped_at": col("modificationTime"),
            "html": coalesce(utf8_content, decode("content", "ISO-8859-1")),
        }
    )
    return pages_df.select(*StructType.fromDDL(schema).names)


PARQUET = Format(".parquet", _read_parquet)
CSV = Format(".csv", _read_csv)
PAGE_FILES = Format("", _read_page_files)
