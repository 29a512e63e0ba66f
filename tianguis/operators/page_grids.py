"""Extract the price grid of each HTML page: its largest table, starting at the header row."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tianguis.operators.html_tables import bytes_in, batch_by_size, parse_tables

ACCEPTED = "accepted"
HEADER_LABELS = ["estado", "ciudad"]

_GRID_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "table_idx": pa.int32(),
        "header_idx": pa.int32(),
        "header": pa.list_(pa.string()),
        "widths": pa.list_(pa.float64()),
        "rows_before": pa.int32(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)
# Cap band widths so that a width-weighted sum of prices does not overflow a double.
_MAX_WIDTH = 1e300


def find_grids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Parse each page's ``html`` once, and add its ``status``, ``table_idx`` and ``header_idx``.

    For accepted pages, ``html`` is set to null, and the ``header`` and the ``rows`` below it are
    populated. Each cell represents a band of identical columns, with band sizes in ``widths``. A
    long grid is split across several records, each with its row offset in ``rows_before``. Every
    page has one record with offset 0.
    """

    def extract_grids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sized_records = (
                (size, (index, record))
                for index, html in enumerate(batch["html"])
                for size, record in _iter_records_with_size(html.as_py(), min_bytes)
            )
            for chunk in batch_by_size(sized_records):
                yield _append_page_columns(batch, *zip(*chunk))

    pages = pages.select(*pages.drop("html").columns, "html")
    schema = StructType([*pages.schema, *from_arrow_schema(_GRID_SCHEMA)]).toNullable()
    return pages.mapInArrow(extract_grids, schema)


def _iter_records_with_size(
    html: str | None, min_bytes: int
) -> Iterator[tuple[int, dict]]:
    record = {"status": "no_body", "rows_before": 0}
    if html is None:
        yield 0, record
    elif len(html.encode()) < min_bytes:
        yield 0, record | {"status": "too_small"}
    elif not (tables := parse_tables(html)):
        yield 0, record | {"status": "no_table"}
    else:
        record["table_idx"], grid = max(
            enumerate(tables), key=lambda item: item[1].size()
        )
        lines = grid.lines()
        for header_idx, header in enumerate(lines):
            if [(label or "").lower() for label in header[:2]] == HEADER_LABELS:
                break
        else:
            yield 0, record | {"status": "no_header"}
            return
        widths = [float(min(width, _MAX_WIDTH)) for width in grid.band_widths()]
        record |= {
            "status": ACCEPTED,
            "header_idx": header_idx,
            "header": header,
            "widths": widths,
        }
        rows = None
        for rows in batch_by_size((bytes_in(line), line) for line in lines):
            yield sum(map(bytes_in, rows)), record | {"rows": rows}
            record["rows_before"] += len(rows)
        if rows is None:
            yield 0, record


def _append_page_columns(
    pages: pa.RecordBatch, indices: tuple, records: tuple
) -> pa.RecordBatch:
    grids = pa.RecordBatch.from_pylist(records, _GRID_SCHEMA)
    indices = pa.array(indices)
    html = pages["html"].take(
        pc.if_else(pc.equal(grids["status"], ACCEPTED), None, indices)
    )
    columns = [*pages.drop_columns("html").take(indices).columns, html, *grids.columns]
    return pa.record_batch(columns, pages.schema.names + _GRID_SCHEMA.names)
