"""Helpers for running NumPy code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tianguis.llm.arrays import unpack_bytes, runs
from tianguis.sources.literals import to_struct_type

# Kept small because intermediate arrays can be tens of times larger than their input.
SLICE_BYTES = 2**20

T = TypeVar("T")
# Maps a record batch to its output columns, in output schema order.
BatchTransform = Callable[[pa.RecordBatch], Sequence]


class BroadcastModel(Generic[T]):
    """A broadcast model of bounded size, deserialised once per worker and cached across tasks."""

    def __init__(self, spark: SparkSession, model: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    def get(self) -> T:
        cache = self._broadcast.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache.pop("packed"))
        return cache["model"]


def map_slices(
    df: DataFrame,
    transform: BatchTransform,
    schema: StructType | str,
    slice_by: str | None = None,
) -> DataFrame:
    """Apply ``transform`` to all rows, in slices of about ``SLICE_BYTES`` of column ``slice_by``.

    That column must be a non-null string or binary column. Rows are never split, however large.
    """
    arrow_schema = to_arrow_schema(to_struct_type(schema).toNullable())

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, slice_by) if slice_by else [batch]:
                yield _to_record_batch(transform(batch_slice), arrow_schema)

    return df.mapInArrow(apply, to_struct_type(schema).toNullable())


def map_groups(
    groups: GroupedData, transform: BatchTransform, schema: StructType | str
) -> DataFrame:
    """Apply ``transform`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(to_struct_type(schema).toNullable())

    def apply(table: pa.Table) -> pa.Table:
        (group,) = table.combine_chunks().to_batches()
        return pa.Table.from_batches([_to_record_batch(transform(group), arrow_schema)])

    return groups.applyInArrow(apply, to_struct_type(schema).toNullable())


def _iter_slices(batch: pa.RecordBatch, slice_by: str) -> Iterator[pa.RecordBatch]:
    _, offsets = unpack_bytes(batch[slice_by])
    for start, length in zip(*runs(offsets[:-1] // SLICE_BYTES)):
        yield batch.slice(start, length)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
