"""DataFrames built from literals. The optimiser knows their size, and they need no Spark task."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame from the given rows, or an empty one by default."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
