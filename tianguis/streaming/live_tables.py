"""Two strategies for incrementally updating the table ``live/<table_name>`` from a stream.

Aggregates with a bounded key set use Spark's state store. Aggregates that gain new keys every day
would grow it indefinitely, since their keys must not be evicted by a watermark. They keep their
state in a partitioned table instead, and each batch reads and rewrites only affected partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tianguis.domain import CITY_KEY
from tianguis.sources.files import HadoopFiles
from tianguis.sources.literals import create_literal_df
from tianguis.sources.tables import PartitionedTable, hash_bucket
from tianguis.streaming.runner import process_available_batches

Transform = Callable[[DataFrame], DataFrame]


def city_partition_columns(
    spark: SparkSession, root: str, table_name: str, num_buckets: int
) -> dict[str, Column]:
    """Return the city hash-bucket partition column. A table's bucket count is set on first use."""
    fs = HadoopFiles(spark)
    marker_path = f"{root}/live/_{table_name}_buckets"
    if not fs.exists(marker_path):
        fs.write_text(marker_path, str(num_buckets))
    return {"bucket": hash_bucket(CITY_KEY, int(fs.read_text(marker_path)))}


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    root: str,
    table_name: str,
    key_cols: Sequence[str],
    partition_cols: dict[str, Column],
    output_transform: Transform,
) -> DataFrame:
    """Apply ``output_transform`` to the changed rows of a streaming aggregate and upsert them."""

    def prepare_output(df: DataFrame) -> DataFrame:
        return output_transform(df).withColumns(partition_cols)

    spark = aggregate_df.sparkSession
    schema = prepare_output(create_literal_df(spark, aggregate_df.schema)).schema
    live_table = PartitionedTable(
        spark, f"{root}/live/{table_name}", schema, [*partition_cols]
    )
    process_available_batches(
        aggregate_df,
        root,
        table_name,
        lambda batch_df, _: live_table.upsert(prepare_output(batch_df), key_cols),
    )
    return live_table.read().drop(*partition_cols)


def aggregate_stream_by_partition(
    stream_df: DataFrame,
    root: str,
    table_name: str,
    partition_cols: dict[str, Column],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    output_transform: Transform,
    preprocess_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _: batch_df,
) -> DataFrame:
    """Aggregate a stream into a state table and derive the live table with ``output_transform``.

    Both tables are partitioned by ``partition_cols``. ``agg_funcs`` maps columns to idempotent
    aggregate functions (unaffected by duplicate rows), such as ``min``, ``max`` or ``bit_or``. The
    remaining columns form the grouping key. ``preprocess_batch`` optionally converts a batch and
    its ID into the rows to aggregate.
    """
    spark = stream_df.sparkSession

    def open_table(subdir: str, template_df: DataFrame) -> PartitionedTable:
        schema = template_df.withColumns(partition_cols).schema
        return PartitionedTable(
            spark, f"{root}/{subdir}/{table_name}", schema, [*partition_cols]
        )

    empty_df = preprocess_batch(create_literal_df(spark, stream_df.schema), 0)
    state_table = open_table("state", empty_df)
    live_table = open_table("live", output_transform(empty_df))
    key_cols = empty_df.drop(*agg_funcs).columns

    def merge_state(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(col_name).alias(col_name)
            for col_name, agg_func in agg_funcs.items()
        ]
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(*key_cols)
            .agg(*agg_exprs)
            .withColumns(partition_cols)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = state_table.merge(
            preprocess_batch(batch_df, batch_id).withColumns(partition_cols),
            merge_state,
        )
        live_table.replace(
            output_transform(state_table.read(affected_partitions)).withColumns(
                partition_cols
            ),
            affected_partitions,
        )

    process_available_batches(stream_df, root, table_name, process_batch)
    return live_table.read().drop(*partition_cols)
