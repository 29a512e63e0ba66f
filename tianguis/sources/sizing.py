"""Task sizing based on row counts.

Spark sizes tasks by compressed bytes. A price row takes about five bytes in Parquet but several
hundred in a sort or hash table, so a default-sized task holds millions of rows and spills most of
them.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from tianguis.sources.literals import create_literal_df

ROWS_PER_TASK = 500_000
# Approximate shuffle size of a price row. Spark can split a skewed key only by size in bytes.
SHUFFLED_ROW_BYTES = 16
# Column holding the write task ID of rows that have already been partitioned for writing.
TASK = "_task"

Partitioner = Callable[[DataFrame], DataFrame]


def get_task_columns(rows: DataFrame) -> list[str]:
    """Return ``[TASK]`` if the column is present, else ``[]``. Grouping by it avoids a shuffle."""
    return [TASK] if TASK in rows.columns else []


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``: one if they fit, otherwise at least one per core."""
    n_tasks = ceil(n_rows / ROWS_PER_TASK)
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else 1


def scan_tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the scan task count. Scans hold each row at most once, so twice as many rows fit."""
    return estimate_task_count(spark, n_rows // 2)


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition by ``keys``, with enough partitions for the ``n_rows`` the input represents."""
    n_tasks = estimate_task_count(rows.sparkSession, n_rows)
    return rows.repartition(n_tasks, *keys) if n_tasks > 1 else rows.repartition(*keys)


def cluster_within_partitions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by key within each partition to improve shuffle compression."""
    # The always-true filter stops the optimiser from eliminating a sort that precedes a shuffle.
    return rows.sortWithinPartitions(xxhash64(*keys)).filter(spark_partition_id() >= 0)


def bounded_scan(
    spark: SparkSession, load: Callable[[SparkSession], DataFrame], weight: int = 1
) -> DataFrame:
    """Scan the files that ``load`` reads, in partitions small enough to sort in memory.

    Row groups are never split. An aggregation that combines many rows performs better on a plain
    scan. Each row counts as ``weight`` price rows.
    """
    df = load(spark)
    scan_spark = get_sized_session(spark, df.count() * weight)
    # File splits are determined by the settings of the session that opened the files.
    return df if scan_spark is spark else bind_to_session(spark, load(scan_spark))


def get_sized_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session with enough scan and shuffle partitions for ``n_rows``.

    This is ``spark`` itself if one task per core is enough, otherwise a copy with tuned settings.
    """
    n_tasks = scan_tasks_for(spark, n_rows)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return spark
    sized_spark = spark.newSession()
    for key, value in spark.conf.getAll.items() - sized_spark.conf.getAll.items():
        sized_spark.conf.set(key, value)
    sized_spark.conf.set("spark.sql.files.minPartitionNum", n_tasks)
    sized_spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    sized_spark.conf.set("spark.sql.shuffle.partitions", n_tasks)
    sized_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    task_bytes = ROWS_PER_TASK * SHUFFLED_ROW_BYTES
    sized_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes)
    return sized_spark


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to ``spark`` so that it executes with that session's settings."""
    # A union inherits the session of its left side.
    return create_literal_df(spark, rows.schema).limit(0).union(rows)
