"""Intermediate results, written to the cluster's shared directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tianguis.sources.files import HadoopFiles
from tianguis.sources.sizing import bounded_scan, bind_to_session, get_sized_session

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_MATERIALISED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TRACKED_TABLES: ContextVar[list[DataFrame]] = ContextVar("noted")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tianguis-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tianguis/{prefix}-{uuid4().hex}"


def resolve_output_root(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output root: ``out_dir`` if given, otherwise a new scratch path."""
    return out_dir.rstrip("/") if out_dir else new_scratch_path(spark, "run")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that a plan that reads it several times computes it only once."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table gives the optimiser accurate size statistics. Iterative algorithms
    need this, because size estimates carried between iterations grow without bound.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, compression="zstd")
    table = spark.read.schema(df.schema).parquet(path)
    _MATERIALISED_PATHS[table] = path
    _TRACKED_TABLES.get([]).append(table)
    return table


def rescan_bounded(table: DataFrame) -> DataFrame:
    """Re-read a table returned by ``materialise`` using ``bounded_scan``."""
    schema = table.schema
    path = _MATERIALISED_PATHS[table]
    return bounded_scan(
        table.sparkSession, lambda spark: spark.read.schema(schema).parquet(path)
    )


def compute_with_sized_shuffle(df: DataFrame, n_rows: int) -> DataFrame:
    """Compute an aggregation or ranking with enough shuffle partitions for ``n_rows`` input rows.

    Only session settings can size the shuffle inside such a step: repartitioning first would
    shuffle the rows before partial aggregation. A large step is therefore materialised in a
    separate session.
    """
    spark = df.sparkSession
    sized_spark = get_sized_session(spark, n_rows)
    return (
        df
        if sized_spark is spark
        else bind_to_session(spark, materialise(bind_to_session(sized_spark, df)))
    )


@contextmanager
def noting_stored() -> Iterator[list[DataFrame]]:
    """Yield a list that tracks the tables materialised in the block, for ``drop_materialised``."""
    token = _TRACKED_TABLES.set([])
    try:
        yield _TRACKED_TABLES.get()
    finally:
        _TRACKED_TABLES.reset(token)


def drop_materialised(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialise``. Call only once nothing will read them again."""
    for table in tables:
        HadoopFiles(table.sparkSession).remove(_MATERIALISED_PATHS.pop(table))


def replace_materialised(previous_table: DataFrame, df: DataFrame) -> DataFrame:
    """Materialise the next iteration's table, then drop the previous one it was derived from."""
    table = materialise(df)
    drop_materialised(previous_table)
    return table
