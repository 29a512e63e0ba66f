"""Parquet tables that are overwritten in full or partition by partition."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    greatest,
    input_file_name,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructType

from tianguis.sources.files import HadoopFiles
from tianguis.sources.literals import to_struct_type, create_literal_df
from tianguis.sources.scratch import checkpoint_rows
from tianguis.sources.sizing import (
    TASK,
    bounded_scan,
    cluster_within_partitions,
    get_task_columns,
    estimate_task_count,
)

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Sibling directory of a table that archives the data superseded by newer writes.
SUPERSEDED_DIR = "_superseded"
PARQUET_OPTIONS = {
    # Hex digests make up most of a fact row. Snappy does not compress them; zstd halves them.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Readers cannot split a row group, and one limited only by bytes would hold many millions of
    # price rows.
    "parquet.block.row.count.limit": "250000",
    # These unused statistics and dictionaries account for a quarter of the price tables' write time.
    "parquet.column.statistics.enabled#source_url": "false",
    "parquet.enable.dictionary#price_id": "false",
    "parquet.size.statistics.enabled": "false",
}

Partition = tuple[int | str, ...]


def generate_sortable_id() -> str:
    """Generate a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with its columns, including partition columns, in schema order."""
    schema = to_struct_type(schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(
    rows: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table ``name`` under ``root`` and read it back.

    Rows are written to a staging directory first, so a failed write leaves the previous version
    intact.
    """
    fs = HadoopFiles(rows.sparkSession)
    path = f"{root}/{name}"
    version = generate_sortable_id()
    staging_path = f"{root}/_draft-{version}"
    try:
        writer = rows.write.options(**PARQUET_OPTIONS, **options or {})
        writer.parquet(staging_path, partitionBy=partition_by)
        fs.swap(staging_path, path, f"{root}/{SUPERSEDED_DIR}/{name}/{version}")
    finally:
        fs.remove(staging_path)
    return read_table(rows.sparkSession, path, rows.schema)


def hash_bucket(columns: Sequence[str], n_buckets: int) -> Column:
    """Hash the columns to a deterministic bucket number in ``[0, n_buckets)``."""
    return pmod(xxhash64(*columns), n_buckets).cast("int")


class PartitionedTable:
    """A Hive-partitioned table (e.g. ``anio=2024/mes=03``) that supports one writer at a time.

    Partition columns are non-null integers or strings. Their values come from the directory names,
    regardless of the file contents. Rows are always shuffled by partition, so each partition gets
    few files whatever the input distribution, while large partitions are split across tasks.

    Interrupted writes are safe to retry. A write that depends on the rows it replaces goes to a
    write-ahead journal first, and every later write starts by replaying any pending journal.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema).toNullable()
        self.partition_by = list(partition_by)
        self._files = HadoopFiles(spark)

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def is_seeded(self) -> bool:
        return self._files.exists(f"{self.path}/_SEEDED")

    def read(
        self, partitions: Iterable[Partition] | None = None, bounded: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files.

        Set ``bounded`` to limit the rows per task when tasks will hold their rows in memory.
        """
        if partitions is None:
            return self._read([self.path] if self.exists() else [], bounded)
        return self._read(self._folders_of(partitions), bounded)

    def folders(self) -> dict[Partition, str]:
        """Map each existing partition to its directory path."""
        pattern = "/".join([self.path, *(f"{name}=*" for name in self.partition_by)])
        return {self._partition_at(path): path for path in self._files.glob(pattern)}

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the rows' distinct partitions, which are bounded by the table's partition count."""
        return [
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        ]

    def within(
        self, rows: DataFrame, partitions: Iterable[Partition], how="semi"
    ) -> DataFrame:
        """Filter rows to the given partitions, or exclude those partitions with ``how="anti"``."""
        key_schema = StructType([self.schema[name] for name in self.partition_by])
        return rows.join(
            create_literal_df(self.spark, key_schema, partitions),
            self.partition_by,
            how,
        )

    def deal(
        self, rows: DataFrame, cluster_by: Sequence[str], weight: Column | int = 1
    ) -> DataFrame:
        """Shuffle a bounded scan by table partition ahead of the write, into evenly sized tasks.

        Within a table partition, rows with the same ``cluster_by`` values go to the same task. They
        can be grouped there, and any result that keeps the ``TASK`` column is written without a
        second shuffle. A row that will be expanded into many counts as ``weight`` rows.
        """
        partition_key = struct(*self.partition_by).alias("_folder")
        weighted_count = F.sum(greatest(lit(weight), lit(1))).alias("_size")
        sizes_df = (
            rows.groupBy(*self.partition_by)
            .agg(weighted_count)
            .select(partition_key, "_size")
        )
        sizes = sorted(sizes_df.collect(), key=repr)
        offsets = [0, *accumulate(size for _, size in sizes)]
        ranges = [
            (key.asDict(), size, offset) for (key, size), offset in zip(sizes, offsets)
        ]
        ranges = create_literal_df(
            self.spark, StructType([*sizes_df.schema]).add("_start", "long"), ranges
        )
        n_tasks = estimate_task_count(self.spark, offsets[-1])
        position = col("_start") + pmod(xxhash64(*cluster_by), col("_size"))
        task_id = (position / (offsets[-1] // n_tasks + 1)).cast("int").alias(TASK)
        assigned_df = rows.select("*", partition_key).join(
            broadcast(ranges), "_folder", "left"
        )
        assigned_df = cluster_within_partitions(
            assigned_df.select(*rows.columns, task_id), cluster_by
        )
        return assigned_df.repartitionById(n_tasks, TASK)

    def seed(self, rows: DataFrame) -> None:
        """Run the table's initial load once, preserving any existing partitions."""
        self.recover()
        if self.is_seeded():
            return
        if existing_partitions := self.folders():
            rows = self.within(rows, existing_partitions, "anti")
        self._write(rows)
        self._files.touch(f"{self.path}/_SEEDED")

    def replace(self, rows: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite every partition that appears in ``rows``.

        Any partition listed in ``partitions`` that receives no rows is truncated.
        """
        self.recover()
        self._replace(rows, partitions)

    def update(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions by applying ``transform``, which must be idempotent.

        Spark deletes the old partition directory before moving the new one in, so without the
        journal a failure between the two steps would lose the only copy of the rows.
        """
        self.recover()
        if not (partition_dirs := self._folders_of(partitions)):
            self._write(transform(self.read([])))
            return
        writer = transform(self._read(partition_dirs)).write.options(**PARQUET_OPTIONS)
        self._through_journal(writer, {"partitions": partitions})

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[Partition]:
        """Rewrite the affected partitions as ``merge_fn(existing, changes)`` and return them."""
        if not self.exists():
            self._write(merge_fn(self.read([]), changes_df))
            return list(self.folders())
        changes_df = checkpoint_rows(changes_df)
        affected_partitions = self.partitions_of(changes_df)
        self.update(affected_partitions, lambda rows: merge_fn(rows, changes_df))
        return affected_partitions

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> list[Partition]:
        """Upsert rows by ``key`` and return the affected partitions."""
        return self.merge(
            rows, lambda old, new: old.join(new, list(key), "anti").unionByName(new)
        )

    def replace_groups(
        self, groups_df: DataFrame, rows: DataFrame, n_files: int
    ) -> None:
        """Replace the given groups with ``rows``, rewriting only the files that contain them.

        ``groups_df`` holds the partition columns and the group key. Rows written to a partition are
        bucketed by group into ``n_files`` files, so that later calls rewrite little data.
        """
        self.recover()
        existing_df = self.read(self.partitions_of(groups_df)).withColumn(
            "file", input_file_name()
        )
        matched_df = (
            existing_df.select(*groups_df.columns, "file")
            .distinct()
            .join(groups_df, groups_df.columns)
        )
        stale_files = [
            unquote(row.file) for row in matched_df.select("file").distinct().collect()
        ]
        rows = (
            self._read(stale_files)
            .join(groups_df, groups_df.columns, "anti")
            .unionByName(rows)
        )
        bucketed_df = rows.withColumn("file", hash_bucket(groups_df.columns, n_files))
        self._through_journal(self._writer(bucketed_df, "file"), {"stale": stale_files})

    def recover(self) -> None:
        """Replay any journal that was fully written but not yet applied."""
        for marker in self._files.glob(f"{self.path}_journal/*/_WRITTEN"):
            journal_dir = marker.removesuffix("/_WRITTEN")
            if not self._files.exists(f"{journal_dir}/_APPLIED"):
                self._apply(
                    journal_dir, json.loads(self._files.read_text(marker) or "{}")
                )

    def _through_journal(self, writer: DataFrameWriter, manifest: dict) -> None:
        journal_dir = f"{self.path}_journal/{generate_sortable_id()}"
        writer.parquet(journal_dir)
        self._files.write_text(f"{journal_dir}/_WRITTEN", json.dumps(manifest))
        self._apply(journal_dir, manifest)
        self._files.remove(journal_dir)

    def _apply(self, journal_dir: str, manifest: dict) -> None:
        if "stale" in manifest:
            self._move_files(journal_dir, manifest["stale"])
        else:
            df = read_table(self.spark, journal_dir, self.schema)
            self._replace(df, map(tuple, manifest.get("partitions", ())))
        self._files.touch(f"{journal_dir}/_APPLIED")

    def _move_files(self, journal_dir: str, stale_files: Iterable[str]) -> None:
        depth = len(self.partition_by)
        for path in self._files.glob(f"{journal_dir}/{'*/' * depth}file=*/*.parquet"):
            *partition_dirs, bucket_dir, file_name = path.split("/")[-depth - 2 :]
            file_name = file_name.replace(
                "part", f"part-{bucket_dir.removeprefix('file=')}", 1
            )
            self._files.move(path, "/".join([self.path, *partition_dirs, file_name]))
        root, table_name = self.path.rsplit("/", 1)
        for path in filter(self._files.exists, stale_files):
            segments = path.split("/")[-depth - 1 :]
            self._files.move(
                path, "/".join([root, SUPERSEDED_DIR, table_name, *segments])
            )

    def _replace(self, rows: DataFrame, partitions: Iterable[Partition]) -> None:
        partition_dirs = self._folders_of(partitions)
        old_files = [
            self._files.any_match(f"{path}/*.parquet") for path in partition_dirs
        ]
        self._write(rows)
        for path, old_file in zip(partition_dirs, old_files):
            if old_file and self._files.exists(old_file):
                self.read([]).drop(*self.partition_by).write.parquet(
                    path, mode="overwrite"
                )

    def _write(self, rows: DataFrame) -> None:
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")

    def _writer(self, rows: DataFrame, *subpartition_cols: str) -> DataFrameWriter:
        partition_cols = [*self.partition_by, *subpartition_cols]
        formatted_cols = {name: self._folder_name(name) for name in self.partition_by}
        output_df = rows.select(*self.schema.names, *subpartition_cols)
        rows = (
            output_df
            if get_task_columns(rows)
            else output_df.hint("rebalance", *partition_cols)
        )
        return (
            rows.withColumns(formatted_cols)
            .write.options(**PARQUET_OPTIONS)
            .partitionBy(*partition_cols)
        )

    def _read(self, paths: list[str], bounded: bool = False) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, self.schema)

        def load(session: SparkSession) -> DataFrame:
            return (
                session.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

        df = bounded_scan(self.spark, load) if bounded else load(self.spark)
        # Spark writes empty strings to the default (null) partition, so restore them on read.
        return df.fillna("", self.partition_by).select(*self.schema.names)

    def _folders_of(self, partitions: Iterable[Partition]) -> list[str]:
        requested = set(partitions)
        return (
            [path for key, path in self.folders().items() if key in requested]
            if requested
            else []
        )

    def _is_number(self, name: str) -> bool:
        return isinstance(self.schema[name].dataType, IntegerType)

    def _folder_name(self, name: str) -> Column:
        """Format a partition value, zero-padding integers to two digits so months sort in order."""
        value = col(name).cast("string")
        if not self._is_number(name):
            return value
        return when(col(name).between(0, 9), concat(lit("0"), value)).otherwise(value)

    def _partition_at(self, partition_dir: str) -> Partition:
        pairs = (
            segment.split("=", 1)
            for segment in partition_dir.split("/")[-len(self.partition_by) :]
        )
        return tuple(
            (
                int(value)
                if self._is_number(name)
                else unquote(value).replace(HIVE_DEFAULT_PARTITION, "")
            )
            for name, value in pairs
        )
