"""Cross-document line deduplication, backed by an incremental index.

The index stores line hashes in levels of sorted runs, like a log-structured merge (LSM) tree
(O'Neil et al., 1996). Each run is a bucketed, sorted Spark table, so a sort-merge join against it
shuffles only the incoming batch.
"""

import re
from functools import reduce
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    min_by,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from tianguis.llm.frames import (
    ASCII_WHITESPACE,
    row_key,
    sanitised_text,
    nest_documents,
)
from tianguis.operators.joins import join_aggregate
from tianguis.sources.files import HadoopFiles
from tianguis.sources.literals import create_literal_df
from tianguis.sources.scratch import new_scratch_path, materialise, replace_materialised

MIN_CHARS = 20
MIN_DOCS = 3
# Number of runs at one level that are compacted into a single run at the next level.
COMPACTION_FAN_IN = 3

_INDEX_ENTRY_SCHEMA = "line_hash binary, n_docs bigint, batch int, keeper bigint"
_RUN_PATH_PATTERN = re.compile(r"/level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+$")
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SortedRun(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    n_buckets: int
    path: str


class LineIndex:
    """Persistent index of each line's document count and the document that retains the line.

    ``keeper`` is the largest document ID in the first batch that contains the line. Once a line's
    count reaches ``min_docs``, later batches add no entries for it. All state is stored under
    ``path`` and only committed runs are read, so an interrupted job can be safely rerun. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = MIN_DOCS,
        fan_in: int = COMPACTION_FAN_IN,
    ):
        if fan_in < 2:
            raise ValueError("At least two runs must be merged at a time")
        self.spark = spark
        self.path = path
        self.min_docs = min_docs
        self.fan_in = fan_in
        self._files = HadoopFiles(spark)
        self._made: set[str] = set()

    def runs(self) -> list[SortedRun]:
        """Return the committed runs not superseded by a compaction, oldest first."""
        success_markers = self._files.glob(f"{self.path}/level*/_SUCCESS")
        paths = [marker.removesuffix("/_SUCCESS") for marker in success_markers]
        committed_runs = [
            SortedRun(*map(int, _RUN_PATH_PATTERN.search(path).groups()), path)
            for path in paths
        ]
        active_runs: list[SortedRun] = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.last_batch)
        ):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines_df: DataFrame) -> None:
        """Index a batch's ``hash_eligible_lines``. Batch IDs must increase; an old ID is a no-op."""
        runs = self.runs()
        if runs and batch_id <= runs[-1].last_batch:
            return
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = runs[0].n_buckets if runs else n_partitions
        entries_df = lines_df.groupBy("line_hash").agg(
            count_distinct("doc_id").alias("n_docs"),
            lit(batch_id).alias("batch"),
            F.max("doc_id").alias("keeper"),
        )
        entries_df = entries_df.repartition(n_buckets, "line_hash")
        for run in runs:
            known_duplicates_df = self._read(run).filter(col("n_docs") >= self.min_docs)
            entries_df = entries_df.join(
                known_duplicates_df.hint("merge"), "line_hash", "anti"
            )

        level, runs_to_compact = 0, []
        while (
            len(level_runs := [run for run in runs if run.level == level])
            >= self.fan_in - 1
        ):
            level, runs_to_compact = level + 1, level_runs + runs_to_compact
        if runs_to_compact:
            entries_df = _merge_runs(
                [entries_df, *map(self._read, runs_to_compact)], n_buckets
            )
        first_batch = runs_to_compact[0].first_batch if runs_to_compact else batch_id
        self._write(
            entries_df, f"level{level}-batches{first_batch}to{batch_id}", n_buckets
        )
        for path in self._made.intersection(run.path for run in runs_to_compact):
            self._files.remove(path)

    def repeated(self) -> DataFrame:
        """Return ``line_hash`` and ``keeper`` for lines at or over ``min_docs``. Valid until the next ``add``."""
        run_dfs = [self._read(run) for run in self.runs()] or [
            create_literal_df(self.spark, _INDEX_ENTRY_SCHEMA)
        ]
        return (
            _merge_runs(run_dfs)
            .filter(col("n_docs") >= self.min_docs)
            .select("line_hash", "keeper")
        )

    # Spark gets bucketing metadata only from the catalog, so each run is briefly registered as a table.
    def _write(self, entries_df: DataFrame, run_name: str, n_buckets: int) -> None:
        attempt_id = uuid4().hex
        path = f"{self.path}/{run_name}-buckets{n_buckets}-{attempt_id}"
        table_name = f"line_run_{attempt_id}"
        writer = entries_df.write.bucketBy(n_buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(table_name, format="parquet", path=path)
        self.spark.sql(f"DROP TABLE {table_name}")
        self._made.update(self._files.glob(path))

    def _read(self, run: SortedRun) -> DataFrame:
        table_name = f"line_run_{uuid4().hex}"
        location = run.path.replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_INDEX_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {run.n_buckets} BUCKETS LOCATION '{location}'"
        )
        entries_df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return entries_df


def dedup_lines(
    docs_df: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    n_batches: int = 4,
) -> DataFrame:
    """Deduplicate lines found in at least ``min_docs`` documents, keeping them in the largest ``doc_id``.

    Text is split on line feeds, and lines are compared ignoring surrounding whitespace and ASCII
    case. Lines shorter than ``min_chars`` code points are always kept. Documents are added to a
    temporary index in batches of descending ID; ``n_batches`` does not affect the result.

    Returns one row per input row: ``doc`` (a struct of all input columns), ``n_lines``, ``n_dropped``
    and ``kept_text``. Null text is treated as one empty line. Rows that share an ID count as one
    document. Rows with a null ID are not counted and keep all their lines.
    """
    spark = docs_df.sparkSession
    lines_df = materialise(hash_eligible_lines(docs_df, min_chars))
    index_path = new_scratch_path(spark, "line-index")
    index = LineIndex(spark, index_path, min_docs)
    for batch_id, batch_filter in enumerate(_build_batch_filters(lines_df, n_batches)):
        index.add(batch_id, lines_df.filter(batch_filter))
    drop_positions_df = replace_materialised(
        lines_df, _find_lines_to_drop(lines_df, index)
    )
    HadoopFiles(spark).remove(index_path)
    return _remove_lines(docs_df, drop_positions_df)


def dedup_batch(
    index: LineIndex, batch_id: int, docs_df: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Add a new batch of documents to a persistent index and deduplicate it as ``dedup_lines`` does.

    Documents from earlier batches are not reprocessed when one of their lines reaches ``min_docs``.
    """
    lines_df = materialise(hash_eligible_lines(docs_df, min_chars))
    index.add(batch_id, lines_df)
    return _remove_lines(
        docs_df, replace_materialised(lines_df, _find_lines_to_drop(lines_df, index))
    )


def hash_eligible_lines(docs_df: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the document key, ``position`` and 128-bit ``line_hash`` of each eligible line."""
    lines_df = (
        docs_df.filter(col("doc_id").isNotNull())
        .select(row_key(), sanitised_text())
        .select("key.*", posexplode(split("text", "\n")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(ASCII_WHITESPACE)))
        .filter(length("line") >= min_chars)
    )
    # Fast path: on ASCII text, lower() is equivalent to translate() and many times faster.
    is_ascii = length("line") == octet_length("line")
    lowercased = when(is_ascii, lower("line")).otherwise(
        translate("line", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return lines_df.select(
        "doc_id", "tag", "position", unhex(md5(lowercased)).alias("line_hash")
    )


def _build_batch_filters(lines_df: DataFrame, n_batches: int) -> list[Column]:
    """Build predicates that split the lines into ``doc_id`` ranges, in descending order."""
    fractions = [n / n_batches for n in range(n_batches)]
    quantiles = (
        lines_df.agg(percentile_approx("doc_id", fractions, 100)).first()[0] or []
    )
    boundaries = sorted(set(quantiles[1:]), reverse=True)
    above_boundary = [
        lit(False),
        *(col("doc_id") > boundary for boundary in boundaries),
        lit(True),
    ]
    return [
        above_lower & ~above_upper
        for above_upper, above_lower in pairwise(above_boundary)
    ]


def _merge_runs(run_dfs: list[DataFrame], n_buckets: int | None = None) -> DataFrame:
    entries_df = reduce(DataFrame.unionByName, run_dfs)
    if n_buckets:
        entries_df = entries_df.repartition(n_buckets, "line_hash")
    return entries_df.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"),
        F.min("batch").alias("batch"),
        min_by("keeper", "batch").alias("keeper"),
    )


def _find_lines_to_drop(lines_df: DataFrame, index: LineIndex) -> DataFrame:
    """Return the line positions to drop from each affected document."""
    duplicates_df = join_aggregate(lines_df, index.repeated(), ["line_hash"]).filter(
        "doc_id != keeper"
    )
    return duplicates_df.groupBy(struct("doc_id", "tag").alias("key")).agg(
        collect_set("position").alias("dropped")
    )


def _remove_lines(docs_df: DataFrame, drop_positions_df: DataFrame) -> DataFrame:
    joined_df = nest_documents(docs_df, row_key()).join(
        drop_positions_df.hint("shuffle_hash"), "key", "left"
    )
    joined_df = joined_df.withColumn("text", col("doc.text")).withColumn(
        "text", sanitised_text()
    )
    joined_df = joined_df.withColumn("lines", split("text", "\n"))

    def rebuild_text(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(kept_positions, lambda position: get(lines, position)), "\n"
        )

    # Bind the lines to a lambda argument to split once. A pushed-down filter would re-split per position.
    deduped_text = when(
        isnotnull("dropped"), transform(array("lines"), rebuild_text)[0]
    )
    return joined_df.select(
        "doc",
        size("lines").cast("bigint").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("bigint").alias("n_dropped"),
        coalesce(deduped_text, "text").alias("kept_text"),
    )
