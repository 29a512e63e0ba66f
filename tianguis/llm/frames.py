"""DataFrame helpers shared by several operators.

Documents are rows with an integer ``doc_id`` and a ``text``. Each operator first selects the
columns it needs, so any other input columns can have arbitrary names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tianguis.operators.windows import GroupWindow

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitised_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by an empty string."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitised_text())


def row_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct(doc_id(), xxhash64(sanitised_text(), *extra_cols).alias("tag")).alias(
        "key"
    )


def nest_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(key, struct("*").alias("doc"))


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one ``nest_documents`` row per key, using a shuffle that a join on it can reuse."""
    # Materialised keys have nullable fields. Leaving the cast to the join would add a shuffle.
    nullable_key = key.cast("struct<doc_id: bigint, tag: bigint>").alias("key")
    return nest_documents(docs, nullable_key).dropDuplicates(["key"])


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over each group's preceding rows. Groups can span partitions."""
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "section", spark_partition_id()
    )
    window = GroupWindow(group_cols, order_cols, in_sections=True)
    return window.sum_before(partitioned, output_col, value).drop("section")


def replicate_to_tiles(df: DataFrame, n_partners: Column) -> DataFrame:
    """Replicate each row to every ``tile`` pairing its ``part`` with one below ``n_partners``."""
    paired = df.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    return paired.withColumn(
        "tile", xxhash64(least("part", "partner"), greatest("part", "partner"))
    )
