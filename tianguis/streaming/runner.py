"""Run a streaming query over all currently available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame

MAX_FILES_PER_BATCH = 10_000
# Hash buckets per month for cities or sheets. A batch rewrites only the buckets it affects.
BUCKETS = 8


def process_available_batches(
    stream_df: DataFrame,
    root: str,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    Progress is checkpointed under ``root``. On restart, an interrupted batch is replayed unchanged.
    """
    (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{root}/progress/{checkpoint_name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
