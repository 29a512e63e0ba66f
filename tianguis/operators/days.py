"""Aggregate prices per day while shuffling only one row per key and month.

A city rarely has two rows on one day, so grouping by day gains little from map-side aggregation.
Every row would be shuffled with its key columns twice: to be averaged, then to be partitioned by
series. Packing each month into an array with one slot per day still aggregates duplicates before
the shuffle, and shuffles the key columns only once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    date_add,
    dayofmonth,
    posexplode,
    when,
)

from tianguis.functions import bitsets
from tianguis.functions.dates import month_start
from tianguis.sources.scratch import compute_with_sized_shuffle
from tianguis.sources.sizing import repartition_by_keys

MAX_DAYS_IN_MONTH = 31


def aggregate_per_day(
    df: DataFrame,
    keys: Sequence[str],
    price: Column,
    together: Sequence[str] = (),
    agg_fn: Callable[[Column], Column] = avg,
) -> DataFrame:
    """Return one ``precio_kg`` per key and ``fecha`` present in the input, along with its ``mes``.

    The output is partitioned by the ``together`` columns, so a window or aggregation over them
    needs no further shuffle. The caller must ensure that each such group fits in one task.
    Both the output partitions and the monthly aggregation's shuffle are sized by the daily row
    count, since daily rows are many times larger than the packed months. A scan task buffers every
    month it reads, so use a bounded scan for large inputs.
    """
    offset = col("offset")
    value = col("precio_kg")
    daily_aggs = [
        agg_fn(when(offset == day, value)) for day in range(MAX_DAYS_IN_MONTH)
    ]
    packed = (
        df.withColumns({"offset": dayofmonth("fecha") - 1, "precio_kg": price})
        .groupBy(*keys, month_start("fecha").alias("mes"))
        .agg(
            bit_or(bitsets.of(offset)).alias("present"),
            array(*daily_aggs).alias("slots"),
        )
    )
    if together:
        n_rows = df.count()
        packed = repartition_by_keys(
            compute_with_sized_shuffle(packed, n_rows), together, n_rows
        )
        # Sorting by month leaves the exploded days in order, which makes downstream sorts cheap.
        packed = packed.sortWithinPartitions(*together, "mes")
    return (
        packed.select(
            *keys, "mes", "present", posexplode("slots").alias("offset", "precio_kg")
        )
        .filter(bitsets.contains("present", offset))
        .select(*keys, "mes", date_add("mes", offset).alias("fecha"), value)
    )
