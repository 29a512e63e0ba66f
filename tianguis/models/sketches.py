"""Approximate aggregates. Each task emits one fixed-size sketch per group, for any input size."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from tianguis.domain import CITY_KEY
from tianguis.functions.dates import months_since_year_zero, month_start

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct city counts a standard error of 0.8%.
CITY_SKETCH_BITS = 14
# This many counters bound the error in a price's frequency to about 0.1% of the row count.
MAX_TRACKED_PRICES = 4000
MIN_COMMON_SHARE = 0.0075


def estimate_price_quantiles(staged: DataFrame) -> DataFrame:
    """Compute approximate quantiles of daily prices per channel and month."""
    quantiles = percentile_approx(
        "precio_kg", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return staged.groupBy("canal", month_start("fecha").alias("mes")).agg(
        count("*").alias("n_obs"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES))
    )


def city_sketches(staged: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of distinct cities per channel and month."""
    sketch = hll_sketch_agg(xxhash64(*CITY_KEY), CITY_SKETCH_BITS)
    # Union the sketch with itself, since an unmerged sketch's estimate depends on row order.
    return staged.groupBy("canal", month_start("fecha").alias("mes")).agg(
        count("*").alias("n_obs"), hll_union(sketch, sketch).alias("sketch")
    )


def estimate_trailing_city_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cities for each month and for its trailing 12-month window."""
    trailing_window = (
        Window.partitionBy("canal")
        .orderBy(months_since_year_zero("mes"))
        .rangeBetween(-11, 0)
    )
    return sketches.select(
        "canal",
        "mes",
        "n_obs",
        hll_sketch_estimate("sketch").alias("ciudades_mes"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "ciudades_12m"
        ),
    )


def estimate_city_counts_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct cities per channel over a range of months, without rescanning prices."""
    sketches_in_range = sketches.filter(col("mes").between(first_month, last_month))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches_in_range.groupBy("canal").agg(estimate.alias("ciudades"))


def find_common_prices(staged: DataFrame) -> DataFrame:
    """Find the price points that account for about 0.75% or more of a channel's rows in a year."""
    k = int(1 / MIN_COMMON_SHARE) * 2
    top_prices = call_function(
        "approx_top_k", col("precio_kg"), lit(k), lit(MAX_TRACKED_PRICES)
    )
    return (
        staged.groupBy("canal", year("fecha").alias("anio"))
        .agg(top_prices.alias("frequent"), count("*").alias("n_obs"))
        .select(
            "canal",
            "anio",
            inline("frequent").alias("precio_kg", "n_estimado"),
            "n_obs",
        )
        .filter(col("n_estimado") >= MIN_COMMON_SHARE * col("n_obs"))
    )
