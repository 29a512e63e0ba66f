"""Robust means using iterative sigma clipping."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    nanvl,
    percentile_approx,
    sqrt,
    try_divide,
    zeroifnull,
)

from tianguis.functions.prices import PRICE_TOLERANCE
from tianguis.operators.joins import broadcast_if_small
from tianguis.operators.windows import fits_one_task
from tianguis.sources.scratch import checkpoint_rows

_RESULT_TYPES = {
    "n_start": "bigint",
    "n_kept": "bigint",
    "n_passes": "int",
    "mean": "double",
    "low": "double",
    "high": "double",
}


def compute_clipped_means(
    df: DataFrame, groups: Sequence[str], value_col: str, sigmas: float
) -> DataFrame:
    """Iteratively drop values more than ``sigmas`` sample standard deviations from the group mean.

    Returns ``n_start``, ``n_kept``, ``n_passes`` (iterations that dropped a value) and the
    ``mean``, ``low`` and ``high`` of the retained values at convergence. Values must be finite and
    group columns must be non-null.

    The input is scanned once and reduced to a count per distinct value. Prices in cents have low
    cardinality at any scale, so a single task can run all iterations for a group. For
    high-cardinality values, each iteration runs as a Spark job.
    """
    if sigmas < 1:
        raise ValueError("Clipping at under one deviation can drop every value")
    counts = checkpoint_rows(df.groupBy(*groups, col(value_col).alias("value")).count())
    group_sizes = counts.groupBy(*groups).agg(count("*").alias("size"))
    max_group_size = group_sizes.agg(zeroifnull(F.max("size"))).first()[0]
    clip_fn = _clip_with_pandas if fits_one_task(max_group_size) else _clip_iteratively
    return clip_fn(counts, list(groups), sigmas).select(*groups, *_RESULT_TYPES)


def _clip_with_pandas(counts: DataFrame, groups: list[str], sigmas: float) -> DataFrame:
    def clip_group(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["value"].to_numpy()
        weights = pdf["count"].to_numpy()
        n_passes = 0
        while True:
            mean = np.average(values, weights=weights)
            stddev = np.sqrt(
                (weights * (values - mean) ** 2).sum() / max(weights.sum() - 1, 1)
            )
            is_outlier = np.abs(values - mean) > sigmas * stddev + PRICE_TOLERANCE
            if not is_outlier.any():
                result = (
                    pdf["count"].sum(),
                    weights.sum(),
                    n_passes,
                    mean,
                    values.min(),
                    values.max(),
                )
                return pdf[groups].head(1).assign(**dict(zip(_RESULT_TYPES, result)))
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            n_passes = n_passes + 1

    schema_fields = [*counts.select(*groups).dtypes, *_RESULT_TYPES.items()]
    return counts.groupBy(*groups).applyInPandas(
        clip_group, ", ".join(map(" ".join, schema_fields))
    )


def _clip_iteratively(counts: DataFrame, groups: list[str], sigmas: float) -> DataFrame:
    """Clip with Spark jobs. Retained values form a range, so the state is one row per group."""
    value = col("value")
    state = checkpoint_rows(
        counts.groupBy(*groups).agg(
            F.sum("count").alias("n_start"),
            lit(0).alias("n_passes"),
            # Centre on the approximate median to keep the sum of squares numerically stable.
            percentile_approx(value, 0.5, 100).alias("centre"),
            F.min(value).alias("floor"),
            F.max(value).alias("ceiling"),
        )
    )
    while True:
        with_bounds = counts.join(broadcast_if_small(state), groups)
        inliers = with_bounds.where(value.between(col("floor"), col("ceiling")))
        state = checkpoint_rows(_compute_next_bounds(inliers, groups, sigmas))
        if state.where("clips").isEmpty():
            return state


def _compute_next_bounds(
    inliers: DataFrame, groups: list[str], sigmas: float
) -> DataFrame:
    """Compute group statistics and new bounds, setting ``clips`` if they exclude any value."""
    weight = col("count")
    offset = col("value") - col("centre")
    n = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    variance = try_divide(
        F.sum(weight * offset * offset) - offset_sum * offset_sum / n, n - 1
    )
    summary = inliers.groupBy(*groups, "n_start", "n_passes", "centre").agg(
        n.alias("n_kept"),
        (col("centre") + offset_sum / n).alias("mean"),
        (sigmas * sqrt(greatest(variance, lit(0.0))) + PRICE_TOLERANCE).alias("margin"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    low, high, mean, margin = map(col, ("low", "high", "mean", "margin"))
    # Overflow in the sum of squares produces NaN bounds, which must not clip any value.
    lower_bound = greatest(low, nanvl(mean - margin, low))
    upper_bound = least(high, nanvl(mean + margin, high))
    has_outliers = (lower_bound > low) | (upper_bound < high)
    return summary.withColumns(
        {
            "floor": lower_bound,
            "ceiling": upper_bound,
            "clips": has_outliers,
            "n_passes": col("n_passes") + has_outliers.cast("int"),
        }
    )
