"""Exact two-way fixed effects for an unbalanced panel with many units and few periods.

Demeaning within each unit reduces least squares to one normal equation per period. Tasks compute
partial coefficients over their units and Spark sums them, so the size of the resulting linear
system depends only on the number of periods.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, struct, transform


def fit_period_effects(
    panel: DataFrame,
    group_col: str,
    unit_cols: Sequence[str],
    period_col: str,
    value_col: str,
) -> DataFrame:
    """Fit ``value_col`` as a unit effect plus a period effect, separately for each group.

    The panel must have one row per group, unit and integer period. Returns each period's
    ``n_units`` and its ``effect`` relative to the group's first period. The effect is null if the
    two periods are not connected through shared units.
    """
    # The collected list is bounded, since a unit has at most one entry per period.
    histories = panel.groupBy(col(group_col).alias("group"), *unit_cols).agg(
        collect_list(struct(period_col, value_col)).alias("history"),
        avg(value_col).alias("level"),
    )
    demeaned = histories.select(
        "group",
        col("history")[period_col].alias("periods"),
        transform(col("history")[value_col], lambda y: y - col("level")).alias(
            "residuals"
        ),
    )
    key_schema = f"group {panel.schema[group_col].dataType.simpleString()}, period int"
    partial_equations = demeaned.mapInPandas(
        _build_partial_equations,
        f"{key_schema}, other int, coefficient double, target double, n_units long",
    )
    equations = partial_equations.groupBy("group", "period", "other").agg(
        *(F.sum(name).alias(name) for name in ("coefficient", "target", "n_units"))
    )
    effects = equations.groupBy("group").applyInPandas(
        _solve_equations, f"{key_schema}, n_units long, effect double"
    )
    return effects.withColumnsRenamed({"group": group_col, "period": period_col})


def _build_partial_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield partial normal equations per batch, storing the right-hand side on the diagonal."""
    for batch in batches:
        for group, units in batch.groupby("group"):
            period_counts = units["periods"].map(len).to_numpy()
            observed_periods = np.concatenate(units["periods"].values)
            periods, period_idx = np.unique(observed_periods, return_inverse=True)
            incidence = np.zeros((len(units), len(periods)))
            incidence[np.repeat(np.arange(len(units)), period_counts), period_idx] = 1
            overlap = (incidence.T / period_counts) @ incidence
            n_units = np.diag(np.bincount(period_idx))
            rhs = np.diag(
                np.bincount(period_idx, np.concatenate(units["residuals"].values))
            )
            nonzero_idx = overlap.nonzero()
            yield pd.DataFrame(
                {
                    "group": group,
                    "period": periods[nonzero_idx[0]],
                    "other": periods[nonzero_idx[1]],
                    "coefficient": (n_units - overlap)[nonzero_idx],
                    "target": rhs[nonzero_idx],
                    "n_units": n_units[nonzero_idx],
                }
            )


def _solve_equations(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one group's normal equations for the periods connected to its first (base) period."""
    diagonal = equations[equations["period"] == equations["other"]].sort_values(
        "period"
    )
    row_idx, col_idx = (
        np.searchsorted(diagonal["period"], equations[c]) for c in ("period", "other")
    )
    matrix = np.zeros((len(diagonal), len(diagonal)))
    matrix[row_idx, col_idx] = equations["coefficient"]

    is_base = np.arange(len(diagonal)) == 0
    connected = is_base
    while (
        expanded := connected | matrix[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = expanded
    is_free = connected & ~is_base
    effect = np.where(is_base, 0.0, np.nan)
    effect[is_free] = np.linalg.solve(
        matrix[np.ix_(is_free, is_free)], diagonal["target"].to_numpy()[is_free]
    )
    return diagonal[["group", "period", "n_units"]].assign(effect=effect)
