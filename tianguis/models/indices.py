"""National price indices that are robust to changes in city coverage and to reporting errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    exp,
    lag,
    log,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tianguis.domain import CITY_KEY, SERIES_KEY
from tianguis.functions.dates import month_start
from tianguis.functions.prices import is_finite
from tianguis.operators.clipping import compute_clipped_means
from tianguis.operators.fixed_effects import fit_period_effects
from tianguis.operators.series import series_window

INDEX_BASE = 100


def compute_chained_index(monthly_df: DataFrame) -> DataFrame:
    """Chain-link each month to the channel's previous month using cities with prices in both."""
    city_window = series_window(SERIES_KEY)
    channel_window = series_window(["canal"])
    price = col("precio_mensual")
    changes_df = monthly_df.withColumns(
        {
            "since": lag("mes").over(city_window),
            "log_ratio": log(price / lag(price).over(city_window)),
        }
    )
    # Only the changes with the latest base month can be based on the channel's previous month.
    candidate_links_df = (
        changes_df.groupBy("canal", "mes", "since")
        .agg(count("*").alias("n"), avg("log_ratio").alias("log_link"))
        .groupBy("canal", "mes")
        .agg(F.max(struct("since", "n", "log_link")).alias("step"))
    )
    valid_link = when(col("step.since") == lag("mes").over(channel_window), col("step"))
    cumulative_window = channel_window.rowsBetween(Window.unboundedPreceding, 0)
    return candidate_links_df.withColumn("step", valid_link).select(
        "canal",
        "mes",
        zeroifnull("step.n").alias("n_pares"),
        exp("step.log_link").alias("eslabon"),
        (
            INDEX_BASE * exp(zeroifnull(F.sum("step.log_link").over(cumulative_window)))
        ).alias("indice"),
    )


def compute_fixed_effects_index(monthly_df: DataFrame) -> DataFrame:
    """Compute a per-channel index by regressing log prices on city and month fixed effects."""
    panel_df = monthly_df.select(
        *SERIES_KEY,
        unix_date("mes").alias("day"),
        log("precio_mensual").alias("log_price")
    )
    return fit_period_effects(panel_df, "canal", CITY_KEY, "day", "log_price").select(
        "canal",
        date_from_unix_date("day").alias("mes"),
        col("n_units").alias("n_ciudades"),
        (INDEX_BASE * exp("effect")).alias("indice"),
    )


def compute_clipped_national_mean(raw_df: DataFrame, sigmas: float) -> DataFrame:
    """Compute the sigma-clipped mean per channel and month, without a fixed price range filter."""
    prices_df = raw_df.filter(is_finite(col("precio_kg"))).withColumn(
        "mes", month_start("fecha")
    )
    column_mapping = {
        "n_start": "n_obs",
        "n_kept": "n_retenidas",
        "n_passes": "n_rondas",
        "mean": "precio_promedio",
        "low": "precio_minimo",
        "high": "precio_maximo",
    }
    return compute_clipped_means(
        prices_df, ["canal", "mes"], "precio_kg", sigmas
    ).withColumnsRenamed(column_mapping)
