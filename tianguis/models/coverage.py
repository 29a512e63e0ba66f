"""Price series coverage: observed months, gaps and eligibility for the inflation mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    first,
    lag,
    lead,
    lit,
    sequence,
    size,
    when,
    year,
    zeroifnull,
)

from tianguis.domain import SERIES_KEY
from tianguis.functions import bitsets
from tianguis.functions.dates import is_publication_day, month_start
from tianguis.operators.joins import broadcast_if_small
from tianguis.operators.series import (
    series_window,
    months_since_previous,
    with_change_flag,
    with_eligibility,
)


def summarise_monthly_prices(staged: DataFrame) -> DataFrame:
    """Aggregate each series to monthly mean, min and max prices, with counts and a change flag."""
    monthly = staged.groupBy(*SERIES_KEY, month_start("fecha").alias("mes")).agg(
        avg("precio_kg").alias("precio_mensual"),
        count("*").alias("n_obs"),
        bitsets.size(bit_or(bitsets.of(dayofmonth("fecha")))).alias("n_dias"),
        F.min("precio_kg").alias("precio_minimo"),
        F.max("precio_kg").alias("precio_maximo"),
    )
    return with_change_flag(monthly, SERIES_KEY)


def compute_eligibility(monthly: DataFrame) -> DataFrame:
    """Return when each series becomes eligible for the inflation mart, or why it is ineligible."""
    series = (
        with_eligibility(monthly, SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("mes").alias("primer_mes"),
            F.max("mes").alias("ultimo_mes"),
            count("*").alias("n_meses"),
            F.min("primer_cambio").alias("primer_cambio"),
            F.min("elegible_desde").alias("elegible_desde"),
            count_if(col("mes") >= col("elegible_desde")).alias("n_elegibles"),
        )
    )
    status = (
        when(col("primer_cambio").isNull(), "frozen")
        .when(col("n_elegibles") == 0, "too_short")
        .otherwise("eligible")
    )
    return series.withColumn("status", status)


def compute_yearly_coverage(staged: DataFrame) -> DataFrame:
    """Count the cities covered, added and lost per channel and year."""
    yearly = staged.groupBy(*SERIES_KEY, year("fecha").alias("anio")).agg(
        count("*").alias("n_obs"), bit_or(bitsets.of(F.month("fecha"))).alias("months")
    )
    prev_year = col("anio") - 1
    totals = (
        yearly.withColumn(
            "last_seen", lag("anio").over(series_window(SERIES_KEY, "anio"))
        )
        .groupBy("canal", "anio")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            count("*").alias("n_ciudades"),
            count_distinct("estado_raw").alias("n_estados"),
            bitsets.size(bit_or("months")).alias("n_meses"),
            count_if(col("last_seen").isNull()).alias("n_nuevas"),
            count_if(col("last_seen") == prev_year).alias("n_stayed"),
        )
    )
    prev_city_count = first("n_ciudades").over(
        series_window(["canal"], "anio").rangeBetween(-1, -1)
    )
    n_lost = zeroifnull(prev_city_count) - col("n_stayed")
    return totals.withColumn("n_perdidas", n_lost).drop("n_stayed")


def gaps(staged: DataFrame) -> DataFrame:
    """Find each series' gaps and count the months in each that the whole channel is missing."""
    months = staged.select(*SERIES_KEY, month_start("fecha").alias("mes"))
    # Safe to collect: each channel's list has at most one entry per calendar month.
    channel_months = months.select("canal", "mes").distinct()
    reported = channel_months.groupBy("canal").agg(
        collect_list("mes").alias("reported")
    )
    gap_ranges = months.distinct().select(
        *SERIES_KEY,
        add_months(lag("mes").over(series_window(SERIES_KEY)), 1).alias("desde"),
        add_months("mes", -1).alias("hasta"),
        (months_since_previous(SERIES_KEY) - 1).alias("n_meses"),
    )
    reported_in_gap = F.filter(
        "reported", lambda month: month.between(col("desde"), col("hasta"))
    )
    return (
        gap_ranges.filter(col("n_meses") > 0)
        .join(broadcast_if_small(reported), "canal")
        .select(
            *gap_ranges.columns,
            (col("n_meses") - size(reported_in_gap)).alias("n_sin_reporte"),
        )
    )


def forward_fill_publication_days(daily: DataFrame) -> DataFrame:
    """Forward-fill each series' last known price onto every Monday, Wednesday and Friday."""
    days_to_next = datediff(
        lead("fecha").over(series_window(SERIES_KEY, "fecha")), "fecha"
    )
    day_offsets = sequence(lit(0), col("days_in_force") - 1)
    return (
        daily.withColumn("days_in_force", coalesce(days_to_next, lit(1)))
        .withColumnRenamed("fecha", "fecha_observada")
        .withColumn("dias_antiguedad", explode(day_offsets))
        .withColumn("fecha", date_add("fecha_observada", col("dias_antiguedad")))
        .filter(is_publication_day("fecha"))
        .select(*SERIES_KEY, "fecha", "precio_kg", "fecha_observada", "dias_antiguedad")
    )
