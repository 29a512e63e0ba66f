"""Identify the reports that need backfilling or re-scraping, and build their source URLs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    bit_or,
    col,
    concat,
    count,
    create_map,
    dayofmonth,
    explode,
    floor,
    format_string,
    last_day,
    lit,
    month,
    sequence,
    when,
    year,
)

from tianguis.domain import CHANNEL_CODES, CHANNELS, REPORT_KEY
from tianguis.functions import bitsets
from tianguis.functions.dates import date_or_null, is_publication_day, to_utc_date

BASE_URL = "https://precios.example/reporte"
# Query string template for a report. The placeholders are channel code, month and year.
REPORT_QUERY = "Cons=D&prod=%d&dqMesMes=%d&dqAnioMes=%d&preEdo=Ciu&Formato=Xls&submit=Ver Resultados"


def build_report_url(base_url: str = BASE_URL) -> Column:
    """Build the report URL from each row's ``anio``, ``mes`` and ``canal``."""
    codes = create_map(*(lit(item) for pair in CHANNEL_CODES.items() for item in pair))
    query = format_string(REPORT_QUERY, codes[col("canal")], "mes", "anio")
    return concat(lit(f"{base_url}?"), query)


def compute_report_coverage(
    stored: DataFrame,
    first_year: int,
    last_year: int,
    today: date,
    base_url: str = BASE_URL,
) -> DataFrame:
    """List the expected reports in the year range, up to today's month, with stored row counts."""
    end_month = min((last_year + 1) * 12, today.year * 12 + today.month)
    expected_reports = stored.sparkSession.range(
        first_year * 12, end_month, numPartitions=1
    ).select(
        floor(col("id") / 12).cast("int").alias("anio"),
        (col("id") % 12 + 1).cast("int").alias("mes"),
        explode(lit(list(CHANNELS))).alias("canal"),
    )
    stored_stats = (
        stored.filter(col("anio").between(first_year, last_year))
        .groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("n_rows"),
            count("precio_kg").alias("n_priced"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
    )
    return (
        expected_reports.join(stored_stats, REPORT_KEY, "left")
        .fillna(0, ["n_rows", "n_priced"])
        .withColumns(
            {"is_missing": col("n_rows") == 0, "source_url": build_report_url(base_url)}
        )
    )


def compute_report_completeness(stored: DataFrame) -> DataFrame:
    """For each stored report, summarise the publication days in its month that have no rows.

    A missing day before the last scrape date was never published. A missing day on or after that
    date means the report was scraped too early, so it is flagged as ``needs_rescrape``.
    """
    in_report_month = (year("fecha") == col("anio")) & (month("fecha") == col("mes"))
    day_bit = when(in_report_month, bitsets.of(dayofmonth("fecha"))).otherwise(0)
    reports = stored.groupBy(*REPORT_KEY).agg(
        bit_or(day_bit).alias("days"), F.max("scraped_at").alias("last_scraped_at")
    )
    first_day = date_or_null("anio", "mes", lit(1))
    expected = F.filter(sequence(first_day, last_day(first_day)), is_publication_day)
    missing = F.filter(expected, lambda day: ~bitsets.contains("days", dayofmonth(day)))
    return reports.select(
        *REPORT_KEY,
        array_size(expected).alias("n_days_due"),
        array_size(missing).alias("n_days_missing"),
        array_min(missing).alias("first_missing"),
        "last_scraped_at",
        (array_max(missing) >= to_utc_date("last_scraped_at"))
        .eqNullSafe(True)
        .alias("needs_rescrape"),
    )
