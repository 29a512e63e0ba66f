"""Predict the probability that a series' price rises next month, using logistic regression.

All features are discrete and low-cardinality, so identical examples collapse into one weighted row.
This bounds the size of the training set regardless of the number of cities.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    dayofmonth,
    greatest,
    least,
    lit,
    log,
    rint,
    struct,
    when,
    zeroifnull,
)

from tianguis.domain import SERIES_KEY, SHOP_CHANNEL
from tianguis.functions.dates import month_start
from tianguis.functions.prices import round_for_comparison, prices_differ
from tianguis.operators.series import calendar_lag
from tianguis.sources.scratch import checkpoint_rows

RISE_THRESHOLD = 0.01
# Log changes are discretised into ticks and clipped at MAX_STEP, since larger ones are assumed to
# be data errors or structural breaks.
TICK_SIZE = 0.0025
MAX_STEP = 0.1
LATE_FROM_DAY = 24

_FEATURE_COLUMNS = ["carry_over", "small_step", "step", "range", "is_frozen", "is_shop"]
# Declare both classes explicitly, since the training set might contain only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def predict_rise_probabilities(staged: DataFrame, holdout_months: int) -> DataFrame:
    """Train on earlier months and predict the probability of a rise over 1% per holdout month."""
    features_df = checkpoint_rows(_build_features(staged))
    cutoff = features_df.agg(add_months(F.max("mes"), -holdout_months)).first()[0]
    labelled_df = features_df.filter(col("subio").isNotNull())
    train_df = labelled_df.filter(col("mes") <= cutoff)
    holdout_df = labelled_df.filter(col("mes") > cutoff)
    train_counts = checkpoint_rows(
        train_df.groupBy(*_FEATURE_COLUMNS, "season", "subio").count()
    )
    if train_counts.isEmpty():
        return holdout_df.select(
            *SERIES_KEY, "mes", "subio", lit(0.5).alias("probabilidad")
        )

    feature_cols = [
        *map(col, _FEATURE_COLUMNS),
        *(col("season") == month for month in range(1, 13)),
    ]
    features = array_to_vector(array(*(x.cast("double") for x in feature_cols))).alias(
        "features"
    )
    label = col("subio").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    estimator = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4)
    model = estimator.fit(train_counts.select(features, label, "count"))
    probability = vector_to_array(col("probability"))[1].alias("probabilidad")
    return model.transform(holdout_df.select("*", features)).select(
        *SERIES_KEY, "mes", "subio", probability
    )


def _build_features(staged: DataFrame) -> DataFrame:
    """Build the label (``subio``), ``season`` and lag features for each series and month.

    Carry-over is the strongest predictor: a rise late in one month raises the next month's mean.
    """
    price = col("price")
    daily_price = col("precio_kg")
    monthly = staged.groupBy(*SERIES_KEY, month_start("fecha").alias("mes")).agg(
        avg(daily_price).alias("price"),
        avg(when(dayofmonth("fecha") >= LATE_FROM_DAY, daily_price)).alias("late"),
        (F.max(daily_price) / F.min(daily_price)).alias("range"),
    )
    lagged = monthly.withColumns(
        {
            "last": calendar_lag(struct(price, "late", "range"), 1, SERIES_KEY),
            "two_back": calendar_lag(price, 2, SERIES_KEY),
            "six_back": calendar_lag(price, 6, SERIES_KEY),
        }
    )
    prev_month = col("last")
    prev_ratio = prev_month.price / col("two_back")
    return lagged.select(
        *SERIES_KEY,
        "mes",
        (round_for_comparison(price / prev_month.price - 1) > RISE_THRESHOLD).alias(
            "subio"
        ),
        F.month("mes").alias("season"),
        _discretise_log_ratio(
            prev_month.late / prev_month.price, 2 * RISE_THRESHOLD
        ).alias("carry_over"),
        _discretise_log_ratio(prev_ratio, 2 * RISE_THRESHOLD).alias("small_step"),
        _discretise_log_ratio(prev_ratio, MAX_STEP).alias("step"),
        _discretise_log_ratio(prev_month.range, MAX_STEP).alias("range"),
        prices_differ(prev_month.price, col("six_back"))
        .eqNullSafe(False)
        .alias("is_frozen"),
        (col("canal") == SHOP_CHANNEL).alias("is_shop"),
    )


def _discretise_log_ratio(ratio: Column, limit: float) -> Column:
    """Clip the log ratio to ``[-limit, limit]`` and round it to whole ticks. Null maps to 0."""
    log_change = least(greatest(zeroifnull(log(ratio)), lit(-limit)), lit(limit))
    return rint(log_change / TICK_SIZE).cast("int")
