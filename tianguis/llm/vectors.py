"""Helpers for embedding DataFrames, with an integer ``vec_id`` and a numeric array ``embedding``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, forall, lit, transform


def select_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    return embeddings.select(col("vec_id").cast("bigint"), "embedding", *extra_cols)


def is_finite(vector_col: str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    all_finite = forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return coalesce(all_finite, lit(False))


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Drop non-finite vectors and quantise each component to ``floor(scale * x)``."""
    finite_df = select_vectors(embeddings).filter(is_finite("embedding"))
    quantised = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    return finite_df.withColumn("embedding", quantised)
