"""Similarity search and clustering of cities by price trajectory, independent of price level."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from tianguis.domain import CITY_KEY
from tianguis.operators.neighbours import find_nearest_neighbours
from tianguis.sources.scratch import checkpoint_rows

# Round off floating-point error from summation order so identical trajectories get equal profiles.
PROFILE_DECIMALS = 12
CITIES_PER_TASK = 50_000
SEED = 7


def build_price_profiles(staged_df: DataFrame, channel: str, years: range) -> DataFrame:
    """Build each city's ``profile``: the mean-centred vector of its log annual mean prices.

    Cities missing any of the years are excluded.
    """
    year = F.year("fecha")
    log_prices = [log(avg(when(year == y, col("precio_kg")))) for y in years]
    mean_log_price = sum(log_prices) / len(log_prices)
    profile = array(
        *(
            F.round(log_price - mean_log_price, PROFILE_DECIMALS)
            for log_price in log_prices
        )
    )
    return (
        staged_df.filter(col("canal") == channel)
        .filter(col("fecha").between(date(years[0], 1, 1), date(years[-1], 12, 31)))
        .groupBy(*CITY_KEY)
        .agg(when(mean_log_price.isNotNull(), profile).alias("profile"))
        .dropna(subset="profile")
    )


def find_similar_cities(profiles_df: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Return each city's ``k`` nearest neighbours by profile distance."""
    vectors_df = profiles_df.select(
        struct(*CITY_KEY).alias("id"), col("profile").alias("vector")
    )
    return find_nearest_neighbours(vectors_df, dimensions, k).select(
        "id.*",
        col("rank").alias("posicion"),
        col("neighbour.estado_raw").alias("estado_vecino"),
        col("neighbour.ciudad_raw").alias("ciudad_vecina"),
        col("distance").alias("distancia"),
    )


def cluster_profiles(profiles_df: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Return each city's k-means cluster (``grupo``) and its distance from the centroid."""
    clustered_df = _assign_clusters(checkpoint_rows(profiles_df), k)
    coordinates = [col("profile")[dim] for dim in range(dimensions)]
    centroids_df = clustered_df.groupBy("grupo").agg(
        array(*map(avg, coordinates)).alias("centre")
    )
    distance = sqrt(
        sum((x - col("centre")[dim]) ** 2 for dim, x in enumerate(coordinates))
    )
    # Safe to broadcast: there are at most k centroids.
    joined_df = clustered_df.join(broadcast(centroids_df), "grupo")
    return joined_df.select(*CITY_KEY, "grupo", distance.alias("distancia"))


def _assign_clusters(profiles_df: DataFrame, k: int) -> DataFrame:
    n_cities = profiles_df.count()
    if n_cities < 2:
        return profiles_df.withColumn("grupo", lit(0))
    # K-means initialisation samples by row position, so partition and sort deterministically.
    n_partitions = n_cities // CITIES_PER_TASK + 1
    training_df = profiles_df.repartition(n_partitions, *CITY_KEY).sortWithinPartitions(
        *CITY_KEY
    )
    features = array_to_vector(col("profile"))
    kmeans = KMeans(k=k, seed=SEED, maxIter=100, tol=1e-6, predictionCol="grupo")
    model = kmeans.fit(training_df.select(features.alias("features")))
    return model.transform(profiles_df.withColumn("features", features)).drop(
        "features"
    )
