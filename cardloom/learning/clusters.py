"""Client segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from cardloom.functions.dates import days_since
from cardloom.functions.money import TOTAL_TYPE
from cardloom.operators.joins import join_users
from cardloom.operators.lifecycle import AS_OF
from cardloom.operators.totals import client_totals, net_spend
from cardloom.session import run_concurrently
from cardloom.sources.scratch import materialize

# k-means can converge to a poor local optimum, so keep the best of several initializations.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.005

_DISTANCE_EPSILON = 1e-20


def rfm_clusters(
    transactions: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    k: int = 4,
    as_of: str | None = AS_OF,
) -> DataFrame:
    """Assign each user with dated transactions to one of `k` clusters; 1 is the most valuable."""
    totals = client_totals(transactions.filter(col("date").isNotNull()), cards)
    rfm_metrics = join_users(totals, users).select(
        "client_id",
        days_since("last_date", as_of).alias("days_inactive"),
        col("transactions").alias("frequency"),
        coalesce(net_spend(), lit(0)).cast(TOTAL_TYPE).alias("monetary"),
    )
    clients = materialize(rfm_metrics, "rfm_measures")
    features = _standardize_features(
        clients,
        [col("days_inactive"), log1p("frequency"), log1p(greatest("monetary", lit(0)))],
    )
    if features is None:
        return clients.withColumn("cluster", lit(1))

    centroids = sorted(
        _fit_best_centroids(clients, features, k),
        key=_centroid_value_score,
        reverse=True,
    )
    nearest_cluster = array_position("distances", array_min("distances")).cast("int")
    return clients.withColumn(
        "distances", _squared_distances(features, centroids)
    ).select(*clients.columns, nearest_cluster.alias("cluster"))


def _squared_distances(features: list[Column], centroids: list[list[float]]) -> Column:
    """Return an array of squared distances from the feature vector to each centroid."""
    return array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(features, centroid))
            for centroid in centroids
        )
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column] | None:
    """Return the features as z-scores (0 for a constant feature), or None if `df` is empty."""
    stats = df.select(
        [array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    if stats[0][0] is None:
        return None
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_best_centroids(
    df: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    training_df = df.select(array_to_vector(array(*features)).alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(
            training_df
        )

    models = run_concurrently(df.sparkSession, fit, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clusters = zip(best_model.clusterCenters(), best_model.summary.clusterSizes)
    centroids = [centroid.tolist() for centroid, size in clusters if size]

    # Many duplicate points can leave a cluster empty. Reseed it with the farthest point.
    while len(centroids) < k:
        distances_df = df.select(
            array(*features),
            array_min(_squared_distances(features, centroids)).alias("gap"),
        )
        farthest_point, squared_distance = distances_df.orderBy(desc("gap")).first()
        if squared_distance < _DISTANCE_EPSILON:
            break
        centroids.append(farthest_point)
    return centroids


def _centroid_value_score(centre: list[float]) -> float:
    inactivity, frequency, spending = centre
    return frequency + spending - inactivity
