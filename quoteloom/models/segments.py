"""Market segmentation by volume, activity and price range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.analytics.ticks import extract_ticks
from quoteloom.feeds import MARKET_KEY
from quoteloom.functions.numbers import log_ratio
from quoteloom.operators.lineage import checkpoint

FEATURES = ("log_volume", "log_ticks", "log_range")

# Number of k-means|| initialisation steps per attempt. With very few distinct points, the default
# of two can leave a cluster empty, so the fit is retried with more steps.
_ATTEMPTS = (2, 20, 20)


def build_market_features(markets: DataFrame) -> DataFrame:
    # Summing extreme volumes can overflow, and one infinite feature would fail the whole fit.
    mean_volume = F.least(F.avg("volumeUsd24Hr"), F.max("volumeUsd24Hr"))
    return (
        extract_ticks(markets, "priceUsd", "volumeUsd24Hr")
        .groupBy(*MARKET_KEY)
        .agg(
            F.ln(mean_volume).alias("log_volume"),
            F.ln(F.count("*")).alias("log_ticks"),
            log_ratio(F.max("priceUsd"), F.min("priceUsd")).alias("log_range"),
        )
    )


def _moments(name: str) -> Column:
    stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name))
    return F.array(F.avg(name), stddev)


def _fit_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    # The block solver fails when initialisation finds fewer than k centroids.
    k_means = KMeans(k=num_clusters, maxIter=100, tol=0.005, solver="row")
    for attempt, init_steps in enumerate(_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).setInitSteps(init_steps).fit(points)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
        centroids = sorted(centroid.tolist() for centroid, size in clusters if size)
        if len(centroids) == num_clusters:
            break
    return centroids


def segment_markets(markets: DataFrame, segments: int = 6, seed: int = 1) -> DataFrame:
    """Return each market's features and k-means ``cluster``, numbered by ascending volume."""
    features = checkpoint(build_market_features(markets))
    if not features.rows:
        return features.frame.withColumn("cluster", F.lit(0))
    moments = features.frame.agg(*map(_moments, FEATURES)).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    points = features.frame.select(array_to_vector(F.array(*scaled)).alias("features"))
    centroids = _fit_centroids(points, segments, seed)
    distances = F.array(
        *(sum((x - c) ** 2 for x, c in zip(scaled, centroid)) for centroid in centroids)
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return features.frame.withColumn("cluster", nearest.cast("int"))
